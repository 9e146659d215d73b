"""Readers and filters for the risk scores logged by production models."""

from pyspark.sql import DataFrame, SparkSession

from brakesight.functions.formats import month_start
from brakesight.sources.tables import read_table

SCORE_SCHEMA = (
    "score_id bigint, check_id bigint, truck_id bigint, depot_id bigint, model_name string, score double, "
    "label int, scored_at timestamp_ntz, logged_at timestamp_ntz"
)


def filter_labelled_scores(scores_df: DataFrame) -> DataFrame:
    """Keep rows usable for model evaluation: a score in [0, 1] and a label of 0 or 1."""
    return scores_df.filter("label IN (0, 1) AND score >= 0 AND score <= 1")


def filter_actionable_scores(scores_df: DataFrame) -> DataFrame:
    """Keep rows with a score in [0, 1] and non-null ``truck_id`` and ``scored_at``, regardless of label."""
    return scores_df.filter(
        "truck_id IS NOT NULL AND scored_at IS NOT NULL AND score >= 0 AND score <= 1"
    )


def read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score log rows that have a valid score and label."""
    return filter_labelled_scores(read_table(spark, data_dir, "score_log"))


def read_monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labelled scores with a non-null ``scored_at`` and derive ``month_start`` from it."""
    timestamped_df = read_labelled_scores(spark, data_dir).filter(
        "scored_at IS NOT NULL"
    )
    return timestamped_df.selectExpr("*", f"{month_start('scored_at')} AS month_start")
