"""Approximate statistics with known error bounds, for tables where exact computation would shuffle too much data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brakesight.operators.rank_estimates import estimate_spearman
from brakesight.operators.roc import estimate_area
from brakesight.operators.sketches import (
    estimate_distinct,
    estimate_percentiles,
    frequent_values,
)
from brakesight.operators.summary import profile_counts
from brakesight.session import run_concurrently
from brakesight.sources.scores import read_monthly_scores
from brakesight.sources.tables import (
    DATASETS,
    read_readouts,
    read_trucks,
    union_with_source,
)


def approx_sensor_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's quartiles in a single scan of both readout datasets, with at most 0.1% rank error."""
    tasks = [
        partial(estimate_percentiles, *read_readouts(spark, data_dir, dataset))
        for dataset in DATASETS
    ]
    quartiles = dict(zip(DATASETS, run_concurrently(spark, tasks), strict=True))
    return union_with_source(quartiles, "dataset").withColumnRenamed("column", "sensor")


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts (within a few percent) and cardinality levels for training sensors and truck attributes."""
    estimates = {
        "readouts_previous": estimate_distinct(
            *read_readouts(spark, data_dir, "previous")
        ),
        "trucks": estimate_distinct(*read_trucks(spark, data_dir)),
    }
    return union_with_source(estimates, "table_name").withColumnRenamed(
        "column", "column_name"
    )


def approx_frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find truck attribute values with a frequency of at least 2%, without counting every rare value."""
    return frequent_values(*read_trucks(spark, data_dir)).withColumnsRenamed(
        {"column": "attribute", "n": "n_trucks"}
    )


def approx_spearman_all_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Spearman correlation of every pair of numeric training sensors.

    The error is at most 0.03 for pairs with at least 200 rows in common.
    """
    previous_df, sensors = read_readouts(spark, data_dir, "previous")
    numeric_profiles = [
        profile
        for profile in profile_counts(previous_df, sorted(sensors))
        if profile.is_numeric
    ]
    pairs_df = estimate_spearman(previous_df, numeric_profiles).lower_triangle(spark)
    return pairs_df.selectExpr("column_b AS sensor_a", "column_a AS sensor_b", "n", "r")


def approx_roc_auc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly ROC AUC within 0.002, to monitor degradation without sorting the score log."""
    return estimate_area(
        read_monthly_scores(spark, data_dir), ["model_name", "month_start"]
    )
