"""Streaming jobs for logged scores: daily costs, best thresholds and repair alerts, deduplicated on ``score_id``."""

from pyspark.sql import DataFrame, SparkSession

from brakesight.functions.costs import (
    REPAIR_THRESHOLD,
    DEFAULT_COST_MATRIX,
    confusion_count_exprs,
    meets_threshold,
)
from brakesight.functions.sql_text import aliased_exprs
from brakesight.operators.thresholds import (
    cheapest,
    curves_from_buckets,
    threshold_buckets,
)
from brakesight.sources.scores import (
    SCORE_SCHEMA,
    filter_actionable_scores,
    filter_labelled_scores,
)
from brakesight.sources.store import Table, save_table
from brakesight.sources.tables import read_table
from brakesight.sources.workspace import resolve_output_folder
from brakesight.streaming.alerts import (
    DAILY_ALERTS_TABLE,
    TRUCK_DAY_KEYS,
    aggregate_daily_crossings,
    merge_daily_alerts,
)
from brakesight.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_update_stream,
    read_stream,
    run,
)

_THRESHOLD_SCHEMA = "model_name string, district string, n bigint, idx int, threshold double, cost bigint"


def stream_daily_model_cost(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    threshold: float = REPAIR_THRESHOLD,
) -> DataFrame:
    """Maintain ``daily_costs``: confusion counts and cost per model and check date, updated as late rows arrive.

    ``n_late`` counts the rows that were logged more than 24 hours after their check.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-daily-cost")
    scores_df = _read_labelled_score_stream(spark, data_dir, pace).filter(
        "scored_at IS NOT NULL"
    )
    time_exprs = aliased_exprs(
        day="date(scored_at)", is_late="logged_at > scored_at + INTERVAL 24 HOURS"
    )
    daily_costs_df = (
        scores_df.select("score_id", "model_name", "label", "score", *time_exprs)
        .dropDuplicates(["score_id"])
        .groupBy("model_name", "day")
        .agg(
            *aliased_exprs(
                **confusion_count_exprs(meets_threshold(threshold)),
                n_late="count_if(is_late)",
            )
        )
        .select(
            "model_name",
            "day",
            "tp",
            "fp",
            "fn",
            "tn",
            *aliased_exprs(cost=DEFAULT_COST_MATRIX.total()),
            "n_late",
        )
    )
    return run_update_stream(
        daily_costs_df, ["model_name", "day"], folder, "daily_costs", pace
    )


def stream_best_threshold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``thresholds``: the lowest-cost grid threshold per model and district, over all outcomes so far.

    The stream counts outcomes per depot and threshold bucket. Each batch recomputes the best thresholds from this
    small aggregate and overwrites the table, so a renamed district leaves no stale row.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-threshold")
    group_cols = ["model_name", "district"]

    def select_best_thresholds(buckets_df: DataFrame) -> DataFrame:
        joined_df = buckets_df.join(
            read_table(spark, data_dir, "depots"), "depot_id", "left"
        )
        district_counts_df = joined_df.groupBy(*group_cols, "n_reached").agg(
            *aliased_exprs(pos="sum(pos)", neg="sum(neg)")
        )
        best_df = cheapest(
            curves_from_buckets(district_counts_df, group_cols), group_cols
        )
        return best_df.selectExpr(
            *group_cols, "tp + fp + fn + tn AS n", "idx", "threshold", "cost"
        )

    scores_df = _read_labelled_score_stream(spark, data_dir, pace).select(
        "score_id", "model_name", "depot_id", "label", "score"
    )
    counts_df = threshold_buckets(
        scores_df.dropDuplicates(["score_id"]), ["model_name", "depot_id"]
    )
    table = Table(spark, f"{folder}/thresholds", schema=_THRESHOLD_SCHEMA)
    writer = counts_df.writeStream.outputMode("complete").foreachBatch(
        lambda buckets_df, _: table.write(select_best_thresholds(buckets_df))
    )
    run(spark, writer, folder, ["thresholds"], pace)
    return table.read()


def stream_repair_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    threshold: float = REPAIR_THRESHOLD,
) -> DataFrame:
    """Maintain ``alerts``: one per upward threshold crossing of a model's score for a truck, not one per high score.

    Late scores are ordered by event time and may add or retract past alerts. Each batch appends its updated days to
    ``alert_days``, which is merged into ``alerts`` once the stream has caught up. While it is running, read the
    alerts with :func:`~brakesight.streaming.alerts.read_current_alerts`.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-alerts")
    scores_df = filter_actionable_scores(
        read_stream(spark, data_dir, "score_log", SCORE_SCHEMA, pace)
    )
    daily_df = run_update_stream(
        aggregate_daily_crossings(scores_df, threshold),
        TRUCK_DAY_KEYS,
        folder,
        DAILY_ALERTS_TABLE,
        pace,
    )
    return save_table(merge_daily_alerts(daily_df, threshold), f"{folder}/alerts")


def _read_labelled_score_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    return filter_labelled_scores(
        read_stream(spark, data_dir, "score_log", SCORE_SCHEMA, pace)
    )
