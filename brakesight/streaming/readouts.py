"""Streaming jobs for readouts: ingestion, scoring, drift monitoring and labelling with workshop findings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from brakesight.functions.costs import DEFAULT_PREDICTION_EXPR
from brakesight.functions.labels import POSITIVE_CLASS, get_labelled_rows
from brakesight.functions.sql_text import aliased_exprs, quoted
from brakesight.models.boosting import COST_WEIGHTED, BoostingSettings, RepairModel
from brakesight.operators.drift import monthly_shifts
from brakesight.operators.summary import profile_columns
from brakesight.sources import uploads
from brakesight.sources.tables import read_readouts
from brakesight.sources.workspace import resolve_output_folder
from brakesight.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_append_stream,
    run_update_stream,
    read_batches,
    read_stream,
    run,
    save_batch,
)

_FINDING_SCHEMA = (
    "finding_id bigint, readout_id bigint, class string, found_at timestamp_ntz"
)

_LINE_COUNTS = {
    "n_lines": "count(*)",
    **{f"n_{status}": f"count_if(status = '{status}')" for status in uploads.STATUSES},
    "n_pos": f"count_if(status = '{uploads.ACCEPTED}' AND class = '{POSITIVE_CLASS}')",
}


def stream_ingest_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append incoming CSV lines to ``readouts`` as typed rows, or to ``quarantine`` if they are malformed.

    Each batch appends its line counts by file and status to ``tally``. Returns the totals per file.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-ingest")
    lines_df = uploads.classify_lines(
        read_stream(spark, data_dir, "upload_lines", uploads.LINE_SCHEMA, pace)
    )

    def count_lines_by_file(classified_df: DataFrame) -> DataFrame:
        return classified_df.groupBy("file_name").agg(*aliased_exprs(**_LINE_COUNTS))

    outputs = {
        "readouts": uploads.accepted_readouts,
        "quarantine": uploads.malformed_lines,
        "tally": count_lines_by_file,
    }

    def write_outputs(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for table, transform in outputs.items():
                save_batch(transform(batch_df), batch_id, f"{folder}/{table}")
        finally:
            batch_df.unpersist()

    run(
        spark,
        lines_df.writeStream.foreachBatch(write_outputs),
        folder,
        list(outputs),
        pace,
    )
    counts_df = read_batches(
        spark, f"{folder}/tally", count_lines_by_file(lines_df).schema
    )
    return counts_df.groupBy("file_name").agg(
        *aliased_exprs(**{name: f"sum({name})" for name in _LINE_COUNTS})
    )


def stream_score_readouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: BoostingSettings = COST_WEIGHTED,
) -> DataFrame:
    """Score incoming readouts and append a repair decision for each to ``decisions``.

    The first run trains a cost-weighted model on the previous years and saves it as ``model``; every run loads it.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-score")
    model = RepairModel.train_or_load(
        spark,
        f"{folder}/model",
        None,
        lambda: RepairModel.train(
            *read_readouts(spark, data_dir, "previous"), settings
        ),
    )
    scored_df = model.score(
        _read_readout_stream(spark, data_dir, model.features.sensors, pace),
        ["readout_id", "truck_id"],
    )
    return run_append_stream(
        scored_df.select("*", *aliased_exprs(send_to_repair=DEFAULT_PREDICTION_EXPR)),
        folder,
        "decisions",
        pace,
    )


def stream_sensor_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``monthly_drift``: each sensor's monthly missing rate, mean and drift alert.

    An alert is raised when the mean differs from the training mean by more than half a standard deviation.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-drift")
    baseline_df, sensors = read_readouts(spark, data_dir, "previous")
    readouts_df = _read_readout_stream(spark, data_dir, sensors, pace)
    drift_df = monthly_shifts(
        readouts_df, profile_columns(baseline_df, sensors)
    ).withColumnRenamed("column", "sensor")
    return run_update_stream(
        drift_df, ["month_start", "sensor"], folder, "monthly_drift", pace
    )


def stream_label_readouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    sensors: Sequence[str] = uploads.UPLOAD_SENSORS,
) -> DataFrame:
    """Append to ``cases`` each workshop finding made within 30 days of its readout, joined to the sensor values.

    Either side may arrive arbitrarily late, so the join keeps both in state. Deduplicates on ``finding_id``.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-label")
    findings_df = read_stream(
        spark, data_dir, "workshop_findings", _FINDING_SCHEMA, pace
    )
    labels_df = (
        get_labelled_rows(findings_df)
        .drop("class")
        .dropna()
        .dropDuplicates(["finding_id"])
    )
    joined_df = _read_readout_stream(spark, data_dir, sensors, pace).join(
        labels_df, "readout_id"
    )
    in_window_df = joined_df.filter(
        "found_at BETWEEN read_at AND read_at + INTERVAL 30 DAYS"
    )
    delay_expr = "(found_at - read_at) DIV INTERVAL 1 SECOND AS delay_seconds"
    cases_df = in_window_df.selectExpr(
        "finding_id",
        "readout_id",
        "truck_id",
        "label",
        delay_expr,
        *map(quoted, sensors),
    )
    return run_append_stream(cases_df, folder, "cases", pace).drop(*sensors)


def _read_readout_stream(
    spark: SparkSession, data_dir: str, sensors: Sequence[str], pace: TriggerConfig
) -> DataFrame:
    fields = ["readout_id bigint", "truck_id bigint", "read_at timestamp_ntz"]
    schema = ", ".join(fields + [f"{quoted(sensor)} double" for sensor in sensors])
    return read_stream(spark, data_dir, "readouts_present", schema, pace)
