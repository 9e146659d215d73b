"""Incremental merge jobs for stored readouts. Rerunning with the same ``output_dir`` updates the existing tables."""

from pyspark.sql import DataFrame, SparkSession

from brakesight.functions.sql_text import aliased_exprs
from brakesight.functions.values import array_count_if, finite_or_default
from brakesight.operators.cells import value_array
from brakesight.operators.merging import (
    init_verdict_columns,
    merge_findings,
    upsert_readouts,
)
from brakesight.sources.store import Table
from brakesight.sources.tables import read_both_readouts, read_table, union_with_source
from brakesight.sources.workspace import resolve_output_folder


def merge_workshop_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each present-year readout in the ``readouts`` table with the class of its latest workshop finding.

    The first run initialises the table. Every run merges the findings in ``data_dir`` as one batch; batches may contain
    duplicates and arrive out of order. Returns each readout's old and new class and the ID of the applied finding.
    """
    readouts_table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'findings')}/readouts",
        "read_at",
    )
    if not readouts_table.exists():
        readouts_table.write(
            init_verdict_columns(read_table(spark, data_dir, "readouts_present"))
        )
    merge_findings(readouts_table, read_table(spark, data_dir, "workshop_findings"))
    return readouts_table.read().select(
        "readout_id", "old_class", "class", "finding_id"
    )


def merge_present_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert present-year readouts into the ``history`` table, which is initialised from the previous years.

    Rows are deduplicated by ``truck_id`` and ``read_at``; rows missing either key go to ``quarantine``. Returns each
    stored row's source dataset and missing value count.
    """
    folder = resolve_output_folder(spark, output_dir, "history")
    history = Table(spark, f"{folder}/history", "read_at")
    quarantine = Table(spark, f"{folder}/quarantine")
    previous_df, present_df, sensors = read_both_readouts(spark, data_dir)
    if not (history.exists() and quarantine.exists()):
        upsert_readouts(
            history, quarantine, union_with_source({"previous": previous_df}, "dataset")
        )
    upsert_readouts(
        history, quarantine, union_with_source({"present": present_df}, "dataset")
    )
    missing_count_exprs = aliased_exprs(
        n_missing=array_count_if(
            value_array(sensors), f"{finite_or_default('item')} IS NULL"
        )
    )
    return history.read().select(
        "dataset",
        "readout_id",
        "truck_id",
        *aliased_exprs(read_year="year(read_at)"),
        "class",
        *missing_count_exprs,
    )
