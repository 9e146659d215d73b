"""Point-in-time truck history features and out-of-fold target encoding, built to avoid target leakage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from brakesight.functions.sql_text import aliased_exprs, over
from brakesight.functions.values import finite_or_default
from brakesight.operators.cells import as_arrays, with_column_names, text_cells
from brakesight.operators.joins import null_safe_join, force_shuffle_join
from brakesight.operators.ordering import with_running_totals, with_lag

_READOUT_KEYS = ["dataset", "readout_id"]
_TRUCK_TIME_KEYS = ["truck_id", "read_at"]


def history_features(
    readouts_df: DataFrame, sensor_cols: Sequence[str], invoices_df: DataFrame
) -> DataFrame:
    """Build features per ``dataset`` and ``readout_id`` from the truck's strictly earlier readouts and invoices.

    The timeline uses narrow rows, one per truck and timestamp, and is windowed in slices so that a skewed truck key
    is spread over many tasks. Sensor values are joined back afterwards on the unique readout keys.
    """
    # Break timestamp ties by preferring the 'present' dataset, then the highest readout_id.
    latest_expr = "max(struct(dataset = 'present' AS is_present, readout_id, dataset))"
    timestamps_df = (
        readouts_df.dropna(subset=_TRUCK_TIME_KEYS)
        .groupBy(*_TRUCK_TIME_KEYS)
        .agg(*aliased_exprs(n="count(*)", last=latest_expr))
    )
    readout_events_df = with_lag(
        timestamps_df, ["truck_id"], ["read_at"], ["last"]
    ).selectExpr("*", "false AS is_invoice")

    valid_invoices_df = invoices_df.dropna(
        subset=["truck_id", "repaired_at", "booked_at"]
    ).selectExpr(
        "invoice_id",
        "truck_id",
        "greatest(repaired_at, booked_at) AS read_at",
        "work_kind",
        "amount",
    )
    invoice_aggs = {
        "n_invoices": "count(*)",
        "n_breakdowns": "count_if(work_kind = 'breakdown')",
        "cost": "sum(amount)",
    }
    invoice_events_df = (
        valid_invoices_df.distinct()
        .groupBy(*_TRUCK_TIME_KEYS)
        .agg(*aliased_exprs(**invoice_aggs, is_invoice="true"))
    )
    events_df = readout_events_df.unionByName(
        invoice_events_df, allowMissingColumns=True
    )
    timeline_df = with_running_totals(
        events_df, ["truck_id"], ["read_at", "is_invoice"], ["n", *invoice_aggs]
    )

    history_df = readouts_df.select(*_READOUT_KEYS, *_TRUCK_TIME_KEYS).join(
        force_shuffle_join(timeline_df.filter("NOT is_invoice")),
        _TRUCK_TIME_KEYS,
        "left",
    )
    sensors_df = as_arrays(readouts_df, sensor_cols, [*_READOUT_KEYS, "read_at"])
    prev_df = sensors_df.toDF(
        "earlier_dataset", "earlier_id", "earlier_at", "earlier_cells"
    )
    join_keys = {
        "earlier_dataset": "previous_last.dataset",
        "earlier_id": "previous_last.readout_id",
    }
    with_prev_df = history_df.select("*", *aliased_exprs(**join_keys)).join(
        force_shuffle_join(prev_df), list(join_keys), "left"
    )
    joined_df = with_prev_df.join(
        force_shuffle_join(sensors_df.drop("read_at")), _READOUT_KEYS
    )
    feature_exprs = aliased_exprs(
        n_earlier="coalesce(running_n - n, 0)",
        gap_seconds="(read_at - earlier_at) DIV INTERVAL 1 SECOND",
        changes=f"zip_with(cells, earlier_cells, (now, before) -> {finite_or_default('now')} - {finite_or_default('before')})",
        n_invoices="coalesce(running_n_invoices, 0)",
        n_breakdowns="coalesce(running_n_breakdowns, 0)",
        past_cost="CAST(coalesce(running_cost, 0) AS decimal(22, 2))",
    )
    return joined_df.select(*_READOUT_KEYS, "truck_id", *feature_exprs)


def out_of_fold_rates(
    trucks_df: DataFrame,
    columns: Sequence[str],
    labelled_df: DataFrame,
    n_folds: int = 5,
) -> DataFrame:
    """Return the category's ``frequency``, ``n_readouts`` and ``fault_rate`` per ``truck_id`` and ``column``.

    ``n_readouts`` and ``fault_rate`` use only trucks in other folds, so a truck's own labels never leak into its
    features. Missing values in a column are treated as a single category.
    """
    label_counts_df = labelled_df.groupBy("truck_id").agg(
        *aliased_exprs(n="count(*)", n_pos="sum(label)")
    )
    folds_df = trucks_df.select(
        "truck_id", *columns, *aliased_exprs(fold=f"pmod(truck_id, {n_folds})")
    )
    truck_stats_df = folds_df.join(label_counts_df, "truck_id", "left").fillna(
        0, ["n", "n_pos"]
    )
    keys = ["column_no", "value", "fold"]
    long_df = text_cells(truck_stats_df, columns, ["fold", "n", "n_pos"])
    totals_df = long_df.groupBy(*keys).agg(
        *aliased_exprs(n_trucks="count(*)", n="sum(n)", n_pos="sum(n_pos)")
    )
    category_window = over(keys[:2])
    encoding_exprs = aliased_exprs(
        frequency=f"sum(n_trucks) {category_window} / {max(trucks_df.count(), 1)}",
        n_readouts=f"sum(n) {category_window} - n",
        fault_rate=f"try_divide(sum(n_pos) {category_window} - n_pos, sum(n) {category_window} - n)",
    )
    encoded_df = null_safe_join(
        text_cells(folds_df, columns, ["truck_id", "fold"]),
        totals_df.select(*keys, *encoding_exprs),
        keys,
    )
    return with_column_names(encoded_df.drop("fold", "value"), columns)
