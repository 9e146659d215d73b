"""Measure data drift between new readouts and a model's training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from brakesight.functions.formats import month_start, percentage
from brakesight.functions.sql_text import aliased_exprs, literal, lookup, quoted
from brakesight.operators.cells import (
    with_column_names,
    complete_column_stats,
    reading_cells,
)
from brakesight.operators.ordering import with_running_totals
from brakesight.operators.summary import ColumnProfile, get_column_names

# Alert when a monthly mean is more than this many standard deviations from the baseline mean.
SHIFT_ALERT_THRESHOLD = 0.5


def distribution_drift(
    previous_df: DataFrame, present_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return both inputs' reading counts, the change in missing percentage, and the exact ``distance`` per ``column``.

    ``distance`` is the Kolmogorov-Smirnov statistic: the maximum difference between the two empirical CDFs. Equal
    values are pre-aggregated before the shuffle, and no column is sorted in a single task.
    """
    combined_df = previous_df.selectExpr("*", "false AS is_new").unionByName(
        present_df.selectExpr("*", "true AS is_new"), allowMissingColumns=True
    )
    counts_df = (
        reading_cells(combined_df, columns, ["is_new"])
        .groupBy("column_no", "value")
        .agg(
            *aliased_exprs(old_rows="count_if(NOT is_new)", new_rows="count_if(is_new)")
        )
        .select(
            "*",
            *aliased_exprs(
                old="if(value IS NULL, 0, old_rows)",
                new="if(value IS NULL, 0, new_rows)",
            ),
        )
    )
    old_missing_pct, new_missing_pct = (
        percentage(f"sum({side}_rows - {side})", f"sum({side}_rows)")
        for side in ("old", "new")
    )
    agg_exprs = aliased_exprs(
        n_previous="sum(old)",
        n_present="sum(new)",
        missing_change=f"{new_missing_pct} - {old_missing_pct}",
        distance="max(abs(try_divide(running_old, total_old) - try_divide(running_new, total_new)))",
    )
    drift_df = (
        with_running_totals(counts_df, ["column_no"], ["value"], ["old", "new"])
        .groupBy("column_no")
        .agg(*agg_exprs)
    )
    return complete_column_stats(drift_df, columns, ["n_previous", "n_present"])


def monthly_shifts(
    readouts_df: DataFrame,
    baseline: Sequence[ColumnProfile],
    alert_threshold: float = SHIFT_ALERT_THRESHOLD,
) -> DataFrame:
    """Return statistics, the mean's ``shift`` from the baseline, and ``alert`` per ``read_at`` month and ``column``.

    The shift is measured in baseline standard deviations. Supports streaming, with one state row per output row.
    """
    columns = get_column_names(baseline)
    dated_df = readouts_df.filter("read_at IS NOT NULL").selectExpr(
        "*", f"{month_start('read_at')} AS month_start"
    )
    baseline_mean = lookup((profile.mean for profile in baseline), "column_no")
    baseline_std = lookup((profile.std for profile in baseline), "column_no")
    shift = f"try_divide(avg(value) - {baseline_mean}, {baseline_std})"
    agg_exprs = aliased_exprs(
        n="count(value)",
        missing_pct=percentage("count(*) - count(value)", "count(*)"),
        mean="avg(value)",
        shift=shift,
        alert=f"coalesce(abs({shift}) > {literal(float(alert_threshold))}, false)",
    )
    long_df = reading_cells(dated_df, columns, ["month_start"])
    return with_column_names(
        long_df.groupBy("month_start", "column_no").agg(*agg_exprs), columns
    )


def count_new_sources_by_month(
    previous_df: DataFrame, present_df: DataFrame, source_col: str
) -> DataFrame:
    """Count rows and distinct sources per ``read_at`` month, in total and for sources absent from ``previous_df``."""
    monthly_counts_df = (
        present_df.filter(f"{quoted(source_col)} IS NOT NULL AND read_at IS NOT NULL")
        .groupBy(*aliased_exprs(month_start=month_start("read_at")), source_col)
        .agg(*aliased_exprs(n="count(*)"))
    )
    known_sources_df = (
        previous_df.select(source_col).distinct().selectExpr("*", "true AS is_known")
    )
    agg_exprs = aliased_exprs(
        n_rows="sum(n)",
        n_new_rows="sum(if(is_known, 0, n))",
        n_sources="count(*)",
        n_new_sources="count_if(is_known IS NULL)",
    )
    return (
        monthly_counts_df.join(known_sources_df, source_col, "left")
        .groupBy("month_start")
        .agg(*agg_exprs)
    )
