"""Exact quantiles of many columns, without sorting or shuffling their values.

A coarse histogram locates the bin containing each target rank. If that bin has multiple distinct values, another
pass builds a finer histogram of it, reading only the unresolved columns. Each pass narrows a bin by a factor of
32,768, so three passes cover the 53-bit precision of a double; one usually suffices. Only bin counts are
shuffled, so a value that makes up a third of the column is still a single bin and causes no skew.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from brakesight.functions.sql_text import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    aliased_exprs,
    literal,
    lookup,
    over,
    quoted,
)
from brakesight.functions.values import round_to_bits
from brakesight.operators.cells import reading_cells
from brakesight.operators.joins import broadcast_if_small, null_safe_join
from brakesight.sources.workspace import materialise

MEDIAN = {"median": 0.5}
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# Bin expression for the initial histogram: 128 bins per power of two.
COARSE_BIN = round_to_bits("value", 8)

_FINE_BINS = 2**15


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str],
    histogram: DataFrame,
    quantiles: Mapping[str, float],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles, returning one row per group and ``column_no`` and one column per named quantile.

    ``histogram`` has ``n``, ``min_value`` and ``max_value`` per group, ``column_no`` and coarse bin. Its
    ``passthrough_columns`` must be constant across bins and are copied to the output. Quantile ``q`` is linearly
    interpolated at zero-based rank ``(n - 1) * q``.
    """
    keys = [*group_by, "column_no"]
    rank_exprs = {
        name: f"(last_rank * {literal(float(fraction))})"
        for name, fraction in quantiles.items()
    }
    target_ranks = ", ".join(
        f"floor{rank_expr}, ceil{rank_expr}" for rank_expr in rank_exprs.values()
    )
    bins = histogram.select(
        "*",
        *aliased_exprs(
            last_rank=f"sum(n) {over(keys, ['min_value'], UNBOUNDED_FRAME)} - 1",
            first_rank=_ranks_before(keys),
        ),
    ).selectExpr("*", f"explode(array_distinct(array({target_ranks}))) AS rank")
    ranges_by_pass = [_find_rank_ranges(bins, [*keys, *passthrough_columns])]
    while (bins := _refine_bins(df, columns, group_by, ranges_by_pass[-1])) is not None:
        ranges_by_pass.append(_find_rank_ranges(bins, keys))
    agg_exprs = {name: f"first({name}, true)" for name in passthrough_columns}
    agg_exprs |= {
        name: _interpolate_quantile(rank_expr) for name, rank_expr in rank_exprs.items()
    }
    ranges = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), ranges_by_pass
    )
    return ranges.groupBy(*keys).agg(*aliased_exprs(**agg_exprs))


def _ranks_before(keys: Sequence[str]) -> str:
    return f"sum(n) {over(keys, ['min_value'], CUMULATIVE_FRAME)} - n"


def _find_rank_ranges(bins: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Return ``low`` and ``high`` bounds on the value at each target rank, or nulls for an empty column."""
    ranges = bins.filter(
        "rank - first_rank BETWEEN 0 AND n - 1 OR last_rank < 0"
    ).selectExpr(
        *map(quoted, passthrough_columns),
        "last_rank",
        "rank",
        "first_rank",
        "if(rank = first_rank + n - 1, max_value, min_value) AS low",
        "if(rank = first_rank, min_value, max_value) AS high",
    )
    return materialise(ranges)


def _refine_bins(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str], ranges: DataFrame
) -> DataFrame | None:
    """Build a finer histogram of each range that still spans multiple values, or return None if all are resolved."""
    keys = [*group_by, "column_no"]
    unresolved = ranges.filter("low < high")
    unresolved_counts = dict(unresolved.groupBy("column_no").count().collect())
    if not unresolved_counts:
        return None
    column_indices = sorted(unresolved_counts)
    cells = reading_cells(
        df, [columns[column_no] for column_no in column_indices], group_by
    )
    cells = cells.select(
        *group_by,
        "value",
        *aliased_exprs(column_no=lookup(column_indices, "column_no", "int")),
    )
    joined = null_safe_join(
        cells, broadcast_if_small(unresolved, sum(unresolved_counts.values())), keys
    )
    fine_bin = f"floor((value - low) / (high - low) * {_FINE_BINS})"
    return (
        joined.filter("value >= low AND value <= high")
        .groupBy(
            *keys,
            "last_rank",
            "rank",
            *aliased_exprs(ranks_below="first_rank", bin=fine_bin),
        )
        .agg(
            *aliased_exprs(n="count(*)", min_value="min(value)", max_value="max(value)")
        )
        .select(
            "*",
            *aliased_exprs(
                first_rank=f"ranks_below + {_ranks_before([*keys, 'rank'])}"
            ),
        )
    )


def _interpolate_quantile(rank_expr: str) -> str:
    lower, upper = (
        f"max(low) FILTER (WHERE rank = {func}{rank_expr} AND low = high)"
        for func in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({rank_expr} - floor{rank_expr})"
