"""Window operations for groups that are too large for a single task.

A standard window sorts each group in one task. Here rows are range-partitioned evenly on the group and sort keys,
so a group with a third of the rows gets a third of the partitions. Each partition is then windowed independently,
with a leading seed row that carries the state of the preceding partitions.

``order_by`` is a list of column names, each with an optional ' DESC' suffix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from brakesight.functions.sql_text import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    aliased_exprs,
    over,
    quoted,
)
from brakesight.sources.workspace import materialise


def _sort_column(term: str) -> Column | str:
    return desc(term.removesuffix(" DESC")) if term.endswith(" DESC") else term


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same partitioning.
    partitioned = df.repartitionByRange(*group_by, *map(_sort_column, order_by))
    return materialise(partitioned.selectExpr("*", "spark_partition_id() AS _slice"))


def _apply_windows(
    partitioned: DataFrame, seeds: DataFrame, window_exprs: Sequence[str]
) -> DataFrame:
    """Evaluate ``window_exprs`` over the partitioned rows and their seed rows, then drop the seed rows."""
    seed_rows = seeds.selectExpr("*", "false AS _is_row")
    combined = partitioned.selectExpr("*", "true AS _is_row").unionByName(
        seed_rows, allowMissingColumns=True
    )
    return (
        combined.selectExpr("_is_row", *map(quoted, partitioned.columns), *window_exprs)
        .filter("_is_row")
        .drop("_is_row", "_slice")
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>``, the group's cumulative sum including the current row, and ``total_<column>``.

    ``order_by`` must uniquely identify each row within its group.
    """
    partitioned = _range_partition(df, group_by, order_by)
    subtotals = partitioned.groupBy("_slice", *group_by).agg(
        *aliased_exprs(**{name: f"sum({name})" for name in columns})
    )
    seeds = subtotals.selectExpr(
        "_slice",
        *map(quoted, group_by),
        *[
            f"sum({name}) {over(group_by, ['_slice'], UNBOUNDED_FRAME)} AS total_{name}"
            for name in columns
        ],
        *[
            f"sum({name}) {over(group_by, ['_slice'], PRECEDING_FRAME)} AS {name}"
            for name in columns
        ],
    )
    window = over(["_slice", *group_by], ["_is_row", *order_by], CUMULATIVE_FRAME)
    running_exprs = [f"sum({name}) {window} AS running_{name}" for name in columns]
    total_exprs = [f"max(total_{name}) {window} AS total_{name}" for name in columns]
    return _apply_windows(partitioned, seeds, running_exprs + total_exprs)


def with_lag(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous_<column>`` from the preceding row in ascending order, or null for a group's first row."""
    partitioned = _range_partition(df, group_by, order_by)
    last_value_exprs = {
        name: f"max_by({name}, struct({', '.join(order_by)}))" for name in columns
    }
    last_values = partitioned.groupBy("_slice", *group_by).agg(
        *aliased_exprs(**last_value_exprs)
    )
    seeds = last_values.selectExpr(
        "_slice",
        *map(quoted, group_by),
        *[f"lag({name}) {over(group_by, ['_slice'])} AS {name}" for name in columns],
    )
    window = over(["_slice", *group_by], ["_is_row", *order_by])
    return _apply_windows(
        partitioned,
        seeds,
        [f"lag({name}) {window} AS previous_{name}" for name in columns],
    )


def with_distributed_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group. Scales to groups of any size."""
    numbered = with_running_totals(
        df.selectExpr("*", "1 AS one"), group_by, order_by, ["one"]
    )
    return numbered.selectExpr(*map(quoted, df.columns), "running_one AS position")


def with_row_number(
    df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` with a standard window. Use for bounded groups, such as one row per sensor."""
    return df.selectExpr("*", f"row_number() {over(group_by, order_by)} AS position")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their 1-based ``position``.

    Spark pushes limits of up to 1,000 below the shuffle, so a hot key shuffles only
    ``limit`` rows per task.
    """
    return with_row_number(df, order_by, group_by).filter(f"position <= {limit}")


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_by, order_by, 1).drop("position")


def latest_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values in each group, treating nulls as oldest."""
    return first_per_group(df, group_by, [f"{name} DESC" for name in order_by])
