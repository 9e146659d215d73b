"""Unpivot wide tables to long format, with one row per cell.

In long format, statistics for many columns take a single grouped aggregation. The unpivoted rows are never
materialised or shuffled: they are pipelined into the partial aggregation of the task that reads them. This keeps the
plan small enough for code generation, unlike one aggregate per column and statistic. Columns are identified by their
zero-based ``column_no`` until the result is small.

The table is scanned in chunks of a few columns. On Parquet this reads the same bytes as one wide scan, but each scan
stays vectorised and each task's hash table fits in the CPU cache. Materialise or checkpoint a DataFrame that is
expensive to compute before passing it in.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from brakesight.functions.sql_text import typed_array, lookup, quoted
from brakesight.functions.values import null_if_missing, finite_or_default
from brakesight.sources.tables import create_local_df

_COLUMNS_PER_CHUNK = 24


def value_array(columns: Sequence[str], element_type: str = "double") -> str:
    """Build a SQL array expression from ``columns``, casting each to ``element_type``."""
    return typed_array(
        (f"CAST({quoted(name)} AS {element_type})" for name in columns), element_type
    )


def as_arrays(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and combine the numeric ``columns`` into the array column ``cells``."""
    return rows.selectExpr(*map(quoted, keep), f"{value_array(columns)} AS cells")


def chunk_columns(
    rows: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    element_type: str = "double",
) -> DataFrame:
    """Return one row per input row and column chunk: the ``keep`` columns, ``first_column`` index and ``cells``."""
    n_chunks = max(math.ceil(len(columns) / _COLUMNS_PER_CHUNK), 1)
    boundaries = [len(columns) * i // n_chunks for i in range(n_chunks + 1)]
    chunk_dfs = [
        rows.selectExpr(
            *map(quoted, keep),
            f"{start} AS first_column",
            f"{value_array(columns[start:end], element_type)} AS cells",
        )
        for start, end in zip(boundaries, boundaries[1:], strict=False)
    ]
    return reduce(DataFrame.union, chunk_dfs)


def _explode_chunks(
    chunks_df: DataFrame, keep: Sequence[str], value_expr: str
) -> DataFrame:
    exploded_df = chunks_df.selectExpr(
        *map(quoted, keep), "first_column", "posexplode(cells) AS (place, cell)"
    )
    return exploded_df.selectExpr(
        *map(quoted, keep),
        "first_column + place AS column_no",
        f"{value_expr} AS value",
    )


def reading_cells(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to ``column_no`` and ``value``, retaining ``keep``. Non-finite values become null."""
    return _explode_chunks(
        chunk_columns(rows, columns, keep), keep, finite_or_default("cell")
    )


def text_cells(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns to ``column_no`` and ``value``, retaining ``keep``. Missing values become null."""
    return _explode_chunks(
        chunk_columns(rows, columns, keep, "string"), keep, null_if_missing("cell")
    )


def with_column_names(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``column_no`` index with the column name, ``column``."""
    name_expr = f"{lookup(columns, 'column_no', 'string')} AS column"
    return rows.selectExpr(
        *[
            name_expr if field == "column_no" else quoted(field)
            for field in rows.columns
        ]
    )


def complete_column_stats(
    stats_df: DataFrame, columns: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Join column names to statistics on ``column_no``. Unmatched columns get nulls, with 0 in ``count_cols``."""
    names_df = create_local_df(
        stats_df.sparkSession, enumerate(columns), "column_no int, column string"
    )
    return (
        names_df.join(broadcast(stats_df), "column_no", "left")
        .drop("column_no")
        .fillna(0, list(count_cols))
    )
