"""Single-scan approximate statistics with minimal shuffle, for profiling very large tables."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from brakesight.functions.blocks import rebatch, list_column_to_matrix
from brakesight.functions.formats import cardinality_level
from brakesight.functions.sql_text import (
    typed_array,
    aliased_exprs,
    literal,
    over,
    quoted,
)
from brakesight.operators.cells import (
    chunk_columns,
    with_column_names,
    complete_column_stats,
    reading_cells,
    text_cells,
)
from brakesight.operators.ordering import with_running_totals
from brakesight.operators.roles import normalise_missing, split_columns_by_type
from brakesight.sources.workspace import materialise

# 2**14 registers give HyperLogLog a standard error of 0.8%.
_REGISTER_BITS = 14
_BLOCK_ROWS = 50_000
_SAMPLES_PER_PART = 16


def estimate_percentiles(
    rows: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int] = (25, 50, 75),
    rank_error: float = 0.001,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Return the exact ``n`` and an ``estimate`` within ``rank_error * n`` ranks per non-empty ``column`` and ``pct``.

    Each block of rows is sorted and downsampled to one weighted sample per ``rank_error`` fraction of its values.
    The per-block errors sum to at most the bound, regardless of input order. Sorting whole blocks takes less than
    half the time that ``percentile_approx`` needs to insert their values one by one.
    """

    def downsample_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, block_rows):
            for first_column in block["first_column"].unique():
                chunk = list_column_to_matrix(
                    block["cells"].filter(pc.equal(block["first_column"], first_column))
                )
                for column_no, readings in enumerate(chunk.T, first_column.as_py()):
                    values, weights = _downsample(readings, rank_error)
                    column_indices = np.full(len(values), column_no, np.int32)
                    yield pa.record_batch(
                        {
                            "column_no": column_indices,
                            "value": values,
                            "weight": weights,
                        }
                    )

    samples = chunk_columns(rows, columns).mapInArrow(
        downsample_batches, "column_no int, value double, weight bigint"
    )
    merged = samples.groupBy("column_no", "value").agg(
        *aliased_exprs(weight="sum(weight)")
    )
    estimates = (
        with_running_totals(merged, ["column_no"], ["value"], ["weight"])
        .selectExpr(
            "*", f"explode({typed_array(map(literal, percents), 'int')}) AS pct"
        )
        .filter(
            "greatest(pct * total_weight, 1) BETWEEN 100 * (running_weight - weight) + 1 AND 100 * running_weight"
        )
    )
    return with_column_names(
        estimates.selectExpr(
            "column_no", "pct", "total_weight AS n", "value AS estimate"
        ),
        columns,
    )


def _downsample(
    readings: np.ndarray, rank_error: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return evenly spaced order statistics of a block and the number of readings each represents."""
    sorted_readings = np.sort(readings[~np.isnan(readings)])
    step = int(len(sorted_readings) * rank_error) + 1
    values = np.unique(sorted_readings[::-step])
    return values, np.diff(
        np.searchsorted(sorted_readings, values, side="right"), prepend=0
    )


def estimate_cut_points(
    rows: DataFrame, columns: Sequence[str], n_bins: int, n_rows: int
) -> list[np.ndarray]:
    """Return up to ``n_bins`` ascending cut points per column that define roughly equal-frequency bins.

    Cut points come from a sample whose size depends only on ``n_bins``. A value spanning several bins is repeated.
    """
    sample = rows.sample(min(1.0, n_bins * _SAMPLES_PER_PART / max(n_rows, 1)), seed=0)
    cut_points = (
        reading_cells(sample, columns)
        .filter("value IS NOT NULL")
        .selectExpr("*", f"ntile({n_bins}) {over(['column_no'], ['value'])} AS part")
        .groupBy("column_no", "part")
        .agg(*aliased_exprs(cut="max(value)"))
        .groupBy("column_no")
        .agg(*aliased_exprs(cuts="collect_list(cut)"))
    )
    points_by_column = dict(cut_points.collect())
    return [
        np.sort(np.array(points_by_column.get(column_no, []), float))
        for column_no in range(len(columns))
    ]


def estimate_distinct(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``n_present``, HyperLogLog estimate ``n_distinct`` and ``cardinality`` level per ``column``."""
    string_columns, numeric_columns = split_columns_by_type(rows, columns)
    column_groups = ((text_cells, string_columns), (reading_cells, numeric_columns))
    estimates = [
        _estimate_distinct_per_column(unpivot(rows, names), names)
        for unpivot, names in column_groups
        if names
    ]
    return reduce(DataFrame.union, estimates).select(
        "*", *aliased_exprs(cardinality=cardinality_level("n_distinct"))
    )


def _estimate_distinct_per_column(
    cells: DataFrame, columns: Sequence[str]
) -> DataFrame:
    estimate = f"least(hll_sketch_estimate(hll_sketch_agg(digest, {_REGISTER_BITS})), count(*))"
    digests = cells.filter("value IS NOT NULL").selectExpr(
        "column_no", "xxhash64(value) AS digest"
    )
    stats = digests.groupBy("column_no").agg(
        *aliased_exprs(n_present="count(*)", n_distinct=estimate)
    )
    return complete_column_stats(stats, columns, ["n_present", "n_distinct"])


def frequent_values(
    rows: DataFrame,
    columns: Sequence[str],
    support: float = 0.02,
    error: float = 0.004,
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Return each string ``value`` occurring at least ``support * n_present`` times in a ``column``, with count ``n``.

    Each block of rows emits only values whose frequency in the block exceeds ``error``, at most ``1 / error`` per
    column, so the long tail is never shuffled. Counts are therefore underestimated by at most ``error * n_present``,
    and no value with a frequency below ``support - 2 * error`` is returned.
    """

    def count_frequent_values(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, block_rows):
            for column_no, cells in enumerate(block.columns):
                non_null = cells.drop_null()
                value_counts = pc.value_counts(non_null)
                values, counts = value_counts.filter(
                    pc.greater(value_counts.field("counts"), len(non_null) * error)
                ).flatten()
                # A sentinel row with a null value carries the block's non-null count.
                yield pa.record_batch(
                    {
                        "column_no": np.full(len(values) + 1, column_no, np.int32),
                        "value": pa.concat_arrays([values, pa.nulls(1, values.type)]),
                        "n": np.append(counts.to_numpy(), len(non_null)),
                    }
                )

    cleaned = normalise_missing(rows.selectExpr(*map(quoted, columns)), columns)
    partial_counts = cleaned.mapInArrow(
        count_frequent_values, "column_no int, value string, n bigint"
    )
    counts = materialise(
        partial_counts.groupBy("column_no", "value").agg(*aliased_exprs(n="sum(n)"))
    )
    totals = counts.filter("value IS NULL").selectExpr("column_no", "n AS n_present")
    candidates = counts.filter("value IS NOT NULL").join(broadcast(totals), "column_no")
    frequent = candidates.filter(f"n >= n_present * {literal(support - 2 * error)}")
    return with_column_names(
        frequent.select("column_no", "value", "n_present", "n"), columns
    )
