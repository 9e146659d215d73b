"""Aggregations with a matrix accumulator, such as sums over every pair of columns.

As SQL aggregates, the 14,000 pairs of 170 sensors would each need a buffer update per row; a matrix product over a
block of rows takes microseconds. Each task reduces its blocks to one partial matrix. The partials are split into
chunks and merged in a two-level tree aggregation, so no task receives a chunk from every other task and only the
final matrix is collected to the driver. Its size depends only on the columns.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from brakesight.functions.blocks import rebatch, packed, list_column_to_matrix
from brakesight.operators.cells import as_arrays

_PARTIAL_COLUMNS = ["branch", "first_row", "numbers"]
_PARTIAL_SCHEMA = "branch bigint, first_row bigint, numbers binary"

_BLOCK_ROWS = 10_000
_CHUNK_ELEMENTS = 4096
# Number of adjacent partitions merged per chunk at the first level of the tree.
_FAN_IN = 512

type Measure = Callable[[np.ndarray], np.ndarray]
type Merge = Callable[[np.ndarray, np.ndarray], np.ndarray]


def aggregate_blocks(
    df: DataFrame,
    columns: Sequence[str],
    map_fn: Measure,
    shape: tuple[int, int],
    merge_fn: Merge = np.add,
) -> np.ndarray:
    """Apply ``map_fn`` to each block (a rows-by-columns matrix with NaN for missing values) and merge the results.

    ``merge_fn`` must process each matrix row independently. Returns zeros for empty input.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = None
        for block in rebatch(batches, _BLOCK_ROWS):
            partial = map_fn(list_column_to_matrix(block["cells"]))
            acc = partial if acc is None else merge_fn(acc, partial)
        if acc is not None:
            offsets = np.arange(0, len(acc), max(_CHUNK_ELEMENTS // shape[1], 1))
            branch = np.full(len(offsets), TaskContext.get().partitionId() // _FAN_IN)
            yield pa.record_batch(
                [branch, offsets, packed(acc.astype(float, copy=False), offsets)],
                _PARTIAL_COLUMNS,
            )

    partials_df = _merge_partials(
        as_arrays(df, columns).mapInArrow(aggregate_partition, _PARTIAL_SCHEMA),
        shape[1],
        merge_fn,
    )
    result = np.zeros(shape)
    for _, first_row, buffer in _merge_partials(
        partials_df.withColumn("branch", lit(0)), shape[1], merge_fn
    ).collect():
        chunk = np.frombuffer(buffer).reshape(-1, shape[1])
        result[first_row : first_row + len(chunk)] = chunk
    return result


def _merge_partials(
    partials_df: DataFrame, n_columns: int, merge_fn: Merge
) -> DataFrame:
    """Merge partials into one chunk per ``branch`` and ``first_row``, keeping one accumulator per key in memory."""

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = {}
        for batch in batches:
            for branch, first_row, buffer in zip(
                *batch.to_pydict().values(), strict=True
            ):
                key = (branch, first_row)
                partial = np.frombuffer(buffer).reshape(-1, n_columns)
                chunks[key] = (
                    merge_fn(chunks[key], partial) if key in chunks else partial
                )
        for (branch, first_row), chunk in chunks.items():
            yield pa.record_batch(
                [[branch], [first_row], [chunk.tobytes()]], _PARTIAL_COLUMNS
            )

    return partials_df.repartition("branch", "first_row").mapInArrow(
        merge_partition, _PARTIAL_SCHEMA
    )
