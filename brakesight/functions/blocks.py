"""Conversions between Arrow batches and NumPy arrays for matrix operations inside a Spark task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def list_column_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length double lists to a matrix. Nulls and infinities become NaN."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return np.where(np.isinf(values), np.nan, values).reshape(
        len(lists), len(values) // len(lists)
    )


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``batch_size`` rows, buffering one at a time. The last may be smaller."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        while len(pending) >= batch_size:
            yield pending.slice(0, batch_size)
            pending = pending.slice(batch_size)
    if pending:
        yield pending


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def packed(array: np.ndarray, starts: Iterable[int]) -> pa.Array:
    """Pack the row ranges beginning at ``starts`` into a binary column, which Spark transfers as opaque bytes."""
    array = np.ascontiguousarray(array)
    offsets = (np.append(starts, len(array)) * array[:1].nbytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(array)],
    )
