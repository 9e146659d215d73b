"""Arrow columns of texts and lists as flat NumPy arrays with offsets, for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one stops."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal keys."""
    is_edge = np.ones(len(keys) + 1, bool)
    is_edge[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_edge)


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of the run that each element lies in."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every bit affects all others (the SplitMix64 finaliser)."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``block_bytes`` of the column ``text``. A text is never cut."""
    for batch in batches:
        starts = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for first, stop in pairwise(run_offsets(starts // block_bytes)):
            yield batch.slice(first, stop - first)


def flatten_bytes(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their offsets. A null text has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_offsets(lists: ArrowColumn) -> np.ndarray:
    """The offsets of some lists once they are flattened. A null list is empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def flatten_lists(lists: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists end to end, and their offsets."""
    return pc.list_flatten(lists).to_numpy(), list_offsets(lists)


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def dictionary_encode_words(
    word_lists: ArrowColumn,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some lists, the number among them of each word in turn, and each list's offsets.

    Empty strings, which splitting leaves at the ends of a text, are no words.
    """
    word_lists = (
        word_lists.combine_chunks()
        if isinstance(word_lists, pa.ChunkedArray)
        else word_lists
    )
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[list_offsets(word_lists)]
    coded = words.filter(is_word).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), offsets
