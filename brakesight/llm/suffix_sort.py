"""Suffix array construction by bucket-pointer refinement (Schürmann and Stoye, 2005).

Suffixes are first bucketed by their leading q-gram, and each gets a bucket pointer: the last slot of its bucket.
Suffixes with a common prefix of ``offset`` bytes sort like the suffixes starting ``offset`` bytes later, so a bucket
is refined by sorting on those suffixes' pointers, then recursing into its sub-buckets with ``offset + Q``. Pointers
are updated immediately, which lets later buckets split further in a single step.
"""

from itertools import pairwise

import numpy as np

from brakesight.llm.arrays import run_offsets

Q = 8

# Adjacent buckets are refined together in batches of roughly this many slots.
_BATCH_SLOTS = 1 << 16


def q_grams(data: np.ndarray, n_extra: int = 0) -> np.ndarray:
    """Return the zero-padded q-gram at each position, plus ``n_extra`` past the end, as order-preserving integers."""
    padded = np.concatenate([data, np.zeros(n_extra + Q, np.uint8)])
    return np.ndarray(len(data) + n_extra, ">u8", padded, strides=(1,)).astype(
        np.uint64
    )


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes."""
    grams = q_grams(data)
    suffixes = np.argsort(grams).astype(np.int32)
    pointers = np.full(len(data) + depth, -1, np.int32)

    def split_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Create a bucket for each run of equal keys, and return the slots of buckets with more than one suffix."""
        bounds = run_offsets(keys)
        sizes = np.diff(bounds)
        pointers[suffixes[slots]] = np.repeat(slots[bounds[1:] - 1], sizes)
        return slots[np.repeat(sizes > 1, sizes)]

    def refine_buckets(slots: np.ndarray, offset: int) -> None:
        if len(slots) and offset < depth:
            bucket_suffixes = suffixes[slots]
            keys = (pointers[bucket_suffixes].astype(np.int64) << 32) + pointers[
                bucket_suffixes + offset
            ]
            order = np.argsort(keys)
            suffixes[slots] = bucket_suffixes[order]
            refine_buckets(split_buckets(slots, keys[order]), offset + Q)

    unsorted_slots = split_buckets(
        np.arange(len(data), dtype=np.int32), grams[suffixes]
    )
    for start, stop in pairwise(
        run_offsets(pointers[suffixes[unsorted_slots]] // _BATCH_SLOTS)
    ):
        refine_buckets(unsorted_slots[start:stop], Q)
    return suffixes


def equal_prefix_runs(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return the run offsets of sorted suffixes sharing a ``length``-byte prefix. Requires ``length >= Q``."""
    grams = q_grams(data, length)
    match_indices = np.arange(1, len(suffixes))
    for offset in (length - Q, *range(0, length - Q, Q)):
        match_indices = match_indices[
            grams[suffixes[match_indices] + offset]
            == grams[suffixes[match_indices - 1] + offset]
        ]
    return np.delete(np.arange(len(suffixes) + 1), match_indices)
