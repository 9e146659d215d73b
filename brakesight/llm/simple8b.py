"""Simple-8b encoding: unsigned integers packed into 64-bit words (Anh and Moffat, 2010).

The top four bits of a word are a selector giving the number of values in its 60-bit payload. A value of 2**59 or more
is escaped: its word holds a flag and an index into a list of full 64-bit values. No word spans two blocks of
``BLOCK_VALUES`` values, and each block's word offset is stored, so any range can be decoded independently.
"""

from typing import NamedTuple, Self

import numpy as np

from brakesight.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 1024

# Values per word and bits per value, indexed by selector.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_SELECTOR_SHIFT = 60
_ESCAPE = 1 << 59


class PackedSequence(NamedTuple):
    """An integer sequence encoded with Simple-8b."""

    n_values: int
    block_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise as little-endian uint64: a header of value, word and escape counts, then the three arrays."""
        header = np.array([self.n_values, len(self.words), len(self.escapes)])
        return b"".join(part.astype("<u8").tobytes() for part in (header, *self[1:]))

    @classmethod
    def from_bytes(cls, buffer: memoryview) -> tuple[Self, memoryview]:
        """Deserialise the sequence at the start of ``buffer`` and return it with the remaining bytes."""
        n_values, n_words, n_escapes = np.frombuffer(buffer, "<u8", 3).tolist()
        ends = np.cumsum([3, -(-n_values // BLOCK_VALUES) + 1, n_words, n_escapes])
        _, *arrays = np.split(np.frombuffer(buffer, "<u8", ends[-1]), ends[:-1])
        return cls(n_values, *arrays), buffer[8 * ends[-1] :]


def pack(values: np.ndarray) -> PackedSequence:
    """Encode non-negative integers, greedily packing as many values as fit into each word."""
    selectors = _densest_selectors(values)
    word_starts = _word_starts(np.array(COUNTS, np.uint8)[selectors])
    selectors = selectors[word_starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    escapes = np.empty(0, np.uint64)
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    ):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        payloads = np.zeros(len(word_indices), np.uint64)
        for slot in range(COUNTS[selector]):
            payloads |= (
                values[starts + slot].astype(np.uint64) << slot * WIDTHS[selector]
            )
        if COUNTS[selector] == 1:
            is_escaped = payloads >= _ESCAPE
            escapes = payloads[is_escaped]
            payloads[is_escaped] = _ESCAPE + np.arange(len(escapes), dtype=np.uint64)
        words[word_indices] |= payloads
    block_offsets = np.append(
        np.flatnonzero(word_starts % BLOCK_VALUES == 0), len(words)
    )
    return PackedSequence(len(values), block_offsets, words, escapes)


def unpack(
    packed: PackedSequence, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the values in ``[start, stop)``, decoding only the blocks that contain them."""
    stop = packed.n_values if stop is None else min(stop, packed.n_values)
    first_block = min(start, stop) // BLOCK_VALUES
    stop_block = -(-stop // BLOCK_VALUES)
    words = packed.words[
        packed.block_offsets[first_block] : packed.block_offsets[stop_block]
    ]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    offsets = lengths_to_offsets(np.array(COUNTS)[selectors])
    values = np.zeros(offsets[-1], np.uint64)
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    ):
        word_indices = np.flatnonzero(selectors == selector)
        starts = offsets[word_indices]
        payloads = words[word_indices]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            values[starts + slot] = (payloads >> slot * width) & ((1 << width) - 1)
    is_escaped = values >= _ESCAPE
    values[is_escaped] = packed.escapes[values[is_escaped] - _ESCAPE]
    return values[
        start - first_block * BLOCK_VALUES : stop - first_block * BLOCK_VALUES
    ]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    widths = np.full(-(-len(values) // BLOCK_VALUES) * BLOCK_VALUES, 64, np.uint8)
    widths[: len(values)] = np.frexp(values)[1]
    max_widths = widths.reshape(-1, BLOCK_VALUES)
    selectors = np.full(max_widths.shape, len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        # No count is more than twice the next, so two overlapping shorter runs cover the longer one.
        step = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:, :-step], max_widths[:, step:])
        selectors[:, : max_widths.shape[1]] -= max_widths <= WIDTHS[selector]
    return selectors.ravel()[: len(values)]


def _word_starts(counts: np.ndarray) -> np.ndarray:
    """Return the position of each word's first value, using a scan vectorised across blocks."""
    is_start = np.zeros(len(counts), bool)
    positions = np.arange(0, len(counts), BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions = positions + counts[positions]
        positions = positions[
            (positions % BLOCK_VALUES != 0) & (positions < len(counts))
        ]
    return np.flatnonzero(is_start)
