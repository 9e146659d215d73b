"""Cached tokenisation that encodes each distinct piece of text only once per task.

Byte-level tokenizers first split a text by ``SPLIT_PATTERN`` and encode each match independently. Some match boundaries
can be detected from two adjacent bytes, regardless of context. Texts are split at these boundaries using a lookup
table, and only cache misses go to the tokenizer, which finds any remaining boundaries. The resulting token ids are
identical to those from encoding each full text.
"""

import re
import string
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brakesight.llm.arrays import (
    ArrowColumn,
    to_binary_column,
    flatten_bytes,
    flatten_lists,
    to_list_column,
    run_offsets,
)

# The split pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Unicode whitespace characters, and the UTF-8 lead bytes of the non-ASCII ones.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_AT_FIRST, _AT_SECOND = 1, 2


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table marking which byte of each byte pair, if either, is guaranteed to start a match."""
    byte_values = np.arange(256)
    is_letter = np.isin(byte_values, list(string.ascii_letters.encode()))
    table = np.zeros((256, 256), np.uint8)
    table[
        ord(" "),
        (byte_values > ord(" ")) & ~np.isin(byte_values, _MULTIBYTE_SPACE_LEAD_BYTES),
    ] = _AT_FIRST
    table[np.ix_(is_letter, (byte_values < 0x80) & ~is_letter)] = _AT_SECOND
    return table.ravel()


_BOUNDARIES = _build_boundary_table()


@cache
def word_splitter() -> Callable[[str], list[str]]:
    """Return a function that splits a text into its ``SPLIT_PATTERN`` matches.

    The letter and digit character classes are built from Arrow's Unicode tables. A regex engine on a different Unicode
    version than the tokenizer would split characters added between those versions differently.
    """
    code_points = np.r_[1:0xD800, 0xE000:0x110000].astype("<u4")
    characters = pa.array(code_points.view("<U1"))

    def build_char_class(mask: pa.Array) -> str:
        selected = code_points[mask.to_numpy(False)]
        runs = np.split(
            selected, run_offsets(selected - np.arange(len(selected)))[1:-1]
        )
        return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)

    letters = build_char_class(pc.utf8_is_alpha(characters))
    digits = build_char_class(pc.utf8_is_numeric(characters))
    word_pattern = f" ?[{letters}]+| ?[{digits}]+| ?[^{_SPACES}{letters}{digits}]+"
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d|{word_pattern}|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
    ).findall


def concat_pieces(pieces: pa.Array, max_pieces: int) -> pa.Array:
    """Concatenate adjacent pieces into strings of up to ``max_pieces`` pieces, preserving match boundaries."""
    data, offsets = flatten_bytes(pieces)
    first_bytes = data[offsets[:-1]]
    second_bytes = data.take(offsets[:-1] + 1, mode="clip")
    can_merge = (
        _BOUNDARIES[first_bytes.astype(np.uint16) << 8 | second_bytes] == _AT_FIRST
    ) & (np.diff(offsets) > 1)
    can_merge[::max_pieces] = False
    return to_binary_column(data, offsets[np.append(~can_merge, True)]).cast(
        pa.string()
    )


class PieceEncoder:
    """Encodes texts using ``encode_pieces``, which maps a column of strings to a column of token id lists.

    Encoded pieces are cached, and the cache is cleared once it exceeds ``cache_size`` entries.
    """

    def __init__(
        self, encode_pieces: Callable[[pa.Array], pa.Array], cache_size: int = 1_000_000
    ):
        self._encode_pieces = encode_pieces
        self._memory = cache_size
        self._forget()

    def encode(self, texts: ArrowColumn) -> pa.Array:
        """Return a list of token ids for each text, or an empty list for a null text."""
        data, offsets = flatten_bytes(texts)
        boundary_types = _BOUNDARIES.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(boundary_types)] = boundary_types == _AT_FIRST
        is_boundary[1 : len(boundary_types) + 1] |= boundary_types == _AT_SECOND
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_column(data, piece_offsets).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return to_list_column(ids, id_offsets[np.searchsorted(piece_offsets, offsets)])

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        if len(self._pieces) > self._memory:
            self._forget()
        cache_indices = (
            pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._pieces) + np.arange(
                len(cache_misses)
            )
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    self._encode_pieces(pieces.take(cache_misses).cast(pa.string())),
                ]
            )
            self._pieces = pa.concat_arrays([self._pieces, pieces.take(cache_misses)])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
