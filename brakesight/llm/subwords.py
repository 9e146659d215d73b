"""Hashed bag-of-subwords features for the language and toxicity models."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brakesight.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    dictionary_encode_words,
)

BLOCK_BYTES = 2**20

_MULTIPLIER = np.uint32(0x9E3779B1)


class Subwords:
    """Character n-grams for a batch of texts, hashed to ``hash_bits`` bits.

    Words are lowercased and padded with a space on each side, and runs of non-letters are replaced with a space.
    N-grams are computed once per distinct word in the batch. Null text has no n-grams.
    """

    def __init__(self, texts: pa.Array, ngram_sizes: Sequence[int], hash_bits: int):
        words, self._words, self._text_offsets = dictionary_encode_words(
            pc.ascii_split_whitespace(texts)
        )
        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(words.cast(pa.string())), "", " "
        )
        is_alpha = pc.utf8_is_alpha(words)
        cleaned = pc.replace_substring_regex(
            padded.filter(pc.invert(is_alpha)), r"[^\p{L}\p{M}]+", " "
        )
        normalised = pc.replace_with_mask(padded, pc.invert(is_alpha), cleaned)
        code_points = np.frombuffer(
            flatten_bytes(normalised)[0].tobytes().decode().encode("utf-32-le"),
            np.uint32,
        )
        lengths = pc.utf8_length(normalised).to_numpy()
        chars_remaining = np.repeat(
            lengths_to_offsets(lengths)[1:], lengths
        ) - np.arange(len(code_points))

        bucket_matrix = np.zeros((len(code_points), len(ngram_sizes)), np.int32)
        hashes = np.zeros(len(code_points), np.uint32)
        for size in range(1, max(ngram_sizes) + 1):
            last_chars = code_points[size - 1 :]
            hashes = (
                (hashes ^ hashes >> 15)[: len(last_chars)] + last_chars
            ) * _MULTIPLIER
            if size in ngram_sizes:
                bucket_matrix[: len(hashes), ngram_sizes.index(size)] = hashes >> (
                    32 - hash_bits
                )
        self._buckets = bucket_matrix[
            np.column_stack([chars_remaining >= size for size in ngram_sizes])
        ]
        self._per_word = sum(np.maximum(lengths - size + 1, 0) for size in ngram_sizes)
        self._word_offsets = lengths_to_offsets(self._per_word)
        self._texts = offsets_to_run_ids(self._text_offsets)

    def word_counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self._text_offsets)

    def counts(self) -> np.ndarray:
        """Return the number of subwords in each text."""
        return self._by_text(self._per_word)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-bucket ``weights`` over each text's subwords."""
        word_sums = np.add.reduceat(
            np.append(weights.take(self._buckets), 0),
            self._word_offsets[:-1],
            dtype=float,
        )
        return self._by_text(word_sums * (self._per_word > 0))

    def occurrences(
        self, bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse counts as (text index, bucket, count) arrays, optionally filtered by ``bucket_mask``."""
        buckets = self._buckets
        offsets = self._word_offsets
        if bucket_mask is not None:
            buckets, offsets = (
                buckets[bucket_mask[buckets]],
                lengths_to_offsets(bucket_mask[buckets])[offsets],
            )
        lengths = np.diff(offsets)[self._words]
        text_indices = np.repeat(self._texts.astype(np.int64), lengths)
        pairs, counts = np.unique(
            text_indices << 32 | buckets[concat_ranges(offsets[self._words], lengths)],
            return_counts=True,
        )
        return pairs >> 32, pairs.astype(np.int32), counts

    def spread_picks(self, n_samples: int) -> np.ndarray:
        """Sample ``n_samples`` subword buckets evenly across each text. Every text must have at least one subword."""
        subword_offsets = lengths_to_offsets(self._per_word[self._words])
        bounds = subword_offsets[self._text_offsets]
        # A golden-ratio low-discrepancy sequence covers the text evenly without aliasing against word boundaries.
        fractions = np.arange(n_samples) * (5**0.5 - 1) / 2 % 1
        sample_indices = bounds[:-1, None] + (
            np.diff(bounds)[:, None] * fractions
        ).astype(np.int64)
        word_indices = np.searchsorted(subword_offsets, sample_indices, "right") - 1
        return self._buckets[
            self._word_offsets[self._words[word_indices]]
            + sample_indices
            - subword_offsets[word_indices]
        ]

    def _by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._texts, word_values[self._words], len(self._text_offsets) - 1
        )
