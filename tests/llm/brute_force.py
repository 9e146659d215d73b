"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
from collections import Counter
from itertools import combinations, groupby

from brakesight.llm.documents import WORD


def split_words(text: str | None) -> list[str]:
    """Split a text into words."""
    return re.findall(WORD, text or "")


def get_shingles(text: str | None, shingle_size: int = 5) -> set[tuple[str, ...]]:
    """Return the set of word shingles in a text."""
    words = split_words((text or "").encode().lower().decode())
    return (
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def find_connected_components(
    texts: dict[int, str | None], threshold_pct: int = 80, shingle_size: int = 5
) -> dict[int, tuple[int, int]]:
    """Map each id to its shingle count and the smallest id in its component, using all-pairs Jaccard similarity."""
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    labels = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        min_label, max_label = sorted((labels[left_id], labels[right_id]))
        if (
            min_label < max_label
            and overlap
            and 100 * overlap
            >= threshold_pct
            * (len(shingles[left_id]) + len(shingles[right_id]) - overlap)
        ):
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return {doc_id: (len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles}


def remove_repeated_spans(
    texts: dict[int, str | None], length: int = 50
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Map each id to its removed spans, as (start, length) pairs, and its remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        is_removed = [False] * len(data)
        for start, window in enumerate(windows):
            if window in seen:
                is_removed[start : start + length] = [True] * length
        seen.update(windows)
        spans = [
            list(offsets)
            for removed, offsets in groupby(range(len(data)), is_removed.__getitem__)
            if removed
        ]
        remaining_bytes = bytes(
            byte for byte, removed in zip(data, is_removed, strict=True) if not removed
        )
        results[doc_id] = [(span[0], len(span)) for span in spans], remaining_bytes
    return results


def compute_base_quality_metrics(text: str | None) -> dict[str, int]:
    """Compute the counts used by the base quality check."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }
