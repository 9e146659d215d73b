"""Exact substring deduplication across documents, using distributed suffix arrays.

A window is a substring of ``length`` bytes. Its anchor is its minimizer: the substring, about half as long, with the
smallest hash. Equal windows have equal anchors, so partitioning by anchor lets shards be searched independently:

1. Count all anchors. An anchor that occurs once is a single-suffix bucket, so its windows are skipped.
2. Shuffle adjacent windows, which usually share an anchor, to that anchor's shard as one snippet. Snippets are first
   deduplicated within each group. To limit skew, windows of a hot anchor are routed individually by full content.
3. Sort each shard's suffixes by bucket-pointer refinement. Equal windows become adjacent, and all except those from
   the earliest document are reported as duplicates.

Hashes are used only for partitioning. Windows are compared by their bytes, so the result is exact.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from brakesight.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    flatten_lists,
    to_list_column,
    list_offsets,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
)
from brakesight.llm.groups import (
    GROUP,
    MAX_GROUP_BYTES,
    CountLookup,
    DocumentGroups,
    pack_shard_keys,
)
from brakesight.llm.suffix_sort import Q, equal_prefix_runs, q_grams, sort_suffixes

# ``bytes`` holds the compressed snippets. ``places`` are byte offsets into the group's concatenated texts. A row with
# no snippets carries the duplicate spans already resolved within the group.
_SNIPPET_SCHEMA = (
    f"{GROUP} int, shard int, bytes binary, lengths array<int>, doc_ids array<bigint>, n_places array<int>, "
    "places array<int>, starts array<int>, stops array<int>"
)
_SPAN_SCHEMA = f"{GROUP} int, starts array<int>, stops array<int>"
_RESULT_SCHEMA = (
    "n_bytes bigint, removed array<struct<start: bigint, length: bigint>>, kept binary"
)

_SLICE_WINDOWS = 1 << 15
_BATCH_SNIPPETS = 1 << 18


def remove_repeats(
    docs: DataFrame,
    length: int = 50,
    keep: Sequence[str] = (),
    whole_characters: bool = False,
    max_group_bytes: int = MAX_GROUP_BYTES,
    common_count: int = 5000,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``length``-byte substring that also occurs under a smaller ``doc_id``.

    Returns, per row, ``doc_id``, the ``keep`` columns, ``n_bytes``, the maximal ``removed`` spans and the ``kept``
    bytes. Substrings are matched against the original input and never cross document boundaries. With
    ``whole_characters``, spans are widened so that the remaining bytes are valid UTF-8. ``max_group_bytes`` and
    ``common_count`` affect only how the work is partitioned.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and null ids sort
    last. Empty input returns no rows, and other columns are ignored.
    """
    if length < Q:
        raise ValueError(f"A repeat must be at least {Q} bytes long.")
    texts_df = docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *keep
    )
    groups = DocumentGroups.deal(texts_df, max_group_bytes)
    snippets_df = groups.with_counts(
        lambda group: _anchored_runs(*flatten_bytes(group["text"]), length)[0],
        partial(
            _extract_snippets,
            length=length,
            n_shards=groups.n_groups,
            common_count=common_count,
        ),
        _SNIPPET_SCHEMA,
    )
    spans_df = snippets_df.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, length), _SPAN_SCHEMA
    )
    schema = StructType(
        [*texts_df.drop("text").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return groups.meet(
        spans_df, partial(_remove_spans, whole_characters=whole_characters), schema
    )


def _string_hashes(grams: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(grams[0]), np.uint64)
    for gram in grams:
        hashes += gram
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    return hashes


def _anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, start offset and window count of each run of mutually overlapping windows with one anchor."""
    anchor_length = max(length // 2 // Q, 1) * Q
    n_candidates = length - anchor_length + 1
    anchors = np.zeros(len(data), np.uint64)
    for slice_start in range(0, len(data) - length + 1, _SLICE_WINDOWS):
        grams = q_grams(data[slice_start : slice_start + _SLICE_WINDOWS + length - 1])
        n_substrings = len(grams) - anchor_length + 1
        min_hashes = _string_hashes(
            [grams[pos : pos + n_substrings] for pos in range(0, anchor_length, Q)]
        )
        n_covered = 1
        while step := min(n_covered, n_candidates - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        anchors[slice_start : slice_start + len(min_hashes)] = min_hashes

    limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[offsets] = is_boundary[limits] = True
    bounds = np.flatnonzero(is_boundary)
    first_runs = np.searchsorted(bounds, offsets[:-1])
    valid_runs = concat_ranges(first_runs, np.searchsorted(bounds, limits) - first_runs)
    _, starts, sizes = _split_runs(
        bounds[valid_runs],
        bounds[valid_runs + 1] - bounds[valid_runs],
        np.full(len(valid_runs), n_candidates),
    )
    return anchors[starts], starts, sizes


def _split_runs(
    starts: np.ndarray, sizes: np.ndarray, max_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each run into chunks of at most ``max_sizes`` windows, and return each chunk's run id, start and size."""
    offsets = lengths_to_offsets(-(-sizes // max_sizes))
    run_ids = offsets_to_run_ids(offsets)
    relative_starts = (np.arange(len(run_ids)) - offsets[run_ids]) * max_sizes[run_ids]
    return (
        run_ids,
        starts[run_ids] + relative_starts,
        np.minimum(max_sizes[run_ids], sizes[run_ids] - relative_starts),
    )


def _min_doc_id_by_key(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(keys.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, keys, doc_ids)
    return min_doc_ids


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    width = lengths.max(initial=1)
    rows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)[
        starts
    ]
    return to_binary_column(
        rows[np.arange(width) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def _extract_snippets(
    group: pa.Table,
    count_of: CountLookup,
    length: int,
    n_shards: int,
    common_count: int,
) -> pa.Table:
    """Extract a group's snippets around repeated anchors, in batches of bounded size, and assign them to shards."""
    data, offsets = flatten_bytes(group["text"])
    anchors, starts, sizes = _anchored_runs(data, offsets, length)
    counts, grams = count_of(anchors), q_grams(data)
    repeated_runs = np.flatnonzero(counts > 1)
    is_hot = counts >= common_count
    max_windows = np.where(is_hot, 1, sizes)
    batch_offsets = run_offsets(
        lengths_to_offsets((sizes // max_windows)[repeated_runs])[:-1]
        // _BATCH_SNIPPETS
    )

    def process_batch(batch: np.ndarray) -> pa.Table:
        run_ids, positions, n_windows = _split_runs(
            starts[batch], sizes[batch], max_windows[batch]
        )
        partition_keys = anchors[batch[run_ids]]
        is_hot_window = is_hot[batch[run_ids]]
        gram_offsets = (*range(0, length - Q, Q), length - Q)
        partition_keys[is_hot_window] = _string_hashes(
            [grams[positions[is_hot_window] + offset] for offset in gram_offsets]
        )
        return _route_snippets(
            group,
            data,
            offsets,
            positions,
            n_windows + length - 1,
            pack_shard_keys(partition_keys, n_shards) >> 32,
        )

    return pa.concat_tables(
        map(process_batch, np.split(repeated_runs, batch_offsets[1:-1]))
    )


def _route_snippets(
    group: pa.Table,
    data: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    lengths: np.ndarray,
    shards: np.ndarray,
) -> pa.Table:
    """Build a row of spans for snippets seen in an earlier document of the group, and a row per shard for the rest."""
    doc_ids = group["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    doc_ids = doc_ids[np.searchsorted(offsets, positions, "right") - 1]
    encoded = _extract_substrings(data, positions, lengths).dictionary_encode()
    snippet_ids = encoded.indices.to_numpy()
    is_duplicate = doc_ids > _min_doc_id_by_key(snippet_ids, doc_ids)[snippet_ids]
    resolved_starts, resolved_stops = _merge_spans(
        positions[is_duplicate], (positions + lengths)[is_duplicate], offsets
    )

    keys = shards << 32 | snippet_ids
    shuffle_indices = np.flatnonzero(~is_duplicate)[np.argsort(keys[~is_duplicate])]
    position_offsets = run_offsets(keys[shuffle_indices])
    unique_indices = shuffle_indices[position_offsets[:-1]]
    row_offsets = np.append(0, run_offsets(shards[unique_indices]))
    resolved_offsets = np.append(0, np.full(len(row_offsets) - 1, len(resolved_starts)))
    content, content_offsets = flatten_bytes(
        encoded.dictionary.take(snippet_ids[unique_indices])
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    group_id = group[GROUP][0].as_py()
    columns = {
        GROUP: np.full(len(row_offsets) - 1, group_id, np.int32),
        "shard": np.append(group_id, shards[unique_indices[row_offsets[1:-1]]]).astype(
            np.int32
        ),
        "bytes": list(
            map(compress, np.split(content, content_offsets[row_offsets[1:-1]]))
        ),
        "lengths": to_list_column(
            lengths[unique_indices].astype(np.int32), row_offsets
        ),
        "doc_ids": to_list_column(doc_ids[unique_indices], row_offsets),
        "n_places": to_list_column(
            np.diff(position_offsets).astype(np.int32), row_offsets
        ),
        "places": to_list_column(
            positions[shuffle_indices].astype(np.int32), position_offsets[row_offsets]
        ),
        "starts": to_list_column(resolved_starts.astype(np.int32), resolved_offsets),
        "stops": to_list_column(resolved_stops.astype(np.int32), resolved_offsets),
    }
    return pa.table(columns)


def _find_duplicate_spans(
    snippets: pa.Array, doc_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each snippet's span of windows that occur in an earlier document, or an empty span if there are none."""
    data, offsets = flatten_bytes(snippets)
    snippet_ids = offsets_to_run_ids(offsets)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    suffixes = sort_suffixes(data, length)
    windows = suffixes[is_window_start[suffixes]]
    window_keys = offsets_to_run_ids(equal_prefix_runs(data, windows, length))
    window_doc_ids = doc_ids[snippet_ids[windows]]
    duplicates = windows[
        window_doc_ids > _min_doc_id_by_key(window_keys, window_doc_ids)[window_keys]
    ]
    starts = np.diff(offsets)
    stops = np.zeros(len(snippets), np.int64)
    np.minimum.at(
        starts, snippet_ids[duplicates], duplicates - offsets[snippet_ids[duplicates]]
    )
    np.maximum.at(
        stops,
        snippet_ids[duplicates],
        duplicates - offsets[snippet_ids[duplicates]] + length,
    )
    return starts, stops


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return the shard's duplicate spans to remove, keyed by source group."""
    lengths, row_offsets = flatten_lists(shard["lengths"])
    doc_ids, n_positions, positions = (
        flatten_lists(shard[name])[0] for name in ("doc_ids", "n_places", "places")
    )
    content = b"".join(
        map(zstandard.ZstdDecompressor().decompress, shard["bytes"].to_pylist())
    )
    encoded = to_binary_column(
        np.frombuffer(content, np.uint8), lengths_to_offsets(lengths)
    ).dictionary_encode()
    snippet_ids = encoded.indices.to_numpy()
    min_doc_ids = _min_doc_id_by_key(snippet_ids, doc_ids)
    starts, stops = _find_duplicate_spans(encoded.dictionary, min_doc_ids, length)

    is_duplicate = doc_ids > min_doc_ids[snippet_ids]
    starts = positions + np.repeat(
        np.where(is_duplicate, 0, starts[snippet_ids]), n_positions
    ).astype(np.int32)
    stops = positions + np.repeat(
        np.where(is_duplicate, lengths, stops[snippet_ids]), n_positions
    ).astype(np.int32)
    has_match = starts < stops
    offsets = lengths_to_offsets(has_match)[
        lengths_to_offsets(n_positions)[row_offsets]
    ]
    match_columns = [
        shard[GROUP],
        to_list_column(starts[has_match], offsets),
        to_list_column(stops[has_match], offsets),
    ]
    resolved_spans = shard.select([GROUP, "starts", "stops"])
    spans = pa.concat_tables(
        [pa.table(match_columns, schema=resolved_spans.schema), resolved_spans]
    )
    return spans.filter(np.diff(list_offsets(spans["starts"])) > 0)


def _merge_spans(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each document."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (
        starts[1:] == stops[:-1]
    ) & np.isin(starts[1:], offsets)
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]


def _remove_spans(group: pa.Table, spans: pa.Table, whole_characters: bool) -> pa.Table:
    data, offsets = flatten_bytes(group["text"])
    starts, stops = (
        flatten_lists(spans[name])[0].astype(np.int64) for name in ("starts", "stops")
    )
    if whole_characters:
        is_continuation_byte = np.append(data >> 6 == 0b10, False)
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            stops = stops + is_continuation_byte[stops]
    starts, stops = _merge_spans(starts, stops, offsets)
    bounds = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    span_offsets = np.searchsorted(starts, offsets)
    relative_starts = starts - offsets[offsets_to_run_ids(span_offsets)]
    removed = pa.StructArray.from_arrays(
        [relative_starts, stops - starts], ["start", "length"]
    )
    return (
        group.drop_columns(["text", GROUP])
        .append_column("n_bytes", pa.array(np.diff(offsets)))
        .append_column("removed", to_list_column(removed, span_offsets))
        .append_column(
            "kept",
            to_binary_column(
                data[keep_mask],
                offsets - lengths_to_offsets(stops - starts)[span_offsets],
            ),
        )
    )
