"""Near-duplicate detection using an exact Jaccard join of word shingles with vertical partitioning (Rong et al., 2017).

Shingles are 64-bit hashes, and the hash space is split into equal ranges called fragments. Each document's shingle set
has one segment per fragment. The segments of a document pair are joined by fragment, possibly in different tasks, and
the partial overlaps are summed per pair. Pairs that reach the similarity threshold are linked.

Candidate pairs come from prefix filtering: linked documents must share one of their rarest shingles. The documents
with a given shingle in their prefix form its posting list. Finding groups never expands a posting list into all its
pairs. Instead, each round compares a few pivot documents with those outside their connected component, then removes
the pivots from the list. A list is resolved once its remaining entries are in one component. A group of a million
near-duplicates therefore costs about a million comparisons, and no link that would merge two components is missed.

Links only exist within components. To count them, each component is partitioned into tiles and every pair of tiles is
compared. Partial overlaps are computed as matrix products and each task emits only a count per document, so pairs are
never materialised as rows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    max_by,
    pmod,
    posexplode,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)

from brakesight.llm.arrays import (
    ArrowColumn,
    flatten_lists,
    to_list_column,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
    mix_hashes,
    dictionary_encode_words,
)
from brakesight.llm.components import ConnectedComponents
from brakesight.llm.documents import (
    deduplicate_by_id,
    checkpoint_and_count,
    text_or_empty,
    uniform_draw,
    anti_join,
)
from brakesight.llm.groups import MAX_GROUP_BYTES, CountLookup, DocumentGroups
from brakesight.operators.joins import broadcast_if_small
from brakesight.sources.workspace import materialise

_SET_SCHEMA = "doc_id bigint, size bigint, n_shared bigint, prefix array<bigint>, segments array<array<bigint>>"
_GROUP_COLUMNS = (
    "doc_id",
    "n_shingles",
    "if(n_shingles > 0, component, doc_id) AS component_id",
)

# Number of pivots per posting list in the first round, and the growth factor for each later round.
_PIVOT_GROWTH = 8
# A document in more pairs than this is salted and replicated, so that its segments are joined in several tasks.
_PAIRS_PER_COPY = 64
# Average number of documents per tile, and number of shingles per matrix product.
_TILE_DOCUMENTS, _SLAB_SHINGLES = 128, 4096


def near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    n_fragments: int = 8,
    max_group_bytes: int = MAX_GROUP_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A document's shingle set holds its distinct n-grams
    of ``shingle_words`` words, or a single shingle if the text is shorter. Two documents are linked if their Jaccard
    similarity is at least ``min_percent`` percent. ``n_fragments`` and ``max_group_bytes`` only control partitioning
    and do not affect the result.

    Null texts and texts without words have an empty set and no links. Rows with a null id are dropped, and rows are
    deduplicated by id, keeping the first text. Empty input returns no rows, and other columns are ignored.
    """
    id_mapping, sets = _build_distinct_sets(
        docs, min_percent, shingle_words, n_fragments, max_group_bytes
    )
    canonical = sets.selectExpr("doc_id AS first_copy", "size AS n_shingles")
    components = _find_connected_components(sets, min_percent).label(
        canonical, "first_copy", "component"
    )
    return _skew_join(id_mapping, components, "first_copy").selectExpr(*_GROUP_COLUMNS)


def similar_pairs(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    n_fragments: int = 8,
    max_group_bytes: int = MAX_GROUP_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct texts, and a mapping from ``doc_id`` to its canonical id, ``first_copy``.

    Each link has two canonical ids, ``low`` and ``high``, and their ``jaccard`` similarity. Shingling and edge cases
    are handled as in :func:`near_duplicate_groups`. Prefer that function for deduplication, since its cost does not
    grow with the number of links.
    """
    id_mapping, sets = _build_distinct_sets(
        docs, min_percent, shingle_words, n_fragments, max_group_bytes
    )
    return _find_all_links(sets, min_percent), id_mapping


def link_counts(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    n_fragments: int = 8,
    max_group_bytes: int = MAX_GROUP_BYTES,
) -> DataFrame:
    """Return the rows of :func:`near_duplicate_groups` with ``n_links``, the number of other documents linked to each.

    Exact duplicates are counted without generating pairs. Distinct texts within a component are compared pairwise, so
    the cost per component is quadratic in their number.
    """
    id_mapping, sets = _build_distinct_sets(
        docs, min_percent, shingle_words, n_fragments, max_group_bytes
    )
    duplicate_counts = (
        id_mapping.groupBy("first_copy")
        .agg(count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    canonical = sets.selectExpr(
        "doc_id AS first_copy", "size AS n_shingles", "segments"
    )
    with_counts = canonical.join(
        broadcast_if_small(*checkpoint_and_count(duplicate_counts)),
        "first_copy",
        "left",
    )
    texts = _find_connected_components(sets, min_percent).label(
        with_counts.fillna({"n_copies": 1}), "first_copy", "component"
    )
    neighbour_counts = broadcast_if_small(
        *checkpoint_and_count(_count_neighbours(texts, min_percent))
    )
    labelled = _skew_join(
        id_mapping,
        texts.drop("segments").join(neighbour_counts, "first_copy", "left"),
        "first_copy",
    )
    n_links = "if(n_shingles > 0, n_copies - 1 + coalesce(n_others, 0), 0) AS n_links"
    return labelled.selectExpr(*_GROUP_COLUMNS, n_links)


def shingle_sets(
    texts: ArrowColumn, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a flat array and per-text offsets."""
    words, word_ids, word_offsets = dictionary_encode_words(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that short texts still produce one shingle.
    starts = lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes[word_ids]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_words):
        hashes = mix_hashes(hashes + padded[shift : shift + len(hashes)])

    counts = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    hashes = hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def _build_distinct_sets(
    docs: DataFrame,
    min_percent: int,
    shingle_words: int,
    n_fragments: int,
    max_group_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Return a mapping from ``doc_id`` to its canonical id, and the shingle sets of the canonical documents.

    The canonical id, ``first_copy``, is the smallest id with identical text.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent.")
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )
    digests = materialise(
        texts.select("doc_id", unhex(sha2("text", 256)).alias("digest"))
    )
    canonical_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first_copy"))
    id_mapping = materialise(
        _skew_join(digests, canonical_ids, "digest").drop("digest")
    )
    groups = DocumentGroups.deal(
        anti_join(texts, id_mapping.filter("doc_id != first_copy")), max_group_bytes
    )
    split_sets = partial(
        _split_shingle_sets,
        shingle_words=shingle_words,
        min_percent=min_percent,
        n_fragments=n_fragments,
    )
    sets = groups.with_counts(
        lambda group: shingle_sets(group["text"], shingle_words)[0],
        split_sets,
        _SET_SCHEMA,
    )
    return id_mapping, materialise(sets)


def _split_shingle_sets(
    group: pa.Table,
    count_of: CountLookup,
    shingle_words: int,
    min_percent: int,
    n_fragments: int,
) -> pa.Table:
    """Return each shingle set's full size, plus its prefix and segments excluding shingles unique to the document."""
    hashes, offsets = shingle_sets(group["text"], shingle_words)
    counts = count_of(hashes)
    row_ids = offsets_to_run_ids(offsets)
    sizes = np.diff(offsets)
    min_overlap = -(-min_percent * sizes // 100)
    n_shared = np.bincount(row_ids[counts > 1], minlength=len(sizes))
    n_shared[n_shared < min_overlap] = 0
    keep_mask = (counts > 1) & (n_shared[row_ids] > 0)
    hashes = hashes[keep_mask]
    counts = counts[keep_mask]
    row_ids = row_ids[keep_mask].astype(np.int64)

    fragments = ((hashes >> 32) * np.uint64(n_fragments) >> 32).astype(np.int64)
    segment_sizes = np.bincount(
        row_ids * n_fragments + fragments, minlength=len(sizes) * n_fragments
    )
    segments = to_list_column(hashes.view(np.int64), lengths_to_offsets(segment_sizes))
    rarest_first = hashes[np.argsort(row_ids << 32 | counts, stable=True)].view(
        np.int64
    )
    prefix_sizes = np.where(n_shared > 0, n_shared - min_overlap + 1, 0)
    columns = {
        "doc_id": group["doc_id"],
        "size": sizes,
        "n_shared": n_shared,
        "prefix": to_list_column(
            rarest_first[
                concat_ranges(lengths_to_offsets(n_shared)[:-1], prefix_sizes)
            ],
            lengths_to_offsets(prefix_sizes),
        ),
        "segments": to_list_column(segments, np.arange(len(sizes) + 1) * n_fragments),
    }
    return pa.table(columns)


def _build_prefix_index(sets: DataFrame) -> DataFrame:
    """Build an inverted index of prefix shingles.

    For the rarest shingle that two documents share, ``reach`` is an upper bound on their overlap.
    """
    entries = sets.select(
        "doc_id", "size", "n_shared", posexplode("prefix").alias("place", "shingle")
    )
    return entries.selectExpr("shingle", "doc_id", "size", "n_shared - place AS reach")


def _find_all_links(sets: DataFrame, min_percent: int) -> DataFrame:
    entries = _build_prefix_index(sets)
    pivots = entries.select("shingle", struct("doc_id", "size", "reach").alias("pivot"))
    candidates = _skew_join(entries, pivots, "shingle").filter(
        f"pivot.doc_id < doc_id AND {_is_candidate_pair(min_percent)}"
    )
    return _verify_candidates(candidates, sets, min_percent)


def _count_neighbours(texts: DataFrame, min_percent: int) -> DataFrame:
    """Count linked documents with a different text (``n_others``) per ``first_copy``, skipping singleton components."""
    component_sizes = texts.groupBy("component").count().filter("count > 1")
    tile_counts, n_components = checkpoint_and_count(
        component_sizes.withColumn("n_tiles", ceil(col("count") / _TILE_DOCUMENTS))
    )
    tiled = texts.join(broadcast_if_small(tile_counts, n_components), "component")
    replicated = tiled.withColumn(
        "tile", pmod(xxhash64("first_copy"), "n_tiles")
    ).selectExpr(
        "component",
        "tile",
        "first_copy",
        "n_shingles",
        "n_copies",
        "flatten(segments) AS shingles",
        "explode(transform(sequence(0, n_tiles - 1), met -> least(tile, met) * n_tiles + greatest(tile, met))) meeting",
    )
    counts = replicated.groupBy("component", "meeting").applyInArrow(
        lambda tile_pair: _count_tile_neighbours(tile_pair, min_percent),
        "first_copy bigint, n_others bigint",
    )
    return counts.groupBy("first_copy").agg(F.sum("n_others").alias("n_others"))


def _count_tile_neighbours(tile_pair: pa.Table, min_percent: int) -> pa.Table:
    """Count each text's linked documents in the other tile, or in its own tile if that is paired with itself."""
    tiles, sizes, n_copies = (
        tile_pair[name].to_numpy() for name in ("tile", "n_shingles", "n_copies")
    )
    left = np.flatnonzero(tiles == tiles.min())
    right = np.flatnonzero(tiles == tiles.max())
    hashes, offsets = flatten_lists(tile_pair["shingles"])
    order = np.argsort(hashes)
    row_ids = offsets_to_run_ids(offsets)[order]
    shingle_offsets = run_offsets(hashes[order])
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shingle_offsets) - 1, _SLAB_SHINGLES):
        batch_offsets = shingle_offsets[start : start + _SLAB_SHINGLES + 1]
        incidence = np.zeros((len(tile_pair), len(batch_offsets) - 1), np.float32)
        incidence[
            row_ids[batch_offsets[0] : batch_offsets[-1]],
            offsets_to_run_ids(batch_offsets),
        ] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)

    is_link = (
        100 * overlaps >= min_percent * (sizes[left, None] + sizes[right] - overlaps)
    ) & (left[:, None] != right)
    n_others = np.zeros(len(tile_pair), np.int64)
    n_others[left], n_others[right] = (
        is_link @ n_copies[right],
        n_copies[left] @ is_link,
    )
    return pa.table({"first_copy": tile_pair["first_copy"], "n_others": n_others})


def _find_connected_components(
    sets: DataFrame, min_percent: int
) -> ConnectedComponents:
    entries = _build_prefix_index(sets)
    is_candidate = _is_candidate_pair(min_percent)

    # One comparison per document, against the first entry of one of its posting lists, resolves most groups.
    first_entries = entries.groupBy("shingle").agg(
        F.min(struct("doc_id", "size", "reach")).alias("pivot")
    )
    seed_candidates = _skew_join(entries, first_entries, "shingle").filter(
        f"doc_id != pivot.doc_id AND {is_candidate}"
    )
    seed_pairs = seed_candidates.groupBy("doc_id", "size").agg(
        F.min("pivot").alias("pivot")
    )
    components = ConnectedComponents.apart(sets.sparkSession).joined_by(
        _verify_candidates(seed_pairs, sets, min_percent)
    )

    n_pivots = _PIVOT_GROWTH
    while True:
        entries, n_entries = checkpoint_and_count(
            _get_unresolved_entries(
                components.label(entries, "doc_id", "component"), n_pivots
            )
        )
        if not n_entries:
            return components
        pivot = struct("doc_id", "size", "reach", "component").alias("pivot")
        pivot_pairs = _skew_join(
            entries, entries.filter("is_pivot").select("shingle", pivot), "shingle"
        )
        candidates = pivot_pairs.filter(
            f"component != pivot.component AND {is_candidate}"
        )
        components = components.joined_by(
            _verify_candidates(candidates, sets, min_percent)
        )
        entries = entries.filter("NOT is_pivot").drop("is_pivot")
        n_pivots = n_pivots * _PIVOT_GROWTH


def _meets_jaccard_threshold(overlap: str, size_sum: str, min_percent: int) -> str:
    return f"100 * {overlap} >= {min_percent} * ({size_sum} - {overlap})"


def _is_candidate_pair(min_percent: int) -> str:
    return _meets_jaccard_threshold(
        "least(reach, pivot.reach)", "size + pivot.size", min_percent
    )


def _skew_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Join ``df`` to ``lookup_df``, rebalancing the lookup side so that Spark can split a hot key across tasks."""
    return df.join(lookup_df.hint("rebalance"), join_key)


def _get_unresolved_entries(entries: DataFrame, n_pivots: int) -> DataFrame:
    """Return the entries of posting lists that span multiple components.

    In each list, up to roughly ``n_pivots`` entries outside the largest component are flagged with ``is_pivot``.
    """
    component_counts = entries.groupBy("shingle", "component").count()
    list_stats = component_counts.groupBy("shingle").agg(
        max_by("component", struct("count", "component")).alias("largest"),
        (F.sum("count") - F.max("count")).alias("n_outside"),
    )
    is_pivot = (col("component") != col("largest")) & (
        uniform_draw("doc_id") * col("n_outside") < n_pivots
    )
    unresolved = _skew_join(entries, list_stats.filter("n_outside > 0"), "shingle")
    return unresolved.select(*entries.columns, is_pivot.alias("is_pivot"))


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the document-pivot pairs whose summed partial overlaps meet the Jaccard threshold."""
    id_exprs = [
        "least(doc_id, pivot.doc_id) AS low",
        "greatest(doc_id, pivot.doc_id) AS high",
    ]
    pairs, n_pairs = checkpoint_and_count(
        candidates.selectExpr(*id_exprs, "size + pivot.size AS sizes").distinct()
    )

    def join_segments(side: str) -> DataFrame:
        salt_counts = pairs.groupBy(side).agg(
            ceil(count("*") / _PAIRS_PER_COPY).alias("n_copies")
        )
        salt_counts = broadcast_if_small(salt_counts, n_pairs)
        candidate_sets = sets.selectExpr(f"doc_id AS {side}", "segments").join(
            salt_counts, side
        )
        replicated = candidate_sets.selectExpr(
            side, "segments", "explode(sequence(0, n_copies - 1)) AS copy"
        )
        salted = pairs.join(salt_counts, side).selectExpr(
            *pairs.columns, "pmod(xxhash64(low, high), n_copies) AS copy"
        )
        segments = posexplode("segments").alias("fragment", f"{side}_segment")
        return salted.join(replicated.hint("merge"), [side, "copy"]).select(
            *pairs.columns, segments
        )

    partial_overlap = size(array_intersect("low_segment", "high_segment"))
    segment_pairs = join_segments("low").join(
        join_segments("high"), [*pairs.columns, "fragment"]
    )
    overlaps = segment_pairs.groupBy(*pairs.columns).agg(
        F.sum(partial_overlap).alias("overlap")
    )
    linked = overlaps.filter(_meets_jaccard_threshold("overlap", "sizes", min_percent))
    return linked.selectExpr("low", "high", "overlap / (sizes - overlap) AS jaccard")
