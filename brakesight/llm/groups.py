"""Corpus-wide counts of features that occur hundreds of times per text, such as shingles.

One row per occurrence would make the shuffle several times larger than the corpus. Instead, documents are
hash-partitioned into groups of a few megabytes, and feature hashes into the same number of shards. Each group
pre-aggregates its hashes and sends one row of arrays to each shard; the shard sums the counts and returns totals only
for hashes that occur more than once. Even a hot key found in a third of all documents is sent only once per group.

Group size grows with the square root of the corpus size, so each shuffled row represents a constant amount of text.
Once groups reach their maximum size, the rows get shorter, down to one hash each.
"""

import math
from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from brakesight.llm.arrays import (
    flatten_lists,
    to_list_column,
    lengths_to_offsets,
    run_offsets,
    mix_hashes,
)

GROUP = "_group"
# A task needs about forty times this much memory.
MAX_GROUP_BYTES = 8 * 2**20

_SHARD_COUNTS_SCHEMA = f"{GROUP} int, shard int, keys array<int>, counts array<int>"
_ROW_BYTES = 64
_TEXT_BYTES_PER_MESSAGE = 4096

CountLookup = Callable[[np.ndarray], np.ndarray]


class DocumentGroups(NamedTuple):
    """Documents partitioned by group id. All uses within one query reuse the same shuffle."""

    docs: DataFrame
    n_groups: int

    @classmethod
    def deal(cls, docs: DataFrame, max_group_bytes: int) -> Self:
        """Hash-partition documents into groups of up to roughly ``max_group_bytes`` of ``text``.

        Duplicate texts are also spread across groups.
        """
        n_rows, n_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
        total_bytes = (n_bytes or 0) + n_rows * _ROW_BYTES
        n_groups = (
            max(
                math.isqrt(total_bytes // _TEXT_BYTES_PER_MESSAGE),
                total_bytes // max_group_bytes,
            )
            + 1
        )
        group_id = pmod(xxhash64("doc_id", "text"), lit(n_groups)).cast("int")
        return cls(docs.withColumn(GROUP, group_id).repartition(GROUP), n_groups)

    def meet(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the documents with ``other_df`` and apply ``func`` per group, sorting documents for determinism."""

        def apply_sorted(docs: pa.Table, other_rows: pa.Table) -> pa.Table:
            return func(
                docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]),
                other_rows,
            )

        return (
            self.docs.groupBy(GROUP)
            .cogroup(other_df.groupBy(GROUP))
            .applyInArrow(apply_sorted, schema)
        )

    def with_counts(
        self,
        hash_func: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, CountLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the 64-bit hashes from ``hash_func`` globally, then apply ``func`` to each group with a count lookup.

        Hashes are identified by their shard and a 32-bit key, so collisions can occasionally inflate a count. Counts
        are never too low and are consistent across groups.
        """
        n_shards = self.n_groups

        def count_hashes(docs: pa.Table) -> pa.Table:
            packed_keys, counts = np.unique(
                pack_shard_keys(hash_func(docs), n_shards), return_counts=True
            )
            offsets = run_offsets(packed_keys >> 32)
            columns = {
                GROUP: pa.repeat(docs[GROUP][0], len(offsets) - 1),
                "shard": (packed_keys[offsets[:-1]] >> 32).astype(np.int32),
                "keys": to_list_column(packed_keys.astype(np.int32), offsets),
                "counts": to_list_column(counts.astype(np.int32), offsets),
            }
            return pa.table(columns)

        partial_counts = self.docs.groupBy(GROUP).applyInArrow(
            count_hashes, _SHARD_COUNTS_SCHEMA
        )
        totals = partial_counts.groupBy("shard").applyInArrow(
            _aggregate_duplicate_counts, _SHARD_COUNTS_SCHEMA
        )
        return self.meet(
            totals,
            lambda docs, counts: func(docs, _build_count_lookup(counts, n_shards)),
            schema,
        )


def pack_shard_keys(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Pack each hash's shard id into the upper 32 bits and its key within the shard into the lower 32 bits."""
    mixed = mix_hashes(hashes)
    return (
        (mixed >> 32) * np.uint64(n_shards) >> 32 << 32 | mixed & np.uint64(2**32 - 1)
    ).view(np.int64)


def _aggregate_duplicate_counts(tallies: pa.Table) -> pa.Table:
    keys, offsets = flatten_lists(tallies["keys"])
    key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.minimum(
        np.bincount(key_ids, flatten_lists(tallies["counts"])[0]), 2**31 - 1
    ).astype(np.int32)[key_ids]
    is_duplicate = totals > 1
    offsets = lengths_to_offsets(is_duplicate)[offsets]
    result = tallies.select([GROUP, "shard"]).append_column(
        "keys", to_list_column(keys[is_duplicate], offsets)
    )
    return result.append_column(
        "counts", to_list_column(totals[is_duplicate], offsets)
    ).filter(np.diff(offsets) > 0)


def _build_count_lookup(shard_counts: pa.Table, n_shards: int) -> CountLookup:
    shard_counts = shard_counts.sort_by("shard")
    keys, offsets = flatten_lists(shard_counts["keys"])
    shards = np.repeat(
        shard_counts["shard"].to_numpy().astype(np.int64), np.diff(offsets)
    )
    sorted_keys = np.append(shards << 32 | keys.view(np.uint32), np.iinfo(np.int64).max)
    totals = np.append(flatten_lists(shard_counts["counts"])[0], 1)

    def lookup_counts(hashes: np.ndarray) -> np.ndarray:
        packed_keys = pack_shard_keys(hashes, n_shards)
        indices = np.searchsorted(sorted_keys, packed_keys)
        return np.where(sorted_keys[indices] == packed_keys, totals[indices], 1)

    return lookup_counts
