"""Read and write a tokenised corpus as binary shard files encoded with Simple-8b.

Each file contains concatenated shards. A shard holds whole documents in ascending ``doc_id`` order::

    8 bytes   MAGIC
    8 bytes   shard number, little-endian; numbers increase with doc_id but are not contiguous
    sequence  doc_id deltas, modulo 2**64; rows with a null doc_id come last and have no delta
    sequence  token count per document
    sequence  token ids
    1 byte    line feed

Each sequence is a :class:`~brakesight.llm.simple8b.PackedSequence`. I/O uses Spark's built-in writer and reader, so
any file system is supported and task retries leave no duplicate output. Spark names the files ``part-*.txt``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr
from tokenizers import Tokenizer, pre_tokenizers

from brakesight.llm.arrays import (
    to_binary_column,
    flatten_lists,
    to_list_column,
    lengths_to_offsets,
    iter_text_blocks,
)
from brakesight.llm.pieces import PieceEncoder, concat_pieces
from brakesight.llm.simple8b import PackedSequence, pack, unpack
from brakesight.operators.ordering import with_running_totals
from brakesight.sources import files
from brakesight.sources.workspace import materialise

MAGIC = b"S8BTOK01"

_PIECES_PER_STRING = 100
_STRINGS_PER_CALL = 20


class Shard(NamedTuple):
    """A packed shard. A training loader can read any token range with ``unpack(shard.ids, start, stop)``."""

    number: int
    doc_id_steps: PackedSequence
    lengths: PackedSequence
    ids: PackedSequence

    @classmethod
    def of(
        cls, number: int, doc_ids: pa.Array, token_id_lists: pa.Array, end_id: int
    ) -> Self:
        """Build a shard from tokenised documents, appending ``end_id`` to each."""
        token_ids, offsets = flatten_lists(token_id_lists)
        deltas = np.diff(doc_ids.drop_null().to_numpy(), prepend=0).view(np.uint64)
        return cls(
            number,
            pack(deltas),
            pack(np.diff(offsets) + 1),
            pack(np.insert(token_ids, offsets[1:], end_id)),
        )

    @classmethod
    def all_in(cls, content: bytes) -> Iterator[Self]:
        """Yield each shard in a file's content without unpacking its sequences."""
        remaining = memoryview(content)
        while remaining:
            if remaining[:8] != MAGIC:
                raise ValueError("This is not a token shard.")
            number = int.from_bytes(remaining[8:16], "little")
            sequences = []
            remaining = remaining[16:]
            for _ in cls._fields[1:]:
                sequence, remaining = PackedSequence.from_bytes(remaining)
                sequences.append(sequence)
            yield cls(number, *sequences)
            remaining = remaining[1:]

    def to_bytes(self) -> bytes:
        """Serialise the shard, excluding the trailing line feed."""
        return b"".join(
            [
                MAGIC,
                self.number.to_bytes(8, "little"),
                *map(PackedSequence.to_bytes, self[1:]),
            ]
        )


def build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as token id lists. Special tokens in the input are treated as plain text."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(inputs: list, is_split: bool = False) -> pa.Array:
        encodings = (
            tokenizer.encode_batch_fast([item], is_split, add_special_tokens=False)[0]
            for item in inputs
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encodings],
            pa.list_(pa.int32()),
        )

    if not _uses_default_split_pattern(tokenizer):
        return lambda texts: encode(texts.fill_null("").to_pylist())

    # Byte-level tokens use one character per byte, so token lengths locate the piece boundaries in the token ids.
    vocabulary = tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_pieces(pieces: pa.Array) -> pa.Array:
        strings = concat_pieces(pieces, _PIECES_PER_STRING).to_pylist()
        batches = [
            strings[start : start + _STRINGS_PER_CALL]
            for start in range(0, len(strings), _STRINGS_PER_CALL)
        ]
        token_ids, _ = flatten_lists(encode(batches, is_split=True))
        piece_offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        return to_list_column(
            token_ids,
            np.searchsorted(
                lengths_to_offsets(token_byte_lengths[token_ids]), piece_offsets
            ),
        )

    return PieceEncoder(encode_pieces).encode


def _uses_default_split_pattern(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def write_token_shards(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_text_bytes: int = 4 * 2**20,
    shards_per_file: int = 16,
) -> None:
    """Tokenise ``text``, append ``end_id`` to each document, and write shards to a new directory in ``doc_id`` order.

    Each shard covers about ``shard_text_bytes`` of text, and long texts are never split or truncated. A null or empty
    text is encoded as just ``end_id``. Every row is written: rows with a duplicate ``doc_id`` are ordered by text, and
    rows with a null ``doc_id`` come last. An empty DataFrame produces no shards. Other columns are ignored.
    """
    tokenizer_json = files.read_text(docs_df.sparkSession, tokenizer_path)

    def encode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_text_encoder(tokenizer_json)
        for number, block in enumerate(
            iter_text_blocks(batches, shard_text_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            shard = Shard.of(number, block["doc_id"], encode(block["text"]), end_id)
            yield pa.record_batch({"content": [shard.to_bytes()]})

    sort_key = asc_nulls_last("doc_id")
    partitioned_df = docs_df.selectExpr(
        "bigint(doc_id)", "string(text)"
    ).repartitionByRange(sort_key)
    shards_df = partitioned_df.sortWithinPartitions(sort_key, "text").mapInArrow(
        encode_shards, "content binary"
    )
    # The text writer copies string bytes without validation and only appends a line feed.
    writer = shards_df.selectExpr("string(content)").write.option(
        "maxRecordsPerFile", shards_per_file
    )
    writer.text(output_dir, compression="none")


def read_token_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read shards as one row per document: ``doc_id``, ``shard``, ``offset`` in the shard, ``n_tokens`` and ``ids``.

    ``ids`` is binary and holds little-endian unsigned 32-bit integers.
    """

    def decode_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = (
            content.as_py() for batch in batches for content in batch["content"]
        )
        for shard in chain.from_iterable(map(Shard.all_in, contents)):
            lengths = unpack(shard.lengths).astype(np.int64)
            doc_ids = pa.array(np.cumsum(unpack(shard.doc_id_steps)).view(np.int64))
            offsets = lengths_to_offsets(lengths)
            columns = {
                "doc_id": pa.concat_arrays(
                    [doc_ids, pa.nulls(len(lengths) - len(doc_ids), pa.int64())]
                ),
                "shard": np.full(len(lengths), shard.number),
                "offset": offsets[:-1],
                "n_tokens": lengths,
                "ids": to_binary_column(unpack(shard.ids).astype("<u4"), 4 * offsets),
            }
            yield pa.record_batch(columns)

    files_df = spark.read.format("binaryFile").load(input_dir).select("content")
    return files_df.mapInArrow(
        decode_shards,
        "doc_id bigint, shard bigint, offset bigint, n_tokens bigint, ids binary",
    )


def with_stream_offsets(docs_df: DataFrame) -> DataFrame:
    """Add ``start``, the document's token offset across all shards. Materialises the input, so drop ``ids`` first."""
    materialised_df = materialise(docs_df)
    sizes_df = materialised_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_starts_df = with_running_totals(sizes_df, [], ["shard"], ["size"]).selectExpr(
        "shard", "running_size - size AS start"
    )
    return (
        materialised_df.drop("start")
        .join(shard_starts_df, "shard")
        .withColumn("start", expr("start + offset"))
    )
