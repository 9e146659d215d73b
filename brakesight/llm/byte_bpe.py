"""Byte-level BPE implemented in SQL and run on an in-memory DuckDB database inside each Spark task.

Each word starts as one row per byte. A recursive query joins adjacent tokens to the merge table and merges each
word's leftmost lowest-ranked pair until no mergeable pairs remain. Decoding joins token ids to the vocabulary and
concatenates their bytes with an ordered aggregate. No shuffle is needed, and the token ids match tiktoken's.
"""

import base64
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from brakesight.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    to_list_column,
    list_offsets,
    offsets_to_run_ids,
    run_offsets,
    iter_text_blocks,
)
from brakesight.llm.pieces import PieceEncoder, word_splitter
from brakesight.sources import files

# Each row is a token spanning bytes [start, stop), with the next token's id and the pair's merge rank, which is also
# the id of the merged token. A merge extends the right token over the left token's bytes, so no window function is
# needed. Words that are already a single vocabulary token skip the merge loop.
ENCODE_WORDS_SQL = """
WITH RECURSIVE whole AS (
    SELECT word, start, id FROM words JOIN vocabulary USING (spelling)
), tokens(word, start, stop, id, next_id, rank, is_final) AS (
    SELECT word, start, start + 1, id, next_id, rank, false
    FROM bytes ANTI JOIN whole USING (word) LEFT JOIN merges USING (id, next_id)
    UNION ALL (
        WITH best AS (
            SELECT word, min((rank::BIGINT << 40) | (start::BIGINT << 20) | stop) AS pair
            FROM tokens WHERE rank IS NOT NULL GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 40)::INT AS id, (pair >> 20 & 1048575)::INT AS start, (pair & 1048575)::INT AS middle
            FROM best
        ), contracted AS (
            SELECT word,
                   if(token.start = chosen.middle, chosen.start, token.start) AS start,
                   token.stop,
                   if(token.start = chosen.middle, chosen.id, token.id) AS id,
                   if(token.stop = chosen.start, chosen.id, token.next_id) AS next_id,
                   chosen.id IS NULL AS is_final
            FROM tokens AS token LEFT JOIN chosen USING (word)
            WHERE NOT token.is_final AND token.start IS DISTINCT FROM chosen.start
        )
        SELECT word, start, stop, id, next_id, rank, is_final FROM contracted LEFT JOIN merges USING (id, next_id)
    )
)
SELECT word, id FROM (SELECT word, start, id FROM tokens WHERE is_final UNION ALL FROM whole) ORDER BY word, start
"""

DECODE_IDS_SQL = """
SELECT text, list(spelling ORDER BY position) AS spellings FROM placed_ids LEFT JOIN vocabulary USING (id) GROUP BY text
"""

# Run single-threaded because Spark provides the parallelism. Join reordering is disabled because the queries above
# already put the smaller table on the right (build) side.
_DUCKDB_SETTINGS = {
    "threads": 1,
    "temp_directory": "",
    "disabled_optimizers": "join_order,build_side_probe_side",
}

_TEXT_BLOCK_BYTES = 2 * 2**20
_QUERY_ROWS = 250_000
_NO_TOKEN = -1


class Vocabulary(NamedTuple):
    """A BPE token table and a merge table of every token pair that concatenates to another token."""

    tokens: pa.Table
    merges: pa.Table

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Self:
        """Build a vocabulary using each token's rank as its id. All 256 single-byte tokens must be present."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        tokens = pa.table(
            {"id": pa.array(ranks.values(), pa.int32()), "spelling": list(ranks)}
        )
        return cls(
            tokens,
            pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                ["id", "next_id", "rank"],
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, rank_file: str) -> Self:
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = map(str.split, files.read_text(spark, rank_file).strip().splitlines())
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})


class BpeCodec:
    """Per-task BPE encoder and decoder, backed by a DuckDB database holding the vocabulary and merge tables."""

    def __init__(self, vocabulary: Vocabulary):
        self._database = duckdb.connect(config=_DUCKDB_SETTINGS)
        self._database.from_arrow(vocabulary.tokens).create("vocabulary")
        self._database.from_arrow(vocabulary.merges).create("merges")
        ids = vocabulary.tokens["id"].to_numpy()
        data, offsets = flatten_bytes(vocabulary.tokens["spelling"])
        self._lengths = np.zeros(ids.max() + 1, np.int64)
        self._lengths[ids] = np.diff(offsets)
        is_byte = np.diff(offsets) == 1
        self._byte_ids = ids[is_byte][np.argsort(data[offsets[:-1][is_byte]])]
        self._overlap = 2 * int(self._lengths.max())
        self._window = 4 * self._overlap
        self._pieces = PieceEncoder(self._encode_pieces)

    def close(self) -> None:
        """Close the database connection and release the piece cache."""
        self._database.close()
        del self._pieces

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return self._pieces.encode(texts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains an unknown id."""
        offsets = list_offsets(id_lists)
        return pa.concat_arrays(
            [
                self._spell_out(id_lists[start:stop])
                for start, stop in _query_slices(offsets)
            ]
        )

    def _spell_out(self, id_lists: pa.Array) -> pa.Array:
        text_idx = offsets_to_run_ids(list_offsets(id_lists))
        columns = {
            "text": text_idx,
            "position": np.arange(len(text_idx), dtype=np.int32),
            "id": id_lists.flatten(),
        }
        self._database.register("placed_ids", pa.table(columns))
        result = self._database.sql(DECODE_IDS_SQL).to_arrow_table()
        result_idx = pc.index_in(
            np.arange(len(id_lists), dtype=np.int32), result["text"]
        )
        decoded = pc.binary_join(result["spellings"].combine_chunks(), b"").take(
            result_idx
        )
        return pc.if_else(result_idx.is_valid(), decoded, b"")

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        matches = pa.array(
            list(map(word_splitter(), pieces.to_pylist())), pa.list_(pa.string())
        )
        words = matches.flatten().cast(pa.binary()).dictionary_encode()
        ids, offsets = flatten_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_list_column(ids, offsets[matches.offsets.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_long = pc.binary_length(words).to_numpy() > self._window
        long_ids = pa.array(
            list(map(self._encode_long_word, words.filter(is_long).to_pylist())),
            pa.list_(pa.int32()),
        )
        ids = pa.concat_arrays([self._contract(words.filter(~is_long)), long_ids])
        return ids.take(np.argsort(np.argsort(is_long, stable=True)))

    def _encode_long_word(self, word: bytes) -> list[int]:
        """Encode a long word in overlapping windows, spliced at shared tokens, to avoid quadratic running time.

        The result is exact: a token sequence is a word's encoding if and only if every adjacent pair is also adjacent
        in some encoding. A window that shares no token with the preceding ones is extended backwards until it does.
        """
        starts = range(0, len(word) - self._overlap, self._window - self._overlap)
        windows = list({word[start : start + self._window] for start in starts})
        cache = dict(
            zip(windows, self._contract(pa.array(windows)).to_pylist(), strict=True)
        )

        def encode_window(start: int, stop: int) -> list[tuple[int, int]]:
            if (window := word[start:stop]) not in cache:
                cache[window] = self._contract(pa.array([window]))[0].as_py()
            offsets = accumulate(self._lengths[cache[window]].tolist(), initial=start)
            return list(zip(offsets, cache[window], strict=False))

        spliced = []
        for start in starts:
            stop, lookback = start + self._window, 1
            while True:
                tokens = encode_window(start, stop)
                n_before = bisect_left(spliced, (start,))
                if start == 0:
                    spliced = tokens
                    break
                if shared := set(tokens).intersection(spliced[n_before:]):
                    spliced[spliced.index(min(shared), n_before) :] = tokens[
                        tokens.index(min(shared)) :
                    ]
                    break
                start, lookback = spliced[max(n_before - lookback, 0)][0], 2 * lookback
        return [token_id for _, token_id in spliced]

    def _contract(self, words: pa.Array) -> pa.Array:
        _, offsets = flatten_bytes(words)
        return pa.concat_arrays(
            [
                self._contract_slice(words[start:stop])
                for start, stop in _query_slices(offsets)
            ]
        )

    def _contract_slice(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        ids = self._byte_ids[data]
        pos = np.arange(len(data), dtype=np.int32)
        word_idx = offsets_to_run_ids(offsets)
        next_ids = np.roll(ids, -1)
        next_ids[offsets[1:] - 1] = _NO_TOKEN
        starts = offsets[:-1]
        self._database.register(
            "words",
            pa.table(
                {"word": word_idx[starts], "start": pos[starts], "spelling": words}
            ),
        )
        self._database.register(
            "bytes",
            pa.table({"word": word_idx, "start": pos, "id": ids, "next_id": next_ids}),
        )
        tokens = self._database.sql(ENCODE_WORDS_SQL).fetchnumpy()
        return to_list_column(tokens["id"], run_offsets(tokens["word"]))


def _query_slices(offsets: np.ndarray) -> list[tuple[int, int]]:
    """Group whole runs into (start, stop) ranges of about ``_QUERY_ROWS`` elements. Returns at least one range."""
    return list(pairwise(run_offsets(offsets[:-1] // _QUERY_ROWS))) or [(0, 0)]


def _extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_ddl)])


def encode_texts(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    decode: bool = False,
) -> DataFrame:
    """Tokenise each row's full ``text``, returning the ``keep`` columns and the token ``ids``.

    If ``decode`` is set, the round-tripped bytes are added as ``decoded``.

    Null or empty text produces no ids, and special tokens are treated as plain text. Rows are encoded independently,
    so null and duplicate keys pass through, and empty input gives empty output. Other columns are ignored. Letter and
    digit classification follows Arrow's Unicode version.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(BpeCodec(vocabulary)) as codec:
            for block in iter_text_blocks(batches, _TEXT_BLOCK_BYTES):
                encoded = block.select(keep).append_column(
                    "ids", codec.encode(block["text"])
                )
                yield (
                    encoded.append_column("decoded", codec.decode(encoded["ids"]))
                    if decode
                    else encoded
                )

    texts_df = docs_df.select(*dict.fromkeys([*keep, "text"])).withColumn(
        "text", col("text").cast("string")
    )
    extra_ddl = "ids array<int>, decoded binary" if decode else "ids array<int>"
    return texts_df.mapInArrow(
        encode_batches, _extend_schema(texts_df.select(*keep), extra_ddl)
    )


def decode_ids(
    encoded_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's token ``ids``, returning the ``keep`` columns and the ``decoded`` bytes.

    Null lists are treated as empty. A list containing a null or unknown id decodes to null.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(BpeCodec(vocabulary)) as codec:
            for batch in batches:
                yield batch.select(keep).append_column(
                    "decoded", codec.decode(batch["ids"])
                )

    ids_df = encoded_df.select(*dict.fromkeys([*keep, "ids"])).withColumn(
        "ids", col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(
        decode_batches, _extend_schema(ids_df.select(*keep), "decoded binary")
    )
