"""Tests for Simple-8b round trips, and for token shards against whole-text reference tokenization."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brakesight.llm import queries
from brakesight.llm.simple8b import (
    BLOCK_VALUES,
    COUNTS,
    WIDTHS,
    PackedSequence,
    pack,
    unpack,
)
from brakesight.llm.token_shards import (
    Shard,
    read_token_shards,
    build_text_encoder,
    with_stream_offsets,
    write_token_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus, load_texts

TRICKY_CHARACTERS = " \n\t\x1c\x85\u00a0\u2003\u3000'sdltre1²é漢🙂.<|>"


def read_tokenizer_definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def build_reference_encoder(name):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return build_reference_encoder(queries.SHARD_TOKENIZER)


@pytest.fixture(scope="module")
def encode():
    return build_text_encoder(read_tokenizer_definition(queries.SHARD_TOKENIZER))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8), st.data()
)
def test_packing_round_trips_arbitrary_values_and_slices(runs, data):
    rng = np.random.default_rng(len(runs))
    parts = [rng.integers(0, 2**bits, count, np.uint64) for bits, count in runs]
    values = np.concatenate([np.zeros(0, np.uint64), *parts])
    packed, trailing_bytes = PackedSequence.from_bytes(
        memoryview(pack(values).to_bytes() + b"next")
    )
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert (unpack(packed).tolist(), bytes(trailing_bytes)) == (
        values.tolist(),
        b"next",
    )
    assert unpack(packed, start, stop).tolist() == values[start:stop].tolist()


@pytest.mark.parametrize("selector", range(15))
def test_each_selector_fills_one_word(selector):
    (word,) = pack(np.full(COUNTS[selector], 2 ** WIDTHS[selector] - 1)).words
    assert word >> 60 == selector


def test_only_values_wider_than_59_bits_are_escaped():
    values = np.array([2**59 - 1, 2**59, 7, 2**64 - 1], np.uint64)
    assert pack(values).escapes.tolist() == [2**59, 2**64 - 1]
    assert unpack(pack(values)).tolist() == values.tolist()


def test_blocks_decode_independently():
    values = np.arange(3 * BLOCK_VALUES)
    packed = pack(values)
    packed.words[: packed.block_offsets[1]] = packed.words[
        packed.block_offsets[2] :
    ] = 0
    assert (
        unpack(packed, BLOCK_VALUES, 2 * BLOCK_VALUES).tolist()
        == values[BLOCK_VALUES : 2 * BLOCK_VALUES].tolist()
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.text(TRICKY_CHARACTERS) | st.text()))
def test_chunked_encoding_matches_reference_token_ids(encode, ids_of, texts):
    assert encode(pa.array(texts, pa.string())).to_pylist() == list(map(ids_of, texts))


def test_falls_back_to_whole_text_encoding_for_other_pre_tokenizers():
    texts = [EDGE_CASE_TEXTS[3], None, EDGE_CASE_TEXTS[4]]
    encoded = build_text_encoder(read_tokenizer_definition("word_bpe_49k.json"))(
        pa.array(texts)
    )
    assert encoded.to_pylist() == list(
        map(build_reference_encoder("word_bpe_49k.json"), texts)
    )


def test_shards_contain_all_rows_in_order_and_are_readable_without_spark(
    spark, tmp_path, ids_of
):
    rows = [
        *sorted([*EDGE_CASE_TEXTS.items(), (1, "one"), (1, "another")]),
        (None, "a"),
        (None, "b"),
    ]
    shard_dir = str(tmp_path / "shards")
    tokenizer_path = queries.resolve_tokenizer_path(queries.SHARD_TOKENIZER)
    write_token_shards(
        create_corpus(spark, rows),
        shard_dir,
        tokenizer_path,
        end_id=9,
        shard_text_bytes=500,
        shards_per_file=2,
    )
    expected = [(doc_id, [*ids_of(text), 9]) for doc_id, text in rows]

    actual = (
        with_stream_offsets(read_token_shards(spark, shard_dir))
        .orderBy("start")
        .collect()
    )
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(ids) for _, ids in expected)
    )
    shards = [
        shard
        for path in sorted(Path(shard_dir).glob("part-*"))
        for shard in Shard.all_in(path.read_bytes())
    ]
    assert len(shards) > 2
    assert [token_id for shard in shards for token_id in unpack(shard.ids)] == [
        token_id for _, ids in expected for token_id in ids
    ]


def test_empty_table_round_trips(spark, tmp_path):
    write_token_shards(
        create_corpus(spark, []),
        f"{tmp_path}/shards",
        queries.resolve_tokenizer_path(queries.SHARD_TOKENIZER),
    )
    assert (
        with_stream_offsets(read_token_shards(spark, f"{tmp_path}/shards")).collect()
        == []
    )


def test_rejects_invalid_file_format():
    with pytest.raises(ValueError, match="not a token shard"):
        next(Shard.all_in(bytes(100)))


def test_digests_match_reference_on_sample_data(spark, sample, ids_of):
    expected, offset = [], 0
    for doc_id, text in sorted(load_texts(sample).items()):
        ids = np.array([*ids_of(text), 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(queries.token_shard_digests(spark, sample).collect()) == expected
