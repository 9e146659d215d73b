"""Tests for relational BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from brakesight.llm import queries
from brakesight.llm.byte_bpe import BpeCodec, Vocabulary, decode_ids, encode_texts
from brakesight.llm.pieces import SPLIT_PATTERN, word_splitter
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus, load_texts
from tests.llm.test_token_shards import TRICKY_CHARACTERS

SINGLE_BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoder(vocabulary):
    ranks = {token["spelling"]: token["id"] for token in vocabulary.tokens.to_pylist()}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, queries.resolve_tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def codec(vocabulary):
    return BpeCodec(vocabulary)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    return build_tiktoken_encoder(vocabulary)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.none()
        | st.text(TRICKY_CHARACTERS)
        | st.text(st.characters(max_codepoint=0x4FF))
        | st.text()
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, ids_of, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(ids_of, texts))
    assert codec.decode(ids).to_pylist() == [(text or "").encode() for text in texts]


@pytest.mark.parametrize(
    "kind, example", [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken(kind, example):
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    matcher = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=SINGLE_BYTE_VOCABULARY, special_tokens={}
    )
    split = word_splitter()
    same_class_chars = "".join(
        character for character in characters if len(split(example + character)) == 1
    )
    assert same_class_chars == matcher.decode(matcher.encode_ordinary(characters))


@pytest.mark.parametrize(
    "word",
    [
        " " + "a" * 50_001,
        "x" + "ab" * 9000,
        "-" * 7777,
        " " * 3000,
        "漢字" * 2000,
        "é" * 999 + "e" * 999,
    ],
    ids=["letter", "syllable", "dashes", "spaces", "ideographs", "two runs"],
)
def test_long_word_encoding_matches_tiktoken(codec, ids_of, word):
    random_text = "".join(
        random.Random(len(word)).choices("etaoinshr" + word[-1], k=3000)
    )
    assert codec.encode(pa.array([word, random_text])).to_pylist() == [
        ids_of(word),
        ids_of(random_text),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_ties_and_arbitrary_rank_order_match_tiktoken(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    vocabulary = Vocabulary.of(
        SINGLE_BYTE_VOCABULARY | {token: rank for rank, token in enumerate(tokens, 256)}
    )
    texts = ["".join(rng.choices("aab", k=length)) for length in range(1, 200, 2)] + [
        token.decode() for token in tokens
    ]
    assert BpeCodec(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(build_tiktoken_encoder(vocabulary), texts)
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.of({b"a": 0})


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_TEXTS.items(), (1, "one"), (None, "no id")], []],
    ids=["odd", "empty"],
)
def test_every_row_is_encoded_and_decoded(spark, vocabulary, ids_of, rows):
    encoded_df = encode_texts(
        create_corpus(spark, rows), vocabulary, keep=["doc_id", "text"]
    )
    decoded_rows = decode_ids(
        encoded_df, vocabulary, keep=["doc_id", "text", "ids"]
    ).collect()
    assert sorted((row[:2] for row in decoded_rows), key=repr) == sorted(rows, key=repr)
    assert all(
        row.ids == ids_of(row.text) and row.decoded == (row.text or "").encode()
        for row in decoded_rows
    )


def test_unknown_id_decodes_to_null(spark, vocabulary):
    encoded_df = spark.createDataFrame(
        [(1, [0, 10**6]), (2, [None]), (3, None), (4, [0])],
        "doc_id int, ids array<int>",
    )
    assert dict(decode_ids(encoded_df.coalesce(1), vocabulary).collect()) == {
        1: None,
        2: None,
        3: b"",
        4: b"!",
    }


def test_round_trip_digests_match_sample(spark, sample, ids_of):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        doc_id: (ids_of(text), text) for doc_id, text in load_texts(sample).items()
    }
    expected = {
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, (ids, text) in encoded.items()
    }
    assert set(queries.bpe_round_trips(spark, sample).collect()) == expected
