"""Tests for suffix sorting and substring deduplication against brute-force references."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brakesight.llm import queries, suffix_sort
from brakesight.llm.repeats import remove_repeats
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus, prose, load_texts


def collect_dedup_results(df):
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    }


def generate_overlapping_texts(seed):
    """Generate texts by concatenating excerpts of a few passages, both shorter and longer than 50 bytes."""
    rng = random.Random(seed)
    passages = [
        prose(seed, 60),
        "é漢🙂" * 40,
        "".join(rng.choices("ab", k=300)),
        "\x00" * 200,
    ]

    def sample_excerpt():
        passage = rng.choice(passages)
        start = rng.randrange(60)
        return passage[start : start + rng.randrange(20, 130)] + rng.choice(
            ["", "", prose(rng.random(), 5)]
        )

    return {
        rng.randrange(-(10**12), 10**12): "".join(
            sample_excerpt() for _ in range(rng.randrange(5))
        )
        for _ in range(150)
    }


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 9, b"ab", b"\0\0\0", b"\xff", b"abcabcabc"]),
        max_size=80,
    ),
    st.integers(1, 60),
)
def test_suffixes_are_sorted_to_requested_depth(parts, depth):
    data = b"".join(parts)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "_BATCH_SLOTS", 16)
        suffixes = suffix_sort.sort_suffixes(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == list(range(len(data)))
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    ("length", "group_bytes", "common_count"),
    [(50, 2**21, 5000), (50, 2000, 5000), (50, 2000, 9), (8, 3000, 30), (77, 900, 2)],
)
def test_matches_brute_force_regardless_of_partitioning(
    spark, length, group_bytes, common_count
):
    texts = generate_overlapping_texts(group_bytes + common_count)
    result_df = remove_repeats(
        create_corpus(spark, texts),
        length,
        max_group_bytes=group_bytes,
        common_count=common_count,
    )
    assert collect_dedup_results(result_df) == remove_repeated_spans(texts, length)


@pytest.mark.parametrize(
    "texts",
    [EDGE_CASE_TEXTS | {11: "a" * 300_000, 12: EDGE_CASE_TEXTS[10][9:]}, {1: None}, {}],
    ids=len,
)
def test_handles_edge_case_texts(spark, texts):
    assert collect_dedup_results(
        remove_repeats(create_corpus(spark, texts), max_group_bytes=50_000)
    ) == remove_repeated_spans(texts)


def test_match_requires_fifty_bytes_and_cannot_span_document_boundaries(spark):
    text = prose(3, 40)
    texts = {
        1: text[:100],
        2: text[100:200],
        3: f"[{text[:49]}]",
        4: f"[{text[10:60]}]",
        5: text[60:140],
    }
    removed_spans = {
        doc_id: spans
        for doc_id, (spans, _) in collect_dedup_results(
            remove_repeats(create_corpus(spark, texts))
        ).items()
    }
    assert removed_spans == {1: [], 2: [], 3: [], 4: [(1, 50)], 5: []}


def test_rows_with_same_id_do_not_deduplicate_each_other_and_null_ids_sort_last(spark):
    text, other_text = prose(4, 30), prose(5, 30)
    actual = remove_repeats(
        create_corpus(
            spark,
            [(1, text), (1, text), (1, other_text), (None, text), (2, other_text)],
        )
    ).collect()
    expected = [(1, text), (1, text), (1, other_text), (None, ""), (2, "")]
    assert sorted(
        ((row.doc_id, row.kept.decode()) for row in actual), key=repr
    ) == sorted(expected, key=repr)


def test_spans_can_be_expanded_to_character_boundaries(spark):
    shared_text = prose(6, 20)
    docs_df = create_corpus(
        spark, [(1, f"é{shared_text}é", "fr"), (2, f"aĩ{shared_text}èb", "vi")]
    )
    assert collect_dedup_results(remove_repeats(docs_df))[2][1] == b"a\xc4\xa8b"
    row = (
        remove_repeats(docs_df, keep=["lang"], whole_characters=True)
        .filter("doc_id = 2")
        .first()
    )
    assert (row.lang, row.kept) == ("vi", b"ab")


def test_texts_are_shuffled_once(spark, sample, capsys):
    result_df = remove_repeats(
        spark.read.parquet(f"{sample}/documents.parquet"), keep=["source"]
    )
    result_df.collect()
    result_df.explain()
    assert capsys.readouterr().out.split("== Initial Plan")[0].count("FileScan") == 1


def test_digests_match_reference_on_sample_data(spark, sample):
    texts = load_texts(sample)
    expected = {
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(size for _, size in spans),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (spans, remaining) in remove_repeated_spans(texts).items()
    }
    assert set(queries.repeat_removal_digests(spark, sample).collect()) == expected
