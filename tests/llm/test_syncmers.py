"""Tests for closed syncmer selection, anchor similarity and document fingerprints."""

import random

import pytest
from pyspark.sql.functions import array, array_max, col, lit, struct

from brakesight.llm.syncmers import (
    CHARACTER,
    Syncmers,
    align_anchors,
    parse_fingerprint,
    fingerprint_documents,
    anchor_similarity,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus, prose


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


def build_anchors_column(text, syncmers=Syncmers()):
    return syncmers.anchors(lit(text))


@pytest.mark.parametrize(
    ("syncmers", "split"), [(Syncmers(), str.split), (Syncmers(12, 4, CHARACTER), list)]
)
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, syncmers, split):
    text = prose(1, 60) + " la" * 15
    k = syncmers.k
    s = syncmers.s
    tokens = split(text)
    smers_df = spark.createDataFrame(
        [(tokens[i : i + s],) for i in range(len(tokens) - s + 1)], "run array<string>"
    )
    smer_hashes = [
        row[0]
        for row in smers_df.selectExpr(
            "xxhash64(transform(run, unit -> xxhash64(unit)))"
        ).collect()
    ]
    windows = [smer_hashes[i : i + k - s + 1] for i in range(len(tokens) - k + 1)]
    expected = [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]
    assert [
        anchor.position
        for anchor in evaluate_column(spark, build_anchors_column(text, syncmers))
    ] == expected
    assert (
        max(
            current - previous
            for previous, current in zip(expected, expected[1:], strict=False)
        )
        <= k - s
    )


def test_anchors_are_shift_invariant_and_align_shared_passages(spark):
    passage = prose(2, 80)
    passage_positions = [
        anchor.position
        for anchor in evaluate_column(spark, build_anchors_column(passage))
    ]
    left = build_anchors_column(f"{prose(3, 7)} {passage} {passage}")
    right = build_anchors_column(f"{prose(4, 30)} {passage} {prose(5, 9)}")
    assert evaluate_column(spark, align_anchors(left, right)) == [
        (7 + position, 30 + position) for position in passage_positions
    ]


def test_anchor_similarity_approximates_jaccard_similarity(spark):
    words = prose(6, 2000).split()
    variants = [
        " ".join(words[:n_shared] + prose(7, 2000 - n_shared).split())
        for n_shared in (2000, 1800, 1000, 0)
    ]
    similarities = evaluate_column(
        spark,
        array(
            *[
                anchor_similarity(
                    build_anchors_column(" ".join(words)), build_anchors_column(variant)
                )
                for variant in variants
            ]
        ),
    )
    assert similarities == [
        1,
        pytest.approx(1800 / 2200, abs=0.04),
        pytest.approx(1 / 3, abs=0.04),
        0,
    ]


def test_seven_word_overlap_guarantees_shared_anchor(spark):
    texts = [
        [
            f"{prose(seed + offset, 9)} {prose(seed, 7)} end{offset}"
            for offset in (500, 1000)
        ]
        for seed in range(200)
    ]
    pairs_df = spark.createDataFrame(texts, "one string, other string")
    similarities = pairs_df.select(
        anchor_similarity(*(Syncmers().anchors(col(name)) for name in pairs_df.columns))
    ).collect()
    assert all(row[0] > 0 for row in similarities)


@pytest.mark.parametrize(
    "letters",
    [
        "天地人山川日月火水木金土あいうえお",
        "กขคงจฉชซญดตถทนบป",
        "abcdefghijklmnop",
        "🙂🙃😀😁😂🚀🚂🚃🚌🚑",
    ],
)
def test_detects_partial_overlap_in_texts_without_spaces(spark, letters):
    # The texts are synthetic strings of random characters.
    text = "".join(random.Random(0).choices(letters, k=1500))
    left = build_anchors_column(text[:1001])
    right = build_anchors_column(text[501:])
    actual = evaluate_column(
        spark, struct(anchor_similarity(left, right), array_max(left["position"]))
    )
    assert actual[0] == pytest.approx(1 / 3, abs=0.05) and actual[1] >= 1001 - 7


def test_detects_partial_overlap_in_texts_shorter_than_a_syncmer(spark):
    assert (
        0
        < evaluate_column(
            spark,
            anchor_similarity(
                build_anchors_column("one two three"),
                build_anchors_column("one two four"),
            ),
        )
        < 1
    )


def test_fingerprints_round_trip_anchors_for_edge_case_rows(spark):
    docs_df = create_corpus(
        spark, [*EDGE_CASE_TEXTS.items(), (None, "one"), (1, "one")]
    )
    fingerprints_df = fingerprint_documents(docs_df)
    fingerprints = dict(fingerprints_df.collect())
    assert (
        fingerprints[5] == fingerprints[6] != fingerprints[10]
        and fingerprints[2**40]
        == fingerprints[-5]
        != fingerprints[1]
        == fingerprints[None]
    )
    parsed = fingerprints_df.select(parse_fingerprint(col("fingerprint"))).collect()
    assert sorted(parsed) == sorted(
        docs_df.select(Syncmers().anchors(col("text"))).collect()
    )
    assert fingerprint_documents(create_corpus(spark, [])).collect() == []


def test_smer_length_must_be_less_than_k():
    with pytest.raises(ValueError, match="below k"):
        Syncmers(4, 4)
