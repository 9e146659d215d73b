"""Tests for source mix targets against an iterative reference, and for pivotal rounding invariants."""

import numpy as np
import pytest

from brakesight.llm import queries
from brakesight.llm.mixing import (
    apply_mix,
    cycling_weights,
    named_weights,
    pivotal_round,
    plan_mix,
)
from tests.llm.brute_force import split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus, load_texts


def compute_capped_targets(sizes):
    """Compute per-source targets for cycling weights 5, 2 and 1, iteratively capping each at 3x its source size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            over_cap := [
                source
                for source in weights
                if scale * weights[source] > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets[over_cap[0]] = 3 * sizes[over_cap[0]]
        del weights[over_cap[0]]


def assert_on_target(plan):
    rows_by_source = {
        row.source: [other for other in plan if other.source == row.source]
        for row in plan
    }
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == pytest.approx(
        compute_capped_targets(sizes)
    )
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in plan)
    assert all(
        abs(row.copies - row.target / row.source_size) < 1 for row in plan if row.size
    )


def test_pivotal_rounding_preserves_total_and_expected_values():
    rng = np.random.default_rng(0)
    sizes = [90, 40, 40, 7, 3, 1]
    probabilities = [0.3, 0.5, 0.5, 0.9, 0.05, 0.6]
    outcomes = np.array(
        [pivotal_round(sizes, probabilities, rng.random(6)) for _ in range(20_000)]
    )
    assert (((outcomes > 0) & (outcomes < 1)).sum(axis=1) <= 1).all()
    np.testing.assert_allclose(outcomes @ sizes, np.dot(sizes, probabilities))
    np.testing.assert_allclose(outcomes.mean(axis=0), probabilities, atol=0.015)


def test_deep_tree_meets_targets_and_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(1)
    sources = rng.choice(
        ["hot", "Rare", "é", "b", None], 900, p=[0.6, 0.01, 0.09, 0.2, 0.1]
    )
    rows = [
        (doc_id, "w " * rng.integers(30), None, source)
        for doc_id, source in enumerate(sources)
    ]
    baseline, repartitioned, reseeded = (
        sorted(
            plan_mix(
                create_corpus(spark, input_rows, num_partitions),
                cycling_weights([5, 2, 1]),
                seed=seed,
                node_rows=9,
            ).collect()
        )
        for input_rows, num_partitions, seed in (
            (rows, 2, 0),
            (rows[::-1], 5, 0),
            (rows, 2, 1),
        )
    )
    assert baseline == repartitioned != reseeded
    assert [row.doc_id for row in baseline] == list(range(900))
    assert_on_target(baseline)


def test_plan_includes_all_edge_case_rows(spark):
    rows = [
        (doc_id, text, None, ["a", None][doc_id % 2] if split_words(text) else "blank")
        for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    rows += [rows[8], (None, "no id", None, "a")]
    plan = plan_mix(create_corpus(spark, rows), cycling_weights([5, 2, 1])).collect()
    assert sorted(row.size for row in plan) == sorted(
        len(split_words(row[1])) for row in rows
    )
    assert_on_target(plan)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]], ids=len)
def test_samples_nothing_from_empty_or_blank_corpus(spark, rows):
    plan = plan_mix(create_corpus(spark, rows), cycling_weights([5, 2, 1])).collect()
    assert [(row.target, row.taken) for row in plan] == [(0, 0)] * len(rows)


def test_named_weights_downsample_and_upsample_sources(spark):
    docs_df = create_corpus(
        spark, [(doc_id, "two words", None, "abc"[doc_id % 3]) for doc_id in range(60)]
    )
    mixed_df = apply_mix(
        docs_df, plan_mix(docs_df, named_weights({"a": 5, "b": 1}), share=0.5)
    )
    assert mixed_df.columns == docs_df.columns
    assert dict(mixed_df.select("source").groupBy("source").count().collect()) == {
        "a": 25,
        "b": 5,
    }


def test_source_mix_meets_targets_on_sample_data(spark, sample):
    plan = queries.source_mix(spark, sample).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(split_words(text)) for doc_id, text in load_texts(sample).items()
    }
    assert_on_target(plan)
