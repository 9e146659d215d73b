"""Tests for held-out accuracy and prediction invariance of the language and toxicity classifiers."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from brakesight.llm import queries
from brakesight.llm.language_id import identify_languages, train_language_model
from brakesight.llm.subwords import Subwords
from brakesight.llm.toxicity import score_toxicity, train_toxicity_model
from brakesight.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus, prose
from tests.support import (
    assert_same_rows,
    append_table_files,
    load_table,
    roc_auc,
    get_sample_folder,
)

EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS.items(),
    (11, "12 + 3 = 15 🙂"),
    (12, "Это совсем другой язык"),
    (None, "no id"),
    (1, "one"),
]


def get_fold_mask(table, n_folds, fold):
    return np.array(
        [
            zlib.crc32(str(doc_id).encode()) % n_folds == fold
            for doc_id in table["doc_id"].to_pylist()
        ]
    )


def with_column(table, name, values):
    return table.set_column(
        table.column_names.index(name), name, pa.array(values, table[name].type)
    )


def test_subwords_ignore_case_punctuation_and_adjacent_texts():
    subwords = Subwords(
        pa.array(["abé xy abé", None, "XY\nABÉ  Abé", "x-y", "x+y"]), (2, 4), 20
    )
    text_indices, buckets, counts = subwords.occurrences()
    bags = [
        dict(zip(buckets[text_indices == i], counts[text_indices == i], strict=True))
        for i in range(5)
    ]
    assert (
        subwords.counts().tolist()
        == [sum(bag.values()) for bag in bags]
        == [16, 0, 16, 6, 6]
    )
    assert bags[0] == bags[2] and bags[3] == bags[4]
    weights = np.arange(2**20)
    assert subwords.sums(weights).tolist() == [
        sum(bucket * count for bucket, count in bag.items()) for bag in bags
    ]


def test_language_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    docs = load_table(sample, "documents")
    predictions = queries.language_predictions(spark, sample).toArrow()
    joined = docs.to_pandas().merge(predictions.to_pandas())
    assert joined.held_out.tolist() == get_fold_mask(docs, 3, 1).tolist()
    held_out = joined[joined.held_out]
    assert (held_out.lang == held_out.lang_pred).mean() > 0.99
    assert held_out.score.mean() == pytest.approx(
        (held_out.lang == held_out.lang_pred).mean(), abs=0.02
    )
    assert held_out.rejected.mean() < 0.05

    masked_docs = with_column(
        docs, "lang", np.where(get_fold_mask(docs, 3, 1), "xx", docs["lang"].to_numpy())
    )
    assert_same_rows(
        queries.language_predictions(
            spark, append_table_files(tmp_path, documents=masked_docs[::-1])
        ),
        predictions,
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_are_rejected(
    spark, sample
):
    model = train_language_model(
        read_table(spark, sample, "documents"), max_examples=400
    )
    predictions = identify_languages(
        create_corpus(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        -(2**63),
        -5,
        0,
        11,
        2**40,
    }
    assert all(
        row.rejected
        for row in predictions
        if row.lang_pred == "und" or row.doc_id == 12
    )
    assert identify_languages(create_corpus(spark, []), model).collect() == []

    tiled_model = replace(
        model, languages=model.languages * 5, weights=np.tile(model.weights, 5)
    )
    texts = pa.array([EDGE_CASE_TEXTS[4], EDGE_CASE_TEXTS[5]])
    np.testing.assert_allclose(
        tiled_model.logits(texts), np.tile(model.logits(texts), 5), atol=1e-4
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], "und"),
        ([(1, "text", None), (2, None, "en")], "und"),
        ([(1, "ja", "de")], "de"),
    ],
)
def test_language_model_trains_on_empty_or_minimal_data(spark, rows, expected):
    model = train_language_model(create_corpus(spark, rows))
    assert (
        identify_languages(create_corpus(spark, {1: "text"}), model).first().lang_pred
        == expected
    )


def test_toxicity_model_has_high_held_out_recall_and_low_false_positive_rate(spark):
    data_dir = get_sample_folder("sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).toPandas()
    assert (
        len(scored) == len(load_table(data_dir, "documents"))
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    held_out = scored[scored.held_out].merge(load_table(data_dir, "labels").to_pandas())
    assert roc_auc(held_out.toxic, held_out.score) > 0.93
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01


def test_toxicity_model_is_robust_to_heavily_duplicated_long_toxic_text(
    spark, tmp_path
):
    docs, labels = (
        load_table(get_sample_folder("sf0.1"), name) for name in ("documents", "labels")
    )
    train_docs = (
        docs.filter(~get_fold_mask(docs, 5, 0)).to_pandas().merge(labels.to_pandas())
    )
    duplicated_id = (
        train_docs[(train_docs.toxic == 1) & (train_docs.n_chars > 10_000)]
        .nsmallest(1, "n_chars")
        .doc_id.item()
    )
    new_ids = 10**9 + np.arange(len(docs) // 2)

    def append_duplicates(table, ids):
        duplicates = table.take(
            [table["doc_id"].to_pylist().index(duplicated_id)] * len(ids)
        )
        return pa.concat_tables([table, with_column(duplicates, "doc_id", ids)])

    skewed_dir = append_table_files(
        tmp_path,
        documents=append_duplicates(docs, new_ids),
        labels=append_duplicates(labels, new_ids[::2]),
    )
    held_out = (
        queries.toxicity_scores(spark, skewed_dir)
        .where("held_out")
        .toPandas()
        .merge(labels.to_pandas())
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01


def test_toxicity_markers_are_not_truncated(spark):
    # The insults are synthetic strings of random letters.
    insults = [
        "".join(random.Random(seed).choices("bcdfghjklmnpqrstvwxz", k=10))
        for seed in range(2400)
    ]
    toxic_df = create_corpus(
        spark,
        {
            doc_id: " ".join([prose(doc_id, 20), *insults[doc_id % 4 :: 4]])
            for doc_id in range(24)
        },
    )
    model = train_toxicity_model(
        toxic_df,
        create_corpus(spark, {doc_id: prose(doc_id, 60) for doc_id in range(200)}),
        0.05,
    )
    assert len(model.markers) > 2**15
    assert (
        np.isin(
            Subwords(pa.array(insults), (4, 6, 8), 22).occurrences()[1], model.markers
        ).mean()
        > 0.99
    )
    assert all(row.score >= 0.5 for row in score_toxicity(toxic_df, model).collect())


def test_held_out_toxicity_labels_do_not_affect_scores(spark, sample, tmp_path):
    labels = load_table(sample, "labels")
    flipped_labels = with_column(
        labels, "toxic", labels["toxic"].to_numpy() ^ get_fold_mask(labels, 5, 0)
    )
    modified_dir = append_table_files(
        tmp_path, documents=load_table(sample, "documents")[::-1], labels=flipped_labels
    )
    assert_same_rows(
        queries.toxicity_scores(spark, modified_dir),
        queries.toxicity_scores(spark, sample),
    )


def test_detects_toxic_texts_in_unlabelled_data(spark):
    # The insults are synthetic.
    def make_toxic_text(seed):
        return " ".join(
            [
                prose(seed, 60),
                *random.Random(seed).choices(["zzgrub", "xxwump", "qqdolt"], k=3),
            ]
        )

    unlabelled_df = create_corpus(
        spark,
        {
            doc_id: make_toxic_text(doc_id) if doc_id % 5 < 2 else prose(doc_id, 63)
            for doc_id in range(400)
        },
    )
    model = train_toxicity_model(
        create_corpus(
            spark, {doc_id: make_toxic_text(doc_id) for doc_id in range(400, 500)}
        ),
        unlabelled_df,
        0.4,
    )
    scored = score_toxicity(unlabelled_df, model).collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 5 < 2) for row in scored]) > 0.98
    )
    scored_edge_cases = score_toxicity(
        create_corpus(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert len(scored_edge_cases) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.5 for row in scored_edge_cases
    )


@pytest.mark.parametrize(
    ("toxic", "unlabelled"),
    [([], EDGE_CASE_ROWS), (EDGE_CASE_ROWS, []), ([], [])],
    ids=len,
)
def test_toxicity_score_falls_back_to_prior_without_examples(spark, toxic, unlabelled):
    model = train_toxicity_model(
        create_corpus(spark, toxic), create_corpus(spark, unlabelled), 0.1
    )
    scores = [
        row.score
        for row in score_toxicity(
            create_corpus(spark, unlabelled + toxic), model
        ).collect()
    ]
    assert scores == pytest.approx([0.1] * len(unlabelled + toxic))
