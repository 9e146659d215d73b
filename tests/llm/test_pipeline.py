"""Tests that validate each pipeline stage against the output of the previous stage."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from brakesight.llm.byte_bpe import BpeCodec, Vocabulary
from brakesight.llm.chat import format_conversations
from brakesight.llm.documents import DOCUMENT_COLUMNS
from brakesight.llm.quality import measure_texts
from brakesight.llm.queries import RANK_FILE, quality_verdicts, resolve_tokenizer_path
from brakesight.llm.syncmers import fingerprint_documents
from brakesight.sources.tables import read_table
from tests.llm.brute_force import (
    find_connected_components,
    remove_repeated_spans,
    split_words,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus
from tests.llm.test_mixing import compute_capped_targets


def get_texts_by_id(table):
    return {row["doc_id"]: row["text"] for row in table.to_pylist()}


def test_each_stage_processes_full_output_of_previous_stage(spark, sample, tmp_path):
    result_df = corpus_pipeline.run(spark, sample, str(tmp_path))
    filtered, deduplicated, trimmed, mixed, encoded = (
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        tuple(table.column_names) == DOCUMENT_COLUMNS
        for table in (filtered, deduplicated, trimmed, mixed)
    )
    assert set(get_texts_by_id(filtered)) == {
        row.doc_id for row in quality_verdicts(spark, sample).where("kept").collect()
    }
    assert set(get_texts_by_id(deduplicated)) == {
        component
        for _, component in find_connected_components(
            get_texts_by_id(filtered)
        ).values()
    }

    remaining_texts = {
        doc_id: remaining.decode(errors="ignore")
        for doc_id, (_, remaining) in remove_repeated_spans(
            get_texts_by_id(deduplicated)
        ).items()
    }
    assert (
        get_texts_by_id(trimmed)
        == {doc_id: text for doc_id, text in remaining_texts.items() if text}
        != get_texts_by_id(deduplicated)
    )
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed.to_pylist())

    source_word_counts = Counter()
    mixed_word_counts = Counter()
    for word_counts, table in (
        (source_word_counts, trimmed),
        (mixed_word_counts, mixed),
    ):
        for row in table.to_pylist():
            word_counts[row["source"]] += len(split_words(row["text"]))
    max_doc_words = max(
        len(split_words(text)) for text in get_texts_by_id(trimmed).values()
    )
    assert mixed_word_counts == pytest.approx(
        compute_capped_targets(source_word_counts), abs=max_doc_words / 2
    )

    codec = BpeCodec(Vocabulary.load(spark, resolve_tokenizer_path(RANK_FILE)))
    decoded = [
        text.decode()
        for text in codec.decode(
            encoded.sort_by("doc_id")["ids"].combine_chunks()
        ).to_pylist()
    ]
    assert decoded == mixed.sort_by("doc_id")["text"].to_pylist()
    assert result_df.count() == len(mixed)


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.filter_by_quality, [5, 6, 10]),
        (corpus_pipeline.drop_near_duplicates, [-5, 5, 10, 2**40]),
        (corpus_pipeline.cut_repeated_passages, [-5, 5, 5, 10, 2**40]),
        (corpus_pipeline.mix_sources, [5, 6, 10]),
        (corpus_pipeline.encode_tokens, [-5, 5, 5, 6, 10, 2**40, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, stage, expected):
    rows = [
        (doc_id, EDGE_CASE_TEXTS.get(doc_id, EDGE_CASE_TEXTS[5]))
        for doc_id in (-5, 5, 5, 6, 10, 2**40, None)
    ]
    assert Counter(
        row.doc_id for row in stage(spark, create_corpus(spark, rows), "").collect()
    ) == Counter(expected)
    assert stage(spark, create_corpus(spark, []), "").collect() == []


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (measure_texts, "documents"),
        (fingerprint_documents, "documents"),
        (format_conversations, "conversations"),
    ],
)
def test_native_expression_operators_use_no_python_udfs(
    spark, sample, capsys, operator, table
):
    operator(read_table(spark, sample, table)).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
