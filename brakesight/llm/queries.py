"""Queries that run each corpus operator on a full table and return per-document digests to validate or compare runs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from brakesight.llm.byte_bpe import Vocabulary, encode_texts
from brakesight.llm.documents import semi_join
from brakesight.llm.jaccard_join import link_counts
from brakesight.llm.language_id import identify_languages, train_language_model
from brakesight.llm.mixing import cycling_weights, plan_mix
from brakesight.llm.quality import score_quality
from brakesight.llm.repeats import remove_repeats
from brakesight.llm.token_shards import (
    read_token_shards,
    with_stream_offsets,
    write_token_shards,
)
from brakesight.llm.toxicity import (
    score_toxicity,
    estimate_toxic_prior,
    train_toxicity_model,
)
from brakesight.sources.tables import read_table
from brakesight.sources.workspace import resolve_output_folder

SOURCE_WEIGHTS = (5, 2, 1)
SHARD_TOKENIZER = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path in ``tokenizer_dir``, defaulting to the local directory in ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def token_shard_digests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Simple-8b token shards, read them back, and return each document's offset and checksum."""
    shard_dir = resolve_output_folder(spark, output_dir, "token_shards")
    write_token_shards(
        read_table(spark, data_dir, "documents"),
        shard_dir,
        resolve_tokenizer_path(SHARD_TOKENIZER, tokenizer_dir),
    )
    digests_df = (
        read_token_shards(spark, shard_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return with_stream_offsets(digests_df).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked, directly or transitively, by a five-word shingle Jaccard similarity of at least 0.8.

    ``n_links`` is the number of other documents that each one matches directly at that threshold.
    """
    return link_counts(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with source weights cycling through 5, 2 and 1, and up to three copies per document."""
    plan_df = plan_mix(
        read_table(spark, data_dir, "documents"), cycling_weights(SOURCE_WEIGHTS)
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the documents from training.

    Non-toxic labels are used only to estimate the class prior, the fraction of distinct texts that are toxic.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    prior = estimate_toxic_prior(docs, labels_df)
    model = train_toxicity_model(
        semi_join(docs, labels_df.filter("toxic = 1")), docs.filter(~is_held_out), prior
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and decide whether to keep it from the rules' weighted votes."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = score_quality(read_table(spark, data_dir, "documents"))
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "p_quality")


def repeat_removal_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50 bytes or more that occur in an earlier document, and report how much was removed."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.length) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def bpe_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning a digest of each step."""
    vocabulary = Vocabulary.load(
        spark, resolve_tokenizer_path(RANK_FILE, tokenizer_dir)
    )
    return encode_texts(
        read_table(spark, data_dir, "documents"), vocabulary, decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
