"""Training corpus pipeline: filter by quality, remove near duplicates and repeated passages, mix sources and tokenise.

Every stage takes a session, the previous stage's output and the data folder. All but the last return the
``documents`` schema; extra columns are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from brakesight.llm.byte_bpe import Vocabulary, encode_texts
from brakesight.llm.documents import DOCUMENT_COLUMNS, deduplicate_by_id, anti_join
from brakesight.llm.jaccard_join import near_duplicate_groups
from brakesight.llm.mixing import apply_mix, cycling_weights, plan_mix
from brakesight.llm.quality import score_quality
from brakesight.llm.queries import RANK_FILE, SOURCE_WEIGHTS, resolve_tokenizer_path
from brakesight.llm.repeats import remove_repeats
from brakesight.sources.tables import read_table
from brakesight.sources.workspace import materialise, resolve_output_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Rows with a null id are also dropped. For duplicate ids, only the first row is evaluated and can be kept.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return anti_join(docs, score_quality(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts without words are all kept.

    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return anti_join(
        docs, materialise(near_duplicate_groups(docs).filter("doc_id != component_id"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, on character boundaries, and drop documents this leaves empty.

    Null texts are kept as empty strings. Rows with a null or duplicate id are also kept.
    """
    deduplicated_df = remove_repeats(
        docs, keep=["lang", "source"], whole_characters=True
    )
    remaining_df = deduplicated_df.filter("length(kept) > 0 OR n_bytes = 0").selectExpr(
        "*", "string(kept) AS text"
    )
    return remaining_df.selectExpr("*", "bigint(length(text)) AS n_chars").select(
        *DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Upsampled copies keep their id.

    Input rows are deduplicated by id, and those with no words or a null id are dropped.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return apply_mix(docs, plan_mix(docs, cycling_weights(SOURCE_WEIGHTS)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its byte-level BPE ``ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded_df = encode_texts(
        docs,
        Vocabulary.load(spark, resolve_tokenizer_path(RANK_FILE)),
        keep=["doc_id", "lang", "source"],
    )
    return encoded_df.selectExpr("*", "bigint(size(ids)) AS n_tokens")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to a new Parquet folder and read back."""
    folder = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
