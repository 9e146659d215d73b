"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import load_table

# Intermediate and output column names of the operators, which may collide with input columns.
CONFLICTING_COLUMNS = (
    "size count score kept ids removed n_bytes shard start component_id n_words words lines target copies taken chance "
    "node draw place label position part row fingerprint _group _id _copies _listed_doc_id"
).split()

_SYLLABLES = "an bel cor da en fi gor ha is jo ka lu mer no op pra qui ro sta tu ul ve wo".split()


def prose(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.08) for word in words)


EDGE_CASE_TEXTS = {
    -(2**63): None,
    -5: "",
    0: " \t\r\n\x0b\x0c ",
    1: "one",
    2: "ONE",
    3: "no\u00a0break\u2003wide  space \u3000 \x1c\x85 é É ß 漢字かな 🙂🙂 \x00 nul",
    4: "it's 'll I'M don't  \n\n  x\n12,345.6 <|endoftext|> a&b|c #$%*<>   ",
    5: prose(1, 80),
    6: prose(1, 80),
    7: "ab " * 400,
    8: "same line\nsame line\n\n\nsame line \nsame line",
    9: " " + "a" * 5000,
    10: prose(2, 30_000),
    2**40: None,
    2**63 - 1: prose(1, 80).upper(),
}


def create_corpus(
    spark: SparkSession,
    rows: Mapping[int, str | None] | Iterable[tuple],
    n_partitions: int = 3,
) -> DataFrame:
    """Create a documents DataFrame from (id, text[, lang, source]) rows and add ``CONFLICTING_COLUMNS``."""
    columns = ("doc_id", "text", "lang", "source")
    schema = pa.schema(
        zip(columns, (pa.int64(), pa.string(), pa.string(), pa.string()), strict=True)
    )
    records = [
        dict(zip(columns, row, strict=False))
        for row in (rows.items() if isinstance(rows, Mapping) else rows)
    ]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(
        n_partitions
    )
    extra_columns = {name: lit("clash") for name in CONFLICTING_COLUMNS}
    return docs.withColumns({"n_chars": length("text").cast("bigint"), **extra_columns})


def load_texts(data_dir: str) -> dict[int, str | None]:
    """Load a data folder's document texts, keyed by id."""
    docs = load_table(data_dir, "documents")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist(), strict=True))
