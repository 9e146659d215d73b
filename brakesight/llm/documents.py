"""Helpers shared by the corpus operators: the word pattern, deduplication by id and deterministic sampling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from brakesight.operators.joins import broadcast_if_small
from brakesight.operators.ordering import first_per_group
from brakesight.sources.workspace import materialise

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_NARROW_ROWS_PER_TASK = 100_000


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def uniform_draw(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across reruns and task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a narrow DataFrame, coalesce its partitions to suit its size, and return it with its row count."""
    checkpointed_df = materialise(df)
    n_rows = checkpointed_df.count()
    return checkpointed_df.coalesce(n_rows // _NARROW_ROWS_PER_TASK + 1), n_rows


def semi_join(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the rows with a null-safe key match in ``keys_df``, which is counted first and so is read twice."""
    return _filter_by_keys(df, keys_df, join_keys, "left_semi")


def anti_join(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the rows with no null-safe key match in ``keys_df``. Complement of :func:`semi_join`."""
    return _filter_by_keys(df, keys_df, join_keys, "left_anti")


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    renamed_df = keys_df.select(
        *[col(key).alias(f"_listed_{key}") for key in join_keys]
    )
    join_conditions = [
        col(key).eqNullSafe(renamed_df[f"_listed_{key}"]) for key in join_keys
    ]
    return df.join(
        broadcast_if_small(renamed_df, renamed_df.count()), join_conditions, how
    )


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the first row for each id, ordering by all columns.

    Only rows with duplicate ids are sorted.
    """
    valid_df = df.filter("doc_id IS NOT NULL")
    dup_ids_df, n_dup_ids = checkpoint_and_count(
        valid_df.groupBy("doc_id").count().filter("count > 1")
    )
    if not n_dup_ids:
        return valid_df
    return anti_join(valid_df, dup_ids_df).unionByName(
        first_per_group(semi_join(valid_df, dup_ids_df), ["doc_id"], df.columns)
    )
