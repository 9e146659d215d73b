"""Null-safe joins and join strategy hints based on known row counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from brakesight.functions.sql_text import quoted

# Maximum row count for broadcasting a narrow DataFrame.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``n_rows`` is within the limit; otherwise let Spark shuffle and handle skew."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that Spark shuffles both sides regardless of their estimated size.

    Spark assumes one element per array, so it greatly underestimates the size of a wide table packed into arrays.
    """
    return df.hint("merge")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    # Plain equality is equivalent for non-nullable keys and lets Spark use its faster hash table for integer keys.
    operators = {key: "<=>" if right.schema[key].nullable else "=" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} {operators[key]} {quoted(alias)}"
        for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )
