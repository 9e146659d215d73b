"""Helpers that render identifiers, literals and window clauses as Spark SQL strings."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Escape the dollar sign because Spark substitutes ${setting} variables even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can safely contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Render a Python value as a SQL literal. Floats become doubles with no loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, int):
        return str(value)
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def is_in(expression: str, values: Iterable[str | int | float]) -> str:
    """Build an ``IN`` predicate that tests an expression against literal values."""
    return f"({expression} IN ({', '.join(map(literal, values))}))"


def typed_array(expressions: Iterable[str], element_type: str = "double") -> str:
    """Build an array expression that keeps its element type even when empty."""
    return f"CAST(array({', '.join(expressions)}) AS array<{element_type}>)"


def lookup(values: Iterable, index: str, element_type: str = "double") -> str:
    """Build a zero-based ``values[index]`` lookup, embedding the values in the query plan as literals."""
    return f"{typed_array(map(literal, values), element_type)}[{index}]"


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a window ``OVER`` clause from partition columns and sort expressions such as 'score DESC'."""
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, partition_by))}" if partition_by else ""
    )
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
