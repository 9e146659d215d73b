"""Column role inference, type coercion and missing-value handling."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType

from brakesight.functions.formats import percentage
from brakesight.functions.sql_text import aliased_exprs, quoted
from brakesight.functions.values import MISSING_TOKENS, null_if_missing, to_number
from brakesight.operators.cells import complete_column_stats, reading_cells, text_cells
from brakesight.operators.ordering import with_row_number

NUMERIC = "numeric"
BINARY = "binary"
CATEGORICAL = "categorical"

_COUNTS = {
    "n_rows": "count(*)",
    "n_present": "count(value)",
    "n_numbers": "count(number)",
    "n_flags": "count_if(number = 0 OR number = 1)",
}


def split_columns_by_type(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split ``columns`` into string columns and numeric or boolean columns.

    Raises TypeError for other types, such as dates and nested values, which are neither readings nor categories.
    """
    types = {field.name: field.dataType for field in df.schema}
    string_columns = [name for name in columns if isinstance(types[name], StringType)]
    numeric_columns = [
        name for name in columns if isinstance(types[name], NumericType | BooleanType)
    ]
    if unsupported := set(columns).difference(string_columns, numeric_columns):
        raise TypeError(
            f"Columns that hold neither text nor numbers: {', '.join(sorted(unsupported))}"
        )
    return string_columns, numeric_columns


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with the given SQL expressions, preserving column order."""
    if not expressions:
        return df
    return df.selectExpr(
        *[
            f"{expressions.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        ]
    )


def normalise_missing(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null in the given string columns."""
    return replace_columns(
        df, {name: null_if_missing(quoted(name), tokens) for name in columns}
    )


def coerce_to_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the string columns in ``columns`` to double. Non-numeric values become null."""
    string_columns, _ = split_columns_by_type(df, columns)
    return replace_columns(
        df, {name: to_number(quoted(name)) for name in string_columns}
    )


def profile_column_roles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``n_present``, ``n_numbers`` and the ``role`` inferred from all values of each ``column``.

    A column is categorical if any non-missing value is not a number, binary if it contains only zeros and ones
    (or no values at all), and numeric otherwise.
    """
    string_columns, numeric_columns = split_columns_by_type(df, columns)
    count_dfs = []
    if string_columns:
        count_dfs.append(
            _aggregate_counts(
                text_cells(df, string_columns), to_number("value"), first_column=0
            )
        )
    if numeric_columns or not string_columns:
        count_dfs.append(
            _aggregate_counts(
                reading_cells(df, numeric_columns),
                "value",
                first_column=len(string_columns),
            )
        )
    role = f"""CASE WHEN n_numbers < n_present THEN '{CATEGORICAL}'
        WHEN n_flags = n_numbers THEN '{BINARY}' ELSE '{NUMERIC}' END"""
    counts = complete_column_stats(
        reduce(DataFrame.union, count_dfs),
        string_columns + numeric_columns,
        list(_COUNTS),
    )
    return counts.select("*", *aliased_exprs(role=role)).drop("n_flags")


def _aggregate_counts(
    cells: DataFrame, number_expr: str, first_column: int
) -> DataFrame:
    parsed = cells.selectExpr(
        f"column_no + {first_column} AS column_no", "value", f"{number_expr} AS number"
    )
    return parsed.groupBy("column_no").agg(*aliased_exprs(**_COUNTS))


def with_inferred_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given string columns to double if they contain only numbers, leaving categorical ones as strings."""
    string_columns, _ = split_columns_by_type(df, columns)
    roles = profile_column_roles(df, string_columns).collect() if string_columns else []
    return coerce_to_numbers(
        df, [row.column for row in roles if row.role != CATEGORICAL]
    )


def summarise_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``n_missing``, ``missing_pct`` and ``position`` (most missing first) per ``column``."""
    missing_exprs = aliased_exprs(
        n_missing="n_rows - n_present",
        missing_pct=percentage("n_rows - n_present", "n_rows"),
    )
    return with_row_number(
        profile_column_roles(df, columns).select("column", "n_rows", *missing_exprs),
        ["n_missing DESC", "column"],
    )
