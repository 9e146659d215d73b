"""Binary label encoding for a readout's class column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from brakesight.functions.sql_text import literal, is_in, quoted
from brakesight.functions.values import MISSING_TOKENS

POSITIVE_CLASS = "pos"


def has_label(column: str = "class") -> str:
    """Return a predicate that is true when the class is neither null nor a missing-value token."""
    return f"({quoted(column)} IS NOT NULL AND NOT {is_in(quoted(column), MISSING_TOKENS)})"


def encode_label(column: str = "class", positive_class: str = POSITIVE_CLASS) -> str:
    """Encode an exact match of ``positive_class`` as 1, any other class as 0 and a missing class as null."""
    return f"if({has_label(column)}, int({quoted(column)} = {literal(positive_class)}), NULL)"


def get_labelled_rows(
    df: DataFrame, column: str = "class", positive_class: str = POSITIVE_CLASS
) -> DataFrame:
    """Drop rows with a missing class and add the binary ``label`` column."""
    return df.filter(has_label(column)).withColumn(
        "label", expr(encode_label(column, positive_class))
    )


def label_weight(positive_weight: float) -> str:
    """Return the sample weight expression: ``positive_weight`` for label 1, otherwise 1."""
    return f"if(label = 1, {literal(float(positive_weight))}, 1D)"
