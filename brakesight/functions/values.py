"""SQL expressions for missing values, number parsing and numeric transforms."""

import sys
from collections.abc import Sequence

from brakesight.functions.sql_text import literal, is_in

# Strings that represent a missing value in stored tables. Matched case-sensitively against the whole value.
MISSING_TOKENS = ("", "na", "NA")

# Strings that represent a missing value in CSV files, matched against the whole field: the tokens above, plus
# those written by spreadsheets and DataFrame libraries.
CSV_MISSING_TOKENS = (
    *MISSING_TOKENS,
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches an ASCII decimal or infinity with an optional sign and surrounding ASCII whitespace. A plain cast would also
# accept '2.5f', '0x1p3' and 'nan'. Possessive quantifiers keep matching linear in time on long runs of digits.
NUMBER_PATTERN = r"\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:infinity|inf))\s*+\z"


def null_if_missing(text: str, tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Replace missing-value tokens with null, leaving other strings unchanged."""
    return f"if({is_in(text, tokens)}, NULL, {text})"


def is_number(text: str) -> str:
    """Return a predicate that is true when the entire string is a valid number."""
    return f"({text} RLIKE {literal(NUMBER_PATTERN)})"


def to_number(text: str) -> str:
    """Parse a string as a double, or null if it is not numeric. Never returns NaN or raises an error."""
    return f"if({is_number(text)}, try_cast({text} AS double), NULL)"


def is_finite(value: str) -> str:
    """Return a predicate that excludes infinities and NaN. Relies on Spark ordering NaN above every number."""
    return f"abs({value}) <= {literal(sys.float_info.max)}"


def finite_or_default(value: str, default: str = "NULL") -> str:
    """Return the value if it is finite, otherwise ``default``. NaN and infinities are treated as missing."""
    return f"if({is_finite(value)}, {value}, {default})"


def signed_log(value: str) -> str:
    """Apply a sign-preserving log1p transform to compress long-tailed counter values."""
    return f"signum({value}) * log1p(abs({value}))"


def array_count_if(array: str, condition: str) -> str:
    """Count the array elements that satisfy ``condition``, which refers to each element as ``item``."""
    return f"size(filter({array}, item -> {condition}))"


def round_to_bits(value: str, bits: int) -> str:
    """Round to ``bits`` significant binary digits using Veltkamp splitting.

    The result is monotonically non-decreasing, so it can serve as a log-scale bin key. It does not require the
    data's range and takes only three arithmetic operations.
    """
    scaled = f"({value} * {literal(float(2 ** (53 - bits) + 1))})"
    return f"if({is_finite(scaled)}, {scaled} - ({scaled} - {value}), {scaled})"
