"""Value-level tests for numeric parsing, column role inference, label encoding and formatting."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from brakesight.functions.formats import format_currency
from brakesight.functions.labels import encode_label
from brakesight.functions.sql_text import literal
from brakesight.functions.values import round_to_bits, to_number
from brakesight.operators.roles import profile_column_roles
from tests.support import create_partitioned_df


def evaluate(spark, expression, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_to_number_parses_only_ascii_decimals_and_infinities(spark):
    valid_cases = {
        "1.5": 1.5,
        " 2 ": 2,
        "1e3": 1000,
        "+5": 5,
        ".5": 0.5,
        "8.": 8,
        "\t-INF\n": -math.inf,
        "1e999": math.inf,
    }
    invalid_inputs = [
        "nan",
        "0x10",
        "1_000",
        "1,000",
        "1.5f",
        "1d",
        "True",
        "",
        "٣",
        "1\n2",
        "9" * 50_000 + "x",
        None,
    ]
    actual = evaluate(
        spark, to_number("value"), [*valid_cases, *invalid_inputs], "string"
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_encode_label_requires_exact_match_for_positive_class(spark):
    classes = ["pos", "POS", "pos ", "neg", "N/A", "", "na", "NA", None]
    assert evaluate(spark, encode_label("value"), classes, "string") == [
        1,
        0,
        0,
        0,
        0,
        None,
        None,
        None,
        None,
    ]


def test_format_currency_truncates_towards_zero(spark):
    amounts = [41224.72, 58900.0, -3900.0, -0.5, 7999.99, 7999.9999999999, 3e21, None]
    expected = [
        "$41k",
        "$58k",
        "$-3k",
        "$0k",
        "$7k",
        "$8k",
        "$3000000000000000000k",
        None,
    ]
    assert evaluate(spark, format_currency("value"), amounts, "double") == expected


def test_literals_round_trip_through_sql(spark):
    values = [
        0.1 + 0.2,
        -1e-300,
        5e-324,
        1.7e308,
        -math.inf,
        2**62,
        -7,
        "it's \\ 😀\n",
        "${spark.app.name}",
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_logarithmic_bins_preserve_order(spark):
    values = np.sort(
        np.outer([-1.7, -1.001, -1, 0, 1, 1.001, 1.7], [5e-324, 1, 1e308]), axis=None
    )
    bins = evaluate(
        spark, round_to_bits("value", 8), list(map(float, values)), "double"
    )
    assert bins == sorted(bins)


def test_column_roles_are_inferred_from_all_values(spark):
    columns = {
        "flag": [True, False, None],
        "ones": ["1", "1.0", "na"],
        "unused": ["", "NA", None],
        "money": [Decimal("1.50"), Decimal(0), None],
        "spelled.out": ["1.5", " 2 ", "inf"],
        "spoiled `one`": ["3", "4", "1.5f"],
    }
    roles = {
        row.column: row.role
        for row in profile_column_roles(
            create_partitioned_df(spark, columns), list(columns)
        ).collect()
    }
    assert [roles[name] for name in columns] == ["binary"] * 3 + ["numeric"] * 2 + [
        "categorical"
    ]


def test_role_inference_rejects_date_columns(spark):
    with pytest.raises(TypeError, match="day"):
        profile_column_roles(
            create_partitioned_df(spark, {"day": [date(2025, 1, 1)]}), ["day"]
        )
