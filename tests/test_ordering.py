"""Tests that range-partitioned windows match standard windows while splitting skewed groups across tasks."""

import numpy as np
import pytest

from brakesight.operators import ordering
from tests.support import assert_same_rows, create_partitioned_df


@pytest.fixture(scope="module")
def rows(spark):
    rng, n = np.random.default_rng(7), 6000
    groups = rng.choice(np.array(["hot"] * 20 + [None] * 5 + list("abcde"), object), n)
    return create_partitioned_df(
        spark,
        {"team": groups, "turn": rng.permutation(n), "score": rng.integers(9, size=n)},
    )


def test_skewed_group_is_split_across_partitions(rows):
    partition_sizes = (
        ordering._range_partition(rows, ["team"], ["turn"])
        .groupBy("_slice")
        .count()
        .toPandas()["count"]
    )
    assert partition_sizes.max() < partition_sizes.sum() / 3


def test_running_totals_match_standard_window(rows):
    expected_df = rows.selectExpr(
        "*",
        "sum(score) OVER (PARTITION BY team ORDER BY turn DESC) AS running_score",
        "sum(score) OVER (PARTITION BY team) AS total_score",
    )
    assert_same_rows(
        ordering.with_running_totals(rows, ["team"], ["turn DESC"], ["score"]),
        expected_df,
    )


def test_lag_matches_standard_window(rows):
    expected_df = rows.selectExpr(
        "*", "lag(score) OVER (PARTITION BY team ORDER BY turn) AS previous_score"
    )
    assert_same_rows(
        ordering.with_lag(rows, ["team"], ["turn"], ["score"]), expected_df
    )


def test_row_number_matches_standard_window(rows):
    order_by = ["score DESC", "turn"]
    numbered_df = ordering.with_row_number(rows, order_by, ["team"])
    expected_df = numbered_df.withColumn(
        "position", numbered_df.position.cast("bigint")
    )
    assert_same_rows(
        ordering.with_distributed_row_number(rows, ["team"], order_by), expected_df
    )
