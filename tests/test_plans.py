"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from brakesight.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from brakesight.operators.merging import get_latest_verdicts
from brakesight.operators.summary import summarise
from brakesight.plans import evaluation
from brakesight.sources.tables import read_readouts, read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", fields)
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_cost_curve_uses_single_scan_with_column_pruning_and_filter_pushdown(
    spark, sample, plan_of
):
    plan = plan_of(evaluation.cost_curve(spark, sample))
    assert get_scanned_columns(plan) == [["model_name", "score", "label"]]
    assert re.search(r"PushedFilters: .*In\(label.*LessThanOrEqual\(score", plan)
    assert "Join" not in plan


def test_summary_reads_each_sensor_once_in_vectorised_scans_and_shuffles_only_aggregates(
    spark, sample, plan_of
):
    readouts_df, sensors = read_readouts(spark, sample, "previous")
    plan = plan_of(summarise(readouts_df, sensors))
    assert [
        name for scan_columns in get_scanned_columns(plan) for name in scan_columns
    ] == sensors
    assert "Batched: false" not in plan
    plan_nodes = re.findall(r"\(\d+\) (Exchange|HashAggregate)", plan)
    assert (
        plan_nodes[:3] == ["HashAggregate", "Exchange", "HashAggregate"]
        and plan_nodes.count("Exchange") == 2
    )


def test_latest_verdicts_apply_window_group_limit_before_shuffle(
    spark, sample, plan_of
):
    plan = plan_of(
        get_latest_verdicts(read_table(spark, sample, "workshop_findings")), "simple"
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_broadcasts_only_when_row_count_is_within_threshold(spark, plan_of):
    assert "broadcast" in plan_of(broadcast_if_small(spark.range(5), 5), "extended")
    assert "broadcast" not in plan_of(
        broadcast_if_small(spark.range(5), MAX_BROADCAST_ROWS + 1), "extended"
    )
