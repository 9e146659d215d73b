"""Tests that approximate results stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from brakesight.operators.sketches import (
    estimate_distinct,
    estimate_percentiles,
    frequent_values,
)
from brakesight.plans import estimates
from brakesight.plans.evaluation_sql import MONTHLY_SCORES
from brakesight.plans.shared_sql import build_roc_auc_sql
from tests.support import (
    assert_same_rows,
    load_table,
    get_sensor_readings,
    to_spark_rows,
    run_sql,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_sensor_readings(data_dir, dataset):
    return get_sensor_readings(load_table(data_dir, f"readouts_{dataset}").to_pandas())


def load_truck_attributes(data_dir):
    trucks = (
        load_table(data_dir, "trucks")
        .to_pandas()
        .drop(columns=["truck_id", "depot_id"])
    )
    return trucks.mask(trucks.isin(["", "na", "NA"]))


def assert_rank_is_close(values, row):
    assert row.n == len(values)
    assert (values < row.estimate).sum() <= (row.pct / 100 + 0.001) * row.n + 1
    assert (values <= row.estimate).sum() >= (row.pct / 100 - 0.001) * row.n - 1


def assert_frequent_values_are_found(values, estimated_counts):
    exact_counts = values.value_counts()
    assert set(exact_counts.index[exact_counts >= 0.02 * values.count()]) <= set(
        estimated_counts
    )
    for value, n in estimated_counts.items():
        assert exact_counts[value] >= 0.01 * values.count()
        assert abs(exact_counts[value] - n) <= 0.005 * values.count()


@pytest.mark.runs(job=estimates.approx_sensor_quartiles)
def test_sensor_quartiles(result, data_dir):
    readings = {
        dataset: load_sensor_readings(data_dir, dataset)
        for dataset in ("previous", "present")
    }
    actual = to_spark_rows(result)
    assert len(actual) == 3 * sum(
        table.notna().any().sum() for table in readings.values()
    )
    for row in actual:
        assert_rank_is_close(readings[row.dataset][row.sensor].dropna(), row)


def test_percentile_error_stays_within_bound_across_many_blocks(spark):
    columns = ["id AS rising", "pmod(hash(id), 50000) AS mixed", "id DIV 60000 AS flat"]
    df = spark.range(0, 90_000, 1, 3).selectExpr(*columns)
    values = df.toPandas()
    actual = estimate_percentiles(
        df, df.columns, (0, 1, 50, 99, 100), block_rows=7000
    ).collect()
    assert len(actual) == 15
    for row in actual:
        assert_rank_is_close(values[row.column], row)


@pytest.mark.runs(job=estimates.approx_distinct_values)
def test_distinct_values(result, data_dir):
    tables = {
        "readouts_previous": load_sensor_readings(data_dir, "previous"),
        "trucks": load_truck_attributes(data_dir),
    }
    actual = to_spark_rows(result)
    assert len(actual) == 188
    for row in actual:
        values = tables[row.table_name][row.column_name]
        assert row.n_present == values.count()
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05)


def test_distinct_count_when_cardinality_far_exceeds_sketch_size(spark):
    actual = estimate_distinct(
        spark.range(600_000).selectExpr("id DIV 2 AS half"), ["half"]
    ).first()
    assert (actual.n_distinct, actual.cardinality) == (
        pytest.approx(300_000, rel=0.05),
        "high",
    )


@pytest.mark.runs(job=estimates.approx_frequent_categories)
def test_frequent_categories(result, data_dir):
    actual = to_spark_rows(result)
    for name, values in load_truck_attributes(data_dir).items():
        assert {row.n_present for row in actual if row.attribute == name} <= {
            values.count()
        }
        assert_frequent_values_are_found(
            values, {row.value: row.n_trucks for row in actual if row.attribute == name}
        )


def test_finds_frequent_value_that_is_rare_in_most_blocks(spark):
    tag_expr = "CASE WHEN id < 350 OR pmod(id, 300) = 0 THEN 'bursty' WHEN id < 500 THEN 'rare' ELSE string(id) END AS tag"
    df = spark.range(0, 20_000, 1, 2).selectExpr(tag_expr)
    estimated_counts = {
        row.value: row.n
        for row in frequent_values(df, ["tag"], block_rows=1000).collect()
    }
    assert list(estimated_counts) == ["bursty"]
    assert_frequent_values_are_found(df.toPandas().tag, estimated_counts)


@pytest.mark.runs(job=estimates.approx_spearman_all_sensors)
def test_rank_correlation_of_all_sensors(result, data_dir):
    readings = load_sensor_readings(data_dir, "previous")
    numeric = readings.loc[:, (readings.notna() & ~readings.isin([0, 1])).any()]
    actual = result.to_pandas().sort_values(["sensor_a", "sensor_b"])
    pairs = np.triu_indices(numeric.shape[1], 1)
    non_null = numeric.notna().to_numpy(float)
    exact = numeric.corr("spearman").to_numpy()[pairs]
    np.testing.assert_array_equal(actual.n, (non_null.T @ non_null)[pairs])
    bound_applies = (actual.n >= 200).to_numpy() | np.isnan(exact)
    np.testing.assert_allclose(actual.r[bound_applies], exact[bound_applies], atol=0.03)


@pytest.mark.runs(job=estimates.approx_roc_auc_by_month)
def test_monthly_roc_auc(result, data_dir):
    exact = run_sql(
        f"SELECT * FROM {build_roc_auc_sql('model_name, month_start', MONTHLY_SCORES)}",
        data_dir,
    )
    assert_same_rows(result, exact, tolerance=0.002)
