"""Tests for summary statistics, quantiles, densities and imputation, checked against NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from brakesight.operators.quantiles import QUARTILES
from brakesight.operators.summary import profile_columns
from brakesight.plans import cleaning, cleaning_sql
from tests.support import create_partitioned_df, load_table, run_sql


def test_summary_statistics_match_known_values(spark):
    columns = {
        "skewed": [1, 2, 2, 3, 50],
        "constant": [0.1, 0.1, 0.1, None, math.nan],
        "two": [1, 2, None, None, None],
    }
    skewed, constant, two_values = profile_columns(
        create_partitioned_df(spark, columns), list(columns), QUARTILES
    )
    assert (skewed.q25, skewed.median, skewed.q75) == (2, 2, 3)
    assert (skewed.skew, skewed.std) == pytest.approx(
        (2.230011128649644, 21.477895613863105)
    )
    assert (constant.mean, constant.std, constant.skew, constant.n_missing) == (
        0.1,
        0,
        0,
        2,
    )
    assert (two_values.median, two_values.skew) == (1.5, None)


def test_quartiles_are_exact_for_tightly_clustered_values(spark):
    rng, n = np.random.default_rng(0), 6001
    columns = {
        "spread": rng.lognormal(0, 9, n) * rng.choice([-1, 1], n),
        "offset": 1e12 + rng.normal(size=n),
        "last_bits": np.append(
            1 + rng.integers(0, 900, n - 3) * 2.0**-52, [1.003, 1 + 5e-8, 1 + 1e-12]
        ),
        "mostly_zero": np.where(rng.random(n) < 0.6, 0, rng.random(n)),
        "tiny": rng.integers(1, 5000, n) * 5e-324,
    }
    for profile in profile_columns(
        create_partitioned_df(spark, columns), list(columns), QUARTILES
    ):
        expected = np.quantile(columns[profile.column], [0.25, 0.5, 0.75])
        assert [profile.q25, profile.median, profile.q75] == list(expected)


def test_std_and_skew_are_shift_invariant(spark):
    values = np.random.default_rng(1).gamma(2, 8, 3000).round()
    df = create_partitioned_df(spark, {"plain": values, "moved": values + 4e9})
    original, shifted = profile_columns(df, df.columns, QUARTILES)
    assert (shifted.std, shifted.skew) == pytest.approx(
        (original.std, original.skew), rel=1e-6
    )


def test_profile_derives_post_imputation_statistics(spark):
    values = pd.Series([1.0, 4.0, 9.0, math.nan, math.nan])
    filled_profile = profile_columns(
        create_partitioned_df(spark, {"x": values}), ["x"]
    )[0].filled_with(4.0)
    assert (filled_profile.mean, filled_profile.std) == pytest.approx(
        (values.fillna(4).mean(), values.fillna(4).std())
    )


@pytest.mark.parametrize("quantiles", [None, QUARTILES])
@pytest.mark.parametrize("extreme", [1e60, -1e200, 1.7e308])
def test_moments_are_numerically_stable_with_extreme_outlier(spark, extreme, quantiles):
    values = pd.Series([*np.random.default_rng(1).normal(5, 2, 299), extreme])
    columns = {
        "huge": values,
        "tiny": values[:-1].reindex(values.index, fill_value=0) * 1e-250,
    }
    profiles = profile_columns(
        create_partitioned_df(spark, columns), list(columns), quantiles
    )
    for profile, column in zip(profiles, columns.values(), strict=True):
        scale = column.abs().max()
        expected = [
            (column / scale).mean(),
            (column / scale).std(),
            (column / scale).skew(),
        ]
        assert [
            profile.mean / scale,
            profile.std / scale,
            profile.skew,
        ] == pytest.approx(expected)


def load_typed_truck_attributes(data_dir):
    """Load the truck register's attributes, with missing values as NaN and non-categorical columns cast to float."""
    trucks = (
        load_table(data_dir, "trucks")
        .to_pandas()
        .set_index("truck_id")
        .sort_index()
        .drop(columns="depot_id")
    )
    roles = {
        row["column_name"]: row["role"]
        for row in run_sql(cleaning_sql.COLUMN_ROLES, data_dir).to_pylist()
    }
    attributes = trucks.mask(trucks.isin(["", "na", "NA"]))
    numeric_attributes = attributes[
        [name for name in attributes if roles[name] != "categorical"]
    ].astype(float)
    return attributes.assign(
        **numeric_attributes.replace([math.inf, -math.inf], math.nan)
    )


@pytest.mark.runs(job=cleaning.fill_truck_register)
def test_truck_register_imputation_matches_audit(result, data_dir):
    before = load_typed_truck_attributes(data_dir)
    after = result.to_pandas().set_index("truck_id").sort_index()
    for row in run_sql(cleaning_sql.REGISTER_FILL_AUDIT, data_dir).to_pylist():
        name = row["attribute"]
        pd.testing.assert_series_equal(
            after[name], before[name].fillna(row["fill_text"] or row["fill_number"])
        )
