"""Sensor screening jobs: correlation analysis, redundant feature removal and univariate AUC ranking."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brakesight.functions.labels import get_labelled_rows
from brakesight.operators.cells import complete_column_stats, reading_cells
from brakesight.operators.correlation import (
    SCREENED_COLUMNS,
    STRONG_CORRELATION,
    correlate,
)
from brakesight.operators.distributions import pairwise_histograms
from brakesight.operators.filling import median_fills
from brakesight.operators.ordering import with_row_number
from brakesight.operators.quantiles import MEDIAN
from brakesight.operators.roc import area_under, roc_points
from brakesight.operators.selection import (
    Drop,
    drop_table,
    keep_strategy,
    redundant_columns,
)
from brakesight.operators.summary import (
    ColumnProfile,
    profile_counts,
    select_most_complete,
    profile_columns,
)
from brakesight.session import run_concurrently
from brakesight.sources.store import save_table
from brakesight.sources.tables import read_readouts, create_local_df
from brakesight.sources.workspace import resolve_output_folder

_SENSOR_PAIR_RENAMES = {"column_a": "sensor_a", "column_b": "sensor_b"}


def compute_spearman_matrix(
    spark: SparkSession, data_dir: str, n_sensors: int | None = SCREENED_COLUMNS
) -> DataFrame:
    """Compute the exact Spearman correlation for every ordered pair of the most complete numeric training sensors."""
    correlations = correlate(
        *_select_most_complete_sensors(spark, data_dir, "previous", n_sensors)
    )
    return correlations.matrix(spark).withColumnsRenamed(_SENSOR_PAIR_RENAMES)


def compute_pearson_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between all numeric training sensors, as the lower triangle of a heatmap."""
    correlations = correlate(
        *_select_most_complete_sensors(spark, data_dir, "previous"), "pearson"
    )
    return correlations.lower_triangle(spark).withColumnsRenamed(
        {"column_a": "row_sensor", "column_b": "col_sensor"}
    )


def find_high_correlation_pairs(
    spark: SparkSession,
    data_dir: str,
    threshold: float = STRONG_CORRELATION,
    n_sensors: int | None = SCREENED_COLUMNS,
) -> DataFrame:
    """Find highly correlated pairs among the most complete present-year sensors, ranked per correlation method."""
    present_df, profiles = _select_most_complete_sensors(
        spark, data_dir, "present", n_sensors
    )
    methods = ("pearson", "spearman")
    results = run_concurrently(
        spark, [partial(correlate, present_df, profiles, method) for method in methods]
    )
    rows = [
        (method, position, *pair)
        for method, correlations in zip(methods, results, strict=True)
        for position, pair in enumerate(correlations.strong_pairs(threshold), 1)
    ]
    return create_local_df(
        spark,
        rows,
        "method string, position int, sensor_a string, sensor_b string, r double",
    )


def compute_top_pair_density(
    spark: SparkSession,
    data_dir: str,
    n_pairs: int = 5,
    threshold: float = STRONG_CORRELATION,
    n_sensors: int | None = SCREENED_COLUMNS,
    method: str = "spearman",
) -> DataFrame:
    """Compute 50x50 2D histograms for scatter plots of the most correlated sensor pairs in the training set."""
    previous_df, profiles = _select_most_complete_sensors(
        spark, data_dir, "previous", n_sensors
    )
    top_pairs = correlate(previous_df, profiles, method).strong_pairs(threshold)[
        :n_pairs
    ]
    return pairwise_histograms(
        previous_df, [(pair.column_a, pair.column_b) for pair in top_pairs]
    ).withColumnsRenamed(_SENSOR_PAIR_RENAMES)


def drop_correlated_by_variance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep: str = "higher_variance",
    threshold: float = STRONG_CORRELATION,
    n_sensors: int | None = None,
    method: str = "spearman",
) -> DataFrame:
    """Drop correlated sensors after median imputation, by default keeping the higher-variance one of each pair.

    Defaults to Spearman correlation over all numeric training sensors. Returns the drop decisions in order and writes
    the unimputed table, without the dropped sensors, to ``screened``.
    """
    strategy = keep_strategy(keep)
    previous_df, sensors = read_readouts(spark, data_dir, "previous")
    numeric_profiles = select_most_complete(
        profile_columns(previous_df, sensors, MEDIAN), n_sensors
    )
    imputed_df = median_fills(numeric_profiles).apply(previous_df)
    profiles = [profile.filled_with(profile.median) for profile in numeric_profiles]
    return _save_pruned_readouts(
        previous_df,
        redundant_columns(imputed_df, profiles, method, strategy, threshold),
        output_dir,
    )


def drop_correlated_by_name(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = STRONG_CORRELATION,
    n_sensors: int | None = SCREENED_COLUMNS,
    method: str = "spearman",
) -> DataFrame:
    """Drop correlated sensors, keeping the alphabetically first one of each pair.

    Defaults to Spearman correlation over the 20 most complete training sensors. Returns the drop decisions in order
    and writes the table, without the dropped sensors, to ``screened``.
    """
    previous_df, profiles = _select_most_complete_sensors(
        spark, data_dir, "previous", n_sensors
    )
    return _save_pruned_readouts(
        previous_df,
        redundant_columns(previous_df, profiles, method, "first", threshold),
        output_dir,
    )


def drop_correlated_by_missing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = STRONG_CORRELATION,
    n_sensors: int | None = None,
    method: str = "pearson",
) -> DataFrame:
    """Drop correlated sensors, keeping the one with fewer missing values in each pair.

    Defaults to Pearson correlation over all numeric training sensors. Returns the drop decisions in order and writes
    the table, without the dropped sensors, to ``screened``.
    """
    previous_df, profiles = _select_most_complete_sensors(
        spark, data_dir, "previous", n_sensors
    )
    drops = redundant_columns(previous_df, profiles, method, "lower_missing", threshold)
    return _save_pruned_readouts(previous_df, drops, output_dir)


def rank_sensors_by_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors by how far their exact univariate ROC AUC on the labelled training readouts is from 0.5."""
    previous_df, sensors = read_readouts(spark, data_dir, "previous")
    readings_df = reading_cells(
        get_labelled_rows(previous_df), sensors, ["label"]
    ).filter("value IS NOT NULL")
    auc_df = area_under(
        roc_points(readings_df.withColumnRenamed("value", "score"), ["column_no"]),
        ["column_no"],
    )
    all_sensors_df = complete_column_stats(auc_df, sensors, ["n_pos", "n_neg"])
    renamed_df = all_sensors_df.withColumnsRenamed(
        {"column": "sensor", "roc_auc": "auc"}
    )
    return with_row_number(renamed_df, ["round(abs(auc - 0.5D), 9) DESC", "sensor"])


def _select_most_complete_sensors(
    spark: SparkSession, data_dir: str, dataset: str, limit: int | None = None
) -> tuple[DataFrame, list[ColumnProfile]]:
    readouts_df, sensors = read_readouts(spark, data_dir, dataset)
    return readouts_df, select_most_complete(
        profile_counts(readouts_df, sensors), limit
    )


def _save_pruned_readouts(
    readouts_df: DataFrame, drops: Sequence[Drop], output_dir: str | None
) -> DataFrame:
    spark = readouts_df.sparkSession
    pruned_df = readouts_df.drop(*[drop.dropped for drop in drops])
    save_table(
        pruned_df, f"{resolve_output_folder(spark, output_dir, 'screen')}/screened"
    )
    return drop_table(spark, drops)
