"""Median imputation, standardisation and PCA projection of the numeric sensors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from brakesight.functions.labels import get_labelled_rows
from brakesight.functions.sql_text import aliased_exprs
from brakesight.operators.components import Components, Scaling, fit_components
from brakesight.operators.quantiles import MEDIAN
from brakesight.operators.summary import select_most_complete, profile_columns
from brakesight.sources.tables import read_both_readouts, read_readouts


def standardise_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the present year's numeric sensor values to zero mean and unit variance. Constant sensors map to 0."""
    present_df, sensors = read_readouts(spark, data_dir, "present")
    scaler = Scaling.of(
        select_most_complete(profile_columns(present_df, sensors, MEDIAN))
    )
    return scaler.scaled_cells(present_df, "readout_id").withColumnRenamed(
        "column", "sensor"
    )


def compute_pca_scores(
    spark: SparkSession, data_dir: str, n_components: int = 2
) -> DataFrame:
    """Project each training readout onto the leading principal components, as ``pc1``, ``pc2`` and so on."""
    previous_df, sensors = read_readouts(spark, data_dir, "previous")
    projected_df = _fit_sensor_pca(previous_df, sensors, n_components).project(
        previous_df, ["readout_id"]
    )
    return projected_df.selectExpr(
        "readout_id",
        *[f"get(coordinates, {i}) AS pc{i + 1}" for i in range(n_components)],
    )


def compute_pca_explained_variance(
    spark: SparkSession, data_dir: str, n_components: int = 2
) -> DataFrame:
    """Return the explained variance ratio and sensor loadings for each leading component of the training set."""
    components = _fit_sensor_pca(
        *read_readouts(spark, data_dir, "previous"), n_components
    )
    return components.table(spark).withColumnRenamed("column", "sensor")


def pca_class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the present year's labelled readouts per class on a unit grid over their first two principal components."""
    present_df, sensors = read_readouts(spark, data_dir, "present")
    labelled_df = get_labelled_rows(present_df)
    grid_cell_exprs = aliased_exprs(
        cell_x="int(floor(coordinates[0]))", cell_y="int(floor(coordinates[1]))"
    )
    projected_df = _fit_sensor_pca(labelled_df, sensors).project(labelled_df, ["label"])
    return projected_df.groupBy("label", *grid_cell_exprs).agg(
        *aliased_exprs(n_readouts="count(*)")
    )


def pca_outliers(
    spark: SparkSession, data_dir: str, n_readouts: int = 100
) -> DataFrame:
    """Return the present-year readouts with the largest PCA reconstruction error.

    The error is the distance from the plane of the previous years' first two principal components.
    """
    previous_df, present_df, sensors = read_both_readouts(spark, data_dir)
    projected_df = (
        _fit_sensor_pca(previous_df, sensors)
        .project(present_df, ["readout_id", "truck_id"])
        .drop("coordinates")
    )
    return projected_df.orderBy(desc("distance"), "readout_id").limit(n_readouts)


def _fit_sensor_pca(
    readouts_df: DataFrame, sensors: Sequence[str], n_components: int = 2
) -> Components:
    return fit_components(
        readouts_df, profile_columns(readouts_df, sensors, MEDIAN), n_components
    )
