"""Build additional model features from each truck's history and registry attributes."""

from pyspark.sql import DataFrame, SparkSession

from brakesight.functions.labels import get_labelled_rows
from brakesight.operators.history import history_features, out_of_fold_rates
from brakesight.operators.roles import CATEGORICAL, profile_column_roles
from brakesight.sources.tables import (
    read_both_readouts,
    read_table,
    read_trucks,
    union_with_source,
)


def build_truck_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features per readout: sensor deltas since the truck's previous readout, and repair history.

    An invoice counts only if the repair was both completed and booked before the readout. Readouts with a null truck
    ID or timestamp have no history.
    """
    previous_df, present_df, sensors = read_both_readouts(spark, data_dir)
    readouts_df = union_with_source(
        {"previous": previous_df, "present": present_df}, "dataset"
    )
    return history_features(
        readouts_df, sensors, read_table(spark, data_dir, "repair_invoices")
    )


def encode_truck_categories(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Apply frequency encoding and out-of-fold target encoding (fault rate) to each truck's categorical attributes."""
    trucks_df, attributes = read_trucks(spark, data_dir)
    categorical_columns = [
        profile.column
        for profile in profile_column_roles(trucks_df, attributes).collect()
        if profile.role == CATEGORICAL
    ]
    training_df = get_labelled_rows(read_table(spark, data_dir, "readouts_previous"))
    return out_of_fold_rates(
        trucks_df, categorical_columns, training_df, n_folds
    ).withColumnRenamed("column", "attribute")
