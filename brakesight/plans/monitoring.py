"""Monitor data drift between the training years and the present year."""

from pyspark.sql import DataFrame, SparkSession

from brakesight.operators.drift import distribution_drift, count_new_sources_by_month
from brakesight.operators.ordering import with_row_number
from brakesight.sources.tables import read_both_readouts


def build_sensor_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors by distribution drift from the training data, and report the change in missing-value rate."""
    drift_df = distribution_drift(
        *read_both_readouts(spark, data_dir)
    ).withColumnRenamed("column", "sensor")
    return with_row_number(drift_df, ["round(distance, 9) DESC", "sensor"])


def compute_new_truck_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trucks absent from the training data, and their share of readouts, for each month of the present year."""
    previous_df, present_df, _ = read_both_readouts(spark, data_dir)
    return count_new_sources_by_month(previous_df, present_df, "truck_id").selectExpr(
        "month_start",
        "n_rows AS n_readouts",
        "n_new_rows AS n_new_readouts",
        "n_sources AS n_trucks",
        "n_new_sources AS n_new_trucks",
        "n_new_rows / n_rows AS new_share",
    )
