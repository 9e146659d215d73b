"""Readers for the fleet's input tables, each a Parquet file or folder at ``<data_dir>/<table>.parquet``."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brakesight.functions.sql_text import literal

DATASETS = ("previous", "present")

# Identifier and label columns. All other columns are features: sensors for readouts, attributes for trucks.
_LINEAGE_COLUMNS = frozenset(
    {"dataset", "line_id", "file_id", "file_name", "record_no"}
)
_NON_FEATURE_COLUMNS = _LINEAGE_COLUMNS | {
    "readout_id",
    "truck_id",
    "depot_id",
    "read_at",
    "class",
    "label",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the feature column names: sensors for a readout table, attributes for the trucks table."""
    return [name for name in df.columns if name not in _NON_FEATURE_COLUMNS]


def read_trucks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Return the trucks table and its attribute column names."""
    trucks_df = read_table(spark, data_dir, "trucks")
    return trucks_df, get_feature_columns(trucks_df)


def read_readouts(
    spark: SparkSession, data_dir: str, dataset: str
) -> tuple[DataFrame, list[str]]:
    """Return the 'previous' or 'present' readouts and their sensor column names."""
    readouts_df = read_table(spark, data_dir, f"readouts_{dataset}")
    return readouts_df, get_feature_columns(readouts_df)


def read_both_readouts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the previous readouts, the present readouts and their sensor column names, which must match."""
    previous_df, present_df = (
        read_table(spark, data_dir, f"readouts_{dataset}") for dataset in DATASETS
    )
    return previous_df, present_df, validate_shared_sensors(previous_df, present_df)


def validate_shared_sensors(previous_df: DataFrame, present_df: DataFrame) -> list[str]:
    """Validate that both datasets have a ``class`` column and the same sensors, and return the sensor names."""
    for dataset, df in zip(DATASETS, (previous_df, present_df), strict=True):
        if "class" not in df.columns:
            raise ValueError(f"The {dataset} readouts have no column 'class'.")
    sensors = get_feature_columns(previous_df)
    if mismatched_sensors := set(sensors) ^ set(get_feature_columns(present_df)):
        raise ValueError(
            f"Sensors found in only one readout set: {', '.join(sorted(mismatched_sensors))}"
        )
    return sensors


def union_with_source(
    dfs_by_source: Mapping[str, DataFrame], source_column: str
) -> DataFrame:
    """Union the DataFrames by column name, prepending ``source_column`` with each row's source name."""
    tagged_dfs = [
        df.selectExpr(f"{literal(name)} AS {source_column}", "*")
        for name, df in dfs_by_source.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per sensor) as a local relation, so the optimiser knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
