"""Test helpers for loading sample data, running DuckDB queries and comparing tables."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from brakesight.sources import files
from brakesight.sources.workspace import materialise

SENSORS = [f"s{number:03d}" for number in range(1, 171)]


def get_sample_folder(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def load_table(data_dir: str, name: str) -> pa.Table:
    """Read the named Parquet table from a data directory."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def append_table_files(data_dir: Path, **tables: pa.Table) -> str:
    """Append a Parquet part file to each named table and return the data directory."""
    for name, table in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark ignores underscore-prefixed files, so a running stream never reads a partial write.
        pq.write_table(table, table_dir / "_arriving")
        (table_dir / "_arriving").rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        )
    return str(data_dir)


def to_spark_rows(table: pa.Table) -> list[Row]:
    """Convert an Arrow table to a list of Spark rows."""
    return [Row(**fields) for fields in table.to_pylist()]


def get_sensor_readings(readouts: pd.DataFrame) -> pd.DataFrame:
    """Return the sensor columns with infinite values replaced by NaN."""
    return readouts[SENSORS].replace([math.inf, -math.inf], math.nan)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    positive = scores[labels == 1].to_numpy()[:, None]
    negative = scores[labels == 0].to_numpy()
    return (positive > negative).mean() + (positive == negative).mean() / 2


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with each table in the data directory registered as a view."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def create_partitioned_df(
    spark: SparkSession, columns: pd.DataFrame | dict, num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned, materialised DataFrame from columns, keeping NaN distinct from null."""
    table = pa.table(
        {
            name: pa.array(values, from_pandas=False)
            for name, values in dict(columns).items()
        }
    )
    return materialise(spark.createDataFrame(table).repartition(num_partitions))


def filter_labelled_readouts(readouts: pd.DataFrame) -> pd.DataFrame:
    """Drop rows with a missing class and add a binary label column."""
    labelled = readouts[
        readouts["class"].notna() & ~readouts["class"].isin(["", "na", "NA"])
    ]
    return labelled.assign(label=(labelled["class"] == "pos").astype(int))


@contextmanager
def stop_before_commit(table: str) -> Iterator[None]:
    """Make the enclosed job fail after it writes the table's data files but before it commits them."""
    write_text, move = files.write_text, files.move

    def write_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if Path(path).match(f"{table}/_committed/*"):
            raise InterruptedError("stopped on purpose")
        write_text(spark, path, text)

    def move_or_fail(spark: SparkSession, path: str, new_path: str) -> None:
        if Path(new_path).match(f"{table}/batch=*"):
            raise InterruptedError("stopped on purpose")
        move(spark, path, new_path)

    with mock.patch.multiple(files, write_text=write_or_fail, move=move_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
