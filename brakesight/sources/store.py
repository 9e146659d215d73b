"""Parquet storage that interrupted or repeated runs cannot corrupt.

Results are plain Parquet folders. Saved models and tables that a job both reads and updates are versioned instead,
and a version becomes visible only once its commit marker exists. Nothing is ever overwritten or deleted. Each table
supports only one writer at a time.
"""

import json
import posixpath
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brakesight.functions.formats import month_start
from brakesight.session import run_concurrently
from brakesight.sources import files
from brakesight.sources.tables import create_local_df

_COMMIT_MARKER_DIR = "_committed"
_MANIFEST_FILE = "_contents.json"
_PARTITION_COLUMN = "stored_month"
_DRAFTS, _SUPERSEDED = "_drafts", "_superseded"


def _build_month_partition_sql(time: str) -> str:
    return f"coalesce(replace(string({month_start(time)}), '+'), 'undated')"


def collect_month_partitions(rows: DataFrame, *time_columns: str) -> set[str]:
    """Collect the distinct month partition values across ``time_columns``. One value per month keeps this small."""
    months_df = rows.selectExpr(
        f"explode(array({', '.join(map(_build_month_partition_sql, time_columns))}))"
    )
    return {row[0] for row in months_df.distinct().collect()}


def _parse_version_number(version: str) -> int:
    return int(version[1:].partition("-")[0])


class VersionedFolder:
    """A folder of numbered versions. Uncommitted versions are ignored."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return self._newest() is not None

    def latest(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        latest_version = self._newest()
        return latest_version and f"{self.path}/{latest_version}"

    def next_number(self) -> int:
        """Return the next version number, or 0 if nothing has been committed."""
        latest_version = self._newest()
        return _parse_version_number(latest_version) + 1 if latest_version else 0

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block exits without an error."""
        version = f"v{self.next_number():010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{version}"
        files.write_text(self.spark, f"{self.path}/{_COMMIT_MARKER_DIR}/{version}", "")

    def _newest(self) -> str | None:
        return files.get_last_matching_name(
            self.spark, f"{self.path}/{_COMMIT_MARKER_DIR}", "v*"
        )


class _TablePart(NamedTuple):
    """A folder of a table's Parquet files: an unpartitioned version, or one month partition of a version."""

    version: str
    month: str | None

    @property
    def folder(self) -> str:
        return (
            f"{self.version}/{_PARTITION_COLUMN}={self.month}"
            if self.month
            else self.version
        )


class Table(VersionedFolder):
    """A versioned Parquet table, partitioned by the month of ``time_column`` if one is given.

    Each version has a manifest listing the table's data folders, so an update rewrites only the affected partitions,
    regardless of history size. If ``schema`` is given, a table that has never been written reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str | None = None,
        schema: str | StructType | None = None,
    ):
        super().__init__(spark, path)
        self.time_column = time_column
        self.schema = schema

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally pruned to the given month partitions."""
        schema, parts = self._contents()
        if schema is None:
            raise FileNotFoundError(f"No table has been saved in {self.path}")
        if months is not None:
            parts = [part for part in parts if part.month in months]
        folders = [f"{self.path}/{part.folder}" for part in parts]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_local_df(self.spark, [], schema)
        )

    def write(self, rows: DataFrame, months: Collection[str] | None = None) -> None:
        """Commit a new version in which ``rows`` replaces the whole table, or only the given month partitions."""
        retained_parts = (
            []
            if months is None
            else [part for part in self._contents()[1] if part.month not in months]
        )
        with self.new_version() as folder:
            new_parts = [
                _TablePart(posixpath.basename(folder), month)
                for month in self._write_files(rows, folder)
            ]
            manifest = {
                "schema": rows.schema.jsonValue(),
                "parts": [*retained_parts, *new_parts],
            }
            files.write_text(
                self.spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(manifest)
            )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates_df`` on ``keys``. An updated row must stay in the same month partition.

        ``updates_df`` is evaluated more than once.
        """
        merged_df, months = updates_df, None
        if self.exists():
            months = (
                collect_month_partitions(updates_df, self.time_column)
                if self.time_column
                else None
            )
            existing_df = self.read(months)
            join_condition = [
                existing_df[key].eqNullSafe(updates_df[key]) for key in keys
            ]
            merged_df = existing_df.join(
                updates_df, join_condition, "left_anti"
            ).unionByName(merged_df)
        self.write(merged_df, months)

    def superseded_folders(self) -> list[str]:
        """List old version folders the table no longer references. They can be deleted once no reader uses them."""
        latest_version = self._newest() or ""
        live_versions = {part.version for part in self._contents()[1]}
        versions = files.list_matching_names(self.spark, self.path, "v[0-9]*-*")
        return [
            f"{self.path}/{version}"
            for version in versions
            if version < latest_version and version not in live_versions
        ]

    def _contents(self) -> tuple[str | StructType | None, list[_TablePart]]:
        if not (folder := self.latest()):
            return self.schema, []
        manifest = json.loads(files.read_text(self.spark, f"{folder}/{_MANIFEST_FILE}"))
        return StructType.fromJson(manifest["schema"]), [
            _TablePart(*part) for part in manifest["parts"]
        ]

    def _write_files(self, rows: DataFrame, folder: str) -> list[str | None]:
        """Write the rows and return the month partitions written, or ``[None]`` for an unpartitioned table."""
        if not self.time_column:
            _write_parquet(rows, folder)
            return [None]
        # Rebalance so that small partitions get a single file and large ones are split across tasks.
        rebalanced_df = rows.selectExpr(
            "*",
            f"{_build_month_partition_sql(self.time_column)} AS {_PARTITION_COLUMN}",
        ).hint("rebalance", _PARTITION_COLUMN)
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(folder)
        return [
            name.partition("=")[2]
            for name in files.list_matching_names(
                self.spark, folder, f"{_PARTITION_COLUMN}=*"
            )
        ]


def _write_parquet(rows: DataFrame, path: str) -> None:
    # Coalesce local relations to avoid writing one small file per core.
    (rows.coalesce(1) if rows.isLocal() else rows).write.parquet(path)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to ``path`` as Parquet and return a DataFrame that reads them back.

    An existing folder stays in place until the write completes, then moves to a sibling ``_superseded`` folder.
    """
    spark = rows.sparkSession
    if files.exists(spark, path):
        folder, name = posixpath.split(path)
        unique_name = f"{name}-{uuid.uuid4().hex}"
        _write_parquet(rows, f"{folder}/{_DRAFTS}/{unique_name}")
        files.move(spark, path, f"{folder}/{_SUPERSEDED}/{unique_name}")
        files.move(spark, f"{folder}/{_DRAFTS}/{unique_name}", path)
    else:
        _write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def save_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables concurrently to ``<folder>/<name>`` and return DataFrames that read them back, keyed by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(save_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes), strict=True))
