"""Helpers for reading input tables as streams, writing micro-batches and running streaming queries."""

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from brakesight.operators.ordering import latest_per_group
from brakesight.sources import files
from brakesight.sources.tables import create_local_df

BATCH_COLUMN = "batch"

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. If set, ``files_per_batch`` limits the number of files per micro-batch.

    By default a job stops once it has caught up. Set ``every`` to an interval, such as '1 minute', to keep it running.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: str | StructType,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Read an input table as a Parquet file stream."""
    # By default Spark ignores new files whose modification time is over a week older than the newest file's.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # A file source needs a directory or a glob. The braces make this a glob, which also matches single-file tables.
    return reader.parquet(f"{data_dir}/{{{table}}}.parquet")


def save_batch(batch_df: DataFrame, batch_id: int, path: str) -> None:
    """Write a batch to its own partition of a Parquet table. The write is atomic, and idempotent on replay."""
    partition_path = f"{path}/{BATCH_COLUMN}={batch_id}"
    staging_path = f"{path}/_draft-{uuid.uuid4().hex}"
    if files.exists(batch_df.sparkSession, partition_path):
        # Spark commits a batch's state only when its rows are consumed.
        batch_df.write.format("noop").mode("append").save()
    else:
        batch_df.write.parquet(staging_path)
        files.move(batch_df.sparkSession, staging_path, partition_path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all rows written to ``path`` by :func:`save_batch`, if any, including the ``batch`` column."""
    schema = StructType([*schema, StructField(BATCH_COLUMN, LongType())])
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_local_df(spark, [], schema)
    )


def get_latest_records(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the record with the latest ``batch`` for each key."""
    return latest_per_group(changes_df, keys, [BATCH_COLUMN]).drop(BATCH_COLUMN)


def run_update_stream(
    agg_df: DataFrame,
    keys: Sequence[str],
    folder: str,
    table: str,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Run a streaming aggregation, append each batch's updated rows to a table, and return the latest row per key."""
    spark = agg_df.sparkSession
    path = f"{folder}/{table}"
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: save_batch(batch_df, batch_id, path)
    )
    run(spark, writer, folder, [table], trigger_config)
    return get_latest_records(read_batches(spark, path, agg_df.schema), keys)


def run_append_stream(
    stream_df: DataFrame, folder: str, table: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Run a stream, append each of its rows to a Parquet table exactly once, and return the table."""
    spark = stream_df.sparkSession
    path = f"{folder}/{table}"
    run(
        spark,
        stream_df.writeStream.format("parquet").option("path", path),
        folder,
        [table],
        trigger_config,
    )
    return spark.read.schema(stream_df.schema).parquet(path)


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    tables: Sequence[str],
    trigger_config: TriggerConfig,
) -> None:
    """Run a streaming query that writes the named tables and its checkpoint under ``folder``."""
    checkpoint_path = f"{folder}/checkpoints/{tables[0]}"
    for table in tables:
        _validate_checkpoint_consistency(spark, checkpoint_path, f"{folder}/{table}")
    trigger_kwargs = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    with _use_rocksdb_state_store(spark):
        query = writer.trigger(**trigger_kwargs).start(
            checkpointLocation=checkpoint_path
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _validate_checkpoint_consistency(
    spark: SparkSession, checkpoint_path: str, table_path: str
) -> None:
    """Raise on a missing checkpoint (new batches would look like replays) or table (earlier rows would be lost)."""
    if files.exists(spark, table_path):
        if not files.exists(spark, f"{checkpoint_path}/metadata"):
            raise RuntimeError(
                f"{table_path} has lost its checkpoint {checkpoint_path}; start again in a new folder."
            )
    elif files.get_last_matching_name(spark, f"{checkpoint_path}/commits", "[0-9]*"):
        raise RuntimeError(
            f"The checkpoint {checkpoint_path} has lost its table {table_path}; start again in a new folder."
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Start queries with RocksDB unless a state store is already configured, as unbounded id state outgrows the heap."""
    with _QUERY_START_LOCK:
        if spark.conf.get(_STATE_STORE_SETTING, None):
            yield
            return
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            spark.conf.unset(_STATE_STORE_SETTING)
