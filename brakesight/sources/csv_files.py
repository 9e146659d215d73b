"""Read and parse CSV files with per-file headers, from a file table or from the file system."""

import csv
import io
import warnings
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from brakesight.functions.sql_text import literal
from brakesight.sources import files

# Reasons for rejecting a record.
BAD_HEADER = "bad header"
WRONG_FIELD_COUNT = "wrong field count"

_RECORD_SCHEMA = (
    "folder string, file_id bigint, file_name string, record_no bigint, names array<string>, fields array<string>, "
    "problem string"
)
_RECORD_TYPES = {
    "record_no": pa.int64(),
    "names": pa.list_(pa.string()),
    "fields": pa.list_(pa.string()),
    "problem": pa.string(),
}
_RECORDS_PER_BATCH = 2000


def read_folder(
    spark: SparkSession, folder: str, whole_files: bool = False
) -> DataFrame:
    """Read each line or whole file as ``value``, with its relative path ``file_name`` and ``split_start`` offset.

    Files are read recursively, regardless of extension, and may be compressed. Spark cannot read files whose names
    start with '.' or '_'; a warning is emitted if there are any.
    """
    text_df = spark.read.text(folder, wholetext=whole_files, recursiveFileLookup=True)
    if (n_hidden := files.count_files(spark, folder) - len(text_df.inputFiles())) > 0:
        warnings.warn(
            f"{n_hidden} hidden files in {folder} are not read.", stacklevel=2
        )
    path_expr = "url_decode(replace(regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?', ''), '+', '%2B'))"
    name_expr = f"substr({path_expr}, {len(files.get_absolute_path(spark, folder).rstrip('/')) + 2})"
    return text_df.selectExpr(
        "value",
        f"{name_expr} AS file_name",
        "_metadata.file_block_start AS split_start",
    )


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder into the file table schema: ``file_id``, ``folder``, ``file_name`` and ``content``."""
    folder_literal = literal(files.get_absolute_path(spark, folder).rpartition("/")[2])
    return read_folder(spark, folder, whole_files=True).selectExpr(
        f"xxhash64({folder_literal}, file_name) AS file_id",
        f"{folder_literal} AS folder",
        "file_name",
        "value AS content",
    )


def parse_records(files_df: DataFrame) -> DataFrame:
    """Parse CSV files into one row per record.

    Each row holds the file metadata, ``record_no``, header ``names``, ``fields`` and ``problem``, if any. The header is
    record 0 and empty lines are skipped. Quoted fields may contain line breaks, so files are not splittable and each
    is parsed by a single task.
    """

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for file_row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            for records in batched(
                _iter_records(file_row["content"][0].as_py() or ""), _RECORDS_PER_BATCH
            ):
                output_batch = file_row.drop_columns("content").take([0] * len(records))
                for (name, arrow_type), values in zip(
                    _RECORD_TYPES.items(), zip(*records, strict=True), strict=True
                ):
                    output_batch = output_batch.append_column(
                        name, pa.array(values, arrow_type)
                    )
                yield output_batch

    return files_df.select("folder", "file_id", "file_name", "content").mapInArrow(
        parse_batches, _RECORD_SCHEMA
    )


def _iter_records(
    content: str,
) -> Iterator[tuple[int, list[str], list[str], str | None]]:
    rows = filter(
        None, csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
    )
    if header := next(rows, None):
        header_error = (
            BAD_HEADER if "" in header or len(set(header)) < len(header) else None
        )
        yield 0, header, [], header_error
        for record_no, fields in enumerate(rows, 1):
            yield record_no, header, fields, header_error or (
                WRONG_FIELD_COUNT if len(fields) != len(header) else None
            )
