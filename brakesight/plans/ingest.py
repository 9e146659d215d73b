"""Ingest uploaded CSV files into typed tables."""

from collections.abc import Sequence
from functools import reduce
from itertools import count, groupby
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import map_from_arrays

from brakesight.functions.sql_text import aliased_exprs, literal, is_in
from brakesight.functions.values import (
    CSV_MISSING_TOKENS,
    array_count_if,
    is_number,
    null_if_missing,
    to_number,
)
from brakesight.operators.cells import complete_column_stats, value_array
from brakesight.operators.joins import broadcast_if_small
from brakesight.operators.ordering import first_per_group, with_running_totals
from brakesight.sources import uploads
from brakesight.sources.csv_files import parse_records, read_csv_files
from brakesight.sources.store import save_tables
from brakesight.sources.tables import read_table, create_local_df
from brakesight.sources.workspace import materialise, resolve_output_folder

_RECORD_KEY = ("file_id", "record_no")


def ingest_readout_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load uploaded readout lines into the ``readouts`` table, and malformed lines into ``quarantine``.

    Reads the CSV files in ``csv_dir`` if given, otherwise the ``upload_lines`` table. Headers, empty lines and
    unlabelled lines are dropped; non-numeric sensor fields become null. Returns the saved rows with their sensor
    values in a single array column.
    """
    lines_df = (
        uploads.read_csv_lines(spark, csv_dir)
        if csv_dir
        else read_table(spark, data_dir, "upload_lines")
    )
    classified_df = uploads.classify_lines(lines_df)
    tables = {
        "readouts": uploads.accepted_readouts(classified_df),
        "quarantine": uploads.malformed_lines(classified_df),
    }
    saved_df = save_tables(tables, resolve_output_folder(spark, output_dir, "ingest"))[
        "readouts"
    ]
    sensor_arrays_df = saved_df.select(
        "line_id",
        "file_name",
        "class",
        *aliased_exprs(sensors=value_array(uploads.UPLOAD_SENSORS)),
    )
    return sensor_arrays_df.select(
        "*", *aliased_exprs(n_missing=array_count_if("sensors", "item IS NULL"))
    )


def audit_upload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's numeric, missing and invalid uploaded fields, to diagnose parsing failures.

    ``n_junk_files`` is the number of files with invalid values in the column, and ``top_junk`` is the most frequent
    invalid value.
    """
    parsed_df = uploads.split_sensor_fields(
        uploads.classify_lines(read_table(spark, data_dir, "upload_lines")),
        [uploads.ACCEPTED, uploads.UNLABELLED],
    )
    kind_expr = f"if({is_in('field', CSV_MISSING_TOKENS)}, 'missing', if({is_number('field')}, 'number', 'junk'))"
    invalid_field_exprs = aliased_exprs(
        junk="if(kind = 'junk', field, NULL)",
        junk_file="if(kind = 'junk', file_name, NULL)",
    )
    # The outer explode keeps Spark from adding a filter that would split every line a second time.
    counts_df = materialise(
        parsed_df.selectExpr(
            "file_name", "posexplode_outer(fields) AS (column_no, field)"
        )
        .select("*", *aliased_exprs(kind=kind_expr))
        .groupBy("column_no", "kind", *invalid_field_exprs)
        .agg(*aliased_exprs(n="count(*)"))
    )
    totals_df = counts_df.groupBy("column_no").agg(
        *aliased_exprs(
            n_numbers="sum(if(kind = 'number', n, 0))",
            n_missing="sum(if(kind = 'missing', n, 0))",
            n_junk="sum(if(kind = 'junk', n, 0))",
            n_junk_files="count(DISTINCT junk_file)",
        )
    )
    invalid_counts_df = (
        counts_df.filter("kind = 'junk'")
        .groupBy("column_no", "junk")
        .agg(*aliased_exprs(n="sum(n)"))
    )
    top_invalid_df = first_per_group(
        invalid_counts_df, ["column_no"], ["n DESC", "junk"]
    ).selectExpr("column_no", "junk AS top_junk")
    audit_df = complete_column_stats(
        totals_df.join(top_invalid_df, "column_no", "left"),
        uploads.UPLOAD_SENSORS,
        totals_df.columns[1:],
    )
    return audit_df.withColumnRenamed("column", "sensor")


def import_csv_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dirs: str | Sequence[str] = (),
    id_column: str | None = None,
) -> DataFrame:
    """Load folders of CSV files into tables with inferred schemas, and return one row per loaded field.

    Reads the directories in ``csv_dirs`` if given, otherwise the ``csv_files`` table. Each folder is written to
    ``tables/<folder>.parquet`` with columns matched by name across files, so ``tables`` can be used as a data
    directory. Columns containing only numbers and missing-value tokens are cast to double. If ``id_column`` is set,
    a unique row number is added under that name. Records with the wrong field count, and files with empty or
    duplicate header names, go to ``quarantine``.
    """
    folder_dfs = [
        read_csv_files(spark, path)
        for path in ([csv_dirs] if isinstance(csv_dirs, str) else csv_dirs)
    ]
    records_df = materialise(
        parse_records(
            reduce(
                DataFrame.union,
                folder_dfs or [read_table(spark, data_dir, "csv_files")],
            )
        )
    )
    valid_df = records_df.filter("problem IS NULL")
    fields_df = valid_df.selectExpr(
        "folder", *_RECORD_KEY, "fields", "posexplode(names) AS (place, column_name)"
    )
    cells_df = fields_df.select(
        "*",
        *aliased_exprs(text=null_if_missing("get(fields, place)", CSV_MISSING_TOKENS)),
    ).drop("fields")
    inferred_types_df = cells_df.groupBy("folder", "column_name").agg(
        *aliased_exprs(
            is_numeric=f"bool_and(text IS NULL OR {is_number('text')})",
            first_place="min(place)",
        )
    )
    columns = sorted(
        inferred_types_df.collect(),
        key=lambda column: (column.folder, column.first_place, column.column_name),
    )

    tables = {"quarantine": records_df.filter("problem IS NOT NULL")}
    for folder, folder_columns in groupby(columns, lambda column: column.folder):
        folder_records_df = valid_df.filter(
            f"folder = {literal(folder)} AND record_no > 0"
        )
        tables[f"tables/{quote(folder, safe=' ')}.parquet"] = _build_typed_table(
            folder_records_df, list(folder_columns), id_column
        )
    save_tables(tables, resolve_output_folder(spark, output_dir, "import"))

    type_lookup_df = broadcast_if_small(
        create_local_df(spark, columns, inferred_types_df.schema), len(columns)
    )
    value_exprs = aliased_exprs(
        number_value=f"if(is_numeric, {to_number('text')}, NULL)",
        text_value="if(is_numeric, NULL, text)",
    )
    typed_df = cells_df.filter("record_no > 0").join(
        type_lookup_df, ["folder", "column_name"]
    )
    return typed_df.select(
        "folder", *_RECORD_KEY, "column_name", "is_numeric", *value_exprs
    )


def _build_typed_table(
    records_df: DataFrame, columns: Sequence[Row], id_column: str | None
) -> DataFrame:
    """Convert one folder's records to typed columns, adding a numeric suffix on case-insensitive name collisions."""
    column_exprs = {name: name for name in _RECORD_KEY}
    if id_column:
        record_counts_df = records_df.groupBy("file_id").agg(
            *aliased_exprs(n="max(record_no)")
        )
        records_df = records_df.join(
            with_running_totals(record_counts_df, [], ["file_id"], ["n"]), "file_id"
        )
        column_exprs[id_column] = "running_n - n + record_no"
    for _, name, is_numeric, _ in columns:
        used_names = {existing_name.lower() for existing_name in column_exprs}
        candidate_names = (
            f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1)
        )
        field_expr = f"by_name[{literal(name)}]"
        value_expr = (
            to_number(field_expr)
            if is_numeric
            else null_if_missing(field_expr, CSV_MISSING_TOKENS)
        )
        column_exprs[
            next(
                candidate
                for candidate in candidate_names
                if candidate.lower() not in used_names
            )
        ] = value_expr
    return records_df.withColumn("by_name", map_from_arrays("names", "fields")).select(
        *aliased_exprs(**column_exprs)
    )
