"""Parse readouts uploaded by depots: unquoted CSV lines with a class and 170 sensor fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from brakesight.functions.sql_text import aliased_exprs, is_in, quoted
from brakesight.functions.values import CSV_MISSING_TOKENS, to_number
from brakesight.operators.ordering import with_running_totals
from brakesight.sources.csv_files import read_folder
from brakesight.sources.workspace import materialise

UPLOAD_SENSORS = tuple(f"s{number:03d}" for number in range(1, 171))
LINE_SCHEMA = "line_id bigint, file_name string, line_text string"

# Line statuses in order of precedence; the first match applies.
SKIPPED, MALFORMED, UNLABELLED, ACCEPTED = STATUSES = (
    "skipped",
    "malformed",
    "unlabelled",
    "accepted",
)


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files in a folder into the line table schema.

    Lines are numbered from 1, ordered by file path and position in the file, regardless of how the files are split.
    """
    # IDs are consecutive within an input split. Checkpoint so they stay stable between the aggregation and the join.
    lines_df = materialise(
        read_folder(spark, folder).selectExpr(
            "*", "monotonically_increasing_id() AS id"
        )
    )
    split_keys = ["file_name", "split_start"]
    split_stats_df = lines_df.groupBy(*split_keys).agg(
        *aliased_exprs(n="count(*)", last_id="max(id)")
    )
    joined_df = lines_df.join(
        with_running_totals(split_stats_df, [], split_keys, ["n"]), split_keys
    )
    return joined_df.selectExpr(
        "running_n - (last_id - id) AS line_id", "file_name", "value AS line_text"
    )


def classify_lines(
    lines_df: DataFrame, sensors: Sequence[str] = UPLOAD_SENSORS
) -> DataFrame:
    """Add each line's ``class`` (its first field), ``n_fields`` and ``status``, without splitting it into fields."""
    annotated_df = lines_df.selectExpr(
        "*",
        "substring_index(line_text, ',', 1) AS class",
        "octet_length(line_text) - octet_length(replace(line_text, ',')) + 1 AS n_fields",
    )
    status_expr = f"""CASE
        WHEN line_text IS NULL OR line_text = '' OR class = 'class' THEN '{SKIPPED}'
        WHEN n_fields != {len(sensors) + 1} THEN '{MALFORMED}'
        WHEN {is_in("class", CSV_MISSING_TOKENS)} THEN '{UNLABELLED}'
        ELSE '{ACCEPTED}' END"""
    return annotated_df.select("*", *aliased_exprs(status=status_expr))


def split_sensor_fields(classified: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Filter lines to the given statuses and split their raw sensor values into the ``fields`` array."""
    filtered_df = classified.filter(is_in("status", statuses))
    return filtered_df.selectExpr(
        "*", "slice(split(line_text, ','), 2, n_fields - 1) AS fields"
    )


def accepted_readouts(
    classified: DataFrame, sensors: Sequence[str] = UPLOAD_SENSORS
) -> DataFrame:
    """Parse accepted lines into rows with one double column per sensor. Non-numeric fields become null."""
    numbers_expr = f"transform(fields, field -> {to_number('field')}) AS numbers"
    sensor_exprs = [
        f"numbers[{index}] AS {quoted(sensor)}" for index, sensor in enumerate(sensors)
    ]
    parsed_df = split_sensor_fields(classified, [ACCEPTED]).selectExpr(
        "*", numbers_expr
    )
    return parsed_df.selectExpr("line_id", "file_name", "class", *sensor_exprs)


def malformed_lines(classified: DataFrame) -> DataFrame:
    """Return lines with the wrong field count, including their raw text for follow-up with the depot."""
    return classified.filter(f"status = '{MALFORMED}'").select(
        "line_id", "file_name", "n_fields", "line_text"
    )
