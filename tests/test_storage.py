"""Tests for table storage and the output tables written by batch jobs."""

import gzip
from datetime import datetime
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from brakesight.plans import (
    cleaning,
    evaluation,
    evaluation_sql,
    ingest,
    screening,
    upkeep,
    upkeep_sql,
)
from brakesight.sources.store import Table, save_table
from brakesight.sources.workspace import resolve_output_folder, get_shared_folder
from tests.awkward_fleet import awkward_tables
from tests.support import (
    SENSORS,
    assert_same_rows,
    append_table_files,
    get_sensor_readings,
    run_sql,
    stop_before_commit,
)

JANUARY = datetime(2025, 1, 5)
MARCH = datetime(2025, 3, 5)


def create_visits_df(spark, *rows):
    return spark.createDataFrame(list(rows), "id int, at timestamp_ntz, note string")


def read_output_table(spark, output_dir, table_name):
    return spark.read.parquet(str(output_dir / table_name))


def index_by_readout_id(df):
    return (
        (df if isinstance(df, pd.DataFrame) else df.toPandas())
        .set_index("readout_id")
        .sort_index()
    )


def given_readouts(dataset):
    return index_by_readout_id(awkward_tables()[f"readouts_{dataset}"].to_pandas())


def test_update_rewrites_only_affected_partitions_and_can_clear_one(spark, tmp_path):
    table_dir = tmp_path / "a table"
    table = Table(spark, str(table_dir), "at")
    table.write(
        create_visits_df(
            spark, (1, JANUARY, "old"), (2, MARCH, "old"), (None, None, "old")
        )
    )
    table.upsert(create_visits_df(spark, (None, None, "new")), ["id"])
    table.write(create_visits_df(spark), ["2025-03-01"])
    assert set(table.read().collect()) == {(1, JANUARY, "old"), (None, None, "new")}
    assert len(list(table_dir.glob("*/*2025-01-01"))) == 1


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.write(spark.range(3))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(8).selectExpr("if(id = 7, raise_error('stopped'), id) AS id")
        )
    assert table.read().count() == 3


def test_superseded_folders_lists_only_unreferenced_versions(spark, tmp_path):
    table = Table(spark, str(tmp_path), "at")
    table.write(create_visits_df(spark, (1, JANUARY, "old"), (2, MARCH, "old")))
    for note in ("newer", "newest"):
        table.upsert(create_visits_df(spark, (2, MARCH, note)), ["id"])
    assert table.superseded_folders() == [
        str(folder) for folder in tmp_path.glob("v*1-*")
    ]


def test_save_table_writes_plain_parquet_and_overwrites_only_on_success(
    spark, tmp_path
):
    for n_rows in (5, 3):
        save_table(spark.range(n_rows), f"{tmp_path}/result")
    with pytest.raises(PySparkException):
        save_table(
            spark.range(8).selectExpr("if(id = 7, raise_error('stopped'), id) AS id"),
            f"{tmp_path}/result",
        )
    assert (
        spark.read.parquet(f"{tmp_path}/result", recursiveFileLookup=True).count() == 3
    )
    assert [
        len(pd.read_parquet(folder)) for folder in tmp_path.glob("_superseded/*")
    ] == [5]


def test_reading_missing_table_raises_unless_schema_is_provided(spark, tmp_path):
    assert Table(spark, str(tmp_path), schema="id int").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_output_defaults_to_shared_folder_and_cluster_requires_checkpoint_dir(spark):
    assert resolve_output_folder(spark, None, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_csv_ingestion_is_idempotent_and_quarantines_malformed_lines(spark, tmp_path):
    # These lines, including the malformed values, are synthetic.
    valid_line = "pos, 42 ,ERR,inf" + ",1" * 167
    short_line = "neg,1,2"
    csv_dir = tmp_path / "delivered"
    csv_dir.mkdir()
    header = ",".join(["class", *SENSORS])
    unlabelled_line = "na" + ",0" * 170
    (csv_dir / "depot 1+2.csv").write_text(
        "\r\n".join([header, valid_line, "", short_line, unlabelled_line])
    )
    (csv_dir / "packed.csv.gz").write_bytes(gzip.compress(valid_line.encode()))
    runs = [
        sorted(
            ingest.ingest_readout_files(
                spark, "", str(tmp_path), str(csv_dir)
            ).collect()
        )
        for _ in range(2)
    ]
    assert runs[0] == runs[1]
    assert {row.file_name for row in runs[0]} == {"depot 1+2.csv", "packed.csv.gz"}
    assert runs[0][0].sensors[:4] == [42, None, float("inf"), 1]
    assert read_output_table(spark, tmp_path, "readouts").dtypes[2:] == [
        ("class", "string")
    ] + [(s, "double") for s in SENSORS]
    quarantine_df = read_output_table(spark, tmp_path, "quarantine").select(
        "file_name", "line_text"
    )
    assert quarantine_df.collect() == [("depot 1+2.csv", short_line)]


def test_ingests_all_visible_files_with_line_ids_independent_of_split_size(
    spark, tmp_path
):
    file_names = ["D.CSV", "e.txt", "sub/f.csv"]
    (tmp_path / "delivered" / "sub").mkdir(parents=True)
    for file_index, file_name in enumerate([*file_names, "_unreadable.csv"]):
        lines = [
            f"neg,{40 * file_index + line_number}" + ",0" * 169
            for line_number in range(1, 41)
        ]
        (tmp_path / "delivered" / file_name).write_text("\n".join(lines))
    for split_bytes in ("3k", "128m"):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        with pytest.warns(UserWarning, match="1 hidden files"):
            rows = ingest.ingest_readout_files(
                session, "", csv_dir=str(tmp_path / "delivered")
            ).collect()
        expected = [(i + 1, file_names[i // 40], i + 1) for i in range(120)]
        assert (
            sorted((row.line_id, row.file_name, row.sensors[0]) for row in rows)
            == expected
        )


def test_directory_import_matches_file_table_import_and_is_idempotent(
    spark, awkward, tmp_path
):
    for file in awkward_tables()["csv_files"].to_pylist():
        path = tmp_path / "exports" / file["folder"] / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((file["content"] or "").encode())
    folders = [str(folder) for folder in (tmp_path / "exports").iterdir()]
    first_run, second_run = (
        ingest.import_csv_table(spark, "", str(tmp_path), folders).toArrow()
        for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    assert_same_rows(
        first_run.drop_columns("file_id"),
        ingest.import_csv_table(spark, awkward).drop("file_id"),
    )

    orders_df = read_output_table(spark, tmp_path, "tables/orders.parquet")
    assert orders_df.columns == [
        "file_id",
        "record_no",
        "air.bar",
        "no",
        "No_2",
        "note, free",
        "file_id_2",
    ]
    assert [row[2:] for row in orders_df.orderBy("no").collect()] == [
        (8.0, 1.0, None, "two\r\nlines", None),
        (float("inf"), 2.0, None, 'say "hi" \\', None),
        (None, 4.0, "x", None, None),
        (None, 5.0, None, None, None),
    ]
    assert read_output_table(spark, tmp_path, "tables/unused.parquet").columns[2:] == [
        "only",
        "names",
    ]
    assert sorted(
        read_output_table(spark, tmp_path, "quarantine")
        .select("file_name", "record_no", "problem")
        .collect()
    ) == [
        ("a.csv", 3, "wrong field count"),
        ("sub/B 1+2.CSV", 3, "wrong field count"),
        ("twice.txt", 0, "bad header"),
        ("twice.txt", 1, "bad header"),
        ("unnamed.csv", 0, "bad header"),
    ]


def test_filled_table_preserves_readings_and_applies_reported_imputations(
    spark, awkward, tmp_path
):
    imputed_cells = cleaning.fill_sensors_by_skew(
        spark, awkward, str(tmp_path)
    ).toPandas()
    before = given_readouts("previous")
    after = index_by_readout_id(read_output_table(spark, tmp_path, "filled"))
    assert list(after.columns) == list(before.columns)
    fill_values = imputed_cells.pivot(
        index="readout_id", columns="sensor", values="fill_value"
    )
    pd.testing.assert_frame_equal(
        get_sensor_readings(after), get_sensor_readings(before).fillna(fill_values)
    )


def test_saved_fill_values_are_applied_without_historical_data(
    spark, awkward, tmp_path
):
    expected_df = cleaning.fill_present_from_previous(spark, awkward, str(tmp_path))
    present_only_dir = append_table_files(
        tmp_path / "later", readouts_present=awkward_tables()["readouts_present"]
    )
    assert_same_rows(
        cleaning.fill_present_from_previous(
            spark, present_only_dir, str(tmp_path), refit=False
        ),
        expected_df,
    )
    has_nulls = (
        get_sensor_readings(read_output_table(spark, tmp_path, "filled").toPandas())
        .isna()
        .any()
    )
    assert list(has_nulls.index[has_nulls]) == ["s010"]


@pytest.mark.parametrize(
    "job",
    [
        screening.drop_correlated_by_variance,
        screening.drop_correlated_by_name,
        screening.drop_correlated_by_missing,
    ],
)
def test_screened_table_excludes_only_dropped_sensors(spark, awkward, tmp_path, job):
    dropped_sensors = [
        row.dropped for row in job(spark, awkward, str(tmp_path)).collect()
    ]
    expected = given_readouts("previous").drop(columns=dropped_sensors)
    assert dropped_sensors
    pd.testing.assert_frame_equal(
        index_by_readout_id(
            read_output_table(spark, tmp_path, "screened").toArrow().to_pandas()
        ),
        expected,
    )


def test_threshold_tuning_writes_chart_data(spark, awkward, tmp_path):
    metrics_df = evaluation.tune_threshold_and_evaluate(spark, awkward, str(tmp_path))
    assert_same_rows(
        read_output_table(spark, tmp_path, "cost_curve"),
        run_sql(evaluation_sql.COST_CURVES, awkward),
    )
    assert_same_rows(
        read_output_table(spark, tmp_path, "roc_curve"),
        run_sql(evaluation_sql.ROC_CURVES, awkward),
    )
    false_negatives_df = read_output_table(spark, tmp_path, "confusion_matrix").where(
        "label = 1 AND prediction = 0"
    )
    assert_same_rows(
        false_negatives_df.selectExpr("model_name", "n AS fn"),
        metrics_df.select("model_name", "fn"),
    )
    positive_class_df = read_output_table(spark, tmp_path, "class_report").where(
        "item = '1'"
    )
    assert_same_rows(
        positive_class_df.selectExpr("model_name", "f1 AS pos_f1"),
        metrics_df.select("model_name", "pos_f1"),
    )


def test_findings_merge_handles_out_of_order_batches_and_recovers_from_failure(
    spark, awkward, tmp_path
):
    tables = awkward_tables()
    output_dir = str(tmp_path)
    batch_dirs = [
        append_table_files(
            tmp_path / f"batch{batch_index}",
            readouts_present=tables["readouts_present"],
            workshop_findings=tables["workshop_findings"][batch_index::3],
        )
        for batch_index in range(3)
    ]
    upkeep.merge_workshop_findings(spark, batch_dirs[2], output_dir)
    with stop_before_commit("readouts"):
        upkeep.merge_workshop_findings(spark, batch_dirs[0], output_dir)
    for batch_dir in batch_dirs:
        merged_df = upkeep.merge_workshop_findings(spark, batch_dir, output_dir)
    assert_same_rows(merged_df, run_sql(upkeep_sql.MERGED_FINDINGS_SQL, awkward))
    stored_readouts = index_by_readout_id(Table(spark, f"{tmp_path}/readouts").read())
    pd.testing.assert_frame_equal(
        stored_readouts[SENSORS], given_readouts("present")[SENSORS]
    )


def test_history_merge_is_idempotent_after_failure(spark, awkward, tmp_path):
    with stop_before_commit("quarantine"):
        upkeep.merge_present_into_history(spark, awkward, str(tmp_path))
    for _ in range(2):
        merged_df = upkeep.merge_present_into_history(spark, awkward, str(tmp_path))
        assert_same_rows(merged_df, run_sql(upkeep_sql.MERGED_HISTORY_SQL, awkward))
    readouts = pd.concat(map(given_readouts, ("previous", "present")))
    assert (
        Table(spark, f"{tmp_path}/quarantine").read().count()
        == (readouts.truck_id.isna() | readouts.read_at.isna()).sum()
    )
