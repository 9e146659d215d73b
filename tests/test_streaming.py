"""Tests that streaming results match batch results regardless of batching, duplicates, late data and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from brakesight.plans import ingest
from brakesight.sources.tables import read_table
from brakesight.streaming import readouts, readouts_sql, scores, scores_sql
from brakesight.streaming.alerts import read_current_alerts
from brakesight.streaming.runner import TriggerConfig, save_batch
from tests.awkward_fleet import awkward_tables
from tests.support import (
    SENSORS,
    assert_same_rows,
    append_table_files,
    run_sql,
    stop_before_commit,
)

STREAMED_TABLES = ("upload_lines", "readouts_present", "workshop_findings", "score_log")


def append_input_batch(data_dir, batch_index, of=4):
    """Append every ``of``-th row of each (unordered) streamed table. Batch 0 also writes the static tables in full."""
    tables = awkward_tables()
    if batch_index == 0:
        append_table_files(
            data_dir,
            **{
                name: table
                for name, table in tables.items()
                if name not in STREAMED_TABLES
            },
        )
    return append_table_files(
        data_dir, **{name: tables[name][batch_index::of] for name in STREAMED_TABLES}
    )


@pytest.mark.parametrize(
    ("job", "statement", "table"),
    [
        pytest.param(
            readouts.stream_ingest_uploads,
            readouts_sql.UPLOAD_COUNTS_SQL,
            "tally",
            id="uploads",
        ),
        pytest.param(
            readouts.stream_sensor_drift,
            readouts_sql.MONTHLY_DRIFT_SQL,
            "monthly_drift",
            id="drift",
        ),
        pytest.param(
            scores.stream_daily_model_cost,
            scores_sql.DAILY_COSTS_SQL,
            "daily_costs",
            id="costs",
        ),
        pytest.param(
            scores.stream_best_threshold,
            scores_sql.BEST_THRESHOLD_BY_DISTRICT_SQL,
            "thresholds",
            id="tuning",
        ),
        pytest.param(
            scores.stream_repair_alerts,
            scores_sql.REPAIR_ALERTS_SQL,
            "alert_days",
            id="alerts",
        ),
    ],
)
def test_stream_recovers_from_mid_batch_failure(spark, tmp_path, job, statement, table):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    data_dir = append_input_batch(input_dir, 0)
    assert_same_rows(
        job(spark, data_dir, output_dir), run_sql(statement, data_dir), tolerance=1e-6
    )
    append_input_batch(input_dir, 1)
    with stop_before_commit(table):
        job(spark, data_dir, output_dir)
    append_input_batch(input_dir, 2)
    append_input_batch(input_dir, 3)
    resumed_df = job(spark, data_dir, output_dir, TriggerConfig(files_per_batch=1))
    assert_same_rows(resumed_df, run_sql(statement, data_dir), tolerance=1e-6)


def test_findings_join_recovers_from_mid_batch_failure(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    data_dir = append_input_batch(input_dir, 0)
    readouts.stream_label_readouts(spark, data_dir, str(output_dir))
    append_input_batch(input_dir, 1)
    latest_file = max(input_dir.glob("readouts_present.parquet/*"))
    original_bytes = latest_file.read_bytes()
    # Simulate a corrupt input file.
    latest_file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(StreamingQueryException):
        readouts.stream_label_readouts(spark, data_dir, str(output_dir))
    latest_file.write_bytes(original_bytes)
    append_input_batch(input_dir, 2)
    append_input_batch(input_dir, 3)
    resumed_df = readouts.stream_label_readouts(
        spark, data_dir, str(output_dir), TriggerConfig(files_per_batch=1)
    )
    assert_same_rows(resumed_df, run_sql(readouts_sql.LABELLED_CASES_SQL, data_dir))


def test_save_batch_is_idempotent_on_replay(spark, tmp_path):
    for batch_id in (0, 1, 1):
        save_batch(spark.range(batch_id, batch_id + 1), batch_id, str(tmp_path))
    assert sorted(spark.read.parquet(str(tmp_path)).collect()) == [(0, 0), (1, 1)]


@pytest.mark.parametrize(
    ("kept", "lost"), [("daily_costs", "checkpoint"), ("checkpoints", "table")]
)
def test_restart_raises_if_table_or_checkpoint_is_missing(
    spark, awkward, tmp_path, kept, lost
):
    scores.stream_daily_model_cost(spark, awkward, str(tmp_path / "whole"))
    shutil.copytree(tmp_path / "whole" / kept, tmp_path / "half" / kept)
    with pytest.raises(RuntimeError, match=f"lost its {lost}"):
        scores.stream_daily_model_cost(spark, awkward, str(tmp_path / "half"))


def test_renamed_district_leaves_no_stale_threshold(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    depots = awkward_tables()["depots"]
    scores.stream_best_threshold(spark, append_input_batch(input_dir, 0), str(tmp_path))
    updated_depots = depots.set_column(
        2, "district", pc.replace_substring(depots["district"], "north", "upland")
    )
    pq.write_table(updated_depots, next(input_dir.glob("depots.parquet/*")))
    thresholds_df = scores.stream_best_threshold(
        spark, append_input_batch(input_dir, 1), str(tmp_path)
    )
    assert_same_rows(
        thresholds_df,
        run_sql(scores_sql.BEST_THRESHOLD_BY_DISTRICT_SQL, str(input_dir)),
    )


@pytest.mark.parametrize(
    ("job", "source", "table"),
    [
        (readouts.stream_ingest_uploads, "upload_lines", "tally"),
        (scores.stream_repair_alerts, "score_log", "alert_days"),
    ],
)
def test_single_row_batch_writes_one_row_regardless_of_history(
    spark, tmp_path, job, source, table
):
    rows = awkward_tables()[source]
    valid_rows = (
        rows.drop_null().filter(pc.field("score") == 0)
        if source == "score_log"
        else rows
    )
    for batch in (rows, valid_rows[:1]):
        job(
            spark,
            append_table_files(tmp_path / "inbox", **{source: batch}),
            str(tmp_path),
        )
    rows_per_batch = dict(
        spark.read.parquet(f"{tmp_path}/{table}").groupBy("batch").count().collect()
    )
    assert rows_per_batch[0] > rows_per_batch[1] == 1


def test_running_stream_processes_new_files(spark, tmp_path):
    score_log = awkward_tables()["score_log"]
    data_dir = append_table_files(tmp_path / "inbox", score_log=score_log[:900])

    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while len(list(tmp_path.glob("daily_costs/batch=*"))) < count:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            scores.stream_daily_model_cost,
            spark,
            data_dir,
            str(tmp_path),
            TriggerConfig(every="1 second"),
        )
        try:
            wait_for_batches(1)
            append_table_files(tmp_path / "inbox", score_log=score_log[900:])
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_same_rows(future.result(), run_sql(scores_sql.DAILY_COSTS_SQL, data_dir))


def test_processes_new_file_with_old_modification_time(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    scores.stream_daily_model_cost(
        spark, append_input_batch(input_dir, 0), str(tmp_path)
    )
    data_dir = append_input_batch(input_dir, 1)
    os.utime(max(input_dir.glob("score_log.parquet/*")), (1e9, 1e9))
    daily_costs_df = scores.stream_daily_model_cost(spark, data_dir, str(tmp_path))
    assert_same_rows(daily_costs_df, run_sql(scores_sql.DAILY_COSTS_SQL, data_dir))


def test_streaming_ingestion_matches_batch_ingestion(spark, tmp_path):
    for batch_index in range(2):
        data_dir = append_input_batch(tmp_path / "inbox", batch_index, of=2)
        readouts.stream_ingest_uploads(spark, data_dir, str(tmp_path / "stream"))
    ingest.ingest_readout_files(spark, data_dir, str(tmp_path / "batch"))
    for name in ("readouts", "quarantine"):
        batch_df = spark.read.parquet(f"{tmp_path}/batch/{name}")
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/stream/{name}").drop("batch"), batch_df
        )


def test_late_scores_retract_and_restore_alert(spark, tmp_path):
    def ingest_score_and_get_alerts(score_id, month, score):
        record = {
            "score_id": score_id,
            "model_name": "m",
            "truck_id": 1,
            "score": score,
        }
        record["scored_at"] = datetime(2025, month, 1)
        score_log = pa.Table.from_pylist([record], awkward_tables()["score_log"].schema)
        alerts_df = scores.stream_repair_alerts(
            spark,
            append_table_files(tmp_path / "inbox", score_log=score_log),
            str(tmp_path),
        )
        return {row.score_id: row.previous_score for row in alerts_df.collect()}

    assert ingest_score_and_get_alerts(1, month=6, score=0.9) == {1: None}
    assert ingest_score_and_get_alerts(2, month=1, score=0.5) == {2: None}
    assert ingest_score_and_get_alerts(3, month=3, score=0.01) == {2: None, 1: 0.01}


def test_alerts_are_correct_when_each_batch_covers_a_subset_of_months(spark, tmp_path):
    score_log = awkward_tables()["score_log"]
    for offset, months in (
        (0, [3, 6]),
        (0, [1, 4]),
        (1, [3]),
        (0, [2, 5]),
        (1, [4, 7]),
    ):
        batch = score_log[offset::2].filter(
            pc.month(pc.field("scored_at")).isin(months)
        )
        data_dir = append_table_files(tmp_path / "inbox", score_log=batch)
        alerts_df = scores.stream_repair_alerts(spark, data_dir, str(tmp_path))
    assert_same_rows(alerts_df, run_sql(scores_sql.REPAIR_ALERTS_SQL, data_dir))
    assert_same_rows(read_current_alerts(spark, str(tmp_path)), alerts_df)


@pytest.mark.parametrize(
    "order", list(permutations(["readouts_present", "workshop_findings"]))
)
def test_findings_join_window_spans_february_in_either_arrival_order(
    spark, tmp_path, order
):
    timestamps = [
        datetime(2025, 2, 14),
        datetime(2025, 3, 2),
        datetime(2025, 3, 2, 0, 0, 1),
    ]
    rows = {
        "readouts_present": [
            {
                "readout_id": 1,
                "truck_id": 9,
                "read_at": datetime(2025, 1, 31),
                "s170": 4.5,
            }
        ],
        "workshop_findings": [
            {"finding_id": i, "readout_id": 1, "class": "pos", "found_at": ts}
            for i, ts in enumerate(timestamps)
        ],
    }
    tables = {
        name: pa.Table.from_pylist(rows[name], awkward_tables()[name].schema)
        for name in order
    }
    append_table_files(
        tmp_path / "inbox", **{name: table[:0] for name, table in tables.items()}
    )
    for name, table in tables.items():
        cases_df = readouts.stream_label_readouts(
            spark,
            append_table_files(tmp_path / "inbox", **{name: table}),
            str(tmp_path),
        )
    assert sorted(cases_df.collect()) == [
        (0, 1, 9, 1, 14 * 86400),
        (1, 1, 9, 1, 30 * 86400),
    ]
    assert spark.read.parquet(f"{tmp_path}/cases").select(
        *SENSORS
    ).distinct().collect() == [(*[None] * 169, 4.5)]
