"""Tests that run jobs on small inputs and compare the output with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from brakesight.plans import (
    cleaning,
    evaluation,
    features,
    ingest,
    monitoring,
    screening,
)
from tests.awkward_fleet import awkward_tables
from tests.support import append_table_files

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 9) for month in (1, 2, 3))


@pytest.fixture
def folder_of(tmp_path):
    """Return a data directory factory. A table's first column defaults to the row index, and the rest to null."""

    def build_table(name, columns):
        schema = awkward_tables()[name].schema
        n_rows = len(next(iter(columns.values())))
        defaults = dict.fromkeys(schema.names, [None] * n_rows) | {
            schema.names[0]: range(n_rows)
        }
        return pa.table(defaults | columns, schema)

    return lambda **tables: append_table_files(
        tmp_path,
        **{name: build_table(name, columns) for name, columns in tables.items()}
    )


def test_model_comparison_uses_latest_scores_on_shared_checks(spark, folder_of):
    # Model a scores check 1 twice; only its latest score is used. Check 3 is excluded because model b did not score it.
    score_log = {
        "check_id": [1, 1, 1, 2, 2, 3],
        "model_name": list("aababa"),
        "score": [0.9, 0.02, 0.021, 0.5, 0.6, 0.9],
        "label": [1, 1, 1, 0, 0, 1],
    }
    result_df = evaluation.model_head_to_head(spark, folder_of(score_log=score_log))
    assert result_df.collect() == [("a", "b", 2, 0, 1, 500 + 10, 25 + 10)]


def test_backtest_tunes_threshold_on_prior_months_only(spark, folder_of):
    # January's lowest-cost threshold is the first above 0.0102: 0.0105, at index 19. It produces a false negative
    # in February, after which predicting positive for every row has the lowest cost.
    score_log = {
        "model_name": ["m"] * 4,
        "scored_at": [JANUARY, JANUARY, FEBRUARY, MARCH],
        "score": [0.0102, 0.5, 0.005, 0.003],
        "label": [0, 1, 1, 0],
    }
    result_df = evaluation.threshold_backtest_by_month(
        spark, folder_of(score_log=score_log)
    )
    assert sorted(result_df.collect()) == [
        ("m", date(2025, 2, 1), 1, 19, 500, 25),
        ("m", date(2025, 3, 1), 1, 0, 10, 0),
    ]


def test_per_depot_threshold_reduces_cost(spark, folder_of):
    # The fleet-wide threshold must flag the fault at 0.0042 but can exclude 0.0012. Depot 2's can also exclude 0.0202.
    score_log = {
        "model_name": ["m"] * 3,
        "depot_id": [None, 2, 2],
        "score": [0.0042, 0.0012, 0.0202],
        "label": [1, 0, 0],
    }
    result_df = evaluation.best_threshold_by_depot(
        spark, folder_of(score_log=score_log)
    ).drop("model_name", "threshold")
    assert set(result_df.collect()) == {(None, 0, 25, 1, 25, 0), (2, 39, 0, 1, 10, 10)}


def test_drift_report_computes_ks_statistic(spark, folder_of):
    # At value 3, the empirical CDF of s002 is 0.75 for the previous readings and 0 for the present ones.
    previous = {"s001": [1, 1, 2, 2], "s002": [1, 2, 3, 4]}
    present = {"s001": [1, 2], "s002": [4, None]}
    result_df = monitoring.build_sensor_drift_report(
        spark, folder_of(readouts_previous=previous, readouts_present=present)
    )
    expected = [
        ("s002", 4, 1, 50, 0.75, 1),
        ("s001", 4, 2, 0, 0, 2),
        ("s003", 0, 0, 0, None, 3),
    ]
    assert result_df.orderBy("position").take(3) == expected


def test_upload_audit_classifies_field_values(spark, folder_of):
    # The malformed values are synthetic. The header and the short line are excluded from the counts.
    prefixes = [
        "class,s001",
        "pos, 7 ",
        "na,N/A",
        "neg,ERR",
        "neg,2.5f",
        "neg,ERR",
        "neg,2.5f",
    ]
    lines = {
        "line_text": [prefix + ",0" * 169 for prefix in prefixes] + ["neg,ERR"],
        "file_name": list("aaaabbbc"),
    }
    result_df = ingest.audit_upload_fields(spark, folder_of(upload_lines=lines))
    assert result_df.orderBy("sensor").take(2) == [
        ("s001", 1, 1, 4, 2, "2.5f"),
        ("s002", 6, 0, 0, 0, None),
    ]


def test_history_features_are_point_in_time_correct(spark, folder_of):
    # The second invoice covers work done in January but is excluded: it is not booked until the last readout's timestamp.
    invoices = {
        "truck_id": [1, 1],
        "work_kind": ["breakdown", "repair"],
        "amount": [Decimal("80.50"), Decimal(9)],
        "repaired_at": [JANUARY, JANUARY],
        "booked_at": [FEBRUARY, MARCH],
    }
    data_dir = folder_of(
        readouts_previous={
            "truck_id": [1, 1],
            "read_at": [JANUARY, JANUARY],
            "s001": [5, 7],
        },
        readouts_present={"truck_id": [1], "read_at": [MARCH], "s001": [10]},
        repair_invoices=invoices,
    )
    result_df = features.build_truck_history_features(spark, data_dir)
    assert sorted(result_df.withColumn("changes", result_df.changes[0]).collect()) == [
        ("present", 0, 1, 2, 59 * 86400, 3, 1, 1, Decimal("80.50")),
        ("previous", 0, 1, 0, None, None, 0, 0, 0),
        ("previous", 1, 1, 0, None, None, 0, 0, 0),
    ]


def test_screening_respects_threshold_and_method(spark, folder_of):
    # The Spearman correlation is 1; the Pearson correlation is 0.785.
    data_dir = folder_of(
        readouts_previous={"s001": [1, 2, 3, 4], "s002": [1, 2, 3, 100]}
    )
    assert (
        screening.drop_correlated_by_name(spark, data_dir, threshold=0.9).count() == 1
    )
    assert (
        screening.drop_correlated_by_name(
            spark, data_dir, threshold=0.9, method="pearson"
        ).count()
        == 0
    )
    assert (
        screening.drop_correlated_by_missing(spark, data_dir, n_sensors=1).count() == 0
    )


def test_fill_truck_register_replaces_null_tokens_and_casts_flags_to_numeric(
    spark, folder_of
):
    trucks = {
        "has_trailer": ["1", "1.0", "na"],
        "legacy_code": ["", "NA", None],
        "maker": ["A", "", "A"],
    }
    result_df = (
        cleaning.fill_truck_register(spark, folder_of(trucks=trucks))
        .orderBy("truck_id")
        .select(*trucks)
    )
    assert result_df.collect() == [
        (1.0, None, "A"),
        (1.0, None, "A"),
        (None, None, "A"),
    ]
