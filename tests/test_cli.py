"""Tests for the command-line interface."""

import pytest

from brakesight import cli
from brakesight.plans import evaluation
from tests.support import assert_same_rows


def test_rejects_unknown_option_and_lists_valid_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["confusion_matrix", "/data", "treshold=0.1"])
    assert "it takes: threshold" in capsys.readouterr().err


def test_runs_job_and_saves_result(spark, awkward, tmp_path):
    cli.main(
        [
            "confusion_matrix",
            awkward,
            "threshold=0.1",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        evaluation.confusion_matrix(spark, awkward, 0.1),
    )
