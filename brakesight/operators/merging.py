"""Incremental merges into stored readouts. Conflicts are resolved by a total order, so every merge is idempotent."""

from pyspark.sql import DataFrame

from brakesight.functions.labels import has_label
from brakesight.operators.ordering import first_per_group, latest_per_group
from brakesight.operators.roles import normalise_missing, replace_columns
from brakesight.session import run_concurrently
from brakesight.sources.store import Table, collect_month_partitions
from brakesight.sources.workspace import materialise

_HAS_KEY = "truck_id IS NOT NULL AND read_at IS NOT NULL"


def get_latest_verdicts(findings: DataFrame) -> DataFrame:
    """Return each readout's latest labelled finding as a ``verdict`` struct of ``(found_at, finding_id, class)``."""
    labelled = findings.filter(f"readout_id IS NOT NULL AND {has_label()}")
    latest = latest_per_group(labelled, ["readout_id"], ["found_at", "finding_id"])
    return latest.selectExpr(
        "readout_id",
        "struct(CAST(found_at AS timestamp_ntz) AS found_at, finding_id, class) AS verdict",
    )


def init_verdict_columns(readouts: DataFrame) -> DataFrame:
    """Initialise the columns that :func:`merge_findings` maintains."""
    return normalise_missing(readouts, ["class"]).selectExpr(
        "*",
        "class AS old_class",
        "CAST(NULL AS bigint) AS finding_id",
        "CAST(NULL AS timestamp_ntz) AS found_at",
    )


def merge_findings(readouts: Table, findings: DataFrame) -> None:
    """Update the class of each stored readout for which the batch contains a newer finding.

    Change detection reads only a few narrow columns, and only the affected month partitions are rewritten.
    """
    is_newer = "finding_id IS NULL OR (verdict.found_at, verdict.finding_id) > (found_at, finding_id)"
    outdated = (
        readouts.read()
        .join(get_latest_verdicts(findings), "readout_id")
        .filter(is_newer)
    )
    changes = materialise(outdated.select("readout_id", "read_at", "verdict"))
    if months := collect_month_partitions(changes, "read_at"):
        affected = readouts.read(months).join(
            changes.drop("read_at"), "readout_id", "left"
        )
        updates = {
            name: f"if(verdict IS NULL, {name}, verdict.{name})"
            for name in ("class", "finding_id", "found_at")
        }
        readouts.write(replace_columns(affected, updates).drop("verdict"), months)


def upsert_readouts(history: Table, quarantine: Table, readouts: DataFrame) -> None:
    """Upsert readouts with a ``dataset`` column into the history table, keyed on ``truck_id`` and ``read_at``.

    Deduplication prefers the 'present' dataset, then the highest ``readout_id``. Rows with a null key are
    quarantined. Only the month partitions of the incoming readouts are read and rewritten.
    """

    def upsert_history() -> None:
        candidates = readouts.filter(_HAS_KEY)
        months = None
        if history.exists():
            months = collect_month_partitions(candidates, "read_at")
            candidates = history.read(months).unionByName(candidates)
        precedence = ["dataset = 'present' DESC", "readout_id DESC"]
        history.write(
            first_per_group(candidates, ["truck_id", "read_at"], precedence), months
        )

    def quarantine_null_keys() -> None:
        quarantine.upsert(
            readouts.filter(f"NOT ({_HAS_KEY})"), ["dataset", "readout_id"]
        )

    run_concurrently(readouts.sparkSession, [upsert_history, quarantine_null_keys])
