"""Resumable end-to-end pipeline runs. Each stage starts only after the previous one succeeds."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

from stationlake.operators.quality.profile import (
    TableProfile,
    profile_namespace,
    profile_table,
)
from stationlake.plans.gate import validate_and_load_gold
from stationlake.plans.ingest import replace_files
from stationlake.plans.warehouse import Warehouse, load_gold, load_silver
from stationlake.schemas import BRONZE
from stationlake.session import run_with_timeout
from stationlake.sources.bronze import read_bronze_inferred_schema, get_bronze_reader
from stationlake.sources.files import Folder

log = logging.getLogger(__name__)

STAGE_TIMEOUT_SECONDS = 3600


class RunLog:
    """Log of every stage attempt for one run ID, persisted as small JSON files.

    A stage that exceeds `time_limit` seconds is cancelled and recorded as failed.
    """

    def __init__(
        self,
        spark: SparkSession,
        log_path: str,
        run_id: str,
        time_limit: float = STAGE_TIMEOUT_SECONDS,
    ) -> None:
        self._spark = spark
        self._time_limit = time_limit
        self.path = f"{log_path}/run-{quote(run_id, safe='')}"
        self._folder = Folder(spark, f"{self.path}/stages")
        self._folder.create()

    def entries(self) -> list[dict]:
        """Return all attempts, oldest first, each with `stage`, `status`, `result` and `at`."""
        return [
            self._folder.read_json(name) for name in sorted(self._folder.data_files())
        ]

    def stage(self, name: str, stage_fn: Callable[[], Any]) -> Any:
        """Run `stage_fn` and record its outcome, or return the saved result if it already succeeded."""
        previous_entries = self.entries()
        for entry in previous_entries:
            if (entry["stage"], entry["status"]) == (name, "succeeded"):
                log.info("stage %s has succeeded before", name)
                return entry["result"]

        def record_attempt(status: str, result: Any) -> None:
            log.info("stage %s %s", name, status)
            now = datetime.now(UTC).isoformat()
            entry = {"stage": name, "status": status, "result": result, "at": now}
            self._folder.write_json(f"{len(previous_entries):06d}.json", entry)

        try:
            result = run_with_timeout(self._spark, stage_fn, self._time_limit)
        except Exception as exc:
            record_attempt("failed", str(exc))
            raise
        record_attempt("succeeded", result)
        return result


def profile_bronze(
    spark: SparkSession, bronze_path: str, count_records: bool = True
) -> TableProfile:
    """Profile bronze. Unlike in silver profiling, a read error fails the run."""
    return profile_table(
        BRONZE.name, read_bronze_inferred_schema(spark, bronze_path), count_records
    )


def _summarize_profile(profile: TableProfile) -> dict:
    return {"records": profile.records, "report": str(profile)}


def refresh_warehouse(
    bronze_path: str,
    warehouse: Warehouse,
    run_log: RunLog,
    blocking_rules: Collection[str] = (),
) -> dict[str, dict[str, int]]:
    """Profile bronze, load and profile silver, and load gold; return row counts by layer and table.

    Calling this again with the same run log resumes from the failed or interrupted stage. If
    `blocking_rules` are given, gold is loaded only if silver passes them.
    """
    silver, gold = warehouse

    def run_bronze_stage() -> dict:
        profile = profile_bronze(silver.spark, bronze_path)
        get_bronze_reader(dict(profile.columns))
        return _summarize_profile(profile)

    def run_gold_stage() -> dict[str, int]:
        if blocking_rules:
            return validate_and_load_gold(
                warehouse, f"{run_log.path}/rule_report", blocking_rules
            )
        return load_gold(silver, gold)

    warehouse.create()
    bronze_summary = run_log.stage("bronze_profile", run_bronze_stage)
    silver_counts = run_log.stage(
        "bronze_to_silver", lambda: load_silver(bronze_path, silver)
    )
    run_log.stage(
        "silver_profile",
        lambda: [_summarize_profile(profile) for profile in profile_namespace(silver)],
    )
    gold_counts = run_log.stage("silver_to_gold", run_gold_stage)
    return {
        "bronze": {BRONZE.name: bronze_summary["records"]},
        "silver": silver_counts,
        "gold": gold_counts,
    }


def rebuild_from_csv(
    source: str,
    bronze_path: str,
    quarantine_path: str,
    warehouse: Warehouse,
    run_log: RunLog,
    blocking_rules: Collection[str] = (),
) -> dict[str, dict[str, int]]:
    """Idempotently ingest the CSV files at `source`, then run `refresh_warehouse`."""

    def run_ingest_stage() -> dict[str, int]:
        return replace_files(
            warehouse.silver.spark, source, bronze_path, quarantine_path
        )._asdict()

    run_log.stage("ingest", run_ingest_stage)
    return refresh_warehouse(bronze_path, warehouse, run_log, blocking_rules)
