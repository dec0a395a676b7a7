"""Data quality gate between silver and gold."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stationlake.operators.quality.rules import (
    DEFAULT_BLOCKING,
    RULE_REPORT,
    check_rules,
)
from stationlake.operators.silver.star import Star
from stationlake.plans.warehouse import Warehouse, load_gold
from stationlake.sources.stored import StoredTable


class QualityGateError(RuntimeError):
    """Raised when a blocking data quality rule is violated."""


def write_rule_report(
    star: Star, report_path: str, blocking_rules: Collection[str] = DEFAULT_BLOCKING
) -> DataFrame:
    """Evaluate the quality rules, overwrite the stored report, and return the new report."""
    report = StoredTable(star.fact.sparkSession, report_path, RULE_REPORT)
    report.rewrite(check_rules(star, blocking_rules))
    return report.read()


def validate_and_load_gold(
    warehouse: Warehouse,
    report_path: str,
    blocking_rules: Collection[str] = DEFAULT_BLOCKING,
) -> dict[str, int]:
    """Load gold unless silver violates a blocking rule. The report is written either way."""
    report = write_rule_report(
        Star.from_namespace(warehouse.silver), report_path, blocking_rules
    )
    if failed_rules := report.filter(col("blocking") & ~col("passed")).collect():
        summary = ", ".join(f"{row.rule} ({row.violations})" for row in failed_rules)
        raise QualityGateError(f"gold was not loaded; violated rules: {summary}")
    return load_gold(warehouse.silver, warehouse.gold)
