"""Reload a live warehouse and report the changed row counts for each table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from stationlake.functions.keys import row_digest
from stationlake.plans.refresh import RunLog
from stationlake.plans.warehouse import Warehouse, load_gold, load_silver
from stationlake.schemas import TableSpec

# Any wind direction observed in the hour is valid, so a different value is not counted as a change.
_DIFF_EXCLUDED_COLUMN = "dominant_direction"


def count_changes(spec: TableSpec, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row of before, removed, added and after counts, matching duplicates one-to-one."""
    digest = row_digest(
        {
            name: dtype
            for name, dtype in spec.columns.items()
            if name != _DIFF_EXCLUDED_COLUMN
        }
    )
    old_df, new_df = (
        df.select(digest.alias("digest"), lit(is_new).alias("is_new"))
        for df, is_new in ((old_df, False), (new_df, True))
    )
    is_new = col("is_new")
    digest_counts = (
        old_df.union(new_df)
        .groupBy("digest")
        .agg(count_if(~is_new).alias("before"), count_if(is_new).alias("after"))
    )
    before = col("before")
    after = col("after")
    unchanged = least("before", "after")
    metrics = {
        "rows_before": before,
        "rows_removed": before - unchanged,
        "rows_added": after - unchanged,
        "rows_after": after,
    }
    return digest_counts.agg(
        *(F.sum(expr).alias(name) for name, expr in metrics.items())
    ).fillna(0)


def reload_warehouse(
    bronze_path: str, warehouse: Warehouse, run_log: RunLog
) -> DataFrame:
    """Reload silver and then gold, and diff each table against its contents before this call.

    Each table is replaced atomically, so readers never see partial data. A stage that fails or
    times out is recorded as failed, and the next stage does not start.
    """
    warehouse.create()
    tables_before = warehouse.tables()
    run_log.stage(
        "bronze_to_silver", lambda: load_silver(bronze_path, warehouse.silver)
    )
    run_log.stage("silver_to_gold", lambda: load_gold(*warehouse))
    changes = (
        count_changes(spec, old_df, new_df).select(
            lit(layer).alias("layer"), lit(spec.name).alias("table_name"), "*"
        )
        for (layer, spec, old_df), (_, _, new_df) in zip(
            tables_before, warehouse.tables(), strict=True
        )
    )
    return reduce(DataFrame.union, changes)
