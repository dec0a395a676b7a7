"""Incremental refresh of all seven gold tables, recomputing only the hours affected by a load.

The four hourly tables are overwritten by hour key. The three snapshots are rebuilt from persisted
hourly totals. Every step replaces rows by key and is idempotent, so an interrupted refresh can be
rerun with the same hours.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from stationlake.joins import broadcast_if_small, filter_by_values
from stationlake.operators.gold import tables
from stationlake.operators.silver.star import Star
from stationlake.plans.warehouse import Warehouse, load_snapshots
from stationlake.schemas import FACT, GOLD_TABLES, TEXT, WEATHER_AGGREGATE, TableSpec
from stationlake.session import run_concurrently
from stationlake.sources.scratch import materialize
from stationlake.sources.stored import StoredTable

_HOUR_KEY = "date_time_key"

# Facts with no matching location yet. Their hours are recomputed once the dimension row arrives.
UNMATCHED_LOCATIONS = TableSpec("unplaced", dict(date_time_key=TEXT, location_key=TEXT))


def _totals_spec(star: Star) -> TableSpec:
    columns = {
        field.name: field.dataType
        for field in tables.compute_shared_totals(star).schema
    }
    return TableSpec("totals", columns, sorted_by=(_HOUR_KEY,), clustered=True)


def _find_unmatched_locations(star: Star) -> DataFrame:
    referenced_keys = star.fact.select(*UNMATCHED_LOCATIONS.columns).dropna().distinct()
    return referenced_keys.join(
        broadcast_if_small(star.locations), "location_key", "left_anti"
    )


def refresh_hours(
    warehouse: Warehouse, state_path: str, changed_keys: DataFrame | None = None
) -> int:
    """Refresh gold for the `date_time_key`s in `changed_keys`; return the recomputed hour count.

    Hourly totals are persisted under `state_path`. All hours are recomputed on the first run after
    a full load of silver, and whenever `changed_keys` is omitted. Omit it after a merge whose
    changed keys were not passed to this job.
    """
    silver, gold = warehouse
    star = Star.from_namespace(silver)
    gold.create(GOLD_TABLES)
    totals = StoredTable(silver.spark, f"{state_path}/totals", _totals_spec(star))
    unmatched = StoredTable(silver.spark, f"{state_path}/unplaced", UNMATCHED_LOCATIONS)

    # Totals are valid for one version of the fact table; a full silver load gives it a new folder.
    initial_load_id = f"initial-{str(silver.folder_of(FACT.name)).rpartition('/')[2]}"
    pending_load_id = (
        initial_load_id if unmatched.added_by(initial_load_id) is None else None
    )
    if changed_keys is None or pending_load_id:
        key_sources = [star.fact, gold.read(WEATHER_AGGREGATE.name), totals.read()]
    else:
        key_sources = [
            changed_keys,
            unmatched.read().join(star.locations, "location_key", "left_semi"),
        ]
    keys = reduce(DataFrame.union, (df.select(_HOUR_KEY) for df in key_sources))
    hours = materialize(keys.distinct(), "hours")
    affected_star = star.with_fact(filter_by_values(star.fact, hours))

    def replace_hours(spec: TableSpec, df: DataFrame) -> None:
        with gold.editing(spec) as table:
            table.replace(hours, table.write_aside(df))

    totals.replace(hours, tables.compute_shared_totals(affected_star))
    outputs = tables.build_hourly_tables(
        affected_star, filter_by_values(totals.read(), hours)
    )
    _, weather = outputs[0]
    outputs += tables.build_precipitation_tables(affected_star, weather)
    writes = [partial(replace_hours, spec, df) for spec, df in outputs]
    writes.append(partial(load_snapshots, star, totals.read(), gold))
    run_concurrently(silver.spark, writes)
    unmatched.replace(hours, _find_unmatched_locations(affected_star), pending_load_id)
    return hours.count()
