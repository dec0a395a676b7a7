"""Retract source files, leaving the warehouse as if they had never been ingested.

Each step derives what to delete from the files' bronze rows, which are deleted last. An
interrupted retraction is therefore safe to rerun.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from stationlake.joins import rows_matching, anti_join, filter_by_values
from stationlake.operators.silver import model
from stationlake.operators.silver.readings import clean_without_dedup
from stationlake.plans.changed_hours import refresh_hours
from stationlake.plans.warehouse import Warehouse
from stationlake.schemas import FACT
from stationlake.session import run_concurrently
from stationlake.sources.bronze import BRONZE_FILES, from_files
from stationlake.sources.scratch import materialize
from stationlake.sources.stored import StoredTable


def _extract_members(bronze: DataFrame) -> DataFrame:
    return model.extract_dimension_members(clean_without_dedup(bronze))


def retract_files(
    files: DataFrame, bronze_path: str, warehouse: Warehouse, state_path: str
) -> None:
    """Delete all data derived from the `source_file` values in `files`, matching on trimmed names.

    Only data files containing affected rows are rewritten. Only the affected gold hours are
    recomputed, using the totals that `changed_hours.refresh_hours` stores in `state_path`.
    """
    silver = warehouse.silver
    join_keys = ["source_file"]
    bronze_table = StoredTable(silver.spark, bronze_path, BRONZE_FILES)
    bronze = from_files(bronze_table.read())
    trimmed_name = trim("source_file").alias("name")
    file_names = bronze.select("source_file", trimmed_name).distinct()
    file_names = materialize(
        rows_matching(file_names, files.select(trimmed_name), ["name"]), "recalled"
    )
    if file_names.isEmpty():
        return
    retracted_members = materialize(
        _extract_members(rows_matching(bronze, file_names, join_keys)), "members"
    )
    remaining_members = _extract_members(anti_join(bronze, file_names, join_keys))
    orphaned_members = materialize(
        retracted_members.subtract(remaining_members), "unused-members"
    )

    def remove_facts() -> None:
        with silver.editing(FACT) as fact:
            fact.remove(file_names.select(col("name").alias("source_file")))

    def remove_members(dimension: model.Dimension) -> None:
        with silver.editing(dimension.spec) as table:
            table.remove(
                model.select_dimension_rows(orphaned_members, dimension).select(
                    *dimension.natural_key
                )
            )

    run_concurrently(
        silver.spark,
        [
            remove_facts,
            *(partial(remove_members, dimension) for dimension in model.DIMENSIONS),
        ],
    )

    # Two locations can share a key, so deleting one may also affect hours loaded from other files.
    removed_location_keys = (
        model.select_dimension_rows(orphaned_members, model.LOCATION)
        .select("location_key")
        .distinct()
    )
    affected_hours = model.select_dimension_rows(
        retracted_members, model.DATE_TIME
    ).select("date_time_key")
    affected_hours = affected_hours.union(
        filter_by_values(silver.read(FACT.name), removed_location_keys).select(
            "date_time_key"
        )
    )
    refresh_hours(warehouse, state_path, affected_hours)
    bronze_table.remove(file_names.select(*join_keys))
