"""The warehouse's two namespaces, and the jobs that rebuild their tables in full."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from stationlake import schemas
from stationlake.functions.exact import from_total, sum_values
from stationlake.operators.gold import tables
from stationlake.operators.silver import model, readings
from stationlake.operators.silver.star import Star
from stationlake.schemas import BIGINT, INT, TEXT, TableSpec
from stationlake.session import run_concurrently
from stationlake.sources.bronze import read_bronze_inferred_schema, get_bronze_reader
from stationlake.sources.catalog import Namespace
from stationlake.sources.dataset import create_metadata_df
from stationlake.sources.scratch import materialized
from stationlake.sources.versions import TableVersions

log = logging.getLogger(__name__)

LAYERS = {"silver": schemas.SILVER_TABLES, "gold": schemas.GOLD_TABLES}
INVENTORY = TableSpec(
    "inventory",
    dict(
        layer=TEXT, table_name=TEXT, column_count=INT, row_count=BIGINT, sorted_by=TEXT
    ),
)

# The column of each gold table whose sum is compared between loads.
CONTROL_COLUMNS = {
    schemas.WEATHER_AGGREGATE.name: "avg_temp",
    schemas.PRECIPITATION.name: "total_rainfall",
    schemas.WEATHER_MONTHLY.name: "drought_level",
    schemas.EXTREME_EVENTS.name: "duration",
    schemas.MONTHLY_CLIMATE.name: "rainy_days_count",
    schemas.REGIONAL_RISK.name: "risk_index_score",
    schemas.EXTREME_YEARLY.name: "avg_severity",
}


class Warehouse(NamedTuple):
    """The silver and the gold namespace."""

    silver: Namespace
    gold: Namespace

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str | None,
        silver: str = "silver",
        gold: str = "gold",
    ) -> Warehouse:
        """Namespaces in the folders `silver` and `gold` of `root`, or where the catalog says."""
        return cls(
            Namespace(spark, silver, root and f"{root}/silver"),
            Namespace(spark, gold, root and f"{root}/gold"),
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """An empty warehouse that lasts as long as the application."""
        return cls(Namespace.scratch(spark, "silver"), Namespace.scratch(spark, "gold"))

    def create(self) -> None:
        """Create whichever namespaces and tables are missing."""
        self.silver.create(schemas.SILVER_TABLES)
        self.gold.create(schemas.GOLD_TABLES)

    def tables(self) -> list[tuple[str, TableSpec, DataFrame]]:
        """The layer, declaration and present rows of each of the twelve tables."""
        return [
            (layer, spec, getattr(self, layer).read(spec.name))
            for layer, specs in LAYERS.items()
            for spec in specs
        ]

    def inventory(self) -> DataFrame:
        """One row per table that the catalog lists, with its size and sort order."""
        spark = self.silver.spark
        found = [
            (layer, namespace, name, namespace.read(name))
            for layer, namespace in self._asdict().items()
            for name in namespace.table_names()
        ]
        counts = run_concurrently(spark, [table.count for *_, table in found])
        rows = [
            {
                "layer": layer,
                "table_name": name,
                "column_count": len(table.columns),
                "row_count": count,
                "sorted_by": namespace.sort_order(name),
            }
            for (layer, namespace, name, table), count in zip(
                found, counts, strict=True
            )
        ]
        return create_metadata_df(spark, rows, INVENTORY)

    def leftovers(self) -> list[str]:
        """The folders that only hold rows which the tables have since replaced."""
        found = []
        for namespace, specs in zip(self, LAYERS.values(), strict=True):
            for spec in specs:
                with namespace.editing(spec) as table:
                    found += (
                        TableVersions(table.spark, table.path).earlier()
                        + table.leftovers()
                    )
        return found


def load_silver(bronze_path: str, silver: Namespace) -> dict[str, int]:
    """Rebuild the silver star from bronze and return the rows of each table.

    Bronze's columns may go by their raw names or their CSV headers. If one is absent, no table is
    changed. The fact costs one shuffle, which drops repeats and lays out the files. The dimensions
    do not mind repeats, so all four come from one narrower scan. That scan also counts the readings
    of each hour, by which the fact is laid out. Nothing is cached.
    """
    stored = read_bronze_inferred_schema(silver.spark, bronze_path)
    bronze = get_bronze_reader(stored.columns)(silver.spark, bronze_path)
    silver.create(schemas.SILVER_TABLES)
    if not stored.inputFiles() and not silver.read(schemas.FACT.name).isEmpty():
        raise ValueError(
            f"{bronze_path} has no data files, and would leave silver empty"
        )

    counted = model.extract_dimension_members(
        readings.clean_without_dedup(bronze), F.count("*").alias("count")
    )
    with materialized(counted, "members") as members:
        fact = (schemas.FACT, model.build_clustered_fact(bronze, members))
        dimensions = (
            (
                dimension.spec,
                model.select_dimension_rows(members, dimension).hint("rebalance"),
            )
            for dimension in model.DIMENSIONS
        )
        loaded = silver.replace([fact, *dimensions])
    log.info("loaded %s: %s", silver.name, loaded)
    return loaded


def load_snapshots(star: Star, totals: DataFrame, gold: Namespace) -> dict[str, int]:
    """Rebuild the three snapshots from one pass over the `shared_totals` of all hours."""
    with materialized(tables.roll_up_totals_by_day(star, totals), "gold-days") as days:
        return gold.replace(tables.build_snapshot_tables(days))


def load_gold(silver: Namespace, gold: Namespace) -> dict[str, int]:
    """Rebuild the seven gold tables from silver and return the rows of each."""
    star = Star.from_namespace(silver)
    gold.create(schemas.GOLD_TABLES)

    def load_hourly(totals: DataFrame) -> dict[str, int]:
        loaded = gold.replace(tables.build_hourly_tables(star, totals))
        weather = gold.read_in_ranges(schemas.WEATHER_AGGREGATE)
        return loaded | gold.replace(tables.build_precipitation_tables(star, weather))

    with materialized(tables.compute_shared_totals(star), "gold-totals") as totals:
        hourly, snapshots = run_concurrently(
            gold.spark,
            [lambda: load_hourly(totals), lambda: load_snapshots(star, totals, gold)],
        )
    log.info("loaded %s: %s", gold.name, hourly | snapshots)
    return hourly | snapshots


def compute_control_totals(
    gold: Namespace, columns: Mapping[str, str] = CONTROL_COLUMNS
) -> DataFrame:
    """Read tables back and give the rows of each and the sum of its control column."""
    values = [
        gold.read(table).select(
            lit(table).alias("table_name"),
            lit(1).alias("rows"),
            col(column).alias("value"),
        )
        for table, column in columns.items()
    ]
    # A row that counts for nothing gives an empty table its line too.
    listed = gold.spark.range(0, 1, 1, 1).select(
        explode(lit(list(columns))), lit(0), lit(0.0)
    )
    return (
        reduce(DataFrame.union, [*values, listed])
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            coalesce(from_total(sum_values("value")), lit(0.0)).alias("control_total"),
        )
    )
