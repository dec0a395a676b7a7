"""Queries that run each batch job on a dataset. Jobs write to scratch; the dataset is read-only."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim

from stationlake import schemas
from stationlake.functions.text import build_file_uri
from stationlake.joins import rows_matching, anti_join
from stationlake.operators.gold.reports import build_source_lineage
from stationlake.operators.quality.coverage import roll_up_coverage
from stationlake.operators.quality.profile import profiles_to_df, profile_namespace
from stationlake.operators.silver import model, readings
from stationlake.operators.silver.star import Star
from stationlake.plans import (
    changed_hours,
    compaction,
    export,
    gate,
    incremental,
    ingest,
    refresh,
    reload,
    retraction,
)
from stationlake.plans.warehouse import (
    INVENTORY,
    Warehouse,
    compute_control_totals,
    load_gold,
    load_silver,
)
from stationlake.schemas import (
    BIGINT,
    BRONZE,
    CSV_LINES,
    FACT,
    QUARANTINE,
    SOURCE_FILES,
    TEXT,
    TableSpec,
)
from stationlake.session import run_concurrently
from stationlake.sources.bronze import BRONZE_FILES, read_bronze, to_files
from stationlake.sources.catalog import Namespace
from stationlake.sources.dataset import (
    current_path,
    create_metadata_df,
    read_table,
    table_path,
)
from stationlake.sources.deliveries import delivery_from_archive
from stationlake.sources.scratch import materialize, create_scratch_folder
from stationlake.sources.stored import StoredTable

_REMOVALS = TableSpec(
    "removals", dict(layer=TEXT, table_name=TEXT, row_count=BIGINT, removed_rows=BIGINT)
)


def _attach_silver(spark: SparkSession, data_dir: str) -> Namespace:
    """Register the dataset's files as tables in a scratch namespace, for jobs that only read silver."""
    silver = Namespace.scratch(spark, "silver")
    silver.create()
    for spec in schemas.SILVER_TABLES:
        silver.register(spec, current_path(spark, data_dir, spec))
    return silver


def _import_tables(
    data_dir: str, silver: Namespace, specs: Sequence[TableSpec]
) -> Namespace:
    """Copy dataset tables into `silver`, for jobs that modify them."""
    silver.create(specs)
    tables = [(spec, read_table(silver.spark, data_dir, spec)) for spec in specs]
    silver.replace(
        (spec, spec.cluster(df, df.count()) if spec.clustered else df)
        for spec, df in tables
    )
    return silver


def _import_bronze(bronze: DataFrame, lake: str) -> str:
    """Copy rows into the bronze table of `lake`, for jobs that modify it, and return its path."""
    StoredTable(bronze.sparkSession, f"{lake}/bronze", BRONZE_FILES).append(
        to_files(bronze)
    )
    return f"{lake}/bronze"


def _run_ingest_job(
    spark: SparkSession, data_dir: str, lake: str, job: Callable
) -> DataFrame:
    """Ingest the dataset's CSV files into `lake` using `job` and return the bronze table."""
    job(spark, table_path(data_dir, CSV_LINES), f"{lake}/bronze", f"{lake}/quarantine")
    return read_bronze(spark, f"{lake}/bronze")


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files into an empty lake and return the bronze rows."""
    return _run_ingest_job(
        spark, data_dir, create_scratch_folder(spark, "lake"), ingest.ingest
    )


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files and return the rejected records, which are kept for repair."""
    lake = create_scratch_folder(spark, "lake")
    _run_ingest_job(spark, data_dir, lake, ingest.ingest)
    return spark.read.schema(QUARANTINE.schema).parquet(f"{lake}/quarantine")


def ingest_by_header_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files with reordered, missing or extra columns, mapping fields by each file's header."""
    job = partial(ingest.ingest, by_header=True)
    return _run_ingest_job(spark, data_dir, create_scratch_folder(spark, "lake"), job)


def ingest_replace_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files into existing bronze, replacing the rows of redelivered files."""
    lake = create_scratch_folder(spark, "lake")
    _import_bronze(read_table(spark, data_dir, BRONZE), lake)
    return _run_ingest_job(spark, data_dir, lake, ingest.replace_files)


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files, recover repairable records from quarantine, and return bronze."""
    lake = create_scratch_folder(spark, "lake")
    _run_ingest_job(spark, data_dir, lake, ingest.ingest)
    ingest.repair_quarantine(
        spark, f"{lake}/bronze", f"{lake}/quarantine", CSV_LINES.name
    )
    return read_bronze(spark, f"{lake}/bronze")


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze into a new directory and summarize each region partition."""
    target_path = f"{create_scratch_folder(spark, 'compaction')}/bronze"
    compaction.compact_bronze(spark, table_path(data_dir, BRONZE), target_path)
    return compaction.describe_regions(spark, target_path)


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns, types, records, files and partitions of bronze."""
    profile = refresh.profile_bronze(spark, table_path(data_dir, BRONZE))
    return profiles_to_df(spark, [profile]).drop("table_name", "error")


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every table in the silver namespace, continuing if a table cannot be read."""
    return profiles_to_df(spark, profile_namespace(_attach_silver(spark, data_dir)))


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all tables, import silver, rerun the idempotent setup, and return the inventory."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create()
    _import_tables(data_dir, warehouse.silver, schemas.SILVER_TABLES)
    warehouse.create()
    return warehouse.inventory()


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver star schema from bronze and return its fact table."""
    silver = Namespace.scratch(spark, "silver")
    load_silver(table_path(data_dir, BRONZE), silver)
    return silver.read(FACT.name)


def silver_condition_alert_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the condition and alert dimensions and return the reading count per label combination."""
    cleaned_df = readings.clean(read_table(spark, data_dir, BRONZE))
    label_counts = materialize(model.count_label_combinations(cleaned_df), "pairings")
    dimensions = (model.CONDITION, model.ALERT)
    silver = Namespace.scratch(spark, "silver")
    silver.create(dimension.spec for dimension in dimensions)
    silver.replace(
        (dimension.spec, dimension.build(label_counts)) for dimension in dimensions
    )
    return label_counts


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven gold tables and return the row count and control total of each."""
    gold = Namespace.scratch(spark, "gold")
    load_gold(_attach_silver(spark, data_dir), gold)
    return compute_control_totals(gold)


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate silver against the data quality rules that gate the gold load and write the report."""
    star = Star.from_dataset(spark, data_dir)
    return gate.write_rule_report(star, create_scratch_folder(spark, "rules"))


def daily_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled bronze-to-gold refresh and return the row count of every table."""
    run_log = refresh.RunLog(spark, create_scratch_folder(spark, "runs"), "refresh")
    counts_by_layer = refresh.refresh_warehouse(
        table_path(data_dir, BRONZE), Warehouse.scratch(spark), run_log
    )
    rows = [
        {"layer": layer, "table_name": table, "row_count": count}
        for layer, table_counts in counts_by_layer.items()
        for table, count in table_counts.items()
    ]
    return create_metadata_df(spark, rows, INVENTORY).select(
        "layer", "table_name", "row_count"
    )


def csv_to_gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full warehouse from the delivered files and return its monthly climate table."""
    lake = create_scratch_folder(spark, "lake")
    warehouse = Warehouse.scratch(spark)
    refresh.rebuild_from_csv(
        table_path(data_dir, CSV_LINES),
        f"{lake}/bronze",
        f"{lake}/quarantine",
        warehouse,
        refresh.RunLog(spark, f"{lake}/runs", "rebuild"),
    )
    return warehouse.gold.read(schemas.MONTHLY_CLIMATE.name)


def silver_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected bronze readings into the fact table and return the full table."""
    silver = _import_tables(data_dir, Namespace.scratch(spark, "silver"), [FACT])
    incremental.upsert_fact(
        read_table(spark, data_dir, BRONZE),
        read_table(spark, data_dir, SOURCE_FILES),
        silver,
    )
    return silver.read(FACT.name)


def silver_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new members from bronze into the dimensions and return the location dimension."""
    silver = _import_tables(
        data_dir, Namespace.scratch(spark, "silver"), schemas.DIMENSION_TABLES
    )
    cleaned_df = readings.clean_without_dedup(read_table(spark, data_dir, BRONZE))
    incremental.merge_dimensions(cleaned_df, silver)
    merged_df = silver.read(schemas.DIM_LOCATION.name)
    original_df = read_table(spark, data_dir, schemas.DIM_LOCATION)
    natural_key = model.LOCATION.natural_key
    existing_df = rows_matching(merged_df, original_df, natural_key).withColumn(
        "is_new", lit(False)
    )
    return existing_df.union(
        anti_join(merged_df, original_df, natural_key).withColumn("is_new", lit(True))
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly climate from silver, then add bronze readings without rescanning the fact table."""
    table = incremental.MonthlyClimateTable(
        spark, create_scratch_folder(spark, "monthly-climate")
    )
    table.initialize(Star.from_dataset(spark, data_dir))
    table.add(readings.clean(read_table(spark, data_dir, BRONZE)), load_id=BRONZE.name)
    return table.read()


def gold_changed_hours_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load gold, merge bronze into silver, recompute only affected hours, and return control totals."""
    warehouse = Warehouse.scratch(spark)
    state_path = create_scratch_folder(spark, "gold-state")
    _import_tables(data_dir, warehouse.silver, schemas.SILVER_TABLES)
    changed_hours.refresh_hours(warehouse, state_path)
    bronze, source_files = (
        read_table(spark, data_dir, spec) for spec in (BRONZE, SOURCE_FILES)
    )
    affected_hours = incremental.merge_silver(bronze, source_files, warehouse.silver)
    changed_hours.refresh_hours(warehouse, state_path, affected_hours)
    return compute_control_totals(warehouse.gold)


def approx_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of station hours per region and month, and roll the sketches up."""
    star = Star.from_dataset(spark, data_dir)
    path = create_scratch_folder(spark, "coverage")
    return roll_up_coverage(incremental.merge_coverage(star, path, load_id=FACT.name))


def warehouse_atomic_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a populated warehouse from bronze, table by table, and count the changed rows."""
    lake = create_scratch_folder(spark, "lake")
    warehouse = Warehouse.scratch(spark)
    _import_tables(data_dir, warehouse.silver, schemas.SILVER_TABLES)
    load_gold(*warehouse)
    run_log = refresh.RunLog(spark, f"{lake}/runs", "reload")
    return reload.reload_warehouse(table_path(data_dir, BRONZE), warehouse, run_log)


def source_file_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, retract unlisted source files, and count remaining and removed rows."""
    lake = create_scratch_folder(spark, "lake")
    warehouse = Warehouse.scratch(spark)
    bronze_df = read_table(spark, data_dir, BRONZE)
    state_path = f"{lake}/state"
    bronze_path = _import_bronze(bronze_df, lake)
    load_silver(bronze_path, warehouse.silver)
    changed_hours.refresh_hours(warehouse, state_path)

    def count_rows() -> dict[tuple[str, str], int]:
        tables = [
            ("bronze", BRONZE, read_bronze(spark, bronze_path)),
            *warehouse.tables(),
        ]
        counts = run_concurrently(spark, [df.count for *_, df in tables])
        return dict(
            zip(((layer, spec.name) for layer, spec, _ in tables), counts, strict=True)
        )

    file_name = trim("source_file").alias("source_file")
    unlisted_files = bronze_df.select(file_name).subtract(
        read_table(spark, data_dir, SOURCE_FILES).select(file_name)
    )
    counts_before = count_rows()
    retraction.retract_files(unlisted_files, bronze_path, warehouse, state_path)
    rows = [
        dict(
            layer=layer,
            table_name=table,
            row_count=count,
            removed_rows=counts_before[layer, table] - count,
        )
        for (layer, table), count in count_rows().items()
    ]
    totals = compute_control_totals(warehouse.gold).drop("row_count")
    report = create_metadata_df(spark, rows, _REMOVALS).join(
        totals, "table_name", "left"
    )
    return report.select(*_REMOVALS.columns, "control_total")


def gold_hourly_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load gold, export the hourly data as dated CSV files, and return the exported rows."""
    warehouse = Warehouse(
        _attach_silver(spark, data_dir), Namespace.scratch(spark, "gold")
    )
    load_gold(*warehouse)
    export_path = create_scratch_folder(spark, "export")
    export.export_hourly(warehouse, export_path)
    return export.read_export(spark, export_path)


def gold_source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new delivery to existing bronze and return source file lineage by state and month."""
    lake = create_scratch_folder(spark, "lake")
    silver = Namespace.scratch(spark, "silver")
    source_uri = build_file_uri("earlier", col("source_file"))
    bronze_path = _import_bronze(
        read_table(spark, data_dir, BRONZE).withColumn("source_file", source_uri), lake
    )
    delivery = delivery_from_archive(
        read_table(spark, data_dir, CSV_LINES), folder="new"
    )
    ingest.append_records(delivery.records(), bronze_path, f"{lake}/quarantine")
    load_silver(bronze_path, silver)
    return build_source_lineage(Star.from_namespace(silver))
