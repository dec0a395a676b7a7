"""Command-line interface with one subcommand per job. Failed jobs exit with a non-zero code."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace as Args
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.bronze.records import check_files, count_outcomes
from stationlake.operators.gold.reports import build_source_lineage
from stationlake.operators.quality.coverage import roll_up_coverage
from stationlake.operators.quality.profile import profile_namespace
from stationlake.operators.quality.rules import DEFAULT_BLOCKING, RULES
from stationlake.operators.silver.readings import clean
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
    Warehouse,
    compute_control_totals,
    load_gold,
    load_silver,
)
from stationlake.registry import QUERIES
from stationlake.schemas import FACT, SOURCE_FILES, TEXT, TableSpec
from stationlake.session import build_session
from stationlake.sources.bronze import read_bronze
from stationlake.sources.dataset import create_metadata_df
from stationlake.sources.deliveries import open_delivery
from stationlake.sources.versions import TableVersions
from stationlake.streaming import incidents, lateness, loads, monitors
from stationlake.streaming.runner import StreamRun

Handler = Callable[[SparkSession, Args], DataFrame | None]

# Options without a default are required.
_OPTION_SPECS = {
    "--source": dict(
        help="folder or glob of CSV files, or a .parquet archive of their lines"
    ),
    "--bronze": dict(help="bronze folder"),
    "--quarantine": dict(help="folder of rejected records"),
    "--listing": dict(help="Parquet table of source_file and arrived_at"),
    "--fact": dict(help="folder of hourly fact files"),
    "--target": dict(help="new folder to write"),
    "--table": dict(help="folder of the table that the job keeps"),
    "--state": dict(help="folder in which the job keeps its running totals"),
    "--files": dict(nargs="+", help="names of the delivered files"),
    "--export": dict(help="folder of the CSV export"),
    "--late": dict(help="folder for late readings"),
    "--report": dict(help="folder of the rule report"),
    "--runs": dict(help="folder of the run logs"),
    "--run-id": dict(help="name of the run, such as its date; give it again to resume"),
    "--load-id": dict(help="name of the load; a load that is known already is skipped"),
    "--data": dict(help="data set folder, such as the warehouse's silver folder"),
    "--checkpoint": dict(help="shared folder in which the stream keeps its progress"),
    "--warehouse": dict(
        default=None, help="folder of the tables, unless the catalog decides"
    ),
    "--silver": dict(default="silver", help="name of the silver namespace"),
    "--gold": dict(default="gold", help="name of the gold namespace"),
    "--by-header": dict(
        default=False, action="store_true", help="bind fields by header name"
    ),
    "--with-folder": dict(
        default=False, action="store_true", help="record files by whole path"
    ),
    "--time-limit": dict(
        default=refresh.STAGE_TIMEOUT_SECONDS, type=float, help="seconds for each stage"
    ),
    "--all-hours": dict(
        default=False, action="store_true", help="recompute untouched hours too"
    ),
    "--no-count": dict(
        default=False, action="store_true", help="skip counting the records"
    ),
    "--block": dict(
        default=(), nargs="+", choices=RULES, help="rules that must hold to load gold"
    ),
    "--files-per-batch": dict(
        default=None, type=int, help="most files in one micro-batch"
    ),
    "--interval": dict(
        default=None, help="keep polling at this pace, such as '1 minute'"
    ),
    "--output": dict(
        default=None, help="new Parquet folder for the result; else it is previewed"
    ),
    "statement": dict(help="Spark SQL over the silver and gold namespaces"),
    "name": dict(
        choices=QUERIES, metavar="name", help="one of: " + ", ".join(sorted(QUERIES))
    ),
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--silver", "--gold")
_INGEST_OPTIONS = ("--source", "--bronze", "--quarantine")
_RUN_OPTIONS = ("--runs", "--run-id", "--time-limit")
# Fact streams use a startup snapshot of the dimensions, so they only process the backlog and stop.
_BACKFILL_OPTIONS = ("--checkpoint", "--files-per-batch")
_STREAM_OPTIONS = (*_BACKFILL_OPTIONS, "--interval")
_PREVIEW_ROWS = 50

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _open_warehouse(spark: SparkSession, args: Args) -> Warehouse:
    """Open the warehouse and register it in the catalog, which may be empty in a new session."""
    warehouse = Warehouse.at(spark, args.warehouse, args.silver, args.gold)
    warehouse.create()
    return warehouse


def _read_star_schema(spark: SparkSession, args: Args) -> Star:
    return Star.from_namespace(_open_warehouse(spark, args).silver)


def _merge_bronze_batch(
    spark: SparkSession, args: Args, warehouse: Warehouse
) -> DataFrame:
    listing_df = spark.read.schema(SOURCE_FILES.schema).parquet(args.listing)
    return incremental.merge_silver(
        read_bronze(spark, args.bronze), listing_df, warehouse.silver
    )


def _run(spark: SparkSession, args: Args) -> refresh.RunLog:
    return refresh.RunLog(spark, args.runs, args.run_id, args.time_limit)


def _create_stream_run(spark: SparkSession, args: Args) -> StreamRun:
    return StreamRun(spark, args.checkpoint, args.files_per_batch, args.interval)


@_register_command("setup", *_WAREHOUSE_OPTIONS)
def _setup(spark: SparkSession, args: Args) -> DataFrame:
    """Create any missing namespaces and tables, then list them all."""
    return _open_warehouse(spark, args).inventory()


@_register_command("check-files", "--source", "--output")
def _check_files(spark: SparkSession, args: Args) -> DataFrame:
    """Validate the headers, field counts and records of CSV files without loading them."""
    delivery = open_delivery(spark, args.source, with_folder=True)
    return check_files(delivery).join(count_outcomes(delivery), "source_file")


@_register_command(
    "ingest", *_INGEST_OPTIONS, "--load-id", "--by-header", "--with-folder"
)
def _ingest(spark: SparkSession, args: Args) -> None:
    """Append CSV records to bronze and quarantine the invalid ones."""
    ingest.ingest(
        spark,
        args.source,
        args.bronze,
        args.quarantine,
        args.by_header,
        args.load_id,
        args.with_folder,
    )


@_register_command("replace-files", *_INGEST_OPTIONS, "--by-header", "--with-folder")
def _replace_files(spark: SparkSession, args: Args) -> None:
    """Ingest CSV files, replacing any records previously loaded under the same file names."""
    ingest.replace_files(
        spark,
        args.source,
        args.bronze,
        args.quarantine,
        args.by_header,
        args.with_folder,
    )


@_register_command("repair", "--bronze", "--quarantine", "--load-id")
def _repair(spark: SparkSession, args: Args) -> None:
    """Repair quarantined records with a fixable date or region and move them to bronze."""
    ingest.repair_quarantine(spark, args.bronze, args.quarantine, args.load_id)


@_register_command("compact", "--bronze", "--target", "--by-header")
def _compact(spark: SparkSession, args: Args) -> DataFrame:
    """Write a compacted copy of bronze to a new directory."""
    compaction.compact_bronze(spark, args.bronze, args.target, by_header=args.by_header)
    return compaction.describe_regions(spark, args.target)


@_register_command("profile-bronze", "--bronze", "--no-count")
def _profile_bronze(spark: SparkSession, args: Args) -> None:
    """Profile the columns, files and records in bronze."""
    refresh.profile_bronze(spark, args.bronze, not args.no_count)


@_register_command("load-silver", "--bronze", *_WAREHOUSE_OPTIONS)
def _load_silver(spark: SparkSession, args: Args) -> None:
    """Rebuild the silver star schema from bronze."""
    load_silver(args.bronze, _open_warehouse(spark, args).silver)


@_register_command("profile-silver", *_WAREHOUSE_OPTIONS, "--no-count")
def _profile_silver(spark: SparkSession, args: Args) -> None:
    """Profile the columns, files and records in each silver table."""
    profile_namespace(_open_warehouse(spark, args).silver, not args.no_count)


@_register_command("load-gold", *_WAREHOUSE_OPTIONS)
def _load_gold(spark: SparkSession, args: Args) -> DataFrame:
    """Rebuild the gold tables from silver."""
    silver, gold = _open_warehouse(spark, args)
    load_gold(silver, gold)
    return compute_control_totals(gold)


@_register_command("gate", *_WAREHOUSE_OPTIONS, "--report", "--block")
def _validate_and_load_gold(spark: SparkSession, args: Args) -> None:
    """Run data quality checks on silver and rebuild gold only if all blocking rules pass."""
    gate.validate_and_load_gold(
        _open_warehouse(spark, args), args.report, args.block or DEFAULT_BLOCKING
    )


@_register_command("refresh", "--bronze", *_WAREHOUSE_OPTIONS, *_RUN_OPTIONS, "--block")
def _refresh(spark: SparkSession, args: Args) -> None:
    """Run the daily refresh: profile bronze, load silver, profile silver, load gold."""
    refresh.refresh_warehouse(
        args.bronze, _open_warehouse(spark, args), _run(spark, args), args.block
    )


@_register_command(
    "rebuild", *_INGEST_OPTIONS, *_WAREHOUSE_OPTIONS, *_RUN_OPTIONS, "--block"
)
def _rebuild(spark: SparkSession, args: Args) -> None:
    """Ingest CSV files, then run the daily refresh."""
    warehouse = _open_warehouse(spark, args)
    run_log = _run(spark, args)
    refresh.rebuild_from_csv(
        args.source, args.bronze, args.quarantine, warehouse, run_log, args.block
    )


@_register_command("reload", "--bronze", *_WAREHOUSE_OPTIONS, *_RUN_OPTIONS, "--output")
def _reload(spark: SparkSession, args: Args) -> DataFrame:
    """Fully reload silver and gold, and count the rows removed from and added to each table."""
    return reload.reload_warehouse(
        args.bronze, _open_warehouse(spark, args), _run(spark, args)
    )


@_register_command("withdraw", "--files", "--bronze", "--state", *_WAREHOUSE_OPTIONS)
def _delete_recalled_files(spark: SparkSession, args: Args) -> DataFrame:
    """Delete the data of recalled source files from bronze, silver and gold."""
    warehouse = _open_warehouse(spark, args)
    files_df = create_metadata_df(
        spark, ({"source_file": name} for name in args.files), SOURCE_FILES
    )
    retraction.retract_files(files_df, args.bronze, warehouse, args.state)
    return compute_control_totals(warehouse.gold)


@_register_command("export", "--export", *_WAREHOUSE_OPTIONS)
def _export(spark: SparkSession, args: Args) -> None:
    """Export hourly gold data as CSV files, replacing the previous export."""
    export.export_hourly(_open_warehouse(spark, args), args.export)


@_register_command("lineage", *_WAREHOUSE_OPTIONS, "--output")
def _show_lineage(spark: SparkSession, args: Args) -> DataFrame:
    """Show which source files contribute to each state's monthly climate."""
    return build_source_lineage(_read_star_schema(spark, args))


@_register_command("leftovers", *_WAREHOUSE_OPTIONS, "--output")
def _list_stale_folders(spark: SparkSession, args: Args) -> DataFrame:
    """List superseded data directories, which can be deleted once older queries have finished."""
    stale_folders = (
        {"folder": folder} for folder in _open_warehouse(spark, args).leftovers()
    )
    return create_metadata_df(
        spark, stale_folders, TableSpec("leftovers", dict(folder=TEXT))
    )


@_register_command("merge-silver", "--bronze", "--listing", *_WAREHOUSE_OPTIONS)
def _merge_silver(spark: SparkSession, args: Args) -> None:
    """Merge a directory of new bronze rows into the dimension tables, then the fact table."""
    _merge_bronze_batch(spark, args, _open_warehouse(spark, args))


@_register_command(
    "merge", "--bronze", "--listing", "--state", "--all-hours", *_WAREHOUSE_OPTIONS
)
def _merge(spark: SparkSession, args: Args) -> DataFrame:
    """Merge a directory of new bronze rows into silver and recompute the affected hours in gold."""
    warehouse = _open_warehouse(spark, args)
    affected_df = _merge_bronze_batch(spark, args, warehouse)
    changed_hours.refresh_hours(
        warehouse, args.state, None if args.all_hours else affected_df
    )
    return compute_control_totals(warehouse.gold)


@_register_command("init-climate", "--table", *_WAREHOUSE_OPTIONS)
def _init_climate(spark: SparkSession, args: Args) -> None:
    """Initialize the incremental monthly climate table from the silver star schema."""
    incremental.MonthlyClimateTable(spark, args.table).initialize(
        _read_star_schema(spark, args)
    )


@_register_command("add-climate", "--bronze", "--table", "--load-id")
def _add_climate(spark: SparkSession, args: Args) -> None:
    """Add a directory of new bronze rows to the incremental monthly climate table."""
    table = incremental.MonthlyClimateTable(spark, args.table)
    table.add(clean(read_bronze(spark, args.bronze)), args.load_id)


@_register_command(
    "add-coverage", "--fact", "--table", "--load-id", *_WAREHOUSE_OPTIONS, "--output"
)
def _add_coverage(spark: SparkSession, args: Args) -> DataFrame:
    """Merge fact rows into the coverage sketches and return the rollup."""
    fact_df = spark.read.schema(FACT.schema).parquet(
        TableVersions(spark, args.fact).current()
    )
    star = _read_star_schema(spark, args).with_fact(fact_df)
    return roll_up_coverage(incremental.merge_coverage(star, args.table, args.load_id))


@_register_command("stream-ingest", *_INGEST_OPTIONS, *_STREAM_OPTIONS, "--with-folder")
def _stream_ingest(spark: SparkSession, args: Args) -> None:
    """Ingest each new CSV file once, as it arrives."""
    loads.ingest_new_files(
        _create_stream_run(spark, args),
        args.source,
        args.bronze,
        args.quarantine,
        args.with_folder,
    )


@_register_command("stream-silver", "--bronze", *_WAREHOUSE_OPTIONS, *_STREAM_OPTIONS)
def _stream_silver(spark: SparkSession, args: Args) -> None:
    """Stream new bronze rows into the silver star schema."""
    loads.append_to_silver(
        _create_stream_run(spark, args),
        args.bronze,
        _open_warehouse(spark, args).silver,
    )


@_register_command("stream-latest", "--bronze", "--table", *_STREAM_OPTIONS)
def _stream_latest_readings(spark: SparkSession, args: Args) -> None:
    """Maintain the latest reading for each station."""
    monitors.track_latest_readings(
        _create_stream_run(spark, args), args.bronze, args.table
    )


@_register_command(
    "stream-late", "--bronze", "--listing", "--late", "--table", *_STREAM_OPTIONS
)
def _stream_late_readings(spark: SparkSession, args: Args) -> None:
    """Write late-arriving readings to a separate directory and count them per station."""
    stream_run = _create_stream_run(spark, args)
    lateness.track_late_readings(
        stream_run, args.bronze, args.listing, args.late, args.table
    )


@_register_command(
    "stream-risk", "--fact", "--table", *_WAREHOUSE_OPTIONS, *_BACKFILL_OPTIONS
)
def _stream_risk(spark: SparkSession, args: Args) -> None:
    """Maintain the daily risk for each state."""
    monitors.track_regional_risk(
        _create_stream_run(spark, args),
        args.fact,
        _read_star_schema(spark, args),
        args.table,
    )


@_register_command(
    "stream-rainfall", "--fact", "--table", *_WAREHOUSE_OPTIONS, *_BACKFILL_OPTIONS
)
def _stream_rainfall(spark: SparkSession, args: Args) -> None:
    """Maintain sliding-window rainfall for each state."""
    monitors.track_sliding_rainfall(
        _create_stream_run(spark, args),
        args.fact,
        _read_star_schema(spark, args),
        args.table,
    )


@_register_command(
    "stream-incidents", "--fact", "--table", *_WAREHOUSE_OPTIONS, *_BACKFILL_OPTIONS
)
def _stream_incidents(spark: SparkSession, args: Args) -> None:
    """Track statewide alert incidents."""
    incidents.track_incidents(
        _create_stream_run(spark, args),
        args.fact,
        _read_star_schema(spark, args),
        args.table,
    )


@_register_command("query", "name", "--data", "--output")
def _run_query(spark: SparkSession, args: Args) -> DataFrame:
    """Run a named query on a dataset."""
    return QUERIES[args.name](spark, args.data)


@_register_command("sql", "statement", *_WAREHOUSE_OPTIONS, "--output")
def _run_sql(spark: SparkSession, args: Args) -> DataFrame:
    """Run a SQL statement against the warehouse tables."""
    _open_warehouse(spark, args)
    return spark.sql(args.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stationlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, output=None, interval=None)
        for option in options:
            argument = subparser.add_argument(option, **_OPTION_SPECS[option])
            argument.required = "default" not in _OPTION_SPECS[option]
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then write or preview its result DataFrame, if any."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stationlake").setLevel(logging.INFO)
    result_df = args.handler(build_session(f"stationlake {args.command}"), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output, compression="zstd")
    else:
        result_df.show(_PREVIEW_ROWS, truncate=False)
