"""Tests for CSV file ingestion and bronze table maintenance. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
from datetime import UTC, datetime

import pytest

from stationlake.operators.bronze.records import check_files, count_outcomes
from stationlake.plans import compaction, ingest, queries
from stationlake.schemas import CSV_HEADERS, QUARANTINE
from stationlake.sources.bronze import read_bronze
from stationlake.sources.deliveries import open_delivery
from stationlake.sources.files import Folder
from stationlake.sources.stored import StoredTable
from stationlake.streaming.loads import ingest_new_files
from stationlake.streaming.runner import StreamRun
from tests.builders import (
    HEADER_LINE,
    DataSet,
    read_archived_files,
    to_csv_line,
    make_raw_fields,
    make_csv_record,
    write_csv_files,
)
from tests.compare import (
    to_normalized_table,
    assert_tables_equal,
    run_reference_sql,
    collect_sorted_rows,
    run_sql,
    settings,
    capture_write_plans,
)
from tests.failures import stopped_at


@pytest.fixture
def lake(tmp_path):
    """Return the bronze and quarantine table paths."""
    return str(tmp_path / "bronze"), str(tmp_path / "quarantine")


@pytest.fixture(scope="module")
def csv_folder(small_data, tmp_path_factory):
    return write_csv_files(
        tmp_path_factory.mktemp("landing"), read_archived_files(small_data)
    )


def read_quarantine(spark, lake):
    return spark.read.schema(QUARANTINE.schema).parquet(lake[1])


@pytest.mark.parametrize(
    ("by_header", "name"), [(False, "ingest_bronze"), (True, "ingest_by_header_name")]
)
def test_csv_ingest_matches_reference_sql(
    spark, small_data, csv_folder, lake, by_header, name
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        counts = ingest.ingest(spark, csv_folder, *lake, by_header)
    expected = run_reference_sql(small_data, name)
    assert_tables_equal(read_bronze(spark, lake[0]), expected)
    record_count = run_reference_sql(small_data, "positional_records").num_rows
    assert counts == (
        record_count,
        expected.num_rows,
        read_quarantine(spark, lake).count(),
    )


def test_csv_file_checks_match_reference_sql(spark, small_data, csv_folder):
    delivery = open_delivery(spark, f"{csv_folder}/*.csv")
    assert_tables_equal(
        check_files(delivery), run_reference_sql(small_data, "csv_file_check")
    )
    assert_tables_equal(
        count_outcomes(delivery), run_reference_sql(small_data, "ingest_counts")
    )


@pytest.mark.parametrize("way", ["archive", "files", "stream"])
def test_ingest_skips_only_first_line_and_blank_lines(spark, tmp_path, lake, way):
    wide_record = (
        make_csv_record(row_index="wide", station='a "b", c', height="7")
        + ",x" * 1_000_000
    )
    files = {
        "blank first.csv": [
            "",
            make_csv_record(row_index="second"),
            " \t",
            make_csv_record(row_index="third"),
        ],
        "no header.csv": [
            make_csv_record(row_index="taken for the header"),
            "\x01\x02",
            wide_record,
        ],
    }
    dataset = DataSet()
    for name, lines in files.items():
        dataset.deliver(name, lines)
    archive_dir = dataset.write(tmp_path / "data")
    landing_dir = write_csv_files(tmp_path / "in", files)
    if way == "stream":
        ingest_new_files(StreamRun(spark, f"{tmp_path}/checkpoint"), landing_dir, *lake)
    else:
        ingest.ingest(
            spark,
            landing_dir if way == "files" else f"{archive_dir}/csv_lines.parquet",
            *lake,
        )

    assert collect_sorted_rows(
        read_bronze(spark, lake[0]).select("row_index", "station", "pressao", "height")
    ) == [
        ("second", "MADE UP", None, None),
        ("third", "MADE UP", None, None),
        ("wide", 'a "b", c', None, "7"),
    ]
    assert collect_sorted_rows(read_quarantine(spark, lake).select("row_index")) == [
        ("\x01\x02",)
    ]


@pytest.mark.parametrize("streamed", [False, True])
def test_edge_case_csv_ingest_matches_reference_sql(
    spark, awkward_data, tmp_path, lake, streamed
):
    files = {
        f"{n}.csv": lines
        for n, lines in enumerate(read_archived_files(awkward_data).values())
    }
    landing_dir = write_csv_files(tmp_path / "in", files)
    if streamed:
        ingest_new_files(StreamRun(spark, f"{tmp_path}/checkpoint"), landing_dir, *lake)
    else:
        ingest.ingest(spark, landing_dir, *lake)
    outputs = {
        "ingest_bronze": read_bronze(spark, lake[0]),
        "rejected_records": read_quarantine(spark, lake),
    }
    for name, df in outputs.items():
        expected = run_reference_sql(awkward_data, name).drop_columns("source_file")
        assert_tables_equal(df.drop("source_file", "ingestion_timestamp"), expected)


def test_files_with_same_name_map_columns_by_their_own_headers(spark, tmp_path, lake):
    reversed_column_lines = [
        to_csv_line(CSV_HEADERS[::-1]),
        to_csv_line(reversed(make_raw_fields(row_index="y").values())),
    ]
    write_csv_files(
        tmp_path / "in/x", {"day.csv": [HEADER_LINE, make_csv_record(row_index="x")]}
    )
    write_csv_files(tmp_path / "in/y", {"day.csv": reversed_column_lines})
    assert ingest.ingest(spark, f"{tmp_path}/in/*", *lake, by_header=True) == (2, 2, 0)
    ingest.ingest(spark, f"{tmp_path}/in/*", *lake, by_header=True, with_folder=True)
    assert collect_sorted_rows(
        read_bronze(spark, lake[0]).select("row_index", "source_file")
    ) == [
        (folder, source_file)
        for folder in "xy"
        for source_file in ("day.csv", f"file:{tmp_path}/in/{folder}/day.csv")
    ]


def test_ingest_moves_output_file_only_once(spark, tmp_path, lake, monkeypatch):
    moved_paths, original_move = [], Folder.move
    monkeypatch.setattr(
        Folder,
        "move",
        lambda *args: (moved_paths.append(args[1]), original_move(*args)),
    )
    ingest.ingest(
        spark,
        write_csv_files(tmp_path / "in", {"a.csv": [HEADER_LINE, make_csv_record()]}),
        *lake,
    )
    (data_file,) = [
        path
        for path in moved_paths
        if not path.startswith(("_draft", "_changes/pending"))
    ]
    assert data_file.endswith(".parquet")


def test_ingest_handles_gzip_crlf_and_special_characters_in_file_names(
    spark, tmp_path, lake
):
    landing_dir = tmp_path / "landing"
    write_csv_files(
        landing_dir,
        {"a b+ü%.csv": [f"{HEADER_LINE}\r", f"{make_csv_record(height='7')}\r"]},
    )
    (landing_dir / "c.csv.gz").write_bytes(
        gzip.compress(f"{HEADER_LINE}\n{make_csv_record(height='8')}".encode())
    )
    ingest.ingest(spark, str(landing_dir), *lake)
    bronze_df = read_bronze(spark, lake[0]).select("source_file", "height")
    assert collect_sorted_rows(bronze_df) == [("a b+ü%.csv", "7"), ("c.csv.gz", "8")]


def test_quarantine_contains_rejected_records_with_ingestion_timestamp(spark, data):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    rejected = to_normalized_table(queries.ingest_quarantine(spark, data))
    assert_tables_equal(
        rejected.drop_columns("ingestion_timestamp"),
        run_reference_sql(data, "rejected_records"),
    )
    (ingested_at,) = set(rejected["ingestion_timestamp"].to_pylist())
    assert started_at <= ingested_at <= datetime.now(UTC).replace(tzinfo=None)


def test_retry_completes_partial_load_without_duplicates(spark, tmp_path, lake):
    landing_dir = write_csv_files(
        tmp_path / "in",
        {"a.csv": [HEADER_LINE, make_csv_record(), make_csv_record(region="")]},
    )
    with stopped_at(StoredTable, "append", lambda table, *_: table.spec is QUARANTINE):
        ingest.ingest(spark, landing_dir, *lake, load_id="monday")
    assert ingest.ingest(spark, landing_dir, *lake, load_id="monday") == (2, 1, 1)
    assert (
        read_bronze(spark, lake[0]).count() == read_quarantine(spark, lake).count() == 1
    )

    ingest.ingest(spark, landing_dir, *lake, load_id="tuesday")
    assert read_bronze(spark, lake[0]).count() == 2


def test_redelivered_file_replaces_its_rows_in_all_region_partitions(
    spark, tmp_path, lake
):
    initial_files = {
        "a.csv": [
            HEADER_LINE,
            make_csv_record(region="N"),
            make_csv_record(region="a/b"),
            "noise",
        ],
        "b.csv": [
            HEADER_LINE,
            make_csv_record(region="N"),
            make_csv_record(region="N"),
        ],
        "c.csv": [HEADER_LINE, make_csv_record(region="S")],
    }
    redelivered_files = {
        "a.csv": [HEADER_LINE, make_csv_record(region="01"), "other noise"],
        "c.csv": [HEADER_LINE],
    }
    ingest.replace_files(
        spark, write_csv_files(tmp_path / "first", initial_files), *lake
    )
    for _ in range(2):
        counts = ingest.replace_files(
            spark, write_csv_files(tmp_path / "second", redelivered_files), *lake
        )

    assert counts == (2, 1, 1)
    bronze_df = read_bronze(spark, lake[0]).select("source_file", "region")
    assert collect_sorted_rows(bronze_df) == [
        ("a.csv", "01"),
        ("b.csv", "N"),
        ("b.csv", "N"),
    ]
    assert collect_sorted_rows(read_quarantine(spark, lake).select("row_index")) == [
        ("other noise",)
    ]


def test_region_filter_prunes_partitions(spark, tmp_path, lake):
    lines = [
        HEADER_LINE,
        *(make_csv_record(region=region) for region in ("01", "a/b", "N")),
    ]
    ingest.ingest(spark, write_csv_files(tmp_path / "in", {"a.csv": lines}), *lake)
    (tmp_path / "bronze/region=N/damaged.parquet").write_text("not Parquet")
    assert collect_sorted_rows(
        read_bronze(spark, lake[0], ["01", "a/b"]).select("region")
    ) == [
        ("01",),
        ("a/b",),
    ]


def test_resumed_repair_moves_each_repairable_record_exactly_once(
    spark, tmp_path, lake
):
    lines = [
        make_csv_record(row_index="fine"),
        make_csv_record(
            row_index="respelled", data="5/1/2024", station_code="S2", region="N"
        ),
        make_csv_record(row_index="homed", region=" "),
        make_csv_record(row_index="homeless", station_code="S2", region=""),
        make_csv_record(row_index="impossible", data="2024-02-30", region=""),
    ]
    ingest.ingest(
        spark, write_csv_files(tmp_path / "in", {"a.csv": [HEADER_LINE, *lines]}), *lake
    )
    with stopped_at(
        StoredTable, "rewrite", lambda table, df, load_id: "move" in load_id
    ):
        ingest.repair_quarantine(spark, *lake, "monday")

    assert ingest.repair_quarantine(spark, *lake, "monday") == 2
    assert collect_sorted_rows(
        read_bronze(spark, lake[0]).select("row_index", "data", "region")
    ) == [
        ("fine", "2024-01-05", "SE"),
        ("homed", "2024-01-05", "SE"),
        ("respelled", "2024-01-05", "N"),
    ]
    unrepaired_df = read_quarantine(spark, lake).select("row_index", "region")
    assert collect_sorted_rows(unrepaired_df) == [
        ("homeless", None),
        ("impossible", None),
    ]


def test_repair_imputes_station_region_only_from_clear_majority(spark, tmp_path):
    dataset = DataSet()
    regions_by_station = {
        "S1": ["N"] * 9 + ["01", ""],
        "S2": ["N"] * 8 + ["S", "S", ""],
    }
    lines = [
        make_csv_record(station_code=code, region=region, row_index=region or "lost")
        for code in regions_by_station
        for region in regions_by_station[code]
    ]
    dataset.deliver("a.csv", [HEADER_LINE, *lines])
    repaired_df = queries.quarantine_repair(spark, dataset.write(tmp_path)).filter(
        "row_index = 'lost'"
    )
    assert collect_sorted_rows(repaired_df.select("station_code", "region")) == [
        ("S1", "N")
    ]


def test_compaction_preserves_rows_and_limits_file_count(spark, awkward_data, tmp_path):
    target_path = str(tmp_path / "compact")
    source_path = f"{awkward_data}/bronze_readings.parquet"
    compaction.compact_bronze(spark, source_path, target_path, rows_per_file=300)

    assert_tables_equal(
        read_bronze(spark, target_path), run_sql(awkward_data, "FROM bronze_readings")
    )
    region_stats_sql = """
        SELECT region, count(*) AS row_count, count(DISTINCT source_file) AS source_files,
            min(parsed_date) AS first_date, max(parsed_date) AS last_date,
            (row_count + 299) // 300 AS data_files
        FROM bronze_readings GROUP BY region"""
    assert_tables_equal(
        compaction.describe_regions(spark, target_path),
        run_sql(awkward_data, region_stats_sql),
    )


def test_compaction_imports_external_data_with_csv_header_column_names(
    spark, small_data, tmp_path
):
    bronze_df = read_bronze(spark, f"{small_data}/bronze_readings.parquet")
    external_df = bronze_df.toDF(*CSV_HEADERS, "source_file", "parsed_date")
    external_df.write.partitionBy("region").parquet(f"{tmp_path}/foreign")
    compaction.compact_bronze(
        spark, f"{tmp_path}/foreign", f"{tmp_path}/own", by_header=True
    )
    assert_tables_equal(read_bronze(spark, f"{tmp_path}/own"), bronze_df)


def test_compaction_raises_on_row_loss(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "to_files", lambda bronze_df: bronze_df.distinct())
    with pytest.raises(compaction.CompactionError):
        compaction.compact_bronze(
            spark, f"{small_data}/bronze_readings.parquet", f"{tmp_path}/new"
        )


def test_replace_files_writes_without_sort_in_default_session(spark, lake, tmp_path):
    default_session = spark.newSession()
    landing_dir = tmp_path / "landing"
    default_session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        "\n".join(
            [HEADER_LINE, make_csv_record(region="N"), make_csv_record(region="S")]
        )
    )
    with capture_write_plans(default_session) as plans:
        assert ingest.replace_files(default_session, str(landing_dir), *lake) == (
            2,
            2,
            0,
        )
    (csv_parse_plan,) = (plan for plan in plans if "from_csv" in plan)
    assert "Sort" not in csv_parse_plan
