"""Tests for stored tables, namespaces and scratch storage."""

from __future__ import annotations

import os
import uuid
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from stationlake import schemas
from stationlake.joins import BROADCAST_LIMIT_KEY
from stationlake.schemas import INT, TEXT, TableSpec
from stationlake.sources.catalog import Namespace
from stationlake.sources.dataset import read_table
from stationlake.sources.files import Folder
from stationlake.sources.scratch import (
    CHECKPOINT_DIR,
    materialized,
    create_scratch_folder,
)
from stationlake.sources.stored import StoredTable
from stationlake.sources.versions import TableVersions
from tests.builders import to_arrow_table
from tests.compare import (
    current_folder,
    plans_with,
    collect_sorted_rows,
    settings,
    capture_write_plans,
)
from tests.failures import stopped_at

KEY_VALUE_SPEC = TableSpec("pairs", dict(key=TEXT, value=INT), sorted_by=("key",))
CLUSTERED_SPEC = TableSpec(
    "ranged", KEY_VALUE_SPEC.columns, sorted_by=("key",), clustered=True
)


def read_keys_by_file(table):
    paths = Path(table.path).glob("*.parquet")
    return sorted(pq.read_table(path)["key"].to_pylist() for path in paths)


@pytest.fixture
def pairs(spark):
    def make_df(*rows):
        records = [dict(zip(KEY_VALUE_SPEC.columns, row, strict=True)) for row in rows]
        return spark.createDataFrame(to_arrow_table(records, KEY_VALUE_SPEC)).coalesce(
            1
        )

    return make_df


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), KEY_VALUE_SPEC)


def test_append_skips_duplicate_load_id_and_returns_original_row_count(table, pairs):
    assert table.append(pairs(("a", 1), ("a", 1)), "2025/01") == 2
    assert table.append(pairs(("b", 2)), "2025/01") == 2
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 1)]


def test_upsert_replaces_all_matching_rows_and_is_null_safe(table, pairs):
    table.append(pairs(("a", 1), ("a", 2), (None, 3), ("b", 4), ("b", 4)))
    table.upsert(pairs(("a", 5), (None, None), ("c", 6)), ["key"])
    assert collect_sorted_rows(table.read()) == [
        ("a", 5),
        ("b", 4),
        ("b", 4),
        ("c", 6),
        (None, None),
    ]


def test_upsert_does_not_rewrite_unmatched_files(table, pairs):
    table.append(pairs(("a", 1)))
    (unmatched_file,) = table.read().inputFiles()
    table.append(pairs(("b", 2), ("c", 3)))
    table.upsert(pairs(("b", 9)), ["key"])
    assert unmatched_file in table.read().inputFiles()


def test_remove_preserves_key_ranges_and_sort_order_of_large_files(
    spark, pairs, tmp_path
):
    table = StoredTable(spark, str(tmp_path), CLUSTERED_SPEC)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        table.append(pairs(*((f"{i:05}", i) for i in range(20_000))))
    keys_before = read_keys_by_file(table)
    removed_keys = {f"{i:05}" for i in range(0, 20_000, 7)}
    with settings(
        spark, {BROADCAST_LIMIT_KEY: "20000", "spark.sql.files.minPartitionNum": "1"}
    ):
        table.remove(pairs(*((key, 0) for key in removed_keys)).select("key"))
    assert len(keys_before) == 4
    assert read_keys_by_file(table) == [
        [key for key in keys if key not in removed_keys] for keys in keys_before
    ]


@pytest.mark.parametrize("limit", ["10000", "-1"])
def test_non_broadcast_upsert_matches_duplicate_and_null_keys(table, pairs, limit):
    updates = [(None, 5), ("a", 6), *((uuid.uuid4().hex, i) for i in range(2000))]
    table.append(pairs(("a", 1), ("a", 2), (None, 3), ("b", 4), ("b", 4)))
    with settings(table.spark, {BROADCAST_LIMIT_KEY: limit}):
        table.upsert(table.write_aside(pairs(*updates)), ["key"])
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        pairs(*updates, ("b", 4), ("b", 4))
    )


@pytest.mark.parametrize("busy", ["a", None])
def test_large_upsert_handles_skewed_keys_without_extra_scan(table, pairs, busy):
    updates = [(busy, 5), ("", 6), *((uuid.uuid4().hex, i) for i in range(2000))]
    table.append(pairs(*[(busy, 1)] * 500, ("", 2), ("b", 4), ("b", 4)))
    key_scan_pattern = (
        r"Location: .*/a table\]\n(.+\n)?ReadSchema: struct<key:string(?!,value)"
    )
    with settings(table.spark, {BROADCAST_LIMIT_KEY: "10000"}):
        with plans_with(table.spark, key_scan_pattern) as scan_plans:
            table.upsert(table.write_aside(pairs(*updates)), ["key"])
    assert len(scan_plans) == 2
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        pairs(*updates, ("b", 4), ("b", 4))
    )


@pytest.mark.parametrize("stored", [[], [("a", 1), (None, 2)]])
def test_large_upsert_without_matches_only_inserts(table, pairs, stored):
    updates = [(uuid.uuid4().hex, i) for i in range(2000)]
    pairs().write.mode("append").parquet(table.path)
    table.append(pairs(*stored))
    assert table.is_empty() == (not stored)
    with settings(table.spark, {BROADCAST_LIMIT_KEY: "10000"}):
        table.upsert(table.write_aside(pairs(*updates)), ["key"])
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        pairs(*updates, *stored)
    )


def test_partitioned_writes_avoid_sort_with_default_writer_config(spark, tmp_path):
    session = spark.newSession()
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.unset(max_writers_key)
    spec = TableSpec("filed", KEY_VALUE_SPEC.columns, partitioned_by=("key",))
    table = StoredTable(session, str(tmp_path), spec)
    with capture_write_plans(session) as plans:
        table.append(
            session.sql(
                "VALUES ('a', 1), ('b', 2), ('a', 3) AS t(key, value)"
            ).coalesce(1)
        )
        table.remove(session.sql("SELECT 1 AS value"))
    partitioned_plans = [plan for plan in plans if "/added" in plan or "/kept" in plan]
    assert len(partitioned_plans) == 2 and not any(
        "Sort" in plan for plan in partitioned_plans
    )
    assert collect_sorted_rows(table.read().select(*KEY_VALUE_SPEC.columns)) == [
        ("a", 3),
        ("b", 2),
    ]
    assert session.conf.get(max_writers_key, None) is None


def test_range_partition_count_scales_with_row_count(pairs, monkeypatch):
    monkeypatch.setattr(schemas, "ROWS_PER_RANGE", 100)
    df = pairs(*((f"{i:04}", i) for i in range(1000)))
    assert CLUSTERED_SPEC.cluster(df, row_count=1000).rdd.getNumPartitions() == 10


def test_repeated_upserts_do_not_accumulate_empty_files(table, pairs):
    for value in range(3):
        table.upsert(pairs(("a", value)), ["key"])
        table.append(pairs())
    assert len(table.read().inputFiles()) == 1


@pytest.mark.parametrize("moves_done", range(5))
def test_interrupted_merge_loses_no_data_and_applies_exactly_once(
    table, pairs, moves_done
):
    def merge_increment(target_table):
        def sum_by_key(df):
            return df.groupBy("key").sum("value").toDF(*KEY_VALUE_SPEC.columns)

        target_table.merge(pairs(("a", 10), ("c", 30)), ["key"], sum_by_key, "second")

    table.append(pairs(("a", 1), ("b", 2)))
    move_counter = count()
    with stopped_at(Folder, "move", lambda *_: next(move_counter) >= moves_done):
        merge_increment(table)
    assert {"a", "b"} <= {key for key, _ in collect_sorted_rows(table.read())}

    reopened = StoredTable(table.spark, table.path, KEY_VALUE_SPEC)
    merge_increment(reopened)
    assert collect_sorted_rows(reopened.read()) == [("a", 11), ("b", 2), ("c", 30)]


def test_replace_resolves_columns_by_name_and_writes_sorted_zstd(spark, pairs):
    namespace = Namespace.scratch(spark, "test")
    namespace.create([KEY_VALUE_SPEC])
    namespace.replace([(KEY_VALUE_SPEC, pairs(("old", 0)))])
    reordered_df = pairs(("b", 2), ("a", 1)).selectExpr(
        "CAST(value AS bigint) AS value", "key"
    )

    assert namespace.replace([(KEY_VALUE_SPEC, reordered_df)]) == {"pairs": 2}
    namespace.create([KEY_VALUE_SPEC])

    (path,) = current_folder(Path(namespace.location, "pairs.parquet")).glob(
        "*.parquet"
    )
    assert pq.read_table(path).to_pydict() == {"key": ["a", "b"], "value": [1, 2]}
    assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
    assert namespace.read("pairs").dtypes == [("key", "string"), ("value", "int")]


def test_relative_paths_resolve_consistently_for_tables_and_folders(
    spark, pairs, tmp_path
):
    namespace = Namespace(
        spark, "relative", os.path.relpath(tmp_path / "it's 100% here")
    )
    namespace.create([KEY_VALUE_SPEC])
    namespace.replace([(KEY_VALUE_SPEC, pairs(("a", 1), ("b", 2)))])
    with namespace.editing(KEY_VALUE_SPEC) as table:
        table.upsert(pairs(("b", 3)), ["key"])
    stored_df = read_table(spark, f"{tmp_path}/it's 100% here", KEY_VALUE_SPEC)
    assert (
        collect_sorted_rows(stored_df)
        == collect_sorted_rows(namespace.read("pairs"))
        == [("a", 1), ("b", 3)]
    )


def test_editing_rejects_non_parquet_table(spark):
    namespace = Namespace.scratch(spark, "test")
    namespace.create()
    spark.sql(f"CREATE TABLE {namespace.name}.pairs (key string, value int) USING orc")
    with pytest.raises(ValueError, match="plain Parquet"), namespace.editing(
        KEY_VALUE_SPEC
    ):
        pass


def test_replace_is_atomic_and_preserves_reader_snapshot(spark, pairs):
    namespace = Namespace.scratch(spark, "test")
    namespace.create([KEY_VALUE_SPEC])
    namespace.replace([(KEY_VALUE_SPEC, pairs(("old", 1)))])

    def read_from_new_namespace():
        reopened = Namespace(spark, f"reopened_{uuid.uuid4().hex}", namespace.location)
        reopened.create([KEY_VALUE_SPEC])
        return collect_sorted_rows(reopened.read("pairs"))

    failing_df = spark.range(8).selectExpr("'new' AS key", "1 div (id - 7) AS value")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        namespace.replace([(KEY_VALUE_SPEC, failing_df)])
    with stopped_at(TableVersions, "publish"):
        namespace.replace([(KEY_VALUE_SPEC, pairs(("unpublished", 2)))])
    snapshot_df = namespace.read("pairs")
    assert collect_sorted_rows(snapshot_df) == read_from_new_namespace() == [("old", 1)]

    namespace.replace([(KEY_VALUE_SPEC, pairs(("new", 3)))])
    assert collect_sorted_rows(snapshot_df.filter("value > 0")) == [("old", 1)]
    assert (
        collect_sorted_rows(namespace.read("pairs"))
        == read_from_new_namespace()
        == [("new", 3)]
    )


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark, pairs):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    with materialized(pairs(("a", 1)), "test") as materialized_df:
        path = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert path.is_relative_to(urlparse(checkpoint_dir).path) and path.exists()
    assert not path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
