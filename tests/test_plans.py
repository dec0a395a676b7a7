"""Tests for scans, shuffles and broadcasts in physical query plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, when, xxhash64

from stationlake import joins
from stationlake.joins import BROADCAST_LIMIT_KEY, fits_broadcast, lookup, rows_matching
from stationlake.operators.silver import model, readings
from stationlake.operators.spatial import neighbors
from stationlake.registry import QUERIES
from stationlake.schemas import BRONZE, FACT, SOURCE_FILES
from stationlake.sources.dataset import read_table
from tests.compare import settings

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_KEY: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("standardize_readings", 0),
        ("business_view", 0),
        ("gold_extreme_events", 0),
        ("clean_readings", 1),
        ("silver_dim_location", 1),
        ("gold_weather_aggregate", 1),
        ("gold_weather_monthly", 1),
        ("station_hour_dedup", 1),
        ("sensor_fault_flags", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_slow_operators(
    spark, small_data, plan_of, name, count
):
    plan = plan_of(QUERIES[name](spark, small_data))
    assert count_shuffles(plan) == count
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_fact_table_is_built_without_joins(spark, small_data, plan_of):
    plan = plan_of(
        model.build_fact(readings.clean(read_table(spark, small_data, BRONZE)))
    )
    assert count_shuffles(plan) == 1 and "Join" not in plan


def test_fact_deduplication_and_clustering_share_one_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(model.build_clustered_fact(read_table(spark, small_data, BRONZE)))
    assert count_shuffles(plan) == 1 and "hashpartitioning" not in plan


def test_latest_versions_and_clustering_share_one_shuffle_and_sort(
    spark, awkward_data, plan_of
):
    bronze_df, files_df = (
        read_table(spark, awkward_data, spec) for spec in (BRONZE, SOURCE_FILES)
    )
    plan = plan_of(FACT.arrange(model.build_latest_fact(bronze_df, files_df)))
    (shuffle_input,) = re.findall(r"^\(\d+\) Exchange\n(.*)", plan, re.MULTILINE)
    assert "_key" not in shuffle_input
    assert len(re.findall(r"^\(\d+\) Sort\b", plan, re.MULTILINE)) == 1


def test_gold_query_prunes_unused_columns(spark, small_data, plan_of):
    plan = plan_of(QUERIES["gold_precipitation"](spark, small_data))
    assert (
        "struct<date_time_key:string,location_key:string,rainfall_hourly:double>"
        in plan
    )


def test_filters_are_pushed_down_to_scan(spark, small_data, plan_of):
    plan = plan_of(QUERIES["wind_rose"](spark, small_data))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(wind_direction,360.0\)", plan)


@pytest.mark.parametrize(
    "name", ["business_view", "gold_regional_risk", "unusual_observations"]
)
def test_queries_respect_broadcast_limit(spark, small_data, plan_of, name):
    with settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in plan_of(QUERIES[name](spark, small_data))


def test_fits_broadcast_rejects_too_many_narrow_rows(spark):
    assert fits_broadcast(spark.range(1_000_000))
    assert not fits_broadcast(spark.range(1_000_001))


def test_lookup_salts_only_hot_keys(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    skewed_df = spark.range(60_000).withColumn("key", skewed_key)
    lookup_df = spark.range(5000).toDF("key")
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, NO_BROADCAST_CONF | shuffle_conf):
        joined_df = lookup(skewed_df, lookup_df, "key", "inner", spread_by="id")
        assignments = joined_df.select(
            "key", spark_partition_id().alias("task")
        ).toPandas()
    assert len(assignments) == 60_000 and assignments.task.value_counts().max() < 6_000
    assert (assignments.groupby("key").task.nunique() > 1).sum() <= 200


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: lookup(df, lookup_df, "key", "left", spread_by="key"),
        lambda df, lookup_df: rows_matching(df, lookup_df, ["key"]),
        lambda df, lookup_df: rows_matching(
            df, lookup_df, ["key"], df.groupBy(xxhash64("key").alias("_hash")).count()
        ),
    ],
    ids=["lookup", "rows_matching", "rows_matching_with_a_tally"],
)
def test_salting_distributes_exact_duplicates_across_partitions(spark, join):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(600_000, numPartitions=16).select(skewed_key.alias("key"))
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "200",
    }
    with settings(spark, NO_BROADCAST_CONF | shuffle_conf):
        joined_df = join(skewed_df, spark.range(600_000).toDF("key"))
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 100_000


def test_rows_matching_deduplicates_join_keys(spark, plan_of):
    target_df = spark.range(100).toDF("key")
    batch_df = spark.range(50_000).select((col("id") % 2).alias("key"))
    with settings(spark, NO_BROADCAST_CONF):
        matched_df = rows_matching(target_df, batch_df, ["key"])
        assert re.search(r"Generate \(\d+\)\n.*HashAggregate", plan_of(matched_df))
        assert matched_df.count() == 2


def test_remote_station_candidates_are_distributed_across_partitions(spark):
    station_id = col("id")
    positions_df = spark.range(4001).select(
        station_id.cast("string").alias("station_code"),
        when(station_id == 4000, -60.0)
        .otherwise(45 + station_id % 64 / 100)
        .alias("latitude"),
        (7 + floor(station_id / 64) / 100).alias("longitude"),
    )
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, NO_BROADCAST_CONF | shuffle_conf):
        candidates_df = neighbors.find_neighbor_candidates(positions_df).withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = [
            row[1]
            for row in candidates_df.where("station_code = '4000'")
            .groupBy("task")
            .count()
            .collect()
        ]
    assert sum(partition_sizes) > 4000 and max(partition_sizes) < 1500


def test_temperatures_are_not_reshuffled_after_neighbor_lookup(
    spark, small_data, plan_of
):
    plan = plan_of(QUERIES["neighbor_temperature_check"](spark, small_data))
    shuffle_keys = [
        re.findall(r"(\w+)#", expr)
        for expr in re.findall(r"hashpartitioning\(.*", plan)
    ]
    assert shuffle_keys == [["station_code", "epoch_hour"], ["epoch_hour"]]


def test_neighbors_are_aggregated_only_after_shuffle_without_broadcast(
    spark, small_data, plan_of
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(QUERIES["neighbor_temperature_check"](spark, small_data))
    *_, shuffle_input = re.findall(r"^\(\d+\) Exchange\n(.*)", plan, re.MULTILINE)
    assert "neighbor_rank" in shuffle_input and "max" not in shuffle_input


def test_partition_estimate_scales_with_stored_table_size(
    spark, small_data, monkeypatch
):
    fact_df = read_table(spark, small_data, FACT)
    assert (
        joins.estimate_partitions(fact_df)
        == joins.estimate_partitions(spark.range(10**12))
        == 4
    )
    monkeypatch.setattr(joins, "_STORED_BYTES_PER_TASK", 1024)
    assert (
        4
        < joins.estimate_partitions(fact_df)
        < joins.estimate_partitions(fact_df.union(fact_df))
    )


def test_salted_join_preserves_column_pruning(spark, small_data, plan_of):
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(
            QUERIES["business_view"](spark, small_data).select("state", "pressure")
        )
    assert (
        "location_key:string,condition_key:string,alert_key:string,pressure:double>"
        in plan
    )
