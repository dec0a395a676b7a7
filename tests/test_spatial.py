"""Validate spatial searches against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise, product

import pyarrow as pa
import pytest

from stationlake.definitions import load_sql_definition
from stationlake.joins import BROADCAST_LIMIT_KEY
from stationlake.operators.spatial.components import connected_components
from stationlake.registry import QUERIES
from tests.builders import DataSet, hour_at
from tests.compare import (
    assert_tables_equal,
    run_reference_sql,
    collect_sorted_rows,
    run_sql,
    settings,
)


def find_connected_components(vertices, get_neighbors):
    """Yield the connected components of `vertices` using breadth-first search."""
    unvisited = set(vertices)
    while unvisited:
        component = [unvisited.pop()]
        for vertex in component:
            discovered = unvisited.intersection(get_neighbors(vertex))
            unvisited -= discovered
            component += discovered
        yield frozenset(component)


def compute_expected_events(data_dir):
    query = f"""
        SELECT alert_type, observed_at, floor(latitude)::INT, floor(longitude)::INT, station_code
        FROM ({load_sql_definition("timed_observations")}) JOIN dim_alert USING (alert_key)
        WHERE alert_type <> 'normal' AND abs(latitude) <= 90 AND abs(longitude) <= 180"""
    stations_by_node = defaultdict(set)
    for *node, station in collect_sorted_rows(run_sql(data_dir, query)):
        stations_by_node[tuple(node)].add(station)

    def get_neighbors(node):
        alert_type, observed_at, lat, lon = node
        for hour_offset, lat_offset, lon_offset in product((-1, 0, 1), repeat=3):
            yield alert_type, observed_at + timedelta(
                hours=hour_offset
            ), lat + lat_offset, lon + lon_offset

    for nodes in find_connected_components(stations_by_node, get_neighbors):
        cells = {node[2:] for node in nodes}
        codes = set().union(*map(stations_by_node.get, nodes))
        yield *min(nodes), max(nodes)[1], len(nodes), len(cells), len(codes)


def test_nearest_stations_handles_dense_colocated_and_sparse_stations(spark, tmp_path):
    dataset, rng = DataSet(), random.Random(3)
    for i in range(150):
        dataset.place(f"city {i}", rng.gauss(45, 0.001), rng.gauss(0, 0.001))
        dataset.place(f"far {i}", rng.uniform(-90, 90), rng.uniform(-180, 180))
        dataset.place(f"mast {i}", -33.25, 151.5)
    data_dir = dataset.write(tmp_path)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        nearest_df = QUERIES["nearest_stations"](spark, data_dir)
        assert_tables_equal(nearest_df, run_reference_sql(data_dir, "nearest_stations"))


@pytest.mark.parametrize("stations", [1, 3])
def test_nearest_stations_returns_all_pairs_for_small_network(
    spark, tmp_path, stations
):
    dataset = DataSet()
    for i in range(stations):
        dataset.place(f"S{i}", 0.0, 90.0 * i)
    nearest_df = QUERIES["nearest_stations"](spark, dataset.write(tmp_path))
    assert nearest_df.count() == stations * (stations - 1)


@pytest.mark.parametrize("limits", [{}, {BROADCAST_LIMIT_KEY: "-1"}])
def test_neighbor_check_handles_duplicates_nulls_and_missing_readings(
    spark, tmp_path, limits
):
    dataset = DataSet()
    locations = [dataset.place(f"S{i}", latitude=-20.0 - i) for i in range(4)]
    hourly_temperatures = [
        (40.0, 20.0, 21.0, 22.0),
        (40.0, 34.0, 26.0, None),
        (40.0, 20.0),
    ]
    for offset, temperatures in enumerate(hourly_temperatures):
        for location, temperature in [*zip(locations, temperatures, strict=False)] * 2:
            dataset.observe(location, hour_at(offset), temperature=temperature)
        for location in (
            locations[0],
            None,
            dataset.place(None),
            dataset.place("adrift", latitude=None),
        ):
            dataset.observe(location, hour_at(offset), temperature=-15.0)
    with settings(spark, limits):
        flagged = collect_sorted_rows(
            QUERIES["neighbor_temperature_check"](spark, dataset.write(tmp_path))
        )
    assert flagged == [
        ("S0", hour_at(0), 40.0, 3, 21.0, 19.0),
        ("S0", hour_at(1), 40.0, 2, 30.0, 10.0),
        ("S2", hour_at(1), 26.0, 2, 37.0, -11.0),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(range(400)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        *(tuple(rng.sample(range(2000, 2600), 2)) for _ in range(300)),
    ]
    adjacency = defaultdict(set)
    for left, right in edges:
        adjacency[left].add(right)
        adjacency[right].add(left)

    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), names=["left", "right"])
    )
    actual = defaultdict(set)
    for vertex, component in connected_components(edges_df).collect():
        actual[component].add(vertex)
    assert set(map(frozenset, actual.values())) == set(
        find_connected_components(adjacency, adjacency.get)
    )


def test_event_tracks_match_flood_fill_reference(spark, data):
    tracks = collect_sorted_rows(QUERIES["weather_event_tracks"](spark, data))
    assert sorted(tracks) == sorted(compute_expected_events(data))
