"""Exact k-nearest-neighbor search over stations without a cross join.

1. Sort stations along a Z-order curve. The distance to the k-th closest station in a window on
   the curve is a search radius (`reach`) that must contain the true k nearest neighbors.
2. Index space into cubes with power-of-two sizes. Each station searches the cubes (at most eight)
   that its radius intersects, at a matching size: small in dense areas, large in sparse ones.
3. Rank the candidates by their exact distance.

The curve only affects the number of candidates, never the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    inline,
    lit,
    log2,
    rint,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from stationlake.functions import geo
from stationlake.joins import fits_broadcast, lookup, estimate_partitions
from stationlake.operators.silver.star import Star
from stationlake.sources.scratch import materialize

NUM_NEIGHBORS = 5

_AXES = ("x", "y", "z")
_MAX_SEARCH_RADIUS_KM = 4 * geo.EARTH_RADIUS_KM
# Distances equal to this many decimals are ties; the tolerance keeps them all in the search radius.
_TIE_DECIMALS = 9
_TOLERANCE_KM = 1e-6


def compute_station_positions(locations: DataFrame) -> DataFrame:
    """Return one position per station: the mean of its valid reported coordinates."""

    def avg_coordinate(col_name: str) -> Column:
        # Average as decimals so that stations with the same coordinates get identical positions.
        return avg(col(col_name).cast("decimal(23, 20)")).cast("double").alias(col_name)

    valid_locations = locations.filter(geo.has_valid_coordinates())
    return valid_locations.groupBy("station_code").agg(
        avg_coordinate("latitude"), avg_coordinate("longitude")
    )


def _distance_to(latitude: Column, longitude: Column) -> Column:
    return geo.distance_km(col("latitude"), col("longitude"), latitude, longitude)


def _with_search_radius(positions: DataFrame, k: int) -> DataFrame:
    """Add each station's search radius (`reach`), cube size (`cube_km`) and Cartesian position."""
    z_ordered = (
        positions.withColumn("curve", geo.z_order(col("latitude"), col("longitude")))
        .repartitionByRange("curve", "station_code")
        .withColumn("stretch", spark_partition_id())
    )
    curve_window = (
        Window.partitionBy("stretch")
        .orderBy("curve", "station_code")
        .rowsBetween(-k, k)
    )
    distances = transform(
        "nearby", lambda other: _distance_to(other["latitude"], other["longitude"])
    )
    # The station itself is first among the sorted distances, so its k-th neighbor has index k.
    radius = coalesce(
        get(sort_array(distances), k) + _TOLERANCE_KM, lit(_MAX_SEARCH_RADIUS_KM)
    )
    position = struct("latitude", "longitude")
    return (
        z_ordered.withColumn("nearby", collect_list(position).over(curve_window))
        .select(*positions.columns, radius.alias("reach"))
        .withColumn("cube_km", F.pow(2.0, ceil(log2(2 * col("reach")))))
        .withColumns(geo.cartesian_km(col("latitude"), col("longitude")))
    )


def _cube_index(coordinate: Column) -> Column:
    return floor(coordinate / col("cube_km"))


def _explode_search_cubes(stations: DataFrame) -> DataFrame:
    """Explode each station into one row per cube that its search radius intersects."""
    for axis in _AXES:
        low, high = (_cube_index(col(axis) + sign * col("reach")) for sign in (-1, 1))
        stations = stations.withColumn(axis, explode(sequence(low, high)))
    return stations


def _index_stations_by_cube(stations: DataFrame, k: int) -> DataFrame:
    """Assign each potential neighbor to its containing cube, once per cube size in use.

    Ties are broken by the lowest station code, so only the first k + 1 stations at the same
    coordinates can be a neighbor of any station.
    """
    position_window = Window.partitionBy("latitude", "longitude").orderBy(
        "station_code"
    )
    cube_sizes = stations.agg(collect_set("cube_km")).scalar()
    return (
        stations.withColumn("place", row_number().over(position_window))
        .filter(col("place") <= k + 1)
        .withColumn("sizes", cube_sizes)
        .withColumn("cube_km", explode("sizes"))
        .select(
            "cube_km",
            *(_cube_index(col(axis)).alias(axis) for axis in _AXES),
            col("station_code").alias("neighbor_code"),
            col("latitude").alias("neighbor_lat"),
            col("longitude").alias("neighbor_lon"),
        )
    )


def find_neighbor_candidates(positions: DataFrame, k: int = NUM_NEIGHBORS) -> DataFrame:
    """Pair each station with every indexed station in its search cubes.

    A remote station's search cube can contain the whole network, which skews the join key. The
    indexed stations are therefore the probe side of the lookup: either they are not shuffled at
    all, or a dense cube is spread across all tasks.
    """
    stations = materialize(_with_search_radius(positions, k), "reach")
    search_cubes = materialize(_explode_search_cubes(stations), "searched-cubes")
    return lookup(
        _index_stations_by_cube(stations, k),
        search_cubes,
        ["cube_km", *_AXES],
        "inner",
        "neighbor_code",
    )


def find_nearest_neighbors(positions: DataFrame, k: int = NUM_NEIGHBORS) -> DataFrame:
    """Return each station's `k` nearest neighbors at any distance, breaking ties by lowest code."""
    distance_window = Window.partitionBy("station_code").orderBy(
        rint(col("distance_km") * 10.0**_TIE_DECIMALS), "neighbor_code"
    )
    return (
        find_neighbor_candidates(positions, k)
        .filter(col("neighbor_code") != col("station_code"))
        .withColumn(
            "distance_km", _distance_to(col("neighbor_lat"), col("neighbor_lon"))
        )
        .filter(col("distance_km") <= col("reach"))
        .withColumn("neighbor_rank", row_number().over(distance_window))
        .filter(col("neighbor_rank") <= k)
        .select("station_code", "neighbor_rank", "neighbor_code", "distance_km")
    )


def with_neighbor_values(
    star: Star, series: DataFrame, time_col: str, value_col: str
) -> DataFrame:
    """Add the nearest stations' values at the same time to each value of a time series.

    `series` has one row per station and `time_col`. The result has `station_code`, `time_col`,
    `value_col` and `neighbor_values`, an array ordered by neighbor rank with nulls for missing
    values.

    The join fans each value out to six stations on average. All rows for a station and time are
    therefore colocated in one partition before grouping, so that no group is held by several tasks.
    """
    nearest = find_nearest_neighbors(compute_station_positions(star.locations))
    # A station is its own neighbor of rank 0, so the series needs to be computed only once.
    edge = struct("neighbor_rank", "neighbor_code")
    self_edge = struct(
        lit(0).alias("neighbor_rank"), col("station_code").alias("neighbor_code")
    )
    is_first = col("neighbor_rank") == 1
    edge_cols = inline(when(is_first, array(self_edge, edge)).otherwise(array(edge)))
    edges = materialize(nearest.select("station_code", edge_cols), "links")
    neighbor_series = series.select(
        col("station_code").alias("neighbor_code"), time_col, value_col
    )
    own_value, *neighbor_values = (
        F.max(when(col("neighbor_rank") == rank, col(value_col)))
        for rank in range(NUM_NEIGHBORS + 1)
    )

    def join_edges(df: DataFrame) -> DataFrame:
        # Series length is bounded by the calendar, so skew comes from the edges: one station can
        # be the neighbor of many others.
        return lookup(
            df, edges, "neighbor_code", "inner", spread_by=time_col, busy_in=edges
        )

    num_partitions = estimate_partitions(star.fact)
    if fits_broadcast(edges):
        # Each time has at most one value per station, regardless of the number of raw readings.
        joined = join_edges(neighbor_series.repartition(num_partitions, time_col))
    else:
        joined = join_edges(neighbor_series).repartition(
            num_partitions, "station_code", time_col
        )
    return (
        joined.groupBy("station_code", time_col)
        .agg(
            own_value.alias(value_col), array(*neighbor_values).alias("neighbor_values")
        )
        .filter(col(value_col).isNotNull())
    )


def sorted_array_median(
    sorted_array: Column, convert: Callable[[Column], Column] = lambda x: x
) -> Column:
    """Return the median of a sorted array, applying `convert` to the middle values first."""
    last_index = size(sorted_array) - 1
    lower, upper = (
        get(sorted_array, round_fn(last_index / 2).cast("int"))
        for round_fn in (floor, ceil)
    )
    return (convert(lower) + convert(upper)) / 2
