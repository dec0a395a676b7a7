"""Join helpers that handle a very large location dimension and heavy skew toward one station.

A dimension is broadcast only if its stored size is within the limit. Otherwise, rows are either
pre-aggregated before the join or salted, so no single task receives all the rows for a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from stationlake.functions.aggregates import Figure

BROADCAST_LIMIT_KEY = "spark.stationlake.broadcastLimitBytes"

_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
_MAX_BROADCAST_ROWS = 1_000_000
_ROW_COUNT_THRESHOLD_BYTES = 4 * 1024 * 1024
_MAX_IN_LIST_VALUES = 1000
_STORED_BYTES_PER_TASK = 16 * 1024 * 1024


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether `table` is small enough to broadcast, based on the size of its files.

    Small compressed files can hold many rows, so all but the smallest tables also get a row count
    check.
    """
    limit_bytes = int(
        table.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT))
    )
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= limit_bytes and (
        size_bytes <= _ROW_COUNT_THRESHOLD_BYTES or table.count() <= _MAX_BROADCAST_ROWS
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if `table` is small enough. The hint carries through projections."""
    return F.broadcast(table) if fits_broadcast(table) else table


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(table: DataFrame) -> int:
    """Estimate a partition count from stored size, with the shuffle partition count as a minimum.

    Narrow rows compress so well in a shuffle that AQE would assign too many rows to each task.
    """
    if not table.inputFiles():
        return _get_shuffle_partitions(table)
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return max(
        _get_shuffle_partitions(table), math.ceil(size_bytes / _STORED_BYTES_PER_TASK)
    )


def _is_hot_key(
    rows: DataFrame, key: Sequence[str], key_counts: DataFrame | None = None
) -> Column:
    """Build a predicate matching every key with more than half an average partition's rows.

    It may match a few other keys too. Spark's `freqItems` requires a support of at least 1e-4.
    If given, `key_counts` is read instead of `rows`. It must have a `_hash` column with the key's
    `xxhash64` and a `count` column with its row count.
    """
    key_hash = xxhash64(*key)
    support = max(0.5 / _get_shuffle_partitions(rows), 1e-4)
    if key_counts is None:
        (hot_hashes,) = (
            rows.select(key_hash.alias("key")).freqItems(["key"], support).first()
        )
    else:
        hot_hashes = [
            row["_hash"]
            for row in key_counts.orderBy(desc("count")).head(round(1 / support))
        ]
    return key_hash.isin(hot_hashes)


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, is_hot: Column, *spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` to spread hot keys in `rows`, and replicate matching `table` rows per salt.

    The salt includes the input partition ID, which is stable across task retries. This spreads even
    exact duplicates, which compress too well for AQE to detect the skew.
    """
    num_salts = when(is_hot, _get_shuffle_partitions(rows)).otherwise(1)
    return (
        rows.withColumn(
            "_salt", pmod(F.hash(spark_partition_id(), *spread_by), num_salts)
        ),
        table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str | list[str],
    how: str,
    spread_by: str,
    busy_in: DataFrame | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Join `rows` to `table`, broadcasting it if small enough and otherwise salting the hot keys.

    Hot keys are detected in `busy_in` if given, otherwise in `rows`. `spread_by` names a column
    that varies within a hot key. Set `broadcast=False` when `table` has about as many rows as
    `rows`, so each task holds only its own partition of the table.
    """
    key = [key] if isinstance(key, str) else key
    if not broadcast:
        table = table.hint("shuffle_hash")
    elif fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    is_hot = _is_hot_key(rows if busy_in is None else busy_in, key)
    rows, table = _salt_hot_keys(rows, table, is_hot, spread_by)
    return rows.join(table, [*key, "_salt"], how).drop("_salt")


def aggregate_by_location(
    rows: DataFrame,
    locations_df: DataFrame,
    group_cols: Sequence[str],
    how: str,
    **aggregates: Figure,
) -> DataFrame:
    """Join `rows` to `locations_df`, group by columns from either side and compute `aggregates`.

    If the location dimension is too large to broadcast, rows are pre-aggregated by location key.
    A hot or null key then reaches the join once per group rather than once per reading.
    """
    if fits_broadcast(locations_df):
        joined_df = rows.join(F.broadcast(locations_df), "location_key", how)
        agg_exprs = {name: agg.partial for name, agg in aggregates.items()}
    else:
        left_group_cols = [
            name for name in group_cols if name not in locations_df.columns
        ]
        partial_df = rows.groupBy("location_key", *left_group_cols).agg(
            *(agg.partial.alias(name) for name, agg in aggregates.items())
        )
        joined_df = partial_df.join(locations_df, "location_key", how)
        agg_exprs = {name: agg.merge(col(name)) for name, agg in aggregates.items()}
    return joined_df.groupBy(*group_cols).agg(
        *(agg.finish(agg_exprs[name]).alias(name) for name, agg in aggregates.items())
    )


def _join_on_key(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    if fits_broadcast(table):
        table = F.broadcast(table)
    else:
        rows, table = _salt_hot_keys(
            rows, table.select(*key).distinct(), _is_hot_key(rows, key, key_counts)
        )
        key = [*key, "_salt"]
    keys_df = table.select(*(col(name).alias(f"_wanted_{name}") for name in key))
    join_conditions = [col(name).eqNullSafe(col(f"_wanted_{name}")) for name in key]
    return rows.join(keys_df, join_conditions, how).drop("_salt")


def rows_matching(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the rows with a match in `table` on `key`, using a null-safe left semi join.

    If `table` is too large to broadcast, detecting hot keys takes an extra scan of `rows`. To avoid
    it, pass `key_counts` with the key's `xxhash64` in `_hash` and its row count in `count`.
    """
    return _join_on_key(rows, table, key, "left_semi", key_counts)


def anti_join(rows: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows with no match in `table` on `key`, using a null-safe left anti join."""
    return _join_on_key(rows, table, key, "left_anti")


def filter_by_values(rows: DataFrame, values_df: DataFrame) -> DataFrame:
    """Filter `rows` to the distinct values in the single column of `values_df`, matched by name.

    A short list is pushed down to the scan as an IN predicate, which enables file skipping.
    """
    (col_name,) = values_df.columns
    values = [value for (value,) in values_df.head(_MAX_IN_LIST_VALUES + 1)]
    if len(values) <= _MAX_IN_LIST_VALUES:
        return rows.filter(col(col_name).isin(values))
    return rows_matching(rows, values_df.dropna(), [col_name])
