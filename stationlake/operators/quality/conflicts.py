"""Detect duplicate readings with conflicting values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    inline,
    lit,
    struct,
    xxhash64,
)

from stationlake.joins import lookup
from stationlake.schemas import MEASURES
from stationlake.sources.scratch import materialize


def find_conflicts(fact: DataFrame) -> DataFrame:
    """Return the conflicting measures for each fact key that appears in multiple source files.

    Nearly all keys are unique. Counting 8-byte key hashes first filters those out before the wide
    aggregation; a hash collision only lets a few extra rows through.
    """
    hashed = fact.withColumn("key_hash", xxhash64("fact_key"))
    hash_counts = hashed.groupBy("key_hash").count()
    duplicate_hashes = materialize(
        hash_counts.filter(col("count") > 1).drop("count"), "repeated-keys"
    )
    measure_ranges = [
        struct(
            lit(name).alias("measure"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            bool_or(col(name).isNull()).alias("has_null"),
        )
        for name in MEASURES
    ]
    min_value = col("min_value")
    max_value = col("max_value")
    return (
        lookup(
            hashed, duplicate_hashes, "key_hash", "left_semi", spread_by="source_file"
        )
        .groupBy("fact_key")
        .agg(
            count_distinct("source_file").alias("files"),
            array(*measure_ranges).alias("ranges"),
        )
        .filter(col("files") > 1)
        .select("fact_key", "files", inline("ranges"))
        .filter((min_value != max_value) | (col("has_null") & min_value.isNotNull()))
        .select("fact_key", "measure", "files", min_value, max_value, "has_null")
    )
