"""Fixed-size sketches that can be persisted and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2**14 buckets use at most 16 KB and give a standard error of 0.8%.
_LOG2_BUCKETS = 14


def distinct_sketch(hash_col: Column) -> Column:
    """Aggregate non-null 64-bit hashes into a HyperLogLog sketch.

    Takes hashes rather than strings because the sketch ignores empty strings.
    """
    return hll_sketch_agg(hash_col, _LOG2_BUCKETS)
