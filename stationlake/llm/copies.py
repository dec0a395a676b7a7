"""Near-duplicate detection for token arrays: MinHash LSH candidates verified by exact Jaccard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, explode, size, xxhash64

from stationlake.joins import lookup, rows_matching
from stationlake.sources.scratch import materialize, materialized

SHINGLE_TOKENS = 5
MIN_SIMILARITY = 0.8

# With these settings, a pair with similarity 0.8 shares no band with probability 1 in 4,600.
_BANDS, _BAND_HASHES = 16, 4
# Shingles are hashed in blocks of this size to bound memory usage on long texts.
_BLOCK_SIZE = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's 64-bit shingle hashes. A text shorter than a shingle gets one hash."""
    for text in texts:
        tokens = text.values.to_numpy().astype(np.uint64)
        hashes = np.full(max(len(tokens) - SHINGLE_TOKENS + 1, 1), _HASH_MULTIPLIER)
        for offset in range(min(SHINGLE_TOKENS, len(tokens))):
            hashes = (hashes ^ tokens[offset : offset + len(hashes)]) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        yield hashes


def _lsh_bands(tokens: Column) -> Column:
    def compute_band_hashes(texts: pa.Array) -> pa.Array:
        permutations = np.random.PCG64(0).random_raw((_BANDS, _BAND_HASHES, 1)) | 1
        bands = []
        for hashes in _hash_shingles(texts):
            blocks = (
                hashes[i : i + _BLOCK_SIZE] for i in range(0, len(hashes), _BLOCK_SIZE)
            )
            signature = np.min(
                [(permutations * block).min(axis=2) for block in blocks], axis=0
            )
            bands.append(signature.sum(axis=1).view(np.int64))
        return pa.array(bands, pa.list_(pa.int64()))

    return arrow_udf(compute_band_hashes, "array<long>")(tokens)


def _jaccard_similarity(left: Column, right: Column) -> Column:
    def jaccard(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        similarities = []
        for pair in zip(
            _hash_shingles(left_texts), _hash_shingles(right_texts), strict=True
        ):
            left_set, right_set = map(np.unique, pair)
            num_shared = len(np.intersect1d(left_set, right_set, assume_unique=True))
            similarities.append(
                num_shared / (len(left_set) + len(right_set) - num_shared)
            )
        return pa.array(similarities, pa.float64())

    return arrow_udf(jaccard, "double")(left, right)


def _find_candidate_pairs(texts: DataFrame, group_col: str) -> DataFrame:
    """Pair each `key` with the smallest key (`first`) in each of its LSH buckets.

    This keeps the number of pairs linear in the bucket size.
    """
    banded = texts.filter(size("tokens") > 0).select(
        "key", group_col, explode(_lsh_bands(col("tokens"))).alias("band")
    )
    banded = banded.select("key", xxhash64(group_col, "band").alias("band"))
    with materialized(banded, "bands") as bands:
        buckets = bands.groupBy("band").agg(
            F.min("key").alias("first"), count("*").alias("size")
        )
        with materialized(
            buckets.filter(col("size") > 1).drop("size"), "firsts"
        ) as min_keys:
            pairs = lookup(bands, min_keys, "band", "inner", "key").select(
                "key", "first"
            )
            return materialize(
                pairs.filter(col("key") != col("first")).distinct(), "pairs"
            )


def find_near_duplicates(texts: DataFrame, group_col: str) -> DataFrame:
    """Return the `key` of each row whose `tokens` nearly duplicate a row with a smaller key.

    `texts` must be materialized and have unique keys. Near-duplicates have the same `group_col`
    value, and their shingle sets have a Jaccard similarity of at least `MIN_SIMILARITY`. MinHash
    can miss a pair, but every candidate is verified, so there are no false positives. Rows without
    tokens are never duplicates.
    """
    pairs = _find_candidate_pairs(texts, group_col)
    candidate_keys = pairs.select(explode(array("key", "first")).alias("key"))
    candidates = rows_matching(texts.select("key", "tokens"), candidate_keys, ["key"])
    with materialized(candidates, "compared") as candidates:
        joined = lookup(
            pairs, candidates.toDF("first", "original"), "first", "inner", "key"
        )
        joined = joined.join(candidates, "key")
        duplicates = joined.filter(
            _jaccard_similarity(col("tokens"), col("original")) >= MIN_SIMILARITY
        )
        return materialize(duplicates.select("key").distinct(), "copies")
