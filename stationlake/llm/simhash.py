"""SimHash near-duplicate detection, joining on single-wildcard variants of fingerprint segments.

The signatures are the deletion variants of Zhang, Qin, Wang, Sun and Lu (HmSearch, SSDBM 2013).
"""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    reverse,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from stationlake.joins import lookup
from stationlake.llm.corpus import (
    join_lookup,
    has_duplicate_ids,
    text_or_empty,
    unique_column_name,
)
from stationlake.llm.spans import let
from stationlake.operators.spatial.components import connected_components
from stationlake.sources.scratch import materialize

_FINGERPRINT_BITS = 64


def _to_signed(bits: int) -> int:
    return bits - (1 << _FINGERPRINT_BITS) if bits >> (_FINGERPRINT_BITS - 1) else bits


def _long_array_literal(masks: list[int]) -> Column:
    return from_json(lit(str([_to_signed(mask) for mask in masks])), "array<long>")


def _document_key() -> Column:
    return struct("doc_id", xxhash64(text_or_empty()).alias("digest"))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute a 64-bit `fingerprint` for each distinct `key`, a struct of `doc_id` and text digest.

    A bit is set if it is set in the XXH64 hash of more than half the shingles. Text is split on
    ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )

    def hash_shingles(words: Column) -> Column:
        def shingle_at(start: Column) -> Column:
            return concat_ws(
                " ", *(get(words, start + i) for i in range(shingle_words))
            )

        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        hashes = transform(starts, lambda start: xxhash64(shingle_at(start)))
        return when(size(words) > 0, hashes).otherwise(array(lit(0).cast("long")))

    # Each sum packs the counters for two bit positions into its lower and upper 32 bits.
    low_bits = range(_FINGERPRINT_BITS // 2)
    vote_sums = [
        F.sum(shiftrightunsigned("hash", bit).bitwiseAND(1 << 32 | 1)).alias(
            f"votes{bit}"
        )
        for bit in low_bits
    ]
    packed_counts = array(*(f"votes{bit}" for bit in low_bits))
    bit_counts = concat(
        transform(packed_counts, lambda packed: packed.bitwiseAND(0xFFFFFFFF)),
        transform(packed_counts, lambda packed: shiftright(packed, 32)),
    )
    fingerprint = aggregate(
        reverse(bit_counts),
        lit(0).cast("long"),
        lambda acc, count: shiftleft(acc, 1)
        + (2 * count > col("shingles")).cast("long"),
    )
    words = regexp_extract_all(lowercased, lit(r"[^\x20\x09-\x0D]+"), 0)
    return (
        docs.select(_document_key().alias("key"), "text")
        .select("key", explode(let(words, hash_shingles)).alias("hash"))
        .groupBy("key.doc_id", "key.digest")
        .agg(F.count("*").alias("shingles"), *vote_sums)
        .select(
            struct("doc_id", "digest").alias("key"), fingerprint.alias("fingerprint")
        )
    )


def _segment_masks(max_distance: int) -> list[int]:
    """Return the bit mask of each fingerprint segment.

    Uses the fewest segments for which any two fingerprints within `max_distance` differ by at most
    one bit in at least one segment.
    """
    num_segments = max_distance // 2 + 1
    bounds = [
        _FINGERPRINT_BITS * index // num_segments for index in range(num_segments + 1)
    ]
    return [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]


def _find_pairs_by_signature(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Self-join on segments with one wildcard bit, then verify the Hamming distance."""
    variants = _long_array_literal(
        [
            segment ^ (1 << bit)
            for segment in _segment_masks(max_distance)
            for bit in range(_FINGERPRINT_BITS)
            if segment >> bit & 1
        ]
    )
    index = fingerprints.select("fingerprint", explode(variants).alias("variant"))
    left = index.toDF("left", "variant")
    right = index.toDF("right", "right_variant")
    # Force a sort-merge join: Spark estimates the exploded index's size from the fingerprint files
    # and would otherwise build the whole index for a broadcast.
    return left.join(
        right.hint("merge"),
        [
            col("variant") == col("right_variant"),
            col("left").bitwiseAND(col("variant"))
            == col("right").bitwiseAND(col("right_variant")),
            col("left") < col("right"),
            bit_count(col("left").bitwiseXOR(col("right"))) <= max_distance,
        ],
    ).select("left", "right")


def _find_pairs_by_probing(
    skewed: DataFrame, fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Probe every value within `max_distance` bits of each `skewed` fingerprint, at a fixed cost each."""
    flip_masks = _long_array_literal(
        [
            sum(1 << bit for bit in bits)
            for distance in range(1, max_distance + 1)
            for bits in combinations(range(_FINGERPRINT_BITS), distance)
        ]
    )
    probes = (
        skewed.repartition("fingerprint")
        .select(col("fingerprint").alias("origin"), explode(flip_masks).alias("flip"))
        .select("origin", col("origin").bitwiseXOR(col("flip")).alias("fingerprint"))
    )
    pair_cols = ("origin", "fingerprint")
    return probes.join(fingerprints, "fingerprint", "left_semi").select(
        least(*pair_cols).alias("left"), greatest(*pair_cols).alias("right")
    )


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket_size: int = 1024
) -> DataFrame:
    """Return all pairs (`left`, `right`) of distinct fingerprints at most `max_distance` bits apart.

    Fingerprints are deduplicated before the search. A segment value shared by more than
    `max_bucket_size` fingerprints would make the self-join quadratic, so those fingerprints are
    excluded from the index and probe for their neighbours instead. Neither path misses a pair.
    """
    distinct = fingerprints.select("fingerprint").distinct()
    segments = distinct.select(
        "fingerprint",
        explode(_long_array_literal(_segment_masks(max_distance))).alias("segment"),
    ).withColumn("bits", col("fingerprint").bitwiseAND(col("segment")))
    hot_buckets = (
        segments.groupBy("segment", "bits")
        .count()
        .filter(col("count") > max_bucket_size)
    )
    flagged = materialize(
        lookup(
            segments,
            materialize(hot_buckets, "crowds"),
            ["segment", "bits"],
            "left",
            "fingerprint",
        )
        .groupBy("fingerprint")
        .agg((F.count("count") > 0).alias("crowded")),
        "fingerprints",
    )
    is_skewed = col("crowded")
    signature_pairs = _find_pairs_by_signature(flagged.filter(~is_skewed), max_distance)
    probed_pairs = _find_pairs_by_probing(
        flagged.filter(is_skewed), flagged, max_distance
    )
    return signature_pairs.union(probed_pairs).distinct()


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    output: str = "simhash",
) -> DataFrame:
    """Add a struct of `fingerprint`, `component_id` and `component` identifying each row's cluster.

    Clusters are connected components of similar fingerprints, and `component_id` is the minimum
    `doc_id` in the cluster. Null, empty and blank texts all have fingerprint 0 and so share a
    cluster. Rows with a null id are clustered normally; a cluster containing only such rows has a
    null `component_id`. Rows that share an id are clustered by text alone. `component` is one of the
    cluster's fingerprints, so it identifies the cluster even when ids are null or duplicated.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words), "simhash")
    components = connected_components(find_similar_pairs(fingerprints, max_distance))
    components = materialize(components.toDF("fingerprint", "component"), "components")
    members = lookup(fingerprints, components, "fingerprint", "left", "key").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    # Most clusters are singletons, which need no lookup row: their minimum id is their own.
    min_ids = (
        members.groupBy("component")
        .agg(F.min("key.doc_id").alias("first"), F.count("*").alias("members"))
        .filter(col("members") > 1)
        .drop("members")
    )
    component_id = coalesce("first", "key.doc_id").alias("component_id")
    clusters = lookup(
        members, materialize(min_ids, "firsts"), "component", "left", "key"
    ).select("key", struct("fingerprint", component_id, "component").alias("value"))
    return join_lookup(
        docs, _document_key(), materialize(clusters, "groups"), output, broadcast=False
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `cluster_near_duplicates` cluster: the one with the minimum id.

    Ties between rows with that id are broken by a hash of the row content.
    """
    temp_col = unique_column_name(docs, "simhash")
    cluster = col(temp_col)
    clustered = cluster_near_duplicates(docs, shingle_words, max_distance, temp_col)
    deduped = clustered.filter(col("doc_id").eqNullSafe(cluster["component_id"]))
    if has_duplicate_ids(docs):
        row_hash = xxhash64(to_json(struct("*")))
        window = Window.partitionBy(cluster["component"]).orderBy(row_hash)
        deduped = deduped.withColumn(temp_col, row_number().over(window)).filter(
            col(temp_col) == 1
        )
    return deduped.drop(temp_col)
