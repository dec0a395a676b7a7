"""Exact substring deduplication against earlier documents, using sharded suffix arrays.

A single shuffle co-locates identical fixed-length windows in the same shard (see `pieces`). Within
each shard, bucket-pointer refinement sorts them next to each other to find the earliest document
containing each window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from stationlake.llm import arrays, pieces, spans
from stationlake.llm.corpus import (
    join_lookup,
    has_duplicate_ids,
    get_shuffle_partitions,
    text_or_empty,
)
from stationlake.llm.pieces import ANCHOR_BYTES, PERIODIC, SETTLED, ShardPayload
from stationlake.llm.suffixes import build_suffix_array
from stationlake.sources.scratch import materialize

_CHUNK_BYTES = 1 << 16
_SAMPLE_INTERVAL = 128
_PAYLOAD_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "count": pa.int32(),
        "bytes": pa.int32(),
        "places": pa.binary(),
        "data": pa.binary(),
    }
)


def _chunk_texts(docs: DataFrame, variant: Column, length: int) -> DataFrame:
    """Split texts into bounded-size chunks, overlapping so each window is in exactly one chunk."""

    def split_into_chunks(data: Column) -> Column:
        def chunk_at(start: Column) -> Column:
            chunk = substring(data, start + 1, _CHUNK_BYTES + length - 1)
            return struct(start.alias("start"), chunk.alias("data"))

        return transform(
            sequence(lit(0), F.length(data) - length, lit(_CHUNK_BYTES)), chunk_at
        )

    return (
        docs.select(
            col("doc_id").cast("long"),
            variant.alias("variant"),
            text_or_empty().alias("text"),
        )
        .filter(col("doc_id").isNotNull() & (octet_length("text") >= length))
        .select(
            "doc_id",
            "variant",
            inline(spans.let(col("text").cast("binary"), split_into_chunks)),
        )
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in arrays.slice_by_size(
            pc.binary_length(batch["data"]).to_numpy(), _CHUNK_BYTES
        ):
            yield batch[rows]


def _sample_pieces(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample one in `_SAMPLE_INTERVAL` distinct pieces by content hash, with their anchor slots."""
    for batch in _split_batches(batches):
        data, offsets = arrays.flatten_strings(batch["data"])
        metadata, keys = pieces.split_into_pieces(data, offsets, length)
        first_window = metadata["start"]
        last_window = metadata["start"] + metadata["size"] - length
        content_hash = pieces.hash_substrings(data, first_window, length) ^ (
            pieces.hash_substrings(data, last_window, length) >> 9
        )
        is_sampled = content_hash < (1 << 64) // _SAMPLE_INTERVAL
        yield pa.record_batch(
            {
                "slot": pieces.hash_to_slot(keys[is_sampled]),
                "content": content_hash[is_sampled].astype(np.int64),
                "size": metadata["size"][is_sampled],
            }
        )


def _find_hot_slots(chunks: DataFrame, length: int, shard_bytes: int) -> np.ndarray:
    """Return the anchor hash slots whose pieces are estimated to exceed half a shard.

    The number of slots is fixed. The estimate only affects shard routing, never the results.
    """
    hot_slots = (
        chunks.mapInArrow(
            partial(_sample_pieces, length), "slot int, content long, size int"
        )
        .distinct()
        .groupBy("slot")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") * _SAMPLE_INTERVAL > shard_bytes // 2)
    )
    return hot_slots.select("slot").toArrow()["slot"].to_numpy()


def _min_doc_id_by_group(
    group_ids: np.ndarray, num_groups: int, doc_ids: np.ndarray
) -> np.ndarray:
    min_doc_ids = np.full(num_groups, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, np.ascontiguousarray(doc_ids))
    return min_doc_ids


def _build_payloads(
    buffer: list[tuple[np.ndarray, np.ndarray, np.ndarray]], shards: int
) -> pa.RecordBatch:
    """Partition the buffered pieces into one payload per shard, and clear the buffer.

    A piece that also occurs in an earlier buffered document is a known duplicate and is marked
    `SETTLED` on the map side. Only its metadata is shuffled, partitioned by document id, so a
    heavily duplicated passage does not skew a single shard.
    """
    metadata, keys, data = (
        np.concatenate(parts) for parts in zip(*buffer, strict=True)
    )
    buffer.clear()
    encoded = arrays.to_string_array(data, metadata["size"]).dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    doc_ids = metadata["doc_id"]
    is_duplicate = (
        doc_ids
        > _min_doc_id_by_group(content_ids, len(encoded.dictionary), doc_ids)[
            content_ids
        ]
    )
    metadata["kind"][is_duplicate] = SETTLED
    shard_ids = np.where(is_duplicate, doc_ids, (keys >> 24).astype(np.int64)) % shards

    order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
    metadata, shard_ids, is_duplicate = (
        metadata.take(order),
        shard_ids[order],
        is_duplicate[order],
    )
    data, _ = arrays.flatten_strings(
        encoded.dictionary.take(content_ids[order][~is_duplicate])
    )
    offsets = arrays.sizes_to_offsets(np.where(is_duplicate, 0, metadata["size"]))
    bounds = [*np.flatnonzero(arrays.run_start_mask(shard_ids)), len(shard_ids)]
    rows = [
        {
            "shard": shard_ids[low],
            **ShardPayload(
                metadata[low:high], data[offsets[low] : offsets[high]]
            ).pack(),
        }
        for low, high in zip(bounds, bounds[1:])
    ]
    return pa.RecordBatch.from_pylist(rows, _PAYLOAD_SCHEMA)


def _route_to_shards(
    length: int,
    shards: int,
    shard_bytes: int,
    busy_slots: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split chunks into pieces, flushing shard payloads whenever the buffer reaches `shard_bytes`."""
    hot_slot_mask = None
    if len(busy_slots.value):
        hot_slot_mask = np.zeros(1 << pieces.SLOT_BITS, bool)
        hot_slot_mask[busy_slots.value] = True
    buffer, buffered_bytes = [], 0
    for batch in _split_batches(batches):
        data, offsets = arrays.flatten_strings(batch["data"])
        metadata, keys = pieces.split_into_pieces(data, offsets, length, hot_slot_mask)
        data = data[arrays.concat_ranges(metadata["start"], metadata["size"])]
        row_indices = np.searchsorted(offsets, metadata["start"], "right") - 1
        metadata["start"] += (batch["start"].to_numpy() - offsets[:-1])[row_indices]
        for name in ("doc_id", "variant"):
            metadata[name] = batch[name].to_numpy()[row_indices]
        buffer.append((metadata, keys, data))
        buffered_bytes += len(data)
        if buffered_bytes >= shard_bytes:
            yield _build_payloads(buffer, shards)
            buffered_bytes = 0
    if buffer:
        yield _build_payloads(buffer, shards)


def _shares_bucket(
    data: np.ndarray, starts: np.ndarray, metadata: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the distinct pieces that share an initial bucket and so need refinement.

    Every window contains its anchor and has at least half of its remaining bytes on one side of it.
    Identical windows therefore match on the left or the right long q-gram, and a piece with a
    single anchor has only one of each.
    """
    anchors = starts + metadata["lead"]
    flank_bytes = (length - ANCHOR_BYTES) // 2
    anchor_keys = pieces.hash_substrings(data, anchors, ANCHOR_BYTES)
    is_shared = np.isin(anchor_keys, anchor_keys[metadata["kind"] == PERIODIC])
    for qgram_starts in (anchors - flank_bytes, anchors):
        in_bounds = np.flatnonzero(
            (qgram_starts >= starts)
            & (qgram_starts + ANCHOR_BYTES + flank_bytes <= starts + metadata["size"])
        )
        qgram_hashes = pieces.hash_substrings(
            data, qgram_starts[in_bounds], ANCHOR_BYTES + flank_bytes
        )
        _, bucket_ids, bucket_sizes = np.unique(
            qgram_hashes, return_inverse=True, return_counts=True
        )
        is_shared[in_bounds] |= bucket_sizes[bucket_ids] > 1
    return is_shared


def _min_doc_id_by_window(
    contents: pa.Array, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """For each byte offset that starts a window, return the minimum doc id containing that window."""
    data, offsets = arrays.flatten_strings(contents)
    min_doc_ids = np.repeat(doc_ids, np.diff(offsets))
    is_window_start = np.ones(len(data), bool)
    is_window_start[offsets[1:, None] - np.arange(1, length)] = False
    order = build_suffix_array(data, depth=length)
    order = order[is_window_start[order]]
    is_group_start = np.zeros(len(order), bool)
    for word in pieces.read_uint64_words(data, order, length):
        is_group_start |= arrays.run_start_mask(word)
    group_ids = np.cumsum(is_group_start) - 1
    min_doc_ids[order] = _min_doc_id_by_group(
        group_ids, is_group_start.sum(), min_doc_ids[order]
    )[group_ids]
    return min_doc_ids


def _find_duplicates_in_shard(length: int, rows: pa.Table) -> pa.Table:
    """Return the spans of this shard's windows that also occur in an earlier document."""
    payloads = [ShardPayload.unpack(row) for row in rows.to_pylist()]
    metadata = np.concatenate([payload.places for payload in payloads])
    data = np.concatenate([payload.data for payload in payloads])
    payloads.clear()
    known_duplicates = metadata.compress(metadata["kind"] == SETTLED)
    metadata = metadata.compress(metadata["kind"] != SETTLED)

    encoded = arrays.to_string_array(data, metadata["size"]).dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    contents = encoded.dictionary
    data, offsets = arrays.flatten_strings(contents)
    min_doc_ids = _min_doc_id_by_group(content_ids, len(contents), metadata["doc_id"])
    first_indices = _min_doc_id_by_group(
        content_ids, len(contents), np.arange(len(metadata))
    )
    is_candidate = _shares_bucket(
        data, offsets[:-1], metadata.take(first_indices), length
    )
    is_candidate[content_ids[metadata["doc_id"] > min_doc_ids[content_ids]]] = True
    window_min_ids = _min_doc_id_by_window(
        contents.filter(is_candidate), min_doc_ids[is_candidate], length
    )

    metadata = metadata.compress(is_candidate[content_ids])
    content_ids = content_ids[is_candidate[content_ids]]
    window_counts = metadata["size"] - length + 1
    # A sentinel position after each piece's last window stops runs from spanning two pieces.
    positions = arrays.concat_ranges(
        arrays.sizes_to_offsets(np.diff(offsets) * is_candidate)[content_ids],
        window_counts + 1,
    )
    bounds = arrays.sizes_to_offsets(window_counts + 1)
    is_duplicate = window_min_ids[positions] < np.repeat(
        metadata["doc_id"], window_counts + 1
    )
    is_duplicate[bounds[1:] - 1] = False
    run_starts, run_ends = arrays.runs(is_duplicate)
    piece_indices = np.searchsorted(bounds, run_starts, "right") - 1
    duplicates = metadata.take(piece_indices)
    duplicates["start"] += run_starts - bounds[piece_indices]
    duplicates["size"] = run_ends - run_starts + length - 1
    duplicates = np.concatenate([duplicates, known_duplicates])
    return pa.table(
        {
            name: duplicates[name].copy()
            for name in ("doc_id", "variant", "start", "size")
        }
    )


def find_duplicate_spans(
    docs: DataFrame,
    length: int = 50,
    shard_bytes: int = 16 << 20,
    output: str = "repeats",
) -> DataFrame:
    """Add a column of maximal UTF-8 byte spans duplicated from documents with a smaller id.

    A byte is in a span if it is part of a `length`-byte substring that also occurs in such a
    document. Repetition within a single text is not flagged. Null or short texts have no spans.
    Rows that share an id are evaluated separately and are not compared with each other. Rows with a
    null id are excluded: they get no spans and cause none in other rows.

    Each task holds a small multiple of `shard_bytes` in memory. Increase it with corpus size as far
    as memory allows: each pair of shards exchanges one payload, and larger payloads compress better.
    """
    if not 2 * ANCHOR_BYTES <= length <= 10_000:
        raise ValueError(f"length must be from {2 * ANCHOR_BYTES} to 10000 bytes")
    # Distinguishing texts that share an id costs eight bytes per piece, so only do it when needed.
    has_id_collisions = has_duplicate_ids(docs)
    variant = xxhash64(text_or_empty()) if has_id_collisions else lit(0).cast("long")
    chunks = _chunk_texts(docs, variant, length)
    if has_id_collisions:
        chunks = chunks.distinct()

    (total_bytes,) = docs.select(F.sum(octet_length(text_or_empty()))).first()
    expansion_factor = 1 + 2 * (length - 1) / (length - ANCHOR_BYTES + 2)
    shards = max(
        get_shuffle_partitions(docs),
        math.ceil((total_bytes or 0) * expansion_factor / shard_bytes),
    )
    hot_slots = docs.sparkSession.sparkContext.broadcast(
        _find_hot_slots(chunks, length, shard_bytes)
    )
    span = struct("start", (col("start") + col("size")).alias("end"))
    duplicate_spans = (
        chunks.mapInArrow(
            partial(_route_to_shards, length, shards, shard_bytes, hot_slots),
            "shard int, count int, bytes int, places binary, data binary",
        )
        .repartition(shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda rows: _find_duplicates_in_shard(length, rows),
            "doc_id long, variant long, start int, size int",
        )
        .groupBy("doc_id", "variant")
        .agg(spans.merge(collect_list(span)).alias("value"))
        .select(struct("doc_id", "variant").alias("key"), "value")
    )
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), variant.alias("variant")
    )
    joined = join_lookup(
        docs, join_key, materialize(duplicate_spans, "repeats"), output
    )
    return joined.withColumn(output, coalesce(output, array()))


def remove_duplicate_spans(text: Column, duplicate_spans: Column) -> Column:
    """Return the bytes of `text` outside the spans from `find_duplicate_spans`.

    Null text is treated as empty. A span may split a multi-byte character, so use `make_valid_utf8`
    to convert the result back to text.
    """

    def remove_spans(data: Column) -> Column:
        def slicer(start: Column, end: Column | None = None) -> Column:
            size = F.length(data) if end is None else end - start
            return substring(data, start + 1, size).cast("string")

        return spans.replace_spans(slicer, duplicate_spans, lambda _: lit("")).cast(
            "binary"
        )

    return spans.let(coalesce(text, lit("")).cast("binary"), remove_spans)
