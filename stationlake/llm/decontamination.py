"""Detect benchmark contamination in training text by searching an FM-index of each shard.

The corpus is indexed within the tasks that read it and is never shuffled. The benchmark is
broadcast in blocks.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)

from stationlake.llm import arrays, spans
from stationlake.llm.corpus import text_or_empty, with_expensive_column
from stationlake.llm.fm_index import FMIndex
from stationlake.sources.scratch import materialize, materialized

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Maps word bytes to their ASCII-lowercased form and word separators to 0.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0
    for byte in bytes(range(256)).lower()
)
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2
_WINDOWS_PER_CHUNK = 1024
_MATCH_SCHEMA = """struct<n_words: long, items: array<string>,
    runs: array<struct<start: long, end: long, first_char: long, end_char: long>>>"""


def _chunk_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    """Split each item into chunks of `words`, overlapping so every window fits in one chunk."""

    def split_into_chunks(words: Column) -> Column:
        last_start = greatest(size(words) - window + 1, lit(1))
        return transform(
            sequence(lit(1), last_start, lit(_WINDOWS_PER_CHUNK)),
            lambda start: F.slice(words, start, _WINDOWS_PER_CHUNK + window - 1),
        )

    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    chunks = spans.let(
        regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0), split_into_chunks
    )
    return (
        benchmark.select(col("item_id").cast("string"), explode(chunks).alias("words"))
        .filter(size("words") > 0)
        .distinct()
    )


def _encode_block(chunks: pa.Table, window: int) -> dict:
    """Dictionary-encode a block's words and record the end, size and item of each window."""
    word_lists = chunks["words"].combine_chunks()
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    items = chunks["item_id"].combine_chunks().dictionary_encode("encode")
    lengths = word_lists.value_lengths().to_numpy()
    sizes = np.minimum(lengths, window)
    window_counts = lengths - sizes + 1
    return {
        "vocabulary": words.dictionary,
        "codes": words.indices.to_numpy(),
        "ends": arrays.concat_ranges(
            arrays.sizes_to_offsets(lengths)[:-1] + sizes, window_counts
        ),
        "sizes": np.repeat(sizes, window_counts),
        "items": np.repeat(items.indices.to_numpy(), window_counts),
        "item_ids": items.dictionary,
    }


def _broadcast_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the benchmark in blocks of about `block_bytes`. Yields at least one block."""
    with materialized(_chunk_benchmark(benchmark, window), "benchmark") as chunks:
        chunk_bytes = octet_length(concat_ws(" ", "item_id", "words"))
        (total_bytes,) = chunks.select(F.sum(chunk_bytes)).first()
        num_blocks = math.ceil((total_bytes or 1) / block_bytes)
        for index in range(num_blocks):
            block = chunks.filter(
                pmod(xxhash64("item_id", "words"), lit(num_blocks)) == index
            )
            encoded = _encode_block(block.toArrow(), window)
            yield benchmark.sparkSession.sparkContext.broadcast(encoded)


def _distinct_rows(**columns: np.ndarray) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])


def _search_shard(texts: pa.Array, block: dict) -> pa.Array:
    """Index a shard's words and return each text's matches against a benchmark block."""
    data, offsets = arrays.flatten_lines(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    starts, ends = arrays.runs(normalized != 0)
    words = arrays.to_string_array(
        normalized.compress(normalized != 0), ends - starts
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, offsets)
    symbol_offsets = word_offsets + np.arange(len(offsets))
    index = FMIndex(
        np.insert(
            words.indices.to_numpy() + _FIRST_WORD, word_offsets[1:], _END_OF_DOCUMENT
        )
    )

    codes = pc.index_in(words.dictionary, block["vocabulary"]).fill_null(-1).to_numpy()
    code_to_symbol = np.full(len(block["vocabulary"]), -1)
    code_to_symbol[codes[codes >= 0]] = np.flatnonzero(codes >= 0) + _FIRST_WORD
    low, high = index.search(
        code_to_symbol[block["codes"]], block["ends"], block["sizes"]
    )

    # Identical windows share a suffix array range, so deduplicate them and locate each only once.
    has_match = low < high
    (low, counts, sizes), window_to_phrase = np.unique(
        np.stack([low, high - low, block["sizes"]])[:, has_match],
        axis=1,
        return_inverse=True,
    )
    positions = index.locate(arrays.concat_ranges(low, counts))
    phrase_ids = np.repeat(np.arange(len(counts)), counts)
    phrase_texts = _distinct_rows(
        phrase=phrase_ids, text=np.searchsorted(symbol_offsets, positions, "right") - 1
    )
    phrase_items = _distinct_rows(
        phrase=window_to_phrase, item=block["items"][has_match]
    )
    matches = phrase_texts.join(phrase_items, "phrase", use_threads=False)
    matches = _distinct_rows(text=matches["text"], item=matches["item"]).sort_by("text")

    coverage_deltas = np.bincount(positions, minlength=symbol_offsets[-1])
    coverage_deltas -= np.bincount(
        positions + sizes[phrase_ids], minlength=symbol_offsets[-1]
    )
    run_starts, run_ends = arrays.runs(np.cumsum(coverage_deltas) > 0)
    text_indices = np.searchsorted(symbol_offsets, run_starts, "right") - 1
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        skipped = np.searchsorted(
            continuation_offsets, [offsets[text_indices], byte_offsets]
        )
        return byte_offsets - offsets[text_indices] - (skipped[1] - skipped[0])

    runs = arrays.to_struct_array(
        start=run_starts - symbol_offsets[text_indices],
        end=run_ends - symbol_offsets[text_indices],
        first_char=to_char_offsets(starts[run_starts - text_indices]),
        end_char=to_char_offsets(ends[run_ends - text_indices - 1]),
    )
    item_ids = block["item_ids"].take(matches["item"].to_numpy())
    return arrays.to_struct_array(
        n_words=np.diff(word_offsets),
        items=arrays.to_list_array(item_ids, matches["text"].to_numpy(), len(texts)),
        runs=arrays.to_list_array(runs, text_indices, len(texts)),
    )


def _search_block(block: Broadcast, shard_bytes: int) -> Column:
    return arrays.map_text_shards(
        lambda texts: _search_shard(texts, block.value),
        text_or_empty(),
        _MATCH_SCHEMA,
        shard_bytes,
    )


def _summarize_overlap(matches: Column, max_hit_percent: int) -> Column:
    """Merge an array of per-block matches into a single overlap summary."""

    def build_summary(runs: Column) -> Column:
        n_words = matches[0]["n_words"]
        n_hit = spans.total_length(runs)
        char_spans = transform(
            runs,
            lambda run: struct(
                run["first_char"].cast("int").alias("start"),
                run["end_char"].cast("int").alias("end"),
            ),
        )
        items = array_distinct(array_compact(flatten(matches["items"])))
        return struct(
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            sort_array(items).alias("items"),
            char_spans.alias("spans"),
            ((n_hit > 0) & (100 * n_hit >= max_hit_percent * n_words)).alias(
                "contaminated"
            ),
        )

    def merge_runs(first: Column, last: Column) -> Column:
        return first.withField("end", last["end"]).withField(
            "end_char", last["end_char"]
        )

    return spans.let(spans.merge(flatten(matches["runs"]), merge_runs), build_summary)


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_hit_percent: int = 5,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 16 << 20,
    output: str = "overlap",
) -> DataFrame:
    """Add a struct describing each text's overlap with `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A phrase
    is any n-gram of `window` words in an item, or the whole item if it is shorter. A document word
    is a hit if it is part of a phrase match. The struct contains `n_words`, `n_hit`, the sorted ids
    of the matched `items`, the merged `spans` to remove, and `contaminated`, which is true if there
    are hits and they make up at least `max_hit_percent` of the words.

    A null text has no words. Duplicate items count once. An item with a null id produces hits but
    is not listed. A shard holds up to `shard_bytes` of whole texts, or a single longer text. The
    corpus is scanned once per `block_bytes` of benchmark, so no task holds more than one block.
    """
    matches = array()
    for block_index, block in enumerate(
        _broadcast_blocks(benchmark, window, block_bytes)
    ):
        if block_index:
            docs = materialize(docs, "overlap")
            matches = col(output)
        docs = with_expensive_column(
            docs, output, concat(matches, array(_search_block(block, shard_bytes)))
        )
    return with_expensive_column(
        docs, output, _summarize_overlap(col(output), max_hit_percent)
    )


def remove_overlap(text: Column, overlap: Column) -> Column:
    """Remove the spans found by `find_benchmark_overlap` from `text`. Nulls are preserved."""
    return spans.replace(text, overlap["spans"], lambda _: lit(""))
