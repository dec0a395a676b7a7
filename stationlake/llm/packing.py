"""Best-fit packing of documents into training sequences of several allowed lengths.

This is variable-sized bin packing (Friesen and Langston, 1986). A document is split only if it
exceeds the maximum length, as in Ding et al. (Fewer Truncations Improve Language Modeling, 2024).
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from stationlake.joins import broadcast_if_small
from stationlake.llm.corpus import text_or_empty
from stationlake.llm.tokens import Tokenizer
from stationlake.sources.scratch import materialize

# Training cost per sequence length, in tokens: a fixed overhead, a linear term, and a quadratic
# attention term. A length of 2,048 has the lowest cost per token.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096, 8192)
}


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int]]:
    """Pack `sizes`, sorted descending, and return each item's bin index and each bin's capacity.

    Each item goes to the open bin, of any capacity, with the least free space that still fits it.
    If none fits, a new bin is opened with the lowest cost per remaining token it could hold.
    Finally, each bin is resized to the cheapest capacity that holds its contents.
    """
    remaining_tokens = sum(sizes)
    open_bins: list[tuple[int, int]] = []
    assignments, loads = [], []
    for size in sizes:
        best_fit = bisect_left(open_bins, (size, 0))
        if best_fit < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit)
        else:
            _, free_space = min(
                (cost / min(capacity, remaining_tokens), capacity)
                for capacity, cost in costs.items()
                if capacity >= size
            )
            bin_index = len(loads)
            loads.append(0)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
        assignments.append(bin_index)
        loads[bin_index] += size
        remaining_tokens -= size
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    return assignments, [
        next(capacity for capacity in by_cost if capacity >= load) for load in loads
    ]


def _split_documents(
    docs: DataFrame, tokenizer: Tokenizer, max_length: int, with_tokens: bool
) -> DataFrame:
    """Split documents into pieces of at most `max_length` tokens, each with a unique `piece` ID."""
    text, tokens = text_or_empty(), col("tokens")
    token_count = F.size(tokens) if with_tokens else tokens

    def build_piece(start: Column) -> Column:
        token_cols = (
            [F.slice(tokens, start + 1, max_length).alias("ids")] if with_tokens else []
        )
        return struct(
            start.alias("start"),
            least(token_count - start, lit(max_length)).alias("size"),
            *token_cols,
        )

    tokenized_df = docs.select(
        "doc_id",
        xxhash64("doc_id", text).alias("digest"),
        (tokenizer.ids(text) if with_tokens else tokenizer.count(text)).alias("tokens"),
    )
    pieces = transform(sequence(lit(0), token_count - 1, lit(max_length)), build_piece)
    return tokenized_df.select("doc_id", "digest", inline(pieces)).withColumns(
        {"origin": spark_partition_id(), "piece": monotonically_increasing_id()}
    )


def _assign_sequences(
    pieces_df: DataFrame, costs: Mapping[int, float], shard_pieces: int
) -> DataFrame:
    """Assign each `piece` a `sequence_id`, the sequence's `capacity` and a sort order (`place`)."""

    def pack_shard(table: pa.Table) -> pa.Table:
        tiebreakers = [(name, "ascending") for name in ("digest", "start", "piece")]
        table = table.sort_by([("size", "descending"), *tiebreakers])
        assignments, capacities = pack_best_fit(table["size"].to_pylist(), costs)
        base_id = table["shard"][0].as_py() << 32
        return pa.table(
            {
                "piece": table["piece"],
                "sequence_id": [base_id + bin_index for bin_index in assignments],
                "capacity": pa.array(
                    [capacities[bin_index] for bin_index in assignments], pa.int32()
                ),
                "place": pa.array(range(len(assignments)), pa.int32()),
            }
        )

    num_shards = max(1, math.ceil(pieces_df.count() / shard_pieces))
    # Salt duplicate rows with a row number so they spread across shards like any other pieces.
    salt = row_number().over(
        Window.partitionBy("digest", "start", "origin").orderBy("piece")
    )
    shard = pmod(xxhash64("digest", "start", salt), lit(num_shards))
    return (
        pieces_df.select("piece", "digest", "start", "size", shard.alias("shard"))
        .groupBy("shard")
        .applyInArrow(
            pack_shard, "piece long, sequence_id long, capacity int, place int"
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    with_tokens: bool = True,
    shard_pieces: int = 2000,
) -> DataFrame:
    """Pack documents into sequences, one row each with `sequence_id`, `capacity` and `n_tokens`.

    `doc_ids`, `starts` and `sizes` list the sequence's source documents and token ranges in order,
    and `input_ids` holds the unpadded tokens. If `with_tokens` is false, that column is omitted
    and only lengths are shuffled. `costs` maps each allowed sequence length to its training
    cost.

    Every input token appears in exactly one sequence, including for null IDs and duplicate rows.
    Null or empty text yields only the end-of-text token. Pieces are hash-partitioned into shards of
    about `shard_pieces` and packed independently, so sequences mix documents from the whole corpus.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "costs must name at least one sequence length, and only positive ones"
        )
    pieces_df = materialize(
        _split_documents(docs, tokenizer, max(costs), with_tokens), "pieces"
    )
    assignments_df = materialize(
        _assign_sequences(pieces_df, dict(costs), shard_pieces), "places"
    )
    token_cols = ["ids"] if with_tokens else []
    sorted_pieces = sort_array(
        collect_list(struct("place", "doc_id", "start", "size", *token_cols))
    )
    return (
        pieces_df.join(broadcast_if_small(assignments_df), "piece")
        .repartition("sequence_id")
        .groupBy("sequence_id", "capacity")
        .agg(F.sum("size").cast("int").alias("n_tokens"), sorted_pieces.alias("held"))
        .select(
            "sequence_id",
            "capacity",
            "n_tokens",
            col("held.doc_id").alias("doc_ids"),
            col("held.start").alias("starts"),
            col("held.size").alias("sizes"),
            *(flatten(f"held.{name}").alias("input_ids") for name in token_cols),
        )
    )
