from __future__ import annotations

import base64
import os
from collections import Counter
from pathlib import Path

import pytest
import tiktoken

from stationlake.llm.packing import pack_best_fit, pack_documents
from stationlake.llm.tokens import DEFAULT_VOCABULARY, SPLIT_PATTERN, Tokenizer
from tests.llm.corpora import by_id, make_documents_df, edge_case_documents, random_text

COSTS = {64: 80, 128: 136, 256: 300}


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_item_is_assigned_to_best_fitting_bin():
    assert pack_best_fit([200, 100, 28, 20], COSTS) == ([0, 1, 1, 0], [256, 128])


def test_new_bin_uses_capacity_with_lowest_cost_per_token():
    assert pack_best_fit([60] * 5, COSTS) == ([0, 0, 1, 1, 2], [128, 128, 64])
    assert pack_best_fit([60] * 5, {**COSTS, 256: 200}) == ([0, 0, 0, 0, 1], [256, 64])


def test_bin_shrinks_to_fit_contents():
    assert pack_best_fit([60, 60], {64: 80, 100: 90}) == ([0, 1], [64, 64])


def test_packs_every_token_once_and_splits_only_long_documents(spark, encoding):
    rows = [*((n, random_text(n, n % 70)) for n in range(300)), (-1, "<|endoftext|>")]
    rows += [row for row in edge_case_documents() if row[0] != 9009]
    tokenizer = Tokenizer(spark)
    docs_df = make_documents_df(spark, rows)
    sequences = by_id(
        pack_documents(docs_df, tokenizer, COSTS, shard_pieces=200), "sequence_id"
    )

    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        token_ids = (*encoding.encode_ordinary(text or ""), tokenizer.end_of_text)
        expected.update(
            (doc_id, i, token_ids[i : i + 256]) for i in range(0, len(token_ids), 256)
        )
    for sequence in sequences.values():
        token_ids = sequence.pop("input_ids")
        assert sequence["capacity"] == min(
            size for size in COSTS if size >= len(token_ids)
        )
        assert sequence["n_tokens"] == len(token_ids) == sum(sequence["sizes"])
        for doc_id, start, size in zip(
            sequence["doc_ids"], sequence["starts"], sequence["sizes"]
        ):
            actual[doc_id, start, tuple(token_ids[:size])] += 1
            del token_ids[:size]
    assert actual == expected
    total_tokens, total_capacity = (
        sum(row[name] for row in sequences.values())
        for name in ("n_tokens", "capacity")
    )
    assert total_tokens > 0.95 * total_capacity


def test_packing_plan_is_independent_of_token_output_and_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(n, random_text(n, n % 70)) for n in range(200)]
    )
    tokenizer = Tokenizer(spark)
    packed_df = pack_documents(docs_df, tokenizer, COSTS, shard_pieces=50).drop(
        "input_ids"
    )
    plan_df = pack_documents(
        docs_df.repartition(2), tokenizer, COSTS, with_tokens=False, shard_pieces=50
    )
    assert by_id(packed_df, "sequence_id") == by_id(plan_df, "sequence_id")


def test_distributes_duplicates_across_shards_and_encodes_long_runs(spark):
    docs_df = make_documents_df(
        spark, [(1, "again")] * 600 + [(2, " " * 60_000 + "x" * 60_000)]
    )
    packed_df = pack_documents(
        docs_df, Tokenizer(spark), with_tokens=False, shard_pieces=100
    )
    duplicates_per_shard = Counter()
    for sequence_id, sequence in by_id(packed_df, "sequence_id").items():
        duplicates_per_shard[sequence_id >> 32] += sequence["doc_ids"].count(1)
    assert duplicates_per_shard.total() == 600
    assert max(duplicates_per_shard.values()) < 200
