from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from stationlake.joins import BROADCAST_LIMIT_KEY
from stationlake.llm.simhash import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.compare import collect_sorted_rows, settings
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    edge_case_documents,
    random_text,
    verify_and_collect_results,
)


def make_near_duplicate_chain() -> list[tuple[int, str]]:
    """Build a chain of one-word edits whose first and last texts match only transitively."""
    words, rows = random_text(7, 1500).split(), []
    for step in range(25):
        words[step * 50] = f"changed{step}"
        rows.append((100 - step, " ".join(words)))
    return rows


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(2, 1024), (2, 12), (3, 1024), (1, 12)]
)
def test_similar_pairs_match_brute_force(spark, max_distance, crowd):
    rng = random.Random(0)
    fingerprints = [0, -1, -(2**63), *(rng.getrandbits(64) - 2**63 for _ in range(8))]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ rng.choice([-(2**63), *(1 << bit for bit in range(63))])
        )
    expected = {
        (left, right)
        for left, right in combinations(sorted(set(fingerprints)), 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    }
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    assert sorted(
        collect_sorted_rows(find_similar_pairs(fingerprints_df, max_distance, crowd))
    ) == sorted(expected)


def test_signature_index_is_not_broadcast(spark, capsys):
    find_similar_pairs(
        spark.range(500).selectExpr("xxhash64(id) AS fingerprint")
    ).explain()
    assert re.findall(r"(\w+Join) \[variant", capsys.readouterr().out) == [
        "SortMergeJoin"
    ]


def test_clusters_are_joined_to_documents_without_broadcast(spark, capsys):
    clustered_df = cluster_near_duplicates(
        make_documents_df(spark, [(3, "a b c"), (2, "A b c"), (1, "x y z")])
    )
    clustered_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_rows(
        clustered_df.select("doc_id", "simhash.component_id")
    ) == [(1, 1), (2, 2), (3, 2)]


def test_clusters_match_brute_force_with_broadcast_disabled(spark):
    rows = [
        *make_near_duplicate_chain(),
        *edge_case_documents(),
        (1, "Two  WORDS"),
        (2, "two\twords\n"),
    ]
    fingerprints = {text: brute_force.simhash(text) for _, text in rows}
    component_ids = brute_force.min_id_per_component(
        [(doc_id, fingerprints[text]) for doc_id, text in rows]
    )
    assert any(
        component_ids[left] == component_ids[right] and (left ^ right).bit_count() > 2
        for left, right in combinations(component_ids, 2)
    )
    with settings(
        spark, {BROADCAST_LIMIT_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        results = verify_and_collect_results(
            cluster_near_duplicates(make_documents_df(spark, rows)), rows, "simhash"
        )
    for _, text, actual in results:
        assert actual["fingerprint"] % 2**64 == fingerprints[text]
        assert actual["component_id"] == component_ids[fingerprints[text]]


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = edge_case_documents()
    expected = [rows[i] for i in (0, 3, 4, 5, 8, 9, 11, 13, 14, 15)]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    verify_and_collect_results(deduplicated_df, expected, "text")
