from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct

from stationlake.llm import arrays, pieces
from stationlake.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    random_text,
    verify_and_collect_results,
)


def make_texts_with_shared_substrings(count: int) -> list[tuple[int, str]]:
    """Build texts mixing shared substrings near the length threshold with periodic runs."""
    rng = random.Random(0)
    source_text = random_text(8, 1500)

    def random_fragment() -> str:
        start = rng.randrange(len(source_text))
        if rng.random() < 0.2:
            return rng.choice(
                ["-", "ab", "word ", "a longer period, "]
            ) * rng.randrange(40)
        return source_text[start : start + rng.randrange(35, 90)]

    doc_ids = rng.sample(range(-count, count), count)
    return [
        (doc_id, "".join(random_fragment() for _ in range(rng.randrange(6))))
        for doc_id in doc_ids
    ]


@pytest.mark.parametrize(
    ("rows", "length", "shard_bytes"),
    [
        (make_texts_with_shared_substrings(400), 50, 16 << 20),
        (make_texts_with_shared_substrings(400), 31, 16 << 20),
        (make_texts_with_shared_substrings(400), 50, 12_000),
        (
            [
                *make_texts_with_shared_substrings(50),
                *edge_case_documents(),
                (9010, edge_case_documents()[13][1][7:]),
            ],
            50,
            1 << 20,
        ),
    ],
    ids=["default", "odd length", "busy anchors", "odd rows"],
)
def test_duplicate_spans_match_brute_force(spark, rows, length, shard_bytes):
    expected = brute_force.repeats(rows, length)
    assert any(expected.values())
    flagged_df = find_duplicate_spans(
        make_documents_df(spark, rows), length, shard_bytes
    )
    cleaned_text = remove_duplicate_spans(col("text"), col("repeats")).alias("rest")
    for doc_id, text, actual in verify_and_collect_results(
        flagged_df.withColumn("found", struct("repeats", cleaned_text)), rows, "found"
    ):
        assert [(span["start"], span["end"]) for span in actual["repeats"]] == expected[
            doc_id, text
        ]
        assert actual["rest"] == brute_force.remove_spans(
            (text or "").encode(), expected[doc_id, text]
        )


def test_minimum_duplicate_length_is_50_bytes(spark):
    passage = random_text(9, 30).replace("é", "e")
    rows = [(1, passage + passage), (2, f"<{passage[:49]}>"), (3, f"[{passage[:50]}]")]
    results = verify_and_collect_results(
        find_duplicate_spans(make_documents_df(spark, rows)), rows, "repeats"
    )
    assert {doc_id: spans for doc_id, _, spans in results} == {
        1: [],
        2: [],
        3: [{"start": 1, "end": 51}],
    }


def test_hot_anchor_windows_are_distributed_across_keys():
    phrase = "a phrase that all use, just too short to be cut"
    texts = [
        f"{random_text(seed, 8)} {phrase} {random_text(500 + seed, 8)}"
        for seed in range(500)
    ]
    data, offsets = arrays.flatten_strings(pa.array(texts))
    keys, counts = np.unique(
        pieces.split_into_pieces(data, offsets, 50)[1], return_counts=True
    )
    assert counts.max() > 200
    hot_slots = np.zeros(1 << pieces.SLOT_BITS, bool)
    hot_slots[pieces.hash_to_slot(keys[counts > 20])] = True
    spans, keys = pieces.split_into_pieces(data, offsets, 50, hot_slots)
    distinct_pieces = {
        (key, data[span["start"] :][: span["size"]].tobytes())
        for key, span in zip(keys, spans)
    }
    assert max(Counter(key for key, _ in distinct_pieces).values()) <= 20
