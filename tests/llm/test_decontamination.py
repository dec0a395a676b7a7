from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from stationlake.llm.decontamination import find_benchmark_overlap, remove_overlap
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    edge_case_documents,
    random_text,
    verify_and_collect_results,
)

QUESTION_WORDS = random_text(50, 30).split()
LONG_ITEM_WORDS = random_text(51, 2500).split()
BENCHMARK_ROWS = [
    (10, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS)),
    (9, ", ".join(QUESTION_WORDS[5:20])),
    (2, "Short ITEM é"),
    (3, "..."),
    (4, None),
    (None, "nameless item"),
    (5, " ".join(LONG_ITEM_WORDS)),
    (6, "la " * 20),
]
TEXTS = [
    f"\U0001f600é {random_text(52, 10)} {'!  '.join(QUESTION_WORDS)}. {random_text(53, 10)}",
    " ".join(QUESTION_WORDS[:12]),
    " ".join(QUESTION_WORDS[12:24]),
    " ".join(QUESTION_WORDS[:13]) + " " + random_text(54, 247),
    " ".join(QUESTION_WORDS[:13]) + " " + random_text(54, 248),
    "SHORT_item é; nameless item, then short item É",
    " ".join(LONG_ITEM_WORDS[1020:1033] + ["gap"] + LONG_ITEM_WORDS[-13:]),
    "la " * 5000,
]


@pytest.mark.parametrize(
    ("benchmark", "sizes"),
    [
        (BENCHMARK_ROWS, {}),
        (BENCHMARK_ROWS, {"shard_bytes": 300, "block_bytes": 7000}),
        ([], {}),
    ],
    ids=["one block", "several blocks and shards", "no benchmark"],
)
def test_overlap_matches_brute_force(spark, benchmark, sizes):
    rows = [*enumerate(TEXTS), *edge_case_documents()]
    benchmark_df = make_df(spark, benchmark, "item_id long, text string")
    overlap_df = find_benchmark_overlap(
        make_documents_df(spark, rows), benchmark_df, output="found", **sizes
    )
    cleaned_text = remove_overlap(col("text"), col("found"))
    overlap_df = overlap_df.withColumn(
        "found", col("found").withField("rest", cleaned_text)
    )
    for _, text, actual in verify_and_collect_results(overlap_df, rows, "found"):
        expected = brute_force.compute_benchmark_overlap(text, benchmark)
        spans = [(span["start"], span["end"]) for span in expected["spans"]]
        assert actual == {**expected, "rest": brute_force.remove_spans(text, spans)}


def test_contamination_threshold_is_five_percent_of_words():
    flags = [
        brute_force.compute_benchmark_overlap(text, BENCHMARK_ROWS)["contaminated"]
        for text in TEXTS[1:5]
    ]
    assert flags == [False, False, True, False]
