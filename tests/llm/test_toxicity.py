"""Tests for toxicity scoring. The insults used here are synthetic nonsense words."""

from __future__ import annotations

import random
from itertools import accumulate, combinations

import pytest

from stationlake.joins import BROADCAST_LIMIT_KEY
from stationlake.llm.toxicity import (
    _build_training_examples,
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    edge_case_documents,
    random_text,
    verify_and_collect_results,
)

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ["grumbfuzz", "wuzzlbuck", "plugmuck"]


def best_segments(scores: list[float], offset: int = 0) -> list[tuple[int, int]]:
    """Find the maximum-sum segment by brute force, then recurse to its left and right."""
    prefix_sums = [0, *accumulate(scores)]
    pairs = combinations(range(len(prefix_sums)), 2)
    max_sum, start, end = max(
        ((prefix_sums[b] - prefix_sums[a], a, b) for a, b in pairs), default=(0, 0, 0)
    )
    if max_sum <= 0:
        return []
    left = best_segments(scores[:start], offset)
    right = best_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end), *right]


def test_maximal_segments_match_brute_force():
    rng = random.Random(0)
    for _ in range(400):
        positions = sorted(rng.sample(range(60), rng.randrange(50)))
        score_by_position = {position: rng.gauss(-0.02, 0.2) for position in positions}
        scores = [score_by_position.get(position, -0.02) for position in range(60)]
        segments = find_maximal_segments(positions, score_by_position.values())
        assert [segment[:2] for segment in segments] == best_segments(scores)
        assert [score for _, _, score in segments] == pytest.approx(
            [sum(scores[start:end]) for start, end, _ in segments]
        )


def test_finds_all_toxic_passages_in_long_documents(spark):
    training_rows = [(n, random_text(n, 60)) for n in range(300)]
    training_rows += [
        (n, f"{random_text(n, 30)} {INSULTS[n % 3]} {random_text(-n, 30)}")
        for n in range(300, 345)
    ]
    training_rows += [
        (n, f"{INSULTS[0]} by the much copied lighthouse") for n in range(345, 400)
    ]
    labels_df = make_df(
        spark,
        [(n, int(n >= 300)) for n in range(400)] + [(9000, 0), (9001, 1)],
        LABEL_SCHEMA,
    )
    model = fit_toxicity_model(
        make_documents_df(spark, [*training_rows, *edge_case_documents()]), labels_df
    )

    first_passage = "GRUMBFUZZ and wuzzlbuck, plugmuck"
    second_passage = "plugmuck plugmuck plugmuck"
    rows = [
        (
            1,
            f"\U0001f600 {random_text(1, 9000)} {first_passage}! {random_text(2, 9000)} {second_passage}",
        ),
        (2, "by the much copied lighthouse"),
        *edge_case_documents(),
    ]
    for doc_id, text, toxicity in verify_and_collect_results(
        score_toxicity(make_documents_df(spark, rows), model), rows, "toxicity"
    ):
        passages = [
            text[passage["start"] : passage["end"]] for passage in toxicity["passages"]
        ]
        assert passages == ([first_passage, second_passage] if doc_id == 1 else [])
        assert (
            0.9 < toxicity["score"] <= 1
            if doc_id == 1
            else 0 <= toxicity["score"] < 0.1
        )


def test_score_is_one_half_without_training_labels(spark):
    rows = [(1, random_text(1, 20)), (2, None)]
    docs_df = make_documents_df(spark, rows)
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, make_df(spark, [], LABEL_SCHEMA))
    )
    assert [
        toxicity["score"]
        for _, _, toxicity in verify_and_collect_results(scored_df, rows, "toxicity")
    ] == [0.5, 0.5]


def test_distinct_documents_sharing_a_line_are_not_deduplicated(spark):
    shared_line = random_text(-1, 40)
    rows = [
        (n, f"{shared_line}\n{random_text(n, 8)} {INSULTS[n % 3]}") for n in range(60)
    ]
    labels_df = make_df(spark, [(n, 1) for n, _ in rows], LABEL_SCHEMA)
    assert _build_training_examples(
        make_documents_df(spark, rows), labels_df
    ).count() == len(rows)


@pytest.mark.parametrize("broadcast_limit", [1 << 25, 0])
def test_removes_only_exact_and_near_duplicates_within_each_label(
    spark, broadcast_limit
):
    # A 44-word prefix has 40 of a 54-word text's 50 shingles, just meeting the near-duplicate threshold; 43 words have 39.
    toxic_texts = [random_text(1, 54), random_text(1, 44), *[random_text(2, 3)] * 5]
    toxic_texts += [f"{random_text(3, 3000)} copy{n}" for n in range(20)]
    clean_texts = [random_text(4, 54), random_text(4, 43), toxic_texts[-1], "?", "!"]
    rows = list(enumerate(toxic_texts + clean_texts))
    labels_df = make_df(
        spark, [(n, int(n < len(toxic_texts))) for n, _ in rows], LABEL_SCHEMA
    )
    spark.conf.set(BROADCAST_LIMIT_KEY, broadcast_limit)
    try:
        counts = (
            _build_training_examples(make_documents_df(spark, rows), labels_df)
            .groupBy("label")
            .count()
            .collect()
        )
    finally:
        spark.conf.unset(BROADCAST_LIMIT_KEY)
    assert dict(counts) == {1: 3, 0: len(clean_texts)}


def test_non_toxic_words_separate_toxic_passages(spark):
    clean_phrase = "thank you kindly dear neighbour"
    toxic_phrase = " ".join(INSULTS)
    training_rows = [(n, f"{random_text(n, 60)} {clean_phrase}") for n in range(300)]
    training_rows += [
        (n, f"{random_text(n, 30)} {INSULTS[n % 3]} {random_text(-n, 30)}")
        for n in range(300, 345)
    ]
    labels_df = make_df(
        spark, [(n, int(n >= 300)) for n, _ in training_rows], LABEL_SCHEMA
    )
    model = fit_toxicity_model(make_documents_df(spark, training_rows), labels_df)

    rows = [(1, f"{toxic_phrase} {clean_phrase} {clean_phrase} {toxic_phrase}")]
    ((_, text, toxicity),) = verify_and_collect_results(
        score_toxicity(make_documents_df(spark, rows), model), rows, "toxicity"
    )
    assert [
        text[passage["start"] : passage["end"]] for passage in toxicity["passages"]
    ] == [toxic_phrase, toxic_phrase]
