"""Low-quality text in these tests is generated by corrupting synthetic prose."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from stationlake.llm.corpus import read, get_training_labels
from stationlake.llm.fitting import minimize
from stationlake.llm.line_features import extract_line_features
from stationlake.llm.quality import (
    MIN_QUALITY,
    fit_line_model,
    forward_backward,
    score_quality,
)
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    edge_case_documents,
    random_text,
    verify_and_collect_results,
)

LABEL_SCHEMA = "doc_id long, label int"


def good_line(seed: int, words: int = 20) -> str:
    return random_text(seed, words).capitalize() + "."


def bad_line(seed: int, words: int = 20) -> str:
    return random_text(seed, words).upper().replace(" ", "!! $$$ ")


def training_set(spark):
    line_builders = (bad_line, good_line)
    rows = [
        (n, "\n".join(line_builders[n % 2](9 * n + i, 5 + n % 40) for i in range(3)))
        for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(200)] + [(9000, 1), (9005, 1), (12345, 0)]
    return make_documents_df(spark, [*rows, *edge_case_documents()]), make_df(
        spark, labels, LABEL_SCHEMA
    )


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    is_start = np.array([1, 0, 0, 0, 0, 0, 0, 1, 1, 0, 0], bool)
    unary_scores = rng.normal(0, 2, 11)
    pairwise_scores = rng.normal(0, 2, 11) * ~is_start
    labellings = np.array(list(product([0, 1], repeat=11)))
    agreements = labellings == np.roll(labellings, 1, axis=1)
    weights = np.exp(labellings @ unary_scores + agreements @ pairwise_scores)
    marginals, agreement_probs, log_z = forward_backward(
        unary_scores, pairwise_scores, is_start
    )
    assert marginals == pytest.approx(weights @ labellings / weights.sum())
    assert agreement_probs[~is_start] == pytest.approx(
        (weights @ agreements / weights.sum())[~is_start]
    )
    assert log_z == pytest.approx(np.log(weights.sum()))


def test_minimize_converges_on_ill_conditioned_quadratic():
    coeffs = np.array([1.0, 100.0, 10_000.0])
    solution = minimize(
        lambda x: (coeffs @ (x - 3) ** 2, 2 * coeffs * (x - 3)), np.zeros(3)
    )
    assert solution == pytest.approx([3, 3, 3], abs=1e-3)


def test_line_features_are_independent_of_batching():
    texts = ["la la la", "la la la la\nla", "", "la la la", good_line(1)]
    unbatched_features = np.concatenate(
        [extract_line_features(pa.array([text]))[0] for text in texts]
    )
    assert (
        extract_line_features(pa.array(texts))[0].tolist()
        == unbatched_features.tolist()
    )


def test_lines_are_labelled_and_weighted_by_length(spark):
    mixed_lines = [
        good_line(-1),
        good_line(-2),
        bad_line(-3, 40),
        bad_line(-4),
        good_line(-5),
    ]
    rows = [
        (1, "\n".join(mixed_lines)),
        (2, "Line.\n" * 50_000),
        *edge_case_documents(),
    ]
    model = fit_line_model(*training_set(spark))
    results = verify_and_collect_results(
        score_quality(make_documents_df(spark, rows), model), rows, "quality"
    )
    for doc_id, text, quality in results:
        non_whitespace_counts = [
            len(b"".join(line.split()).decode())
            for line in (text or "").encode().split(b"\n")
        ]
        assert quality["score"] == pytest.approx(
            np.dot(quality["lines"], non_whitespace_counts)
            / max(sum(non_whitespace_counts), 1)
        )
        assert 0 <= quality["score"] <= 1
        if doc_id == 1:
            assert [score > 0.5 for score in quality["lines"]] == [
                True,
                True,
                False,
                False,
                True,
            ]
    assert (
        len(
            {
                quality["score"]
                for doc_id, _, quality in results
                if doc_id in (9005, 9006)
            }
        )
        == 1
    )


def test_clean_text_with_unseen_layout_meets_quality_threshold(spark, sample_data):
    labels_df = get_training_labels(read(spark, sample_data, "labels"), "quality")
    model = fit_line_model(read(spark, sample_data, "documents"), labels_df)
    rows = [
        (1, random_text(1, 3000)),
        (2, "It rained in May 1859, and Ann stayed home.\nWas it cold? No."),
    ]
    results = verify_and_collect_results(
        score_quality(make_documents_df(spark, rows), model), rows, "quality"
    )
    assert all(quality["score"] >= MIN_QUALITY for _, _, quality in results)


def test_bounded_sample_is_independent_of_partitioning(spark):
    docs_df, labels_df = training_set(spark)
    model_a, model_b = (
        fit_line_model(
            docs_df.repartition(num_partitions),
            labels_df,
            sample_documents=50,
            sample_lines=100,
        )
        for num_partitions in (1, 5)
    )
    assert model_a.evidence.any()
    assert model_a.evidence.tolist() == model_b.evidence.tolist()


def test_model_without_labels_scores_text_as_neutral(spark):
    rows = [(1, good_line(1)), (2, None)]
    docs_df = make_documents_df(spark, rows)
    results = verify_and_collect_results(
        score_quality(
            docs_df, fit_line_model(docs_df, make_df(spark, [], LABEL_SCHEMA))
        ),
        rows,
        "quality",
    )
    assert {doc_id: quality["score"] for doc_id, _, quality in results} == {
        1: 0.5,
        2: 0.0,
    }
