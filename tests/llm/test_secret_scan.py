"""All credentials in these tests are synthetic."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from stationlake.llm.secret_scan import ENTROPY_RULES, find_secrets, max_window_entropy
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    verify_and_collect_results,
)

HIGH_ENTROPY_TOKEN = "q7Zk2Xv9Lm4Rb8Tn1Wc6Yd3Hs5"


def shannon_entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        *" =:\"'é\n\U0001f600K",
        "Token=",
        "API_KEY",
        "passwd",
        "AKIA",
        "Q7ZK2XV9",
        "0a1b2c3d4e5f",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(600)]
    texts += [
        "toKen=abcdefg",
        "token=token=abc",
        "AKIA" + "Q7" * 8,
        "secret=abcdef " * 3000,
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    detected_kinds = set()
    for _, text, spans in verify_and_collect_results(
        find_secrets(make_documents_df(spark, rows)), rows, "secrets"
    ):
        pattern_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["bits"] is None
        ]
        assert pattern_spans == brute_force.secrets(text)
        detected_kinds |= {kind for kind, _, _ in pattern_spans}
    assert detected_kinds == {"assign", "access", "hex"}


@pytest.mark.parametrize("characters", ENTROPY_RULES, ids=lambda rule: rule.kind)
def test_max_window_entropy_matches_brute_force(spark, characters):
    rng = random.Random(1)
    window_size = characters.window
    texts = [
        "".join(
            rng.choices(
                characters.alphabet[: rng.randint(1, 70)], k=window_size + extra
            )
        )
        for extra in [*range(60), 5000]
    ]
    rows = list(enumerate(texts))
    entropy_df = make_documents_df(spark, rows).withColumn(
        "bits", max_window_entropy(col("text"), characters)
    )
    for _, text, entropy in verify_and_collect_results(entropy_df, rows, "bits"):
        expected = max(
            shannon_entropy(text[i : i + window_size])
            for i in range(len(text) - window_size + 1)
        )
        assert entropy == pytest.approx(expected, abs=1e-6)


def test_reports_high_entropy_spans_unless_allow_listed_or_already_matched(spark):
    expected = {
        f"é {HIGH_ENTROPY_TOKEN}.": "base64_entropy:2:28",
        "A" * 200 + HIGH_ENTROPY_TOKEN + "A" * 200: "base64_entropy:0:426",
        "9F3A7C1E5B0D8264F1A7": "hex_entropy:0:20",
        f"token={HIGH_ENTROPY_TOKEN}": "assign:0:32",
        "password=example1": "assign:0:17",
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE": "",
        f"sha256-{HIGH_ENTROPY_TOKEN}": "",
        "3f2b8c1e-9d47-4a65-b0e3-7c5f1a2d6e98": "",
        "getQuickBrownFoxJumpsOverLazyDog /usr/lib64/python3/site-packages/x86_64": "",
        "abcdefghijklmnopqrstuvwxyz0123456789": "",
        "a1" * 11: "",
    }
    rows = list(enumerate(expected))
    for _, text, spans in verify_and_collect_results(
        find_secrets(make_documents_df(spark, rows)), rows, "secrets"
    ):
        assert (
            brute_force.format_spans([tuple(span.values())[:3] for span in spans])
            == expected[text]
        ), text


def test_reports_placeholders_when_allow_list_is_empty(spark):
    rows = [(1, f"{HIGH_ENTROPY_TOKEN}EXAMPLE")]
    ((_, _, spans),) = verify_and_collect_results(
        find_secrets(make_documents_df(spark, rows), allow_list=()), rows, "secrets"
    )
    assert [span["kind"] for span in spans] == ["base64_entropy"]


def test_recall_on_random_single_case_keys(spark):
    rng = random.Random(2)
    min_recall = {20: 0.95, 32: 0.99}
    letter_sets = (string.ascii_lowercase, string.ascii_uppercase)
    alphabets = [
        letters + digits
        for letters in letter_sets
        for digits in (string.digits, "234567")
    ]
    key_formats = [
        (alphabet, length) for alphabet in alphabets for length in min_recall
    ]
    rows = [
        (format_id, "".join(rng.choices(alphabet, k=length)))
        for format_id, (alphabet, length) in enumerate(key_formats)
        for _ in range(500)
    ]
    full_match_counts = Counter(
        format_id
        for format_id, key, spans in verify_and_collect_results(
            find_secrets(make_documents_df(spark, rows)), rows, "secrets"
        )
        if [(span["start"], span["end"]) for span in spans] == [(0, len(key))]
    )
    for format_id, (alphabet, length) in enumerate(key_formats):
        assert full_match_counts[format_id] >= min_recall[length] * 500, (
            alphabet,
            length,
        )
