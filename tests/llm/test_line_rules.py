from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from stationlake.joins import BROADCAST_LIMIT_KEY
from stationlake.llm.line_rules import (
    BoilerplateThresholds,
    find_boilerplate,
    compute_text_stats,
    remove_lines,
)
from tests.compare import settings
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    make_df,
    edge_case_documents,
    random_text,
    verify_and_collect_results,
    with_conflicting_columns,
)


def test_text_stats_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "c\n", "\n", "é\t", "#<", " ", "\x0b", "a b c\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    rows = [
        *enumerate([*texts, "go " * 60_000, random_text(0, 49), random_text(0, 50)]),
        *edge_case_documents(),
    ]
    for _, text, stats in verify_and_collect_results(
        compute_text_stats(make_documents_df(spark, rows)), rows, "measures"
    ):
        assert stats == brute_force.compute_text_metrics(text)


@pytest.mark.parametrize("broadcast_limit", ["1000000", "-1"])
def test_removes_lines_above_per_host_thresholds(spark, broadcast_limit):
    thresholds = BoilerplateThresholds(max_documents=6, min_documents=3, max_share=0.5)
    cases = [
        # On a large host, a normalized line is boilerplate in seven documents but not in six.
        *(
            (
                "large",
                f"Page {n}: SHARE!\n{random_text(n, 40)}\n}}\npage {n}{n} share",
                [0, 3],
                False,
            )
            for n in range(6)
        ),
        ("large", f"{random_text(6, 5)}\nPage 1 share", [1], True),
        *(
            ("large", f"Rare line\n{random_text(n, 40)}\n}}", [], False)
            for n in range(10, 16)
        ),
        # Three documents suffice if they are a majority for their host. Null counts as a host.
        *(
            (None, f"{random_text(20, 400)}\n{random_text(n, 40)}", [0], True)
            for n in range(21, 24)
        ),
        (None, "Page 1 share", [], False),
        *(
            ("tiny", f"Rare line\n{random_text(n, 40)}", [], False)
            for n in range(30, 32)
        ),
    ]
    rows = [(doc_id, text, host) for doc_id, (host, text, _, _) in enumerate(cases)]
    rows += [rows[0], rows[7], rows[-1]]
    rows += [
        (doc_id, text, f"odd{n % 8}")
        for n, (doc_id, text) in enumerate(edge_case_documents())
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string, source string")
    )
    with settings(spark, {BROADCAST_LIMIT_KEY: broadcast_limit}):
        flagged_df = find_boilerplate(docs_df, limits=thresholds, output="found")
        cleaned_text = remove_lines(col("text"), col("found.lines"))
        results = verify_and_collect_results(
            flagged_df.withColumn(
                "found", col("found").withField("rest", cleaned_text)
            ),
            rows,
            "found",
        )

    expected = {text: (lines, depleted) for _, text, lines, depleted in cases}
    for _, text, actual in results:
        lines, depleted = expected.get(text, ([], False))
        cleaned_text = text and "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in lines
        )
        assert actual == {"lines": lines, "depleted": depleted, "rest": cleaned_text}
