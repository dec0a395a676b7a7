"""All addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import col

from stationlake.llm import pii
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    verify_and_collect_results,
)

CORE_KINDS = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]

EXPECTED_REDACTIONS = {
    "\U0001f600 é mail jo.b@example.org, ﻿thanks": "\U0001f600 é mail [EMAIL], ﻿thanks",
    "a@b.org﻿": "[EMAIL]﻿",
    "from 192.0.2.1 and 192.0.2.256": "from [IP] and 192.0.2.256",
    "4111 1111 1111 1111, not 4111 1111 1111 1112": "[CARD], not 4111 1111 1111 1112",
    "ring +1 (202) 555-0143.": "ring [PHONE].",
    "+1 (202) 555-0143 4111111111111111": "[AREA_CODE_PHONE] [EMBEDDED_CARD]",
    "to GB82 WEST 1234 5698 7654 32 today": "to [IBAN] today",
    "to GB83 WEST 1234 5698 7654 32 today": "to GB83 WEST 1234 5698 7654 32 today",
    "SSN: 123-45-6789": "SSN: [SSN]",
    "SSN: 666-45-6789": "SSN: 666-45-6789",
    "see 123-45-6789": "see 123-45-6789",
    "Call 202-555-0143": "Call [LOCAL_PHONE]",
    "Call about order 202-555-0143": "Call about order 202-555-0143",
    "Call" + " far" * 20 + " 202-555-0143": "Call" + " far" * 20 + " 202-555-0143",
    "192.0.2.1@example.org": "[EMAIL]",
    "": "",
    None: None,
}


def test_core_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        *"0125. -+@()_aé\U0001f600\n",
        "255.",
        "1.",
        "0007.",
        "a@b.c",
        "4111111111111111",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "x@y.z 1.2.3.4 " * 3000,
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    detected_kinds = set()
    for _, text, spans in verify_and_collect_results(
        pii.find_pii(make_documents_df(spark, rows)), rows, "personal_data"
    ):
        core_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] in CORE_KINDS
        ]
        assert core_spans == brute_force.personal_data(text)
        detected_kinds |= {kind for kind, _, _ in core_spans}
    assert detected_kinds == set(CORE_KINDS)


def test_redaction_uses_checksums_and_context(spark):
    long_run = "a" * 1_000_000 + " @ " + "7" * 1_000_000
    expected = {**EXPECTED_REDACTIONS, long_run: long_run}
    rows = list(enumerate(expected))
    scanned_df = pii.find_pii(make_documents_df(spark, rows), output="found")
    redacted_df = scanned_df.withColumn("found", pii.redact(col("text"), col("found")))
    assert {
        text: redacted
        for _, text, redacted in verify_and_collect_results(redacted_df, rows, "found")
    } == expected


def test_context_adjusts_score_without_dropping_core_spans(spark):
    expected = {"at 192.0.2.1": 0.8, "server 192.0.2.1": 1.0, "version 192.0.2.1": 0.55}
    rows = list(enumerate(expected))
    results = verify_and_collect_results(
        pii.find_pii(make_documents_df(spark, rows)), rows, "personal_data"
    )
    assert {text: spans[0]["score"] for _, text, spans in results} == expected
