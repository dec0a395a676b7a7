"""Check each report on the sample corpus against brute-force results or held-out labels."""

from __future__ import annotations

import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stationlake.llm import queries
from stationlake.llm.corpus import read, text_or_empty, get_training_labels
from stationlake.llm.tokens import Tokenizer
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import by_id, make_df, read_sample_rows

ALL_QUERIES = [
    queries.personal_data,
    queries.secrets,
    queries.rule_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_copy_groups,
    queries.benchmark_overlap,
    queries.packing_plan,
    queries.repeated_substrings,
]


@pytest.fixture(scope="module")
def texts(sample_data) -> dict[int, str]:
    return dict(read_sample_rows(sample_data, "documents", "doc_id", "text"))


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (
            queries.personal_data,
            brute_force.personal_data,
            ["email", "ip", "card", "phone"],
        ),
        (queries.secrets, brute_force.secrets, ["assign", "access", "hex"]),
    ],
)
def test_span_reports(spark, sample_data, texts, query, find, kinds):
    report = by_id(query(spark, sample_data))
    assert any(row["spans"] for row in report.values())
    for doc_id, text in texts.items():
        base_spans, reported_spans = find(text), report[doc_id].pop("spans").split(",")
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in base_spans) for kind in kinds
        }
        digest = brute_force.sha256(brute_force.format_spans(base_spans))
        assert report[doc_id] == {**counts, "base_sha256": digest}
        assert all(
            brute_force.format_spans([span]) in reported_spans for span in base_spans
        )


def test_rule_verdicts(spark, sample_data, texts):
    report = by_id(queries.rule_verdicts(spark, sample_data))
    for doc_id, text in texts.items():
        expected = brute_force.compute_text_metrics(text)
        expected["base_failed"] = expected.pop("failed")
        assert expected.items() <= report[doc_id].items()
    assert not any(row["kept"] and row["base_failed"] for row in report.values())
    kept_flags = [row["kept"] for row in report.values() if not row["base_failed"]]
    assert sum(kept_flags) > 0.98 * len(kept_flags)


def test_near_duplicate_clusters(spark, sample_data, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    component_ids = brute_force.min_id_per_component(list(fingerprints.items()))
    assert by_id(queries.near_copy_groups(spark, sample_data)) == {
        doc_id: {"fingerprint": f"{value:016x}", "component_id": component_ids[value]}
        for doc_id, value in fingerprints.items()
    }


def test_benchmark_overlap(spark, sample_data, texts):
    benchmark = read_sample_rows(sample_data, "benchmark", "item_id", "text")
    report = by_id(queries.benchmark_overlap(spark, sample_data))
    assert any(row["contaminated"] for row in report.values())
    for doc_id, text in texts.items():
        expected = brute_force.compute_benchmark_overlap(text, benchmark)
        items = expected.pop("items")
        digest = brute_force.sha256(",".join(items))
        assert report[doc_id] == {
            **expected,
            "n_items": len(items),
            "items_sha256": digest,
        }


def test_packed_sequences_contain_every_token(spark, small_data):
    chunks = []
    for row in by_id(queries.packing_plan(spark, small_data), "sequence_id").values():
        assert len(row["input_ids"]) == row["n_tokens"] <= row["capacity"]
        token_ids = iter(row["input_ids"])
        for doc_id, start, size in zip(
            row["doc_ids"], row["starts"], row["sizes"], strict=True
        ):
            chunks.append((doc_id, start, [next(token_ids) for _ in range(size)]))
    tokens_by_doc = {}
    for doc_id, _, token_ids in sorted(chunks):
        tokens_by_doc.setdefault(doc_id, []).extend(token_ids)
    docs_df = read(spark, small_data, "documents")
    assert tokens_by_doc == dict(
        docs_df.select("doc_id", Tokenizer(spark).ids(text_or_empty())).collect()
    )


def test_repeated_substrings(spark, sample_data, texts):
    assert by_id(queries.repeated_substrings(spark, sample_data)) == {
        doc_id: {
            "n_bytes": len(text.encode()),
            "n_removed": sum(end - start for start, end in spans),
            "n_spans": len(spans),
            "kept_sha256": brute_force.sha256(
                brute_force.remove_spans(text.encode(), spans)
            ),
        }
        for (doc_id, text), spans in brute_force.repeats(list(texts.items())).items()
    }


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 0.99),
        (queries.toxicity_scores, "toxic", 0.98),
    ],
)
def test_held_out_accuracy(spark, data_root, query, label, least_accuracy):
    report = by_id(query(spark, f"{data_root}/sf0.1"))
    assert all(row["held_out"] == held_out(doc_id) for doc_id, row in report.items())
    labels = read_sample_rows(f"{data_root}/sf0.1", "labels", "doc_id", label)
    is_correct = [
        report[doc_id]["predicted"] == expected
        for doc_id, expected in labels
        if held_out(doc_id)
    ]
    assert sum(is_correct) >= least_accuracy * len(is_correct)


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_affect_scores(spark, small_data, tmp_path, query):
    labels = pq.read_table(f"{small_data}/labels.parquet")
    flipped_labels = [
        (
            {**row, "quality": 1 - row["quality"], "toxic": 1 - row["toxic"]}
            if held_out(row["doc_id"])
            else row
        )
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, labels.schema), tmp_path / "labels.parquet"
    )
    shutil.copy(f"{small_data}/documents.parquet", tmp_path)
    assert by_id(query(spark, str(tmp_path))) == by_id(query(spark, small_data))


def test_training_excludes_null_conflicting_and_held_out_labels(spark):
    unique_id, duplicate_id, conflict_id, unlabelled_id = [
        n for n in range(20) if not held_out(n)
    ][:4]
    rows = [
        (unique_id, 0),
        (duplicate_id, 1),
        (duplicate_id, 1),
        (conflict_id, 0),
        (conflict_id, 1),
        (unlabelled_id, None),
    ]
    rows += [(None, 1), (next(filter(held_out, range(99))), 1)]
    labels_df = get_training_labels(
        make_df(spark, rows, "doc_id long, toxic int"), "toxic"
    )
    assert set(collect_sorted_rows(labels_df)) == {(unique_id, 0), (duplicate_id, 1)}


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_corpus_returns_empty_report(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", [queries.personal_data, queries.secrets])
def test_scans_prune_columns_and_avoid_shuffles_and_python_udfs(
    spark, small_data, query
):
    plan = query(spark, small_data)._jdf.queryExecution().executedPlan().toString()
    assert "struct<doc_id:bigint,text:string>" in plan
    assert "Exchange" not in plan and "Python" not in plan
