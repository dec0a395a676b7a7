"""All PII in these tests is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from stationlake.llm.corpus import read
from stationlake.sources.scratch import materialize
from tests.compare import collect_dicts
from tests.llm import brute_force
from tests.llm.corpora import (
    by_id,
    make_documents_df,
    edge_case_documents,
    read_sample_rows,
)

# Column names the stages use for their results unless the input already has them.
RESULT_NAMES = ["quality", "simhash", "overlap", "personal_data"]


def test_each_stage_processes_full_output_of_previous_stage(spark, sample_data):
    stage_dfs = [read(spark, sample_data, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_data), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, decontaminated, redacted = map(by_id, stage_dfs[:-1])

    labels = dict(read_sample_rows(sample_data, "labels", "doc_id", "quality"))
    assert all(row == raw[doc_id] for doc_id, row in filtered.items())
    assert {doc_id: int(doc_id in filtered) for doc_id in labels} == labels

    fingerprints = [
        (doc_id, brute_force.simhash(row["text"])) for doc_id, row in filtered.items()
    ]
    assert (
        deduplicated.keys()
        == set(brute_force.min_id_per_component(fingerprints).values())
        < filtered.keys()
    )

    benchmark = read_sample_rows(sample_data, "benchmark", "item_id", "text")
    expected = {}
    for doc_id, row in deduplicated.items():
        overlap = brute_force.compute_benchmark_overlap(row["text"], benchmark)
        if not overlap["contaminated"]:
            spans = [(span["start"], span["end"]) for span in overlap["spans"]]
            expected[doc_id] = brute_force.remove_spans(row["text"], spans)
    assert {doc_id: row["text"] for doc_id, row in decontaminated.items()} == expected
    assert decontaminated.keys() == redacted.keys() < deduplicated.keys()

    assert any(
        brute_force.personal_data(row["text"]) for row in decontaminated.values()
    )
    assert not any(brute_force.personal_data(row["text"]) for row in redacted.values())
    assert all(row["n_chars"] == len(row["text"]) for row in redacted.values())

    sequences = by_id(stage_dfs[-1], "sequence_id")
    assert {
        doc_id for sequence in sequences.values() for doc_id in sequence["doc_ids"]
    } == redacted.keys()
    assert by_id(corpus_pipeline.run(spark, sample_data), "sequence_id") == sequences


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_handle_edge_cases_and_preserve_extra_columns(
    spark, small_data, name, stage
):
    (_, item), *_ = read_sample_rows(small_data, "benchmark", "item_id", "text")
    long_text = edge_case_documents()[13][1]
    rows = [
        *edge_case_documents(),
        (1, item),
        (2, f"{long_text}\n{item}"),
        (3, "Mail jo@example.org."),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {column: lit(column) for column in RESULT_NAMES}
    )
    result_df = stage(spark, docs_df, small_data)
    assert result_df.dtypes == docs_df.dtypes
    result_rows = collect_dicts(result_df)
    assert all(row[column] == column for row in result_rows for column in RESULT_NAMES)
    texts = {row["doc_id"]: row["text"] for row in result_rows}
    if name == "quality_classifier":
        assert 1 in texts and not {9000, 9001, 9002} & texts.keys()
    elif name == "simhash_near_dedup":
        assert [row["doc_id"] for row in result_rows].count(
            9005
        ) == 1 and 9006 not in texts
    elif name == "benchmark_decontamination":
        assert len(result_rows) == len(rows) - 1 and 1 not in texts
        assert texts[2].rstrip(".") == f"{long_text}\n"
    else:
        assert len(result_rows) == len(rows)
        assert (texts[3], texts[9000]) == ("Mail [EMAIL].", None)


def test_empty_corpus_returns_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
