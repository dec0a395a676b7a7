"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus table directory. All
stages except the last preserve their input columns, regardless of name, and update `n_chars` when
they modify the text. The first stage drops null and empty texts and the second drops duplicate
rows, but every stage accepts them as input. An empty input produces no sequences.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from stationlake.llm.corpus import read, get_training_labels, unique_column_name
from stationlake.llm.decontamination import find_benchmark_overlap, remove_overlap
from stationlake.llm.packing import pack_documents
from stationlake.llm.pii import find_pii, redact
from stationlake.llm.quality import MIN_QUALITY, fit_line_model, score_quality
from stationlake.llm.simhash import drop_near_duplicates
from stationlake.llm.tokens import Tokenizer
from stationlake.sources.scratch import materialize, materialized


def _update_text(docs: DataFrame, new_text: Column, is_changed: Column) -> DataFrame:
    docs = docs.withColumn("text", new_text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a line-level model trained on the corpus labels."""
    labels = get_training_labels(read(spark, sf_dir, "labels"), "quality")
    model = fit_line_model(read(spark, sf_dir, "documents"), labels)
    col_name = unique_column_name(docs, "quality")
    return (
        score_quality(docs, model, col_name)
        .filter(col(col_name)["score"] >= MIN_QUALITY)
        .drop(col_name)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    col_name = unique_column_name(docs, "overlap")
    overlap = col(col_name)
    overlap_df = find_benchmark_overlap(
        docs, read(spark, sf_dir, "benchmark"), output=col_name
    )
    clean_df = overlap_df.filter(~overlap["contaminated"])
    return _update_text(
        clean_df, remove_overlap(col("text"), overlap), overlap["n_hit"] > 0
    ).drop(col_name)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each PII span with a placeholder tag, without dropping any documents."""
    col_name = unique_column_name(docs, "personal_data")
    pii_spans = col(col_name)
    pii_df = find_pii(docs, output=col_name)
    return _update_text(
        pii_df, redact(col("text"), pii_spans), size(pii_spans) > 0
    ).drop(col_name)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of token IDs."""
    return pack_documents(docs, Tokenizer(spark))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized as Parquet in the shared directory and cleaned up once the
    next stage's output has been written.
    """
    docs = read(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with ExitStack() as stack:
        for name, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(
                    materialized(stage(spark, docs, sf_dir), name)
                )
        return materialize(last_stage(spark, docs, sf_dir), last_name)
