"""Report queries over a text corpus. Each takes a SparkSession and the corpus data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
)

from stationlake.llm import pii, secret_scan, spans
from stationlake.llm.corpus import is_held_out, read, get_training_labels
from stationlake.llm.decontamination import find_benchmark_overlap
from stationlake.llm.line_rules import find_boilerplate, compute_text_stats
from stationlake.llm.packing import pack_documents
from stationlake.llm.quality import MIN_QUALITY, fit_line_model, score_quality
from stationlake.llm.simhash import cluster_near_duplicates
from stationlake.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from stationlake.llm.tokens import Tokenizer
from stationlake.llm.toxicity import fit_toxicity_model, score_toxicity


def _select_predictions(
    scored_df: DataFrame, score: Column, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), score, predicted, *extra_cols
    )


def _build_span_report(
    scanned_df: DataFrame, detected_spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Return a count for each of `base_kinds`, a SHA-256 of their spans, and all spans as text."""

    def filter_by_kind(kinds: Sequence[str]) -> Column:
        return F.filter(detected_spans, lambda span: span["kind"].isin(*kinds))

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_by_kind([kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(spans.format_spans(filter_by_kind(base_kinds)), 256).alias("base_sha256"),
        spans.format_spans(detected_spans).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and predict whether to keep it. Held-out labels are unused."""
    docs = read(spark, data_dir, "documents")
    model = fit_line_model(
        docs, get_training_labels(read(spark, data_dir, "labels"), "quality")
    )
    return _select_predictions(
        score_quality(docs, model), col("quality.score"), MIN_QUALITY
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate toxic passages. Held-out labels are unused."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, get_training_labels(read(spark, data_dir, "labels"), "toxic")
    )
    scored_df = score_toxicity(docs, model)
    return _select_predictions(
        scored_df, col("toxicity.score"), 0.5, "toxicity.passages"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, such as email and IP addresses, card and phone numbers."""
    scanned_df = pii.find_pii(read(spark, data_dir, "documents"))
    return _build_span_report(
        scanned_df,
        col("personal_data"),
        [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS],
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, detected by pattern or entropy."""
    scanned_df = secret_scan.find_secrets(read(spark, data_dir, "documents"))
    return _build_span_report(
        scanned_df, col("secrets"), [rule.kind for rule in secret_scan.PATTERN_RULES]
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the heuristic and per-source boilerplate filters."""
    docs = read(spark, data_dir, "documents")
    annotated_df = find_boilerplate(docs, onto=compute_text_stats(docs))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed = col("measures.failed")
    return annotated_df.select(
        "doc_id",
        *(f"measures.{name}" for name in count_cols),
        failed.alias("base_failed"),
        (~failed & ~col("boilerplate.depleted")).alias("kept"),
        col("boilerplate.lines").alias("removed_lines"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum ID in its near-duplicate cluster."""
    clustered_df = cluster_near_duplicates(read(spark, data_dir, "documents"))
    fingerprint_hex = format_string("%016x", "simhash.fingerprint")
    return clustered_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "simhash.component_id"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlap size, matched items and spans."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        size("overlap.items").cast("long").alias("n_items"),
        sha2(array_join("overlap.items", ","), 256).alias("items_sha256"),
        "overlap.contaminated",
        "overlap.spans",
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into training sequences and return their lengths, tokens and documents."""
    return pack_documents(read(spark, data_dir, "documents"), Tokenizer(spark))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes duplicated from earlier ones, and hash the deduplicated text."""
    text = col("text")
    duplicate_spans = col("repeats")
    return find_duplicate_spans(read(spark, data_dir, "documents")).select(
        "doc_id",
        coalesce(octet_length(text), lit(0)).cast("long").alias("n_bytes"),
        spans.total_length(duplicate_spans).alias("n_removed"),
        size(duplicate_spans).cast("long").alias("n_spans"),
        sha2(remove_duplicate_spans(text, duplicate_spans), 256).alias("kept_sha256"),
    )
