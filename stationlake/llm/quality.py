"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labeled good or bad. A labeling's score sums the unary potential (`evidence`) of each
good line and the pairwise potential (`coupling`) of each line labeled the same as the previous one.
Unary potentials are linear in the features of a line and its two neighbors. Pairwise potentials
are linear in the absolute feature differences between a line and the previous one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    regexp_count,
    struct,
    xxhash64,
)

from stationlake.llm import arrays
from stationlake.llm.corpus import text_or_empty, with_expensive_column
from stationlake.llm.fitting import sigmoid, minimize
from stationlake.llm.line_features import extract_line_features
from stationlake.sources.scratch import materialized

# Minimum score to keep a document. Dropping a good one is worse than keeping a borderline one.
MIN_QUALITY = 0.3

_SHARD_BYTES = 1 << 20


def _build_crf_inputs(
    features: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the unary and pairwise feature matrices. `is_start` marks each chain's first line."""
    is_first = is_start[:, None]
    is_last = np.roll(is_start, -1)[:, None]
    prev_features = np.where(is_first, features, np.roll(features, 1, axis=0))
    next_features = np.where(is_last, features, np.roll(features, -1, axis=0))
    return (
        np.hstack([features, prev_features, next_features, np.ones_like(is_first)]),
        np.hstack([np.abs(features - prev_features), ~is_first]),
    )


def _forward_messages(
    unary: np.ndarray, pairwise: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Run the forward pass, returning each line's log-odds of being good given preceding lines.

    Transfer matrices are multiplied with a doubling prefix scan, so long chains need few array ops.
    """
    indices = np.arange(len(is_start))
    chain_position = indices - np.maximum.accumulate(np.where(is_start, indices, 0))
    odds = np.exp(np.where(is_start, 0, np.roll(unary, 1)).clip(-60, 60))
    same_label_odds = np.exp(pairwise.clip(-30, 30))
    product = np.stack(
        [odds * same_label_odds, np.ones_like(odds), odds, same_label_odds], axis=1
    ).reshape(-1, 2, 2)
    stride = 1
    while len(indices := indices[chain_position[indices] > stride]):
        combined = product[indices] @ product[indices - stride]
        product[indices] = combined / combined[:, :1, :1]
        stride *= 2
    return np.log(product[:, 0].sum(axis=1) / product[:, 1].sum(axis=1))


def forward_backward(
    unary: np.ndarray, pairwise: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the per-line marginals P(good) and P(same label as the previous line), and log Z.

    `pairwise` must be 0 wherever `is_start` is true.
    """
    forward = _forward_messages(unary, pairwise, is_start)
    backward = _forward_messages(
        unary[::-1], np.roll(pairwise, -1)[::-1], np.roll(is_start, -1)[::-1]
    )[::-1]
    prefix = np.where(is_start, 0, np.roll(forward + unary, 1))
    suffix = unary + backward
    same_label_logit = (
        pairwise + np.logaddexp(prefix + suffix, 0) - np.logaddexp(prefix, suffix)
    )
    log_z_terms = (
        np.logaddexp(prefix, pairwise)
        - np.logaddexp(prefix, 0)
        + np.logaddexp(forward + unary, 0)
    )
    return sigmoid(forward + suffix), sigmoid(same_label_logit), log_z_terms.sum()


@dataclass(frozen=True)
class LineCRF:
    """A line-level CRF with unary (`evidence`) and pairwise (`coupling`) weights."""

    evidence: np.ndarray
    coupling: np.ndarray

    def rate(self, texts: pa.Array) -> pa.Array:
        """Return each text's per-line marginals (`lines`) and length-weighted mean (`score`)."""
        features, visible_chars, doc_indices = extract_line_features(texts)
        is_start = arrays.run_start_mask(doc_indices)
        unary_features, pairwise_features = _build_crf_inputs(features, is_start)
        p_good, _, _ = forward_backward(
            (unary_features * self.evidence).sum(axis=1),
            (pairwise_features * self.coupling).sum(axis=1),
            is_start,
        )
        score = np.bincount(doc_indices, p_good * visible_chars) / np.maximum(
            np.bincount(doc_indices, visible_chars), 1
        )
        line_scores = arrays.to_list_array(pa.array(p_good), doc_indices, len(texts))
        return arrays.to_struct_array(score=score.clip(0, 1), lines=line_scores)


def _fit_crf(
    features: np.ndarray, is_good: np.ndarray, is_start: np.ndarray, penalty: float
) -> LineCRF:
    """Fit the CRF by maximum likelihood with an L2 `penalty` on the weights."""
    unary_features, pairwise_features = (
        inputs.astype(float) for inputs in _build_crf_inputs(features, is_start)
    )
    same_label = is_good == np.roll(is_good, 1)
    split_indices = [unary_features.shape[1]]

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        unary_weights, pairwise_weights = np.split(weights, split_indices)
        unary = unary_features @ unary_weights
        pairwise = pairwise_features @ pairwise_weights
        p_good, p_same_label, log_z = forward_backward(unary, pairwise, is_start)
        nll = log_z - unary[is_good].sum() - pairwise[same_label].sum()
        gradient = np.concatenate(
            [
                (p_good - is_good) @ unary_features,
                (p_same_label - same_label) @ pairwise_features,
            ]
        )
        return nll + penalty * weights @ weights / 2, gradient + penalty * weights

    return LineCRF(
        *np.split(
            minimize(
                loss, np.zeros(unary_features.shape[1] + pairwise_features.shape[1])
            ),
            split_indices,
        )
    )


def _featurize_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in arrays.slice_by_size(batch["bytes"].to_numpy(), _SHARD_BYTES):
            features, _, _ = extract_line_features(batch["text"][shard])
            sizes = batch["lines"][shard].to_numpy() * features.strides[0]
            packed = arrays.to_string_array(features, sizes).cast(pa.binary())
            yield batch[shard].select(["draw", "label", "lines"]).append_column(
                "features", packed
            )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Sample documents and collect their `label`, line count (`lines`) and packed `features`."""
    sampled_labels_df = (
        labels.join(docs.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "label", xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(max_documents)
    )
    features_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .filter(text_or_empty().rlike(r"\S"))
        .select(
            "draw",
            col("label").cast("int"),
            text_or_empty().cast("binary").alias("text"),
            octet_length("text").alias("bytes"),
            (regexp_count("text", lit("\n")) + 1).cast("long").alias("lines"),
        )
        .filter(col("lines") <= max_lines)
        .mapInArrow(
            _featurize_sample, "draw long, label int, lines long, features binary"
        )
    )
    with materialized(features_df, "line-sample") as features_df:
        # The unpartitioned window is safe: it has at most `max_documents` narrow rows.
        within_budget_df = (
            features_df.groupBy("draw")
            .agg(F.min("lines").alias("lines"))
            .withColumn("lines", F.sum("lines").over(Window.orderBy("lines", "draw")))
            .filter(col("lines") <= max_lines)
        )
        return (
            features_df.join(broadcast(within_budget_df), "draw", "left_semi")
            .groupBy("draw", "label")
            .agg(F.min(struct("lines", "features")).alias("shortest"))
            .select("draw", "label", "shortest.*")
            .toArrow()
            .sort_by("draw")
        )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 4000,
    sample_lines: int = 200_000,
    penalty: float = 0.05,
) -> LineCRF:
    """Fit a line CRF from `labels`, which has a `label` (1 good, 0 bad) for some `doc_id`s.

    Documents are sampled by a hash of their ID, up to `sample_documents` whole documents and
    `sample_lines` total lines, dropping the longest first. Only line features are collected to the
    driver. Blank texts are skipped, and for duplicate IDs the row with the fewest lines is used.

    Lines inherit their document's label, and documents are chained in pairs so that the model also
    sees label transitions. With no labels, every line gets a probability of 0.5.
    """
    sample = _sample_training_data(docs, labels, sample_documents, sample_lines)
    num_features = extract_line_features(pa.array([b""]))[0].shape[1]
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32)
    line_counts = sample["lines"].to_numpy()
    chain_ids = np.repeat(np.arange(len(line_counts)) // 2, line_counts)
    is_good = np.repeat(sample["label"].to_numpy() == 1, line_counts)
    return _fit_crf(
        features.reshape(-1, num_features),
        is_good,
        arrays.run_start_mask(chain_ids),
        penalty,
    )


def score_quality(
    docs: DataFrame, model: LineCRF, output: str = "quality"
) -> DataFrame:
    """Add a struct with the document `score` and each line's probability of being good (`lines`).

    The score is the mean of those probabilities, weighted by visible characters, so null, empty or
    blank text scores 0. Each row is scored in full from its own text, with no shuffle.
    """
    return_type = "struct<score: double, lines: array<double>>"
    quality = arrays.map_text_shards(
        model.rate, text_or_empty(), return_type, _SHARD_BYTES
    )
    return with_expensive_column(docs, output, quality)
