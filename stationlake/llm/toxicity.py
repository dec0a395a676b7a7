"""Detect toxic passages as maximal-scoring segments of token log-odds.

Segments are found with the Ruzzo-Tompa algorithm (1999) and tested for significance following
Karlin and Altschul (1993): in n clean tokens, K n exp(-lambda s) segments are expected to reach a
score s. A long document therefore needs a higher-scoring passage than a short one, but surrounding
clean text never dilutes a passage's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    arrow_udf,
    col,
    collect_list,
    exp,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from stationlake.joins import broadcast_if_small, anti_join
from stationlake.llm import spans
from stationlake.llm.copies import find_near_duplicates
from stationlake.llm.corpus import text_or_empty, with_expensive_column
from stationlake.llm.fitting import sigmoid, minimize
from stationlake.sources.scratch import materialize, materialized

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Number of token hash buckets. Bounds the lexicon size regardless of corpus size.
_HASH_BUCKETS = 1 << 24
# Tokens with equal counts share a lexicon entry, salted into this many parts to limit its size.
_ENTRY_PARTS = 16
# Added to every score, and the default for unseen tokens. Fifty cancel one unit of log-odds.
_NEUTRAL_SCORE = -0.02
# Candidate lifts: how many times more likely a toxicity indicator is to occur in toxic text.
_LIFTS = (5, 25, 125)
# Minimum segment score included in the tail used to fit the extreme-value distribution.
_TAIL_THRESHOLD = 1.0
# Evidence is capped here, where the prediction is already effectively certain.
_MAX_EVIDENCE = 100.0
# Score table rows: 0 leaves out one clean document, 1 leaves out one toxic document, 2 uses all.
_COMPLETE = 2


def find_maximal_segments(
    positions: Iterable[int], scores: Iterable[float]
) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (start, end, score), in time linear in the scores.

    `positions` must be ascending. Tokens at any other position get the neutral score.
    """
    # Each entry is (start, end, cumulative score at start, cumulative score at end, index of the
    # nearest earlier entry with a lower cumulative score at its start).
    stack: list[tuple[int, int, float, float, int]] = []
    cumulative, offset = 0.0, 0
    for position, score in zip(positions, scores, strict=True):
        start, low = position, cumulative + (position - offset) * _NEUTRAL_SCORE
        cumulative, offset = low + score, position + 1
        if score <= 0:
            continue
        lower_idx = len(stack) - 1
        while lower_idx >= 0 and stack[lower_idx][2] >= low:
            lower_idx = stack[lower_idx][4]
        while lower_idx >= 0 and stack[lower_idx][3] < cumulative:
            merge_idx = lower_idx
            start, _, low, _, lower_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((start, offset, low, cumulative, lower_idx))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def _hash_tokens() -> Column:
    words = regexp_extract_all(text_or_empty(), lit(_TOKEN_PATTERN), 0)
    return transform(words, lambda word: pmod(F.hash(lower(word)), lit(_HASH_BUCKETS)))


def _score_segments(tokens: Column, lexicon: Broadcast, score_row: Column) -> Column:
    """Apply `find_maximal_segments` to each token array, using the lexicon's `score_row`."""

    def find_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
        # Every segment starts and ends with a positive score.
        positive = np.flatnonzero(scores > 0)
        start, end = (positive[0], positive[-1] + 1) if len(positive) else (0, 0)
        return find_maximal_segments(range(start, end), scores[start:end].tolist())

    def score_batch(token_arrays: pa.Array, score_rows: pa.Array) -> pa.Array:
        token_ids, sizes, score_table = lexicon.value
        entry_ids = np.zeros(_HASH_BUCKETS, np.min_scalar_type(len(sizes)))
        entry_ids[token_ids] = np.repeat(
            np.arange(1, len(sizes) + 1, dtype=entry_ids.dtype), sizes
        )
        segments = [
            find_segments(score_table[row][entry_ids[doc_tokens.values.to_numpy()]])
            for doc_tokens, row in zip(
                token_arrays, score_rows.to_pylist(), strict=True
            )
        ]
        segment_type = pa.struct(
            {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
        )
        return pa.array(segments, pa.list_(segment_type))

    return arrow_udf(score_batch, "array<struct<start: int, end: int, score: double>>")(
        tokens, score_row
    )


@dataclass(frozen=True)
class ExtremeValueModel:
    """Null distribution of segment scores in clean text.

    `rate` is the number of tail segments per token and `decay` is the tail's exponential decay rate.
    """

    rate: float
    decay: float

    def p_value(self, score: Column, token_count: Column) -> Column:
        """Return the probability that clean text of this length has a segment reaching `score`."""
        return -expm1(
            -self.rate * token_count * exp(-self.decay * (score - _TAIL_THRESHOLD))
        )

    def evidence(
        self, segments: Column, token_count: Column, significance: float
    ) -> Column:
        """Sum the surprisal (-log p) of significant segments, falling back to the best segment's."""

        def surprisal(segment: Column) -> Column:
            p_value = self.p_value(segment["score"], token_count)
            return -log(greatest(p_value, lit(math.exp(-_MAX_EVIDENCE))))

        def combine(surprisals: Column) -> Column:
            significant = F.filter(surprisals, lambda x: x >= -math.log(significance))
            total = aggregate(significant, lit(0.0), lambda acc, x: acc + x)
            return least(greatest(total, array_max(surprisals)), lit(_MAX_EVIDENCE))

        return spans.let(transform(segments, surprisal), combine)


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, their extreme-value model, and a linear calibration of evidence to log-odds."""

    lexicon: Broadcast
    extremes: ExtremeValueModel
    significance: float
    slope: float
    intercept: float


def _distinct_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a hash `key`, the `label` and the `tokens` of each distinct (label, text) pair."""
    key = xxhash64("label", text_or_empty())
    return (
        docs.select("doc_id", "text")
        .join(
            broadcast_if_small(materialize(labels.select("doc_id", "label"), "labels")),
            "doc_id",
        )
        .select(
            key.alias("key"), col("label").cast("int"), _hash_tokens().alias("tokens")
        )
        .dropDuplicates(["key"])
    )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `label` and `tokens` after removing exact and verified near duplicates per label.

    Without deduplication, every rare word in a heavily duplicated toxic text would score as toxic.
    """
    texts = materialize(_distinct_labelled_texts(docs, labels), "examples")
    return anti_join(texts, find_near_duplicates(texts, "label"), ["key"]).select(
        "label", "tokens"
    )


def _fit_lexicon(examples: DataFrame, prior: float, indicator_rate: float) -> Broadcast:
    """Score each token from its document frequency in toxic and clean examples.

    The broadcast lexicon holds the token ids ordered by entry, the size of each entry, and a score
    table with one column per entry. Column 0 is reserved for unseen tokens.
    """
    counts = (
        examples.select("label", explode(array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )
    toxic, clean = col("toxic"), col("clean")
    with materialized(counts, "token-counts") as counts:
        total_toxic, total_clean = counts.select(F.sum(toxic), F.sum(clean)).first()
        base_odds = ((total_toxic or 0) + 1) / ((total_clean or 0) + 1)
        base_rate = base_odds / (1 + base_odds)

        def score(toxic: Column, clean: Column) -> Column:
            log_odds = log(
                (toxic + prior * base_rate)
                / (clean + prior * (1 - base_rate))
                / base_odds
            )
            likelihoods = (
                exp(
                    toxic * math.log(lift)
                    - (toxic + clean) * math.log1p(base_rate * (lift - 1))
                )
                for lift in _LIFTS
            )
            posterior = 1 - 1 / (1 + indicator_rate * sum(likelihoods) / len(_LIFTS))
            return (
                when(log_odds > 0, posterior * log_odds).otherwise(log_odds)
                + _NEUTRAL_SCORE
            )

        score_rows = array(
            score(toxic, greatest(clean - 1, lit(0))),
            score(greatest(toxic - 1, lit(0)), clean),
            score(toxic, clean),
        )
        entries = counts.groupBy(toxic, clean, col("token") % _ENTRY_PARTS)
        entries = entries.agg(collect_list("token").alias("tokens"))
        lexicon = entries.select("tokens", score_rows.alias("rows")).toArrow()
    token_ids = pc.list_flatten(lexicon["tokens"]).to_numpy()
    sizes = pc.list_value_length(lexicon["tokens"]).to_numpy()
    score_table = (
        np.append([_NEUTRAL_SCORE] * 3, pc.list_flatten(lexicon["rows"]).to_numpy())
        .reshape(-1, 3)
        .T
    )
    return examples.sparkSession.sparkContext.broadcast((token_ids, sizes, score_table))


def _fit_extreme_values(segments_df: DataFrame) -> ExtremeValueModel:
    """Fit the tail of the clean examples' segment scores. A pseudocount keeps the fit finite."""
    tail = F.filter("segments.score", lambda score: score >= _TAIL_THRESHOLD)
    excess = aggregate(tail, lit(0.0), lambda acc, score: acc + score - _TAIL_THRESHOLD)
    sums = (F.sum("tokens"), F.sum(size(tail)), F.sum(excess.cast("decimal(28, 6)")))
    clean_df = segments_df.filter(col("label") == 0)
    token_count, tail_count, excess = (
        float(value or 0) + 1 for value in clean_df.select(*sums).first()
    )
    return ExtremeValueModel(rate=tail_count / token_count, decay=tail_count / excess)


def _fit_calibration(segments_df: DataFrame, evidence: Column) -> tuple[float, float]:
    """Fit a logistic regression of the label on the evidence, using a bounded-size histogram."""
    bins = segments_df.groupBy(F.round(evidence, 1).alias("evidence"), "label").count()
    values, labels, weights = np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    inputs = np.column_stack([values, np.ones_like(values)])

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = inputs @ coefs
        loss = (
            weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + 0.05 * coefs @ coefs
        )
        return loss, weights * (sigmoid(log_odds) - labels) @ inputs + 0.1 * coefs

    return tuple(minimize(loss_and_gradient, np.zeros(2)).tolist())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float = 4.0,
    indicator_rate: float = 0.001,
    significance: float = 0.01,
) -> ToxicityModel:
    """Train on all documents whose `doc_id` has a `label`: 1 for toxic, 0 for clean.

    A token's score is its log-odds ratio under a Dirichlet prior of `prior` documents per token.
    Negative log-odds are used as is. Most words in a toxic document are harmless, so positive
    log-odds are multiplied by the posterior probability that the token indicates toxicity.
    `indicator_rate` is the prior fraction of tokens that do.

    Calibration uses leave-one-out scores. With no labels, every text gets a probability of 0.5.
    """
    examples = _build_training_examples(docs, labels)
    lexicon = _fit_lexicon(examples, prior, indicator_rate)
    segments = _score_segments(col("tokens"), lexicon, col("label")).alias("segments")
    segments_df = examples.select("label", size("tokens").alias("tokens"), segments)
    segments_df = materialize(segments_df, "segments")
    extremes = _fit_extreme_values(segments_df)
    evidence = extremes.evidence(col("segments"), col("tokens"), significance)
    return ToxicityModel(
        lexicon, extremes, significance, *_fit_calibration(segments_df, evidence)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a struct column with the toxicity probability (`score`) and the significant `passages`.

    Each passage has `start` and `end` offsets in code points, `log_odds` and `p_value`. Null or
    empty text has no passages and gets the baseline score of text without any. Each row is scored
    in full from its own text, so no shuffle is needed.
    """
    prev_result = col(output_col)
    segments = _score_segments(prev_result, model.lexicon, lit(_COMPLETE))
    segmented = struct(size(prev_result).alias("tokens"), segments.alias("segments"))

    def p_value(segment: Column) -> Column:
        return model.extremes.p_value(segment["score"], prev_result["tokens"])

    def build_passage(segment: Column, word_spans: Column) -> Column:
        return struct(
            word_spans[segment["start"]]["start"].alias("start"),
            word_spans[segment["end"] - 1]["end"].alias("end"),
            segment["score"].alias("log_odds"),
            p_value(segment).alias("p_value"),
        )

    def build_passages(significant: Column) -> Column:
        text = when(size(significant) > 0, text_or_empty()).otherwise("")
        return spans.let(
            spans.find_matches(text, _TOKEN_PATTERN),
            lambda word_spans: transform(
                significant, lambda segment: build_passage(segment, word_spans)
            ),
        )

    significant = F.filter(
        prev_result["segments"], lambda segment: p_value(segment) <= model.significance
    )
    evidence = model.extremes.evidence(
        prev_result["segments"], prev_result["tokens"], model.significance
    )
    scored = struct(
        (1 / (1 + exp(-model.slope * evidence - model.intercept))).alias("score"),
        spans.let(significant, build_passages).alias("passages"),
    )
    for result in (_hash_tokens(), segmented, scored):
        docs = with_expensive_column(docs, output_col, result)
    return docs
