"""Secret detection in text, using known credential patterns and sliding-window entropy."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    coalesce,
    concat,
    get,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from stationlake.llm import spans
from stationlake.llm.corpus import text_or_empty, with_expensive_column


@dataclass(frozen=True)
class PatternRule:
    """Flags matches of `pattern` whose capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class EntropyRule:
    """Flags runs of `alphabet` in which any `window` reaches `min_bits` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """Regex matching runs of at least `window` characters from the alphabet."""
        char_class = "".join(
            rf"\x{{{ord(character):x}}}" for character in self.alphabet
        )
        return f"[{char_class}]{{{self.window},}}+"


PATTERN_RULES = (
    PatternRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    PatternRule("access", "AKIA[A-Z0-9]{16,}+"),
    PatternRule("hex", "[0-9a-f]{24,}+"),
)

# A random 20-character string has about 3.35 bits of entropy per character in hex, 4.05 in base64,
# 3.8 in base32 and 3.85 in single-case alphanumerics. If several rules flag the same run, the first
# one determines its kind.
ENTROPY_RULES = (
    EntropyRule("hex_entropy", string.hexdigits, window=20, min_bits=3.0),
    EntropyRule(
        "base64_entropy",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=3.8,
    ),
    EntropyRule(
        "base32_entropy", string.ascii_uppercase + "234567", window=20, min_bits=3.35
    ),
    EntropyRule(
        "lower_entropy", string.ascii_lowercase + string.digits, window=20, min_bits=3.4
    ),
    EntropyRule(
        "upper_entropy", string.ascii_uppercase + string.digits, window=20, min_bits=3.4
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    # Plain numbers and UUIDs.
    r"^[0-9_/+-]*+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Words, identifiers and paths, with at most a short number after a word.
    r"^[_/+-]*+(?:(?:[A-Z]?[a-z]{2,}+|(?:[A-Z]++|[a-z]?[0-9]{1,4}|[a-z])(?![^_/+-]))[_/+-]*+)++$",
    # Alphabets, placeholders and integrity digests.
    r"(?i)abcdefgh|01234567|example|placeholder|changeme|xxxxx",
    r"^sha(1|256|384|512)-",
)


def max_window_entropy(value: Column, rule: EntropyRule) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all full windows of `value`.

    For character counts c in a window of size w, the entropy is log2(w) - sum(c log2 c) / w. Each
    step of the window changes at most two counts, so the sum is updated incrementally.
    """
    window = rule.window
    terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    term_deltas = lit([next_term - term for term, next_term in zip(terms, terms[1:])])

    def make_state(counts: Column, weight: Column, min_weight: Column) -> Column:
        return struct(
            counts.alias("counts"), weight.alias("weight"), min_weight.alias("lowest")
        )

    def min_window_weight(codes: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            counts = state["counts"]
            incoming = codes[i]
            outgoing = coalesce(get(codes, i - window), lit(-1))
            decrement = when(
                outgoing >= 0, term_deltas[counts[outgoing] - 1]
            ).otherwise(0.0)
            delta = when(incoming == outgoing, 0.0).otherwise(
                term_deltas[counts[incoming]] - decrement
            )
            weight = state["weight"] + delta
            new_counts = transform(
                counts,
                lambda n, code: n
                + (code == incoming).cast("int")
                - (code == outgoing).cast("int"),
            )
            return make_state(
                new_counts,
                weight,
                least(state["lowest"], when(i >= window - 1, weight)),
            )

        zero_counts = array_repeat(lit(0), len(rule.alphabet))
        initial = make_state(zero_counts, lit(0.0), lit(None).cast("double"))
        return aggregate(sequence(lit(0), size(codes) - 1), initial, slide_window)[
            "lowest"
        ]

    codes = transform(
        split(value, ""), lambda char: instr(lit(rule.alphabet), char) - 1
    )
    return F.round(math.log2(window) - spans.let(codes, min_window_weight) / window, 6)


def _make_finding(kind: str, span: Column, entropy: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        span["start"].alias("start"),
        span["end"].alias("end"),
        entropy.cast("double").alias("bits"),
    )


def _find_by_pattern(text: Column, rule: PatternRule) -> Column:
    def meets_min_length(span: Column) -> Column:
        secret = regexp_extract(span["value"], rule.pattern, rule.group)
        return length(secret) >= rule.min_length

    matches = F.filter(spans.find_matches(text, rule.pattern), meets_min_length)
    return transform(matches, lambda span: _make_finding(rule.kind, span, lit(None)))


def _find_by_entropy(
    text: Column, rule: EntropyRule, allow_list: Sequence[str]
) -> Column:
    candidates = spans.find_matches(text, rule.pattern)
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda span: ~span["value"].rlike(allow_pattern)
        )
    scored = transform(
        candidates,
        lambda span: _make_finding(
            rule.kind, span, max_window_entropy(span["value"], rule)
        ),
    )
    return F.filter(scored, lambda finding: finding["bits"] >= rule.min_bits)


def find_secrets(
    docs: DataFrame,
    pattern_rules: Sequence[PatternRule] = PATTERN_RULES,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
    output: str = "secrets",
) -> DataFrame:
    """Add a column of secret spans (`kind`, `start`, `end`, `bits`), sorted by start, then rule order.

    Every pattern rule match is reported, with null `bits`. An entropy rule reports an entire run
    if its `max_window_entropy` reaches the threshold, it matches no `allow_list` pattern, and it
    is not contained in another span.

    Null or empty text yields no spans. Each row is scanned independently and in full, with no
    shuffle.
    """
    text = text_or_empty()
    kinds = lit([rule.kind for rule in (*pattern_rules, *entropy_rules)])
    findings = concat(
        *(_find_by_pattern(text, rule) for rule in pattern_rules),
        *(_find_by_entropy(text, rule, allow_list) for rule in entropy_rules),
    )
    findings = spans.drop_nested_spans(findings, lambda span: span["bits"].isNotNull())
    findings = spans.sort_by(
        findings, lambda span: [span["start"], array_position(kinds, span["kind"])]
    )
    return with_expensive_column(docs, output, findings)
