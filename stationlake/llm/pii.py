"""PII detection using regex matching, checksum validation and context-based scoring."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    forall,
    format_string,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from stationlake.llm import spans
from stationlake.llm.corpus import text_or_empty, with_expensive_column

_CONTEXT_BONUS = 0.3
_CONTEXT_PENALTY = 0.25

# Context words suggesting that a nearby number is not PII.
_NON_PII_WORDS = "version|release|build|order|invoice|serial|part|tracking|isbn|sku"
# Context words suggesting a payment card or phone number.
_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|carte|karte|tarjeta"
_PHONE_WORDS = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"


@dataclass(frozen=True)
class Recognizer:
    """The pattern, validator and scoring settings for one `kind` of PII."""

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context_words: str
    # Body of a regex character class used as a prefilter. Every match must contain one of these.
    needs: str = "0-9"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _always_valid(_: Column) -> Column:
    return lit(True)


def is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn check."""

    def passes_luhn(digits: Column) -> Column:
        def luhn_term(digit: Column, index: Column) -> Column:
            weighted = digit.cast("int") * (1 + index % 2)
            return when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = spans.total(transform(split(reverse(digits), ""), luhn_term))
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return spans.let(_extract_digits(value), passes_luhn)


def is_iban(value: Column) -> Column:
    """Check that the value has 15 to 34 alphanumeric characters and passes the mod-97 check."""

    def update_remainder(acc: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (acc * when(number > 9, 100).otherwise(10) + number) % 97

    compact = replace(value, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(compact).between(15, 34) & (remainder == 1)


def is_ip_address(value: Column) -> Column:
    """Check that every octet is an integer no greater than 255."""
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(value: Column) -> Column:
    """Check that the value has 9 to 15 digits, as expected of an international number."""
    return length(_extract_digits(value)).between(9, 15)


def is_social_security_number(value: Column) -> Column:
    """Check that the area, group and serial numbers are in valid SSN ranges."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


# Possessive quantifiers avoid recursion in Java's regex engine, and the lookbehinds avoid retrying
# at every position of a long run that has already failed. Neither changes what is matched.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        0.9,
        "mail|email|contact|correo|courriel",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        is_ip_address,
        0.8,
        "ip|address|host|server|client",
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", is_card_number, 0.8, _CARD_WORDS),
    Recognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number, 0.8, _PHONE_WORDS),
)

# The first two find card or phone numbers that the core patterns merge with adjacent digits.
# The last two match formats so common that they need a context word to reach the default threshold.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "embedded_card",
        r"[2-6](?<![0-9A-Za-z].)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9A-Za-z])",
        is_card_number,
        0.6,
        _CARD_WORDS,
    ),
    Recognizer(
        "area_code_phone",
        r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])",
        _always_valid,
        0.6,
        _PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![0-9A-Za-z].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        is_iban,
        0.8,
        "iban|account|bank|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        is_social_security_number,
        0.3,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"[0-9](?<![0-9].)[0-9]{2,4}[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
        _always_valid,
        0.3,
        _PHONE_WORDS,
    ),
)


def _find_validated_spans(
    text: Column, recognizer: Recognizer, context_chars: int
) -> Column:
    """Return the validated, scored spans for one recognizer."""

    def contains_word(context: Column, words: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    def compute_score(context: Column) -> Column:
        bonus = _CONTEXT_BONUS * contains_word(context, recognizer.context_words)
        penalty = _CONTEXT_PENALTY * contains_word(context, _NON_PII_WORDS)
        return F.round(least(recognizer.score + bonus - penalty, lit(1.0)), 2)

    def score_span(span: Column, slicer: Callable[..., Column]) -> Column:
        start, end = span["start"], span["end"]
        left_context = slicer(greatest(start - context_chars, lit(0)), start)
        context = concat_ws(" ", left_context, slicer(end, end + context_chars))
        return struct(
            lit(recognizer.kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            spans.let(context, compute_score).alias("score"),
        )

    def score_spans(matches: Column) -> Column:
        scored = spans.with_slicer(
            text,
            lambda slicer: transform(matches, lambda span: score_span(span, slicer)),
        )
        return when(size(matches) > 0, scored).otherwise(array())

    candidates = spans.find_matches(text, recognizer.pattern)
    return spans.let(
        F.filter(candidates, lambda span: recognizer.confirm(span["value"])),
        score_spans,
    )


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = CORE_RECOGNIZERS + EXTRA_RECOGNIZERS,
    min_score: float = 0.5,
    context_chars: int = 40,
    output: str = "personal_data",
) -> DataFrame:
    """Add a column of PII spans (`kind`, `start`, `end`, `score`), sorted by recognizer and start.

    A validated match starts at its recognizer's base score. A context word within `context_chars`
    raises it, and a word like "version" or "invoice" lowers it. Spans below `min_score` are dropped;
    core spans always pass the default. Non-core spans nested in another span are also dropped.

    Null or empty text has no spans. Each row is scanned in full and independently, with no shuffle.
    """
    text = text_or_empty()
    kinds = lit([recognizer.kind for recognizer in recognizers])
    pii_spans = concat(
        *(
            _find_validated_spans(text, recognizer, context_chars)
            for recognizer in recognizers
        )
    )
    pii_spans = spans.drop_nested_spans(
        F.filter(pii_spans, lambda span: span["score"] >= min_score),
        lambda span: ~span["kind"].isin(
            [recognizer.kind for recognizer in CORE_RECOGNIZERS]
        ),
    )
    pii_spans = spans.sort_by(
        pii_spans, lambda span: [array_position(kinds, span["kind"]), span["start"]]
    )
    prefilter_chars = "".join(sorted({recognizer.needs for recognizer in recognizers}))
    return with_expensive_column(
        docs,
        output,
        when(text.rlike(f"[{prefilter_chars}]"), pii_spans).otherwise(array()),
    )


def redact(text: Column, pii_spans: Column) -> Column:
    """Replace each span in `text` with a tag such as `[EMAIL]`. Null text stays null."""
    return spans.replace(
        text, pii_spans, lambda span: format_string("[%s]", upper(span["kind"]))
    )
