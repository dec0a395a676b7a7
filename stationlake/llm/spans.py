"""Column expressions for arrays of spans: structs with a `start` and an exclusive `end`.

Text positions are zero-based code point offsets. All expressions run in the JVM, and none is
quadratic in the text length or the number of spans.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for every array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)


def total_length(spans: Column) -> Column:
    """Sum the lengths of disjoint spans."""
    return total(transform(spans, lambda span: span["end"] - span["start"]))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. `combine` must be associative.

    Doubles the stride on each pass (Hillis-Steele), because appending to an accumulator array would
    copy it for every element.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(F.size(array) - 1, lit(1))).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with a `value` field.

    `pattern` must not produce empty matches.
    """

    def to_spans(matches: Column) -> Column:
        gaps = when(F.size(matches) > 0, split(text, pattern)).otherwise(matches)
        strides = zip_with(
            F.slice(gaps, 1, F.size(matches)),
            matches,
            lambda gap, value: length(gap) + length(value),
        )
        return zip_with(
            matches,
            prefix_scan(strides, lambda acc, x: acc + x),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), to_spans)


def sort_by(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    """Sort spans by the columns that `key` returns. The sort is stable."""

    def with_sort_keys(span: Column, i: Column) -> Column:
        sort_keys = (
            column.alias(f"key{index}") for index, column in enumerate(key(span))
        )
        return struct(*sort_keys, i.alias("at"), span.alias("span"))

    return sort_array(transform(spans, with_sort_keys))["span"]


def _running_max_by_end(sorted_spans: Column) -> Column:
    return prefix_scan(
        sorted_spans, lambda acc, x: when(x["end"] > acc["end"], x).otherwise(acc)
    )


def _extend_span(first: Column, last: Column) -> Column:
    return first.withField("end", last["end"])


def merge(
    spans: Column, combine: Callable[[Column, Column], Column] = _extend_span
) -> Column:
    """Sort the spans and merge those that overlap or are adjacent.

    `combine` builds each merged span from the span that starts first and the one that ends last.
    """

    def merge_sorted(sorted_spans: Column, running_max: Column) -> Column:
        def index_if_group_start(span: Column, i: Column) -> Column:
            return when((i == 0) | (span["start"] > get(running_max, i - 1)["end"]), i)

        def merge_groups(group_starts: Column) -> Column:
            def merge_group(group_start: Column, i: Column) -> Column:
                group_end = coalesce(get(group_starts, i + 1), F.size(sorted_spans))
                return combine(sorted_spans[group_start], running_max[group_end - 1])

            return transform(group_starts, merge_group)

        return let(
            F.filter(
                transform(sorted_spans, index_if_group_start), lambda i: i.isNotNull()
            ),
            merge_groups,
        )

    return let(
        sort_by(spans, lambda span: [span["start"], -span["end"]]),
        lambda sorted_spans: let(
            _running_max_by_end(sorted_spans),
            lambda running_max: merge_sorted(sorted_spans, running_max),
        ),
    )


def drop_nested_spans(spans: Column, can_drop: Callable[[Column], Column]) -> Column:
    """Drop spans that satisfy `can_drop` and are fully contained in another span."""

    def drop_nested(sorted_spans: Column, running_max: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                ~can_drop(span)
                | (i == 0)
                | (span["end"] > get(running_max, i - 1)["end"])
            )

        return F.filter(sorted_spans, should_keep)

    return let(
        sort_by(spans, lambda span: [span["start"], -span["end"], can_drop(span)]),
        lambda sorted_spans: let(
            _running_max_by_end(sorted_spans),
            lambda running_max: drop_nested(sorted_spans, running_max),
        ),
    )


def with_slicer(
    text: Column, body: Callable[[Callable[..., Column]], Column]
) -> Column:
    """Return `body(slicer)`, where `slicer(start, end)` is `text[start:end]` and `end` is optional.

    Taking a UTF-8 substring scans from the start of the text, so slices come from a fixed-width
    UTF-32 copy instead.
    """

    def bind(utf32: Column) -> Column:
        def slicer(start: Column, end: Column | None = None) -> Column:
            size = length(utf32) if end is None else (end - start) * 4
            part = substring(utf32, start * 4 + 1, size)
            return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        return body(slicer)

    return let(encode(text, "UTF-32"), bind)


def replace_spans(
    slicer: Callable[..., Column],
    spans: Column,
    replacement: Callable[[Column], Column],
) -> Column:
    """Rebuild the text from `slicer`, substituting `replacement(span)` for each span.

    The spans must be sorted and disjoint.
    """

    def previous_end(i: Column) -> Column:
        return coalesce(get(spans, i - 1)["end"], lit(0))

    parts = transform(
        spans,
        lambda span, i: concat(
            slicer(previous_end(i), span["start"]), replacement(span)
        ),
    )
    return concat(array_join(parts, ""), slicer(previous_end(F.size(spans))))


def replace(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each group of overlapping spans in `text` with the `replacement` for its first span."""
    replaced = let(
        merge(spans),
        lambda merged: with_slicer(
            text, lambda slicer: replace_spans(slicer, merged, replacement)
        ),
    )
    return when(F.size(spans) > 0, replaced).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
