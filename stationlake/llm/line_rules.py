"""Rule-based quality checks for within-document repetition and per-host boilerplate lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from stationlake.joins import lookup
from stationlake.llm.corpus import (
    join_lookup,
    get_shuffle_partitions,
    text_or_empty,
    with_expensive_column,
)
from stationlake.llm.spans import let, total
from stationlake.sources.scratch import materialize, materialized

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for flagging boilerplate lines and documents with too little other content.

    A line is boilerplate if it appears in more than `max_documents` of a host's documents, or in at
    least `min_documents` that make up more than `max_share` of them. A document with boilerplate is
    flagged as `depleted` if removing it leaves fewer than `min_letters_left` letters, or less than
    `min_share_left` of the original letters.
    """

    max_documents: int = 100
    min_documents: int = 5
    max_share: float = 0.02
    min_letters_left: int = 100
    min_share_left: float = 0.2


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by a repeated trigram, given the sorted trigram `windows`."""

    def is_equal(left: Column, right: Column) -> Column:
        return (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )

    repeated = F.filter(
        windows,
        lambda x, i: is_equal(x, get(windows, i - 1))
        | is_equal(x, get(windows, i + 1)),
    )

    def count_covered_words(starts: Column) -> Column:
        return transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(3))
        )

    return total(let(sort_array(repeated["start"]), count_covered_words))


def compute_text_stats(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    output: str = "measures",
) -> DataFrame:
    """Add a struct of per-document text statistics. All counts are 0 for null or empty text.

    - `n_words`, `word_chars`: words, split on ASCII whitespace, and their length in code points.
    - `n_symbols`: occurrences of the characters `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once.
    - `failed`: the text has under `min_words` words, or over `max_repeat_percent` repeated words.
    """
    text, prev_step = text_or_empty(), col(output)
    num_windows = greatest(size(prev_step) - 2, lit(0))
    starts = F.slice(sequence(lit(0), num_windows), 1, num_windows)
    windows = arrays_zip(
        *(
            F.slice(prev_step, pos, num_windows).alias(name)
            for pos, name in enumerate("abc", 1)
        ),
        starts.alias("start"),
    )
    sorted_windows = struct(
        size(prev_step).alias("n_words"),
        length(array_join(prev_step, "")).alias("word_chars"),
        sort_array(windows).alias("windows"),
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    counts = {
        "n_words": prev_step["n_words"],
        "word_chars": prev_step["word_chars"],
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": let(prev_step["windows"], _count_repeated_words),
    }
    failed = (prev_step["n_words"] < min_words) | (
        100 * prev_step["n_repeat_words"] > max_repeat_percent * prev_step["n_words"]
    )
    # Use separate steps so the sort runs with codegen, which is not applied inside lambdas.
    for expr in (
        regexp_extract_all(text, lit(_WORD_PATTERN), 0),
        sorted_windows,
        struct(*(value.cast("long").alias(name) for name, value in counts.items())),
    ):
        docs = with_expensive_column(docs, output, expr)
    return docs.withColumn(output, prev_step.withField("failed", failed))


def normalize_line(line: Column) -> Column:
    """Lowercase a line, keep only letters and digits, and replace each run of digits with 0."""
    return regexp_replace(
        regexp_replace(lower(line), r"[^\p{L}0-9]+", ""), "[0-9]+", "0"
    )


def _document_key(host: str) -> Column:
    return struct("doc_id", xxhash64(host, text_or_empty()).alias("digest"))


def _explode_lines(docs: DataFrame, host: str) -> DataFrame:
    """Explode documents into one row per line that contains a letter or digit.

    Each row has the line's `number`, hash (`line`) and normalized `length`, plus the document's
    `key`, `host` hash and total normalized length (`whole`).
    """
    keyed = docs.select(
        _document_key(host).alias("key"), xxhash64(host).alias("host"), "text"
    )
    normalized = with_expensive_column(
        keyed, "text", transform(split(text_or_empty(), "\n"), normalize_line)
    )
    return (
        normalized.withColumn("whole", length(array_join("text", "")))
        .select("key", "host", "whole", posexplode("text").alias("number", "line"))
        .filter(col("line") != "")
        .withColumns({"length": length("line"), "line": xxhash64("line")})
    )


def _find_frequent_lines(
    lines: DataFrame, host_sizes: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """Return all occurrences of lines whose document frequency exceeds `limits`.

    The aggregation and the semi join are salted with one salt value per shuffle partition, so a
    line that appears in all of a host's documents does not cause skew.
    """
    salted_key = ["host", "line", "salt"]
    salted = lines.withColumn(
        "salt", pmod(xxhash64("key"), lit(get_shuffle_partitions(lines)))
    )
    doc_count = col("documents")
    candidates = (
        salted.groupBy(*salted_key)
        .agg(count_distinct("key").alias("documents"))
        .withColumn(
            "documents", F.sum(doc_count).over(Window.partitionBy("host", "line"))
        )
        .filter(doc_count >= min(limits.min_documents, limits.max_documents + 1))
    )
    with materialized(candidates, "shared-lines") as candidates:
        frequent = lookup(
            candidates, host_sizes, "host", "inner", spread_by="line"
        ).filter(
            (doc_count > limits.max_documents)
            | (doc_count > limits.max_share * col("size"))
        )
        frequent = materialize(frequent.select(*salted_key), "frequent-lines")
    return salted.join(frequent, salted_key, "left_semi")


def find_boilerplate(
    docs: DataFrame,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
    output: str = "boilerplate",
    onto: DataFrame | None = None,
) -> DataFrame:
    """Add a struct with the zero-based boilerplate line numbers (`lines`) and a `depleted` flag.

    Lines are compared after `normalize_line`, and those without letters or digits are always kept.
    Rows with the same id, host and text count as one document, with null-safe equality on id and
    host. Null or empty text has no boilerplate and is not depleted. Lines are shuffled only as
    hashes.

    `docs` is scanned twice. If the same rows have expensive columns, such as those added by
    `compute_text_stats`, pass that DataFrame as `onto`. It is scanned once and receives the result.
    """
    removed = sort_array(collect_set(struct("number", "length")))
    min_length = greatest(
        lit(limits.min_letters_left), limits.min_share_left * col("whole")
    )
    summary = struct(
        removed["number"].alias("lines"),
        (col("whole") - total(removed["length"]) < min_length).alias("depleted"),
    )
    with materialized(_explode_lines(docs, host), "lines") as lines:
        host_sizes = lines.groupBy("host").agg(count_distinct("key").alias("size"))
        frequent = _find_frequent_lines(lines, materialize(host_sizes, "hosts"), limits)
        summaries = (
            frequent.groupBy("key", "whole").agg(summary.alias("value")).drop("whole")
        )
        summaries = materialize(summaries, "boilerplate")
    empty_summary = struct(
        array().cast("array<int>").alias("lines"), lit(False).alias("depleted")
    )
    joined = join_lookup(docs, _document_key(host), summaries, output, onto)
    return joined.withColumn(output, coalesce(output, empty_summary))


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from `text`, preserving nulls. `line_numbers` must be ascending."""

    def get_remaining_lines(lines: Column) -> Column:
        def slice_before(line_number: Column, i: Column) -> Column:
            start = coalesce(get(line_numbers, i - 1) + 1, lit(0))
            return F.slice(lines, start + 1, line_number - start)

        return flatten(transform(array_append(line_numbers, size(lines)), slice_before))

    return array_join(let(split(text, "\n"), get_remaining_lines), "\n")
