"""Validate delivered records and the structure of their source files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    get,
    lit,
    regexp_replace,
    size,
    sort_array,
    transform,
    translate,
    trim,
    when,
)

from stationlake.functions.text import (
    count_fields,
    has_content,
    parse_date,
    split_fields,
    unquote,
)
from stationlake.joins import lookup
from stationlake.schemas import BRONZE, CSV_HEADERS
from stationlake.sources.deliveries import FILE_COLUMNS, Delivery, parse_records
from stationlake.sources.scratch import materialize

REJECTION_REASON = "invalid_or_missing_required_fields"


def prepare_records(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Clean the required date and region fields and add `parsed_date`; other fields stay raw."""
    cleaned = records.withColumns(
        {"data": trim(translate("data", "\t\r\n", "")), "region": trim("region")}
    )
    return cleaned.withColumn("parsed_date", parse_date(col("data"))).select(
        *BRONZE.columns, *extra_cols
    )


def _is_invalid_date() -> Column:
    return col("parsed_date").isNull()


def _is_missing_region() -> Column:
    return coalesce("region", lit("")) == ""


def is_rejected() -> Column:
    """Return whether a prepared record has an invalid date or a missing region. Never null."""
    return _is_invalid_date() | _is_missing_region()


def get_accepted_records(prepared: DataFrame) -> DataFrame:
    """Return the records that have a valid date and a region."""
    return prepared.filter(~is_rejected())


def get_rejected_records(prepared: DataFrame) -> DataFrame:
    """Return the invalid records with a rejection reason and timestamp."""
    return prepared.filter(is_rejected()).withColumns(
        {
            "error_reason": lit(REJECTION_REASON),
            "ingestion_timestamp": current_timestamp(),
        }
    )


def count_outcomes(delivery: Delivery) -> DataFrame:
    """Count input, accepted and rejected records per file; files without records get zeros."""
    counts = (
        prepare_records(delivery.records(), "file_id")
        .groupBy("file_id")
        .agg(
            count("*").alias("input_count"),
            count_if(~is_rejected()).alias("valid_count"),
            count_if(is_rejected()).alias("invalid_count"),
            count_if(_is_invalid_date()).alias("bad_date_count"),
            count_if(_is_missing_region()).alias("bad_region_count"),
        )
    )
    return delivery.files().join(counts, "file_id", "left").drop("file_id").fillna(0)


def _parse_headers(delivery: Delivery) -> DataFrame:
    """Parse each file's header into a `names` array, which is empty if there is no header."""
    text = regexp_replace("header_text", "\\A\ufeff", "")
    names = transform(
        split_fields(text), lambda field: coalesce(unquote(field), lit(""))
    )
    return delivery.headers().select(
        *FILE_COLUMNS, when(has_content(text), names).otherwise(array()).alias("names")
    )


def map_fields_by_header(delivery: Delivery) -> DataFrame:
    """Parse records like `Delivery.records`, but map fields to raw columns by header name.

    Layouts are built only for files with a nonstandard header. Their fields are reordered to the
    standard order before all lines are parsed together, so one pass handles any number of layouts.
    """
    expected = lit(list(CSV_HEADERS))
    positions = transform(
        expected, lambda name: array_position("names", name).cast("int") - 1
    )
    nonstandard_headers = _parse_headers(delivery).filter(col("names") != expected)
    layouts = materialize(
        nonstandard_headers.select("file_id", positions.alias("positions")), "layouts"
    )

    line = col("line_text")
    has_layout = col("positions").isNotNull()
    mapped_fields = [
        get("fields", col("positions")[index]) for index in range(len(CSV_HEADERS))
    ]
    reordered_line = array_join(array(*mapped_fields), ",", null_replacement="")
    return parse_records(
        lookup(
            delivery.record_lines(), layouts, "file_id", "left", spread_by="line_text"
        )
        .withColumn("fields", when(has_layout, split_fields(line)))
        .withColumn("line_text", when(has_layout, reordered_line).otherwise(line))
    )


def check_files(delivery: Delivery) -> DataFrame:
    """Check each file's header against the schema, and record field counts against the header."""
    field_counts = (
        delivery.record_lines()
        .groupBy("file_id", count_fields(col("line_text")).alias("width"))
        .count()
    )
    names = col("names")
    expected = lit(list(CSV_HEADERS))
    unexpected = F.filter(names, lambda name: ~array_contains(expected, name))
    headers = _parse_headers(delivery).select(
        *FILE_COLUMNS,
        when(size(names) == 0, "missing")
        .when(names == expected, "ok")
        .when(sort_array(names) == sort_array(expected), "reordered")
        .otherwise("different")
        .alias("header_status"),
        size(array_except(expected, names)).alias("missing_columns"),
        size(unexpected).alias("extra_columns"),
        size(names).alias("header_width"),
    )

    def count_records_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    field_count_diff = col("width") - col("header_width")
    return (
        headers.join(field_counts, "file_id", "left")
        .groupBy(*FILE_COLUMNS, "header_status", "missing_columns", "extra_columns")
        .agg(
            count_records_if(field_count_diff.isNotNull()).alias("records"),
            count_records_if(field_count_diff < 0).alias("short_records"),
            count_records_if(field_count_diff > 0).alias("long_records"),
        )
        .drop("file_id")
    )
