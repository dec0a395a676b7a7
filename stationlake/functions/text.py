"""Parsers for raw numbers, dates and CSV fields. Malformed input yields null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    url_decode,
    url_encode,
    when,
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_YEAR_FIRST_PATTERN = r"\A([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})(?:T[0:]*)?\z"
_DAY_FIRST_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

# Matches the rest of a quoted CSV field after its opening quote; "" is an escaped quote.
_QUOTED_TAIL_PATTERN = r'[^"]*+(?:""[^"]*+)*+"'
_FIELD_AND_COMMA_PATTERN = rf'("{_QUOTED_TAIL_PATTERN}|[^,]*+),'
_QUOTED_FIELD_PATTERN = rf'"(?<![^,]"){_QUOTED_TAIL_PATTERN}(?![^,])'


def parse_number(text: Column) -> Column:
    """Parse a numeric string such as ' +10.0', '.2' or '4e-1' as a double."""
    return text.try_cast("double")


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null unless it is a valid calendar date."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_loose_date(text: Column) -> Column:
    """Like `parse_date`, but also accept 2025-3-1, 2025/03/01, 2025-03-01T00 and 01/03/2025."""
    year_first = regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1")
    year, month, day = (
        regexp_extract(year_first, _YEAR_FIRST_PATTERN, group) for group in (1, 2, 3)
    )
    return parse_date(concat_ws("-", year, lpad(month, 2, "0"), lpad(day, 2, "0")))


def fold_case(text: Column) -> Column:
    """Trim and lowercase a string for case-insensitive name comparison."""
    return lower(trim(text))


def has_content(line: Column) -> Column:
    """Check whether a line contains any character other than ASCII whitespace."""
    return line.rlike(r"\S")


def split_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields, preserving their quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1)


def count_fields(line: Column) -> Column:
    """Count the fields `split_fields` would return, without the cost of extracting them."""
    stripped_line = regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
    return (
        octet_length(stripped_line) - octet_length(replace(stripped_line, lit(","))) + 1
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from `split_fields`, returning null if it is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"') & field.endswith('"'), unescaped)
        .otherwise(field)
    )


def build_file_uri(directory: str, file_name: Column) -> Column:
    """Build the URI of a file in `directory`, trimming and percent-encoding its name."""
    encoded_name = replace(url_encode(trim(file_name)), lit("+"), lit("%20"))
    return concat(lit(f"{directory}/"), encoded_name)


def decode_path(segment: Column) -> Column:
    """Percent-decode a URI path segment, preserving literal plus signs."""
    return url_decode(replace(segment, lit("+"), lit("%2B")))
