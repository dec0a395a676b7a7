"""Readers for delivered CSV files, stored in a directory or archived line by line in Parquet.

Both sources are read as lines and then parsed the same way: line 1 is the header, blank lines are
skipped, and all remaining lines are records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat,
    from_csv,
    inline,
    lit,
    octet_length,
    replace,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from stationlake.functions.text import (
    decode_path,
    has_content,
    build_file_uri,
    split_fields,
    unquote,
)
from stationlake.schemas import CSV_LINES, RAW_RECORD

# The file's unique identifier and the source name recorded on its rows for lineage.
FILE_COLUMNS = ("file_id", "source_file")

# A line of up to this many bytes cannot exceed the CSV parser's `maxColumns` limit.
_MAX_SHORT_LINE_LENGTH = 4096
# RFC 4180 quoting. Lines with too few or too many fields are still parsed as records.
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "maxColumns": str(_MAX_SHORT_LINE_LENGTH + 2),
}


def _drop_extra_fields(line: Column) -> Column:
    """Truncate a line to the number of fields in `RAW_RECORD` and requote each field."""

    def requote(field: Column) -> Column:
        quote = lit('"')
        return concat(quote, replace(unquote(field), quote, lit('""')), quote)

    fields = F.slice(split_fields(line), 1, len(RAW_RECORD.columns))
    return array_join(transform(fields, requote), ",", null_replacement="")


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into the raw columns, regardless of line length."""
    line = col("line_text")
    line = when(
        octet_length(line) > _MAX_SHORT_LINE_LENGTH, _drop_extra_fields(line)
    ).otherwise(line)
    # Use a generator so downstream filters do not reparse the line for each field they reference.
    fields = inline(array(from_csv(line, RAW_RECORD.schema.toDDL(), _CSV_OPTIONS)))
    return lines.select(fields, *FILE_COLUMNS)


class Delivery:
    """A set of CSV files. Every method returns a DataFrame that includes `FILE_COLUMNS`.

    `lines` must contain `FILE_COLUMNS`, `is_first` and `line_text`. `files` must contain
    `FILE_COLUMNS` for every file and may have duplicates.
    """

    def __init__(self, lines: DataFrame, files: DataFrame | None = None) -> None:
        self._lines = lines
        self._files = lines if files is None else files

    def files(self) -> DataFrame:
        """Return one row per file, including files with no records."""
        return self._files.select(*FILE_COLUMNS).distinct()

    def record_lines(self) -> DataFrame:
        """Return one row per record, with the unparsed line in `line_text`."""
        is_record = ~col("is_first") & has_content(col("line_text"))
        return self._lines.filter(is_record).select(*FILE_COLUMNS, "line_text")

    def records(self) -> DataFrame:
        """Return one row per record, with fields mapped to the raw columns by position."""
        return parse_records(self.record_lines())

    def headers(self) -> DataFrame:
        """Return one row per file, with its header line in `header_text` (null if missing)."""
        is_header = col("is_first") & has_content(col("line_text"))
        headers_df = self._lines.filter(is_header).select(
            "file_id", col("line_text").alias("header_text")
        )
        return self.files().join(headers_df, "file_id", "left")


def _is_first_in_block(path: Column, block_start: Column) -> Column:
    """Flag the first line that a task reads from each file block.

    Spark provides no line numbers for text files, and a window function would require a shuffle.
    Instead, an Arrow UDF compares each line's block hash with the previous one, so only the hash
    leaves the JVM.
    """

    def flag_block_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = None
        for batch in filter(len, batches):
            hashes = batch.to_numpy()
            yield pa.array(
                np.append(hashes[0] != previous_hash, hashes[1:] != hashes[:-1])
            )
            previous_hash = hashes[-1]

    return arrow_udf(flag_block_starts, "boolean").asNondeterministic()(
        xxhash64(path, block_start)
    )


def _file_columns(with_folder: bool) -> list[Column]:
    path = col("_metadata.file_path")
    source_file = path if with_folder else decode_path(col("_metadata.file_name"))
    return [path.alias("file_id"), source_file.alias("source_file")]


def read_lines(
    reader: DataFrameReader | DataStreamReader, source: str, with_folder: bool = False
) -> DataFrame:
    """Read the files at `source` as batch or streaming lines, in the schema `Delivery` expects."""
    path = col("_metadata.file_path")
    block_start = col("_metadata.file_block_start")
    return reader.text(source).select(
        *_file_columns(with_folder),
        (_is_first_in_block(path, block_start) & (block_start == 0)).alias("is_first"),
        col("value").alias("line_text"),
    )


def delivery_from_archive(lines: DataFrame, folder: str | None = None) -> Delivery:
    """Build a `Delivery` from a line archive. With `folder`, `source_file` is a URI under it."""
    file_name = col("source_file")
    source_file = file_name if folder is None else build_file_uri(folder, file_name)
    return Delivery(
        lines.withColumns(
            {
                "file_id": file_name,
                "source_file": source_file,
                "is_first": col("line_no") == 1,
            }
        )
    )


def open_delivery(
    spark: SparkSession, source: str, with_folder: bool = False
) -> Delivery:
    """Open `source` as a line archive if it ends in `.parquet`, else as a CSV directory or glob.

    By default `source_file` is the file name, so a redelivered file is recognized in any directory.
    Set `with_folder` to use the full path instead, which distinguishes files with the same name.
    """
    if source.rstrip("/").endswith(".parquet"):
        lines = spark.read.schema(CSV_LINES.schema).parquet(source)
        return delivery_from_archive(lines, source.rstrip("/") if with_folder else None)
    files_df = (
        spark.read.format("binaryFile").load(source).select(*_file_columns(with_folder))
    )
    return Delivery(read_lines(spark.read, source, with_folder), files_df)
