"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key value row _salt salt score tokens start size data line host hash fingerprint component "
    "label piece digest variant words lines a.b"
).split()


def make_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    schema = DataType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition documents DataFrame with an extra column per conflicting name."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def verify_and_collect_results(
    result: DataFrame, input_rows: Sequence[Sequence], output_column: str
) -> list[tuple]:
    """Assert that all input rows are preserved, then return (doc_id, text, output) per row."""
    records = result.toArrow().to_pylist()
    assert all(
        record[name] == name for record in records for name in CONFLICTING_COLUMN_NAMES
    )
    actual_rows = [(record["doc_id"], record["text"]) for record in records]
    assert sorted(actual_rows, key=repr) == sorted(
        (tuple(row[:2]) for row in input_rows), key=repr
    )
    return [
        (record["doc_id"], record["text"], record[output_column]) for record in records
    ]


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshré", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def edge_case_documents() -> list[Document]:
    """Return nulls, empty and very long texts, ties and duplicate rows. Ids start at 9000."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t\r\n"),
        (9003, "one"),
        (9004, "ÉCOLE İstanbul \U0001f600 two ﻿three\x00four five\n\nsix\n"),
        (9005, random_text(1, 80)),
        (9005, random_text(1, 80)),
        (9006, random_text(1, 80)),
        (9007, random_text(2, 60)),
        (9007, random_text(3, 60) + " " + random_text(1, 20)),
        (None, random_text(2, 60)),
        (None, random_text(4, 60)),
        (None, None),
        (9008, "\n".join(random_text(seed, 200) for seed in range(100, 250))),
        (9009, "x" * 150_000),
        (2**62, random_text(120, 200) + " " + "x" * 70),
    ]


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row[name] for name in columns) for row in rows]


def by_id(result: DataFrame, key: str = "doc_id") -> dict:
    records = result.toArrow().to_pylist()
    assert len({record[key] for record in records}) == len(records)
    return {record.pop(key): record for record in records}
