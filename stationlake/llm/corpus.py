"""Helpers for reading text corpus tables and adding per-document result columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, crc32, explode, lit, struct

from stationlake.joins import lookup


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `conversations` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, whose labels must not be trained on."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 `label` per non-holdout `doc_id`, excluding null and conflicting labels."""
    return (
        labels.filter(
            col("doc_id").isNotNull() & ~is_held_out() & col(label_col).isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any `doc_id`, including null, is duplicated. Does not read the text."""
    return not docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_expensive_column(df: DataFrame, output: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer would inline a plain column's expression into every downstream filter on it. The
    trade-off is that this column is evaluated even when it is not selected, so materialize the
    result before passing it to an operator that scans it more than once.
    """
    return df.withColumn(output, explode(array(expr)))


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output: str,
    onto: DataFrame | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Left join a materialized `lookup_df` on `key` and add its `value`, or null if unmatched.

    If `onto` is given, it must contain the same rows as `df` with extra columns, and the value is
    added to it instead. `broadcast` is passed through to `lookup`.
    """
    target = (df if onto is None else onto).drop(output)
    keyed = target.select(struct("*").alias("row"), key.alias("key"))
    joined = lookup(
        keyed, lookup_df, "key", "left", "key", df.select(key.alias("key")), broadcast
    )
    return joined.select("row.*", col("value").alias(output))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
