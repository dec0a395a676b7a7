"""Profile raw bronze values. Each profile scans once and shuffles only partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
    xxhash64,
)

from stationlake.functions.sketches import distinct_sketch
from stationlake.functions.text import fold_case, parse_number
from stationlake.schemas import MEASURES, MISSING_CODE, RAW_FIELDS


def profile_measures(bronze: DataFrame) -> DataFrame:
    """Count blank, malformed and sentinel values and summarize the rest, per region and measure."""
    measure_cols = [
        col(raw).alias(name) for _, raw, name in RAW_FIELDS if name in MEASURES
    ]
    unpivoted = bronze.unpivot("region", measure_cols, "measure", "text").select(
        "region",
        "measure",
        (coalesce(trim("text"), lit("")) == "").alias("blank"),
        parse_number(col("text")).alias("number"),
    )
    number = col("number")
    valid_value = when(number != MISSING_CODE, number)
    return unpivoted.groupBy(fold_case(col("region")).alias("region"), "measure").agg(
        count_if("blank").alias("blank_count"),
        count_if(~col("blank") & number.isNull()).alias("malformed_count"),
        count_if(number == MISSING_CODE).alias("missing_code_count"),
        count(valid_value).alias("value_count"),
        F.min(valid_value).alias("min_value"),
        F.max(valid_value).alias("max_value"),
        avg(valid_value).alias("mean_value"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the null count, maximum string length and approximate distinct count per column."""
    # Sketch aggregation runs outside whole-stage codegen, so compute lengths and hashes first.
    projections, summaries = [], []
    for index, name in enumerate(df.columns):
        text = col(name).cast("string")
        length_col = f"length_{index}"
        hash_col = f"hash_{index}"
        projections += [
            length(text).alias(length_col),
            when(text.isNotNull(), xxhash64(text)).alias(hash_col),
        ]
        summaries.append(
            struct(
                lit(name).alias("column_name"),
                (count("*") - count(length_col)).alias("null_count"),
                F.max(length_col).alias("max_length"),
                hll_sketch_estimate(distinct_sketch(col(hash_col))).alias(
                    "approx_distinct"
                ),
            )
        )
    profile = df.select(*projections).agg(array(*summaries).alias("columns"))
    return profile.select(inline("columns"))
