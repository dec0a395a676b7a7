"""Read access to the silver star schema, with helpers for common joins and aggregations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, month, year

from stationlake import schemas
from stationlake.functions import clock
from stationlake.functions.aggregates import Figure
from stationlake.joins import broadcast_if_small, lookup, aggregate_by_location
from stationlake.schemas import TableSpec
from stationlake.sources.catalog import Namespace
from stationlake.sources.dataset import read_table


class Star:
    """The hourly fact table and its four dimensions, each loaded lazily.

    An *observation* is a fact row that has a match in every joined dimension, which is what the
    default inner joins return. With `how="left"`, as in the gold tables, unmatched rows are kept
    with nulls. The location dimension is joined last: it is the only one that grows, and by then
    the other wide keys have been replaced with small attribute values.
    """

    def __init__(self, reader: Callable[[TableSpec], DataFrame]) -> None:
        self._read = reader

    @classmethod
    def from_dataset(cls, spark: SparkSession, data_dir: str) -> Star:
        """Create a star schema backed by a dataset directory."""
        return cls(lambda spec: read_table(spark, data_dir, spec))

    @classmethod
    def from_namespace(cls, silver: Namespace) -> Star:
        """Create a star schema backed by a catalog namespace."""
        return cls(lambda spec: silver.read(spec.name))

    def with_fact(self, fact: DataFrame) -> Star:
        """Return a copy with the fact table replaced, e.g. by a micro-batch or a new load."""
        return Star(lambda spec: fact if spec is schemas.FACT else self._read(spec))

    @cached_property
    def fact(self) -> DataFrame:
        """The fact table, with one row per clean reading."""
        return self._read(schemas.FACT)

    @cached_property
    def locations(self) -> DataFrame:
        """The location dimension, with one row per reported station position. Keys may repeat."""
        return self._read(schemas.DIM_LOCATION)

    @cached_property
    def date_times(self) -> DataFrame:
        """The time dimension, with one row per date and hour string.

        Missing calendar columns are derived from the date.
        """
        dim_df = self._read(schemas.DIM_DATE_TIME)
        extractors = {"day": dayofmonth, "month": month, "year": year}
        missing_cols = {
            name: func("date")
            for name, func in extractors.items()
            if name not in dim_df.columns
        }
        return dim_df.withColumns(missing_cols) if missing_cols else dim_df

    @cached_property
    def conditions(self) -> DataFrame:
        """The condition dimension, with one row per combination of weather categories."""
        return self._read(schemas.DIM_CONDITION)

    @cached_property
    def alerts(self) -> DataFrame:
        """The alert dimension, with one row per alert type."""
        return self._read(schemas.DIM_ALERT)

    def with_date(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the time dimension to add the date, hour string and calendar fields."""
        return rows.join(broadcast_if_small(self.date_times), "date_time_key", how)

    def with_clock(self, rows: DataFrame) -> DataFrame:
        """Like `with_date`, but add `epoch_hour` and keep only hours formatted as HH:00."""
        hours_df = self.date_times.withColumn(
            "epoch_hour", clock.epoch_hour(col("date"), col("hour"))
        ).filter(col("epoch_hour").isNotNull())
        return rows.join(broadcast_if_small(hours_df), "date_time_key")

    def with_condition(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the condition dimension to add the temperature, humidity and wind categories."""
        return rows.join(broadcast_if_small(self.conditions), "condition_key", how)

    def with_alert(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the alert dimension to add the alert type and severity."""
        return rows.join(broadcast_if_small(self.alerts), "alert_key", how)

    def with_location(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add station, region, state and coordinates to each row. To aggregate, use `summarize`."""
        return lookup(
            rows, self.locations, "location_key", how, spread_by="date_time_key"
        )

    def summarize(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        how: str = "inner",
        **aggregates: Figure,
    ) -> DataFrame:
        """Aggregate `rows` by `group_cols`, which may include location dimension columns."""
        return aggregate_by_location(
            rows, self.locations, group_cols, how, **aggregates
        )

    def station_hours(self, **aggregates: Figure) -> DataFrame:
        """Aggregate the fact table to one row per `station_code` and `epoch_hour`.

        A station has at most 8,784 such rows per year, regardless of how many loggers share its
        code, so window partitions by station are bounded in size.
        """
        return self.summarize(
            self.with_clock(self.fact), ["station_code", "epoch_hour"], **aggregates
        )

    def station_days(self, **aggregates: Figure) -> DataFrame:
        """Aggregate the fact table by `station_code` and `date`, regardless of hour format."""
        return self.summarize(
            self.with_date(self.fact), ["station_code", "date"], **aggregates
        )

    def flatten(self) -> DataFrame:
        """Denormalize the fact table by left-joining all four dimensions."""
        rows = self.fact
        for join_dimension in (
            self.with_location,
            self.with_date,
            self.with_condition,
            self.with_alert,
        ):
            rows = join_dimension(rows, "left")
        output_cols = (
            schemas.FACT.columns
            | schemas.DIM_DATE_TIME.columns
            | schemas.DIM_LOCATION.columns
            | schemas.DIM_CONDITION.columns
            | schemas.DIM_ALERT.columns
        )
        return rows.select(*output_cols)
