"""Registry of named queries. Each takes a SparkSession and a dataset path and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationlake.models import queries as models
from stationlake.operators.bronze import queries as bronze
from stationlake.operators.climate import queries as climate
from stationlake.operators.gold import queries as gold
from stationlake.operators.quality import queries as quality
from stationlake.operators.silver import queries as silver
from stationlake.operators.spatial import queries as spatial
from stationlake.operators.stations import queries as stations
from stationlake.plans import queries as plans
from stationlake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    plans,
    bronze,
    silver,
    gold,
    quality,
    climate,
    stations,
    spatial,
    models,
    streaming,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
