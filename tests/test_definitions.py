"""Compare each query that has a SQL definition against the result of that reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from stationlake.definitions import has_sql_definition
from stationlake.joins import BROADCAST_LIMIT_KEY
from stationlake.registry import QUERIES
from tests.compare import assert_tables_equal, run_reference_sql, settings

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_sql_definition(name)]

# One query per join pattern involving a table that may be too large to broadcast.
JOIN_QUERIES = [
    "business_view",
    "gold_weather_aggregate",
    "gold_extreme_events",
    "gold_monthly_climate",
    "station_hour_dedup",
    "station_daily_summary",
    "neighbor_temperature_check",
    "redelivery_conflicts",
    "ingest_by_header_name",
    "ingest_replace_files",
    "quarantine_repair",
    "silver_quality_gate",
    "silver_fact_upsert",
    "stream_regional_risk",
    "stream_late_readings",
]
TIME_BASED_QUERIES = [
    "station_outages",
    "station_completeness",
    "delivery_lateness",
    "stream_sliding_rainfall",
]


@pytest.fixture(scope="module")
def results_on(spark, request):
    """Return a function that runs the selected queries concurrently, for speed, and returns their futures by name."""
    callspecs = (
        item.callspec for item in request.session.items if item.module is request.module
    )
    query_names = dict.fromkeys(callspec.params["name"] for callspec in callspecs)

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    @cache
    def run_all_queries(data_dir):
        with ThreadPoolExecutor(max_workers=6) as pool:
            return {
                name: pool.submit(run_query, name, data_dir) for name in query_names
            }

    return run_all_queries


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_reference_sql(results_on, data, name):
    assert_tables_equal(results_on(data)[name].result(), run_reference_sql(data, name))


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(results_on, empty_data, name):
    result = results_on(empty_data)[name].result()
    if has_sql_definition(name):
        assert_tables_equal(result, run_reference_sql(empty_data, name))
    elif name == "silver_file_audit":
        assert result["row_count"].to_pylist() == [0] * 5
    else:
        assert result.num_rows == 0 or name.endswith("_profile")


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_result_is_unchanged_with_broadcast_joins_disabled(spark, awkward_data, name):
    with settings(
        spark, {BROADCAST_LIMIT_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_tables_equal(
            QUERIES[name](spark, awkward_data), run_reference_sql(awkward_data, name)
        )


@pytest.mark.parametrize("name", TIME_BASED_QUERIES)
def test_result_is_independent_of_session_time_zone(spark, awkward_data, name):
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_tables_equal(
            QUERIES[name](spark, awkward_data), run_reference_sql(awkward_data, name)
        )
