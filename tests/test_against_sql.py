"""Compare every query expressible in SQL against DuckDB, on realistic and edge-case data."""

import inspect

import pytest

from kickstand.analytics import duckdb_sql as analytics_sql
from kickstand.analytics import queries as analytics
from kickstand.loads import duckdb_sql as loads_sql
from kickstand.loads import queries as loads
from kickstand.plans import queries as plans
from kickstand.quality import duckdb_sql as quality_sql
from kickstand.quality import queries as quality
from kickstand.streaming import duckdb_sql as streaming_sql
from kickstand.streaming import queries as streaming
from tests.helpers import assert_matches_sql


def pair_queries_with_sql(query_module, sql_module):
    """Return a pytest parameter set for each query that has a SQL statement of the same name."""
    return [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for name, query in inspect.getmembers(query_module, inspect.isfunction)
        if hasattr(sql_module, name.upper())
    ]


READ_ONLY_CASES = [
    *pair_queries_with_sql(analytics, analytics_sql),
    *pair_queries_with_sql(quality, quality_sql),
    pytest.param(plans.adhoc_sql, plans.EVENTS_BY_ZONE_AND_NAME, id="adhoc_sql"),
]
WRITE_CASES = [
    *pair_queries_with_sql(loads, loads_sql),
    *pair_queries_with_sql(streaming, streaming_sql),
]
TIMELINE_QUERIES = {
    "sessions_simple",
    "sessions_extended",
    "marker_blocks",
    "open_to_start",
    "start_to_done",
    "unmatched_ride_events",
    "app_open_outcomes",
    "peak_concurrent_rides",
    "booking_funnel",
    "event_transitions",
    "steps_to_booking",
    "top_abandon_paths",
    "delivery_delays",
}


@pytest.mark.parametrize(("query", "statement"), READ_ONLY_CASES)
def test_read_only_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize(
    ("query", "statement"),
    [case for case in READ_ONLY_CASES if case.id in TIMELINE_QUERIES],
)
def test_timeline_query_matches_sql_with_skewed_keys_split(
    spark, odd_dir, slice_early, query, statement
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, statement)


@pytest.mark.parametrize(("query", "statement"), WRITE_CASES)
def test_written_table_matches_sql(spark, odd_dir, query, statement):
    assert_matches_sql(query(spark, odd_dir), odd_dir, statement)
