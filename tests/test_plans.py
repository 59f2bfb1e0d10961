"""Tests for load plans and the SQL console."""

import itertools
import json
from dataclasses import asdict

import pytest

from kickstand.loads.duckdb_sql import INGEST_PARQUET_BATCHES
from kickstand.plans.console import SqlConsole, StatementError
from kickstand.plans.steps import (
    STANDARD_PLAN,
    STEP_KINDS,
    build_from_config,
    read_plan,
)
from kickstand.sources import feeds
from kickstand.storage.tables import SESSIONS
from tests.helpers import make_event, make_events_df


def test_standard_plan_formats_match_feed_definitions():
    steps = read_plan(STANDARD_PLAN, data_dir="", export_dir="")[1:-1]
    plan_formats = [
        build_from_config(STEP_KINDS, step).dataset.format for step in steps
    ]
    feed_formats = (
        feeds.EVENT_CSV,
        feeds.LEGACY_FIXED,
        feeds.TRACK_BATCH,
        feeds.AGENCY_CSV,
    )
    for plan_format, feed_format in zip(
        plan_formats, (*feed_formats, feeds.EVENT_EXPORT), strict=True
    ):
        assert json.dumps(asdict(plan_format)) == json.dumps(asdict(feed_format))


KNOWN = make_event(0)
RESENT = make_event(0, delay=9)
NEW = make_event(5000)


def script_step(tmp_path, query, **settings):
    script = tmp_path / f"{len(list(tmp_path.iterdir()))}.sql"
    script.write_text(f"CREATE OR REPLACE TEMP VIEW result AS {query}")
    return {"kind": "script", "script": str(script), "view": "result", **settings}


@pytest.fixture
def console(spark):
    return SqlConsole(
        spark,
        {"mobile_events": make_events_df(spark, [make_event(0), make_event(1, "{x}")])},
    )


def test_console_preserves_column_names_and_row_order(console):
    actual_df = console.query(
        "WITH e AS (SELECT * FROM mobile_events)\n"
        "SELECT event_name AS `a b` FROM e ORDER BY 1 DESC;"
    )
    assert actual_df.columns == ["a b"]
    assert [row[0] for row in actual_df.collect()] == ["{x}", "Map Viewed"]


@pytest.mark.parametrize(
    "statement", ["SELECT 1; -- note", "/* note */ (SELECT 1);;", "VALUES 1"]
)
def test_console_accepts_valid_spark_sql_queries(console, statement):
    assert console.query(statement).collect() == [(1,)]


def test_console_supports_show_tables_and_describe(console):
    assert "mobile_events" in {
        row.tableName for row in console.query("show tables;").collect()
    }
    assert console.query("DESCRIBE mobile_events").first().col_name == "anonymous_id"


@pytest.mark.parametrize(
    "statement",
    [
        "SELEC 1",
        "SELECT nothing FROM mobile_events",
        "SELECT CAST(event_name AS INT) FROM mobile_events",
        "DROP VIEW mobile_events",
        "SELECT 1) UNION ALL (SELECT 2",
        "BEGIN DROP VIEW mobile_events; END",
        "EXECUTE IMMEDIATE 'DROP VIEW mobile_events'",
    ],
)
def test_console_reports_error_and_remains_usable(console, caplog, statement):
    with pytest.raises(StatementError):
        console.show(statement)
    assert statement in caplog.text
    assert console.query("SELECT count(*) FROM mobile_events").first()[0] == 2
