"""Tests for SQL scripts that write to named tables, and for the bundled script and restore plans."""

import duckdb
import pytest

from kickstand.plans import duckdb_sql, queries
from tests.helpers import assert_matches_sql

FLEET_SETUP_SQL = "CREATE TABLE fleet (id INT NOT NULL, city VARCHAR(7)); INSERT INTO fleet VALUES (1, 'a');"


def test_scripts_build_event_table(spark, small_dir):
    actual_df = queries.run_sql_scripts(spark, small_dir)
    assert_matches_sql(actual_df, small_dir, duckdb_sql.DISTINCT_VALID_EVENTS)


def test_restores_event_table_from_csv_export(spark, data_dir):
    actual_df = queries.restore_from_csv_export(spark, data_dir)
    assert_matches_sql(actual_df, data_dir, duckdb_sql.RESTORED_EVENTS)
