"""Helpers for building small test inputs and comparing results."""

from collections import Counter, namedtuple
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from kickstand.runtime import create_small_df
from kickstand.schema import EVENT_COLUMNS, EVENT_SCHEMA
from kickstand.sources.inputs import INPUT_SCHEMAS, input_path
from kickstand.sources.records import with_source
from kickstand.sources.typed_rows import TypedRows

Event = namedtuple("Event", EVENT_COLUMNS)
BASE_TIME = datetime(2024, 4, 1, 10)
DAY = 86_400


def time_at(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


def make_event(
    seconds, name="Map Viewed", user="u", device="d", zone="Arvelin", delay=1
):
    """Build a synthetic event created ``seconds`` after ``BASE_TIME``."""
    return Event(
        user,
        zone,
        "7.1",
        device,
        "Lumo",
        name,
        time_at(seconds + delay),
        time_at(seconds),
    )


def make_events_df(spark, events):
    return create_small_df(spark, events, EVENT_SCHEMA)


def make_records_df(spark, events, delivery="1"):
    rows = [(delivery, record_no, *row) for record_no, row in enumerate(events)]
    typed_df = create_small_df(
        spark, rows, f"delivery string, record_no bigint, {EVENT_SCHEMA}"
    )
    data_format = TypedRows(["delivery", "record_no"], "delivery", "record_no")
    return with_source(data_format.parse_rows(typed_df), "test")


def _comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(map(_comparable, value)) if isinstance(value, list | tuple) else value


def as_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset, for order-independent comparison."""
    return Counter(
        map(_comparable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def input_rows(data_dir, name):
    return [
        tuple(row.values())
        for row in pq.read_table(input_path(data_dir, name)).to_pylist()
    ]


def run_sql(data_dir, query):
    """Run a DuckDB query against a data directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_path(data_dir, name)}'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result, data_dir, query):
    columns, rows = run_sql(data_dir, query)
    assert rows, "a comparison of nothing with nothing proves nothing"
    assert result.columns == columns
    assert as_multiset(result) == as_multiset(rows)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def input_files(df):
    return {Path(file.removeprefix("file:")) for file in df.inputFiles()}


@contextmanager
def unreadable(files):
    """Temporarily corrupt files owned by the test so that any job that reads them fails."""
    contents = {file: file.read_bytes() for file in files}
    assert contents, "this proves nothing without a file"
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        file.write_bytes(content)
