"""Tests for the write scope and idempotency of table load jobs."""

import uuid

import pytest

from kickstand.analytics.sessions import label_events, summarize_sessions
from kickstand.loads import queries
from kickstand.storage.tables import SESSIONS
from tests.helpers import (
    time_at,
    as_multiset,
    input_rows,
)


def test_event_uuids_are_unique_and_encode_event_time(spark, odd_dir):
    rows = queries.event_uuid_keys(spark, odd_dir).collect()
    assert as_multiset(row[1:-1] for row in rows) == as_multiset(
        input_rows(odd_dir, "mobile_events")
    )
    assert len({uuid.UUID(row.event_uuid) for row in rows}) == len(rows)
    assert all(row.uuid_time == row.created_at for row in rows)
