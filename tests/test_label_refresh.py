"""Tests for refreshing the per-event session table: scan counts and label stability for edge-case rows."""

from kickstand.analytics.sessions import label_events
from kickstand.loads.session_tables import EVENT_SESSIONS, refresh_event_sessions
from kickstand.operators.heavy_keys import find_hot_keys_from_counts, find_hot_keys
from kickstand.runtime import create_small_df
from kickstand.storage.table import Table
from tests.helpers import (
    time_at,
    make_event,
)


def test_hot_keys_from_counts_match_sampled_hot_keys(spark, slice_early):
    users = [None] * 1000 + ["busy"] * 30 + ["quiet"] * 24
    users_df = create_small_df(spark, [(user,) for user in users], "user string")
    hot_keys = find_hot_keys_from_counts(
        users_df.groupBy("user").count(), ["user"], "count"
    )
    assert hot_keys == find_hot_keys(users_df, ["user"])
    assert [(key.rows, key.is_crowded) for key in hot_keys] == [
        (1000, True),
        (30, False),
    ]
