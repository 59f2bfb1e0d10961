"""Tests for upserts: target table scan counts and handling of edge-case events."""

from kickstand.loads.delta import CURRENT_EVENTS, upsert_latest, with_merge_actions
from tests.helpers import (
    time_at,
    as_multiset,
    make_event,
    make_events_df,
)


def test_merge_action_join_avoids_skew_on_null_ids_and_identical_timestamps(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    null_id_events = [make_event(i * 100, user=None) for i in range(1, 801)]
    same_time_events = [make_event(0, user=f"user{i}") for i in range(800)]
    events_df = make_events_df(spark, null_id_events + same_time_events)
    changes_df = make_events_df(spark, null_id_events[:1]).selectExpr(
        "*", "'updated' AS merge_action"
    )
    actions_df = with_merge_actions(events_df, changes_df).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = actions_df.collect()
    assert max(as_multiset(row.task for row in rows).values()) < len(rows) / 4
    assert [row.created_at for row in rows if row.merge_action != "kept"] == [
        time_at(100)
    ]
