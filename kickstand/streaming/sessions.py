"""Streaming sessionization into a live table or an append-only table of closed sessions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.analytics.sessions import SUMMARY_MERGE_FUNCTIONS, summarize_sessions
from kickstand.functions.times import (
    DAY_US,
    days_between,
    interval_literal,
    micros_between,
    time_literal,
)
from kickstand.operators.joins import join_on
from kickstand.operators.spans import merge_spans
from kickstand.rules import DEFAULT_RULES, SessionRules
from kickstand.runtime import materialize
from kickstand.schema import EVENT_SCHEMA, SEQUENCE_KEYS, SEQUENCE_SCHEMA
from kickstand.storage.merge import merge_rows, read_affected_partitions
from kickstand.storage.table import Table
from kickstand.storage.tables import bucket_by_user, daily_table
from kickstand.storage.warehouse import Transaction, Warehouse
from kickstand.streaming.job import StreamJob

_SESSION_SCHEMA = (
    f"{SEQUENCE_SCHEMA}, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, "
    "rides bigint, succesful_booking string"
)
# The rare sessions longer than a day get a null ``end_date``, so every other session is stored in
# a date partition close to its events.
_END_IF_SHORT = "if(session_end <= session_start + INTERVAL 1 DAY, session_end, NULL)"
LIVE_SESSIONS = bucket_by_user(
    daily_table("live_sessions", _SESSION_SCHEMA, "end_date", _END_IF_SHORT)
)
CLOSED_SESSIONS = daily_table(
    "closed_sessions", _SESSION_SCHEMA, "end_date", "session_end"
)
OPEN_SESSIONS = Table("open_sessions", _SESSION_SCHEMA)
LATE_EVENTS = Table("late_events", EVENT_SCHEMA)

_WATERMARK = "closed_sessions.watermark"


def _merge_sessions(
    stored_sessions: DataFrame, new_sessions: DataFrame, rules: SessionRules
) -> DataFrame:
    columns = LIVE_SESSIONS.columns
    spans = stored_sessions.select(*columns).union(new_sessions.select(*columns))
    return merge_spans(spans, SEQUENCE_KEYS, rules.gap_us, SUMMARY_MERGE_FUNCTIONS)


def live_sessions_job(rules: SessionRules = DEFAULT_RULES) -> StreamJob:
    """Keep ``LIVE_SESSIONS`` consistent with a batch run, no matter how late events arrive.

    Raw events are not retained. Each batch's sessions are merged with stored sessions within the
    session gap, and the result replaces them. Only nearby date partitions in each user's bucket
    are read.
    """

    def apply_batch(tx: Transaction, events: DataFrame) -> None:
        new_sessions = materialize(summarize_sessions(events, rules), "batch-sessions")
        padded_spans = new_sessions.select(
            *SEQUENCE_KEYS,
            (F.col("session_start") - interval_literal(rules.gap_us)).alias("after"),
            (F.col("session_end") + interval_literal(rules.gap_us)).alias("before"),
        )
        end_dates = days_between("after", F.col("before") + interval_literal(DAY_US))
        end_dates_with_null = F.array_append(end_dates, F.lit(None).cast("date"))
        candidates = read_affected_partitions(
            tx, LIVE_SESSIONS, padded_spans, end_date=F.explode(end_dates_with_null)
        )
        bounds = padded_spans.groupBy(*SEQUENCE_KEYS).agg(
            F.min("after").alias("after"), F.max("before").alias("before")
        )
        overlaps = F.expr("session_end > `after` AND session_start < `before`")
        affected = join_on(
            candidates, bounds, SEQUENCE_KEYS, "left_semi", also=overlaps
        )
        merge_keys = (*SEQUENCE_KEYS, "session_start")
        merge_rows(
            tx,
            LIVE_SESSIONS,
            merge_keys,
            _merge_sessions(affected, new_sessions, rules),
            deleted=affected,
        )

    return StreamJob(LIVE_SESSIONS.name, apply_batch)


def closed_sessions_job(
    rules: SessionRules = DEFAULT_RULES, max_delay: timedelta = timedelta(hours=1)
) -> StreamJob:
    """Append each session to ``CLOSED_SESSIONS`` exactly once, when it can no longer change.

    Events must arrive in ``received_at`` order. Those delayed by more than ``max_delay`` go to
    ``LATE_EVENTS``. The watermark is based on server time, because a single device with a fast
    clock would advance a ``created_at`` watermark past all other events. The only state is
    ``OPEN_SESSIONS``.
    """
    max_delay_us = max_delay // timedelta(microseconds=1)

    def apply_batch(tx: Transaction, events: DataFrame) -> None:
        max_received_at = events.agg(F.max("received_at")).first()[0]
        if max_received_at is None:
            return
        prev_watermark = datetime.fromisoformat(
            tx.marks.get(_WATERMARK, datetime.min.isoformat())
        )
        # The second condition prevents an out-of-order feed from reopening closed sessions.
        is_late = (micros_between("created_at", "received_at") > max_delay_us) | (
            F.col("created_at") < time_literal(prev_watermark)
        )
        tx.append(LATE_EVENTS, events.where(is_late))

        new_sessions = summarize_sessions(events.where(~is_late), rules)
        sessions = materialize(
            _merge_sessions(tx.read(OPEN_SESSIONS), new_sessions, rules),
            "batch-sessions",
        )
        watermark = max(prev_watermark, max_received_at - max_delay)
        is_closed = (
            micros_between("session_end", time_literal(watermark)) >= rules.gap_us
        )
        tx.append(CLOSED_SESSIONS, sessions.where(is_closed))
        tx.overwrite(OPEN_SESSIONS, sessions.where(~is_closed))
        tx.marks[_WATERMARK] = watermark.isoformat()

    return StreamJob(CLOSED_SESSIONS.name, apply_batch)


def close_remaining_sessions(warehouse: Warehouse) -> None:
    """Finalize the stream: close all open sessions and treat any further events as late."""
    with warehouse.transaction() as tx:
        open_sessions = tx.read(OPEN_SESSIONS)
        tx.append(CLOSED_SESSIONS, open_sessions)
        tx.overwrite(OPEN_SESSIONS, open_sessions.limit(0))
        tx.marks[_WATERMARK] = datetime.max.isoformat()
