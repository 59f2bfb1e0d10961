"""Queries that replay a data directory through each streaming job, restarting between batches.

Each query returns the final state of the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession
from kickstand.sources.feeds import EVENT_EXPORT
from kickstand.sources.inputs import read_events, read_input
from kickstand.storage.scratch import scratch_warehouse
from kickstand.storage.table import Table
from kickstand.storage.tables import EVENTS
from kickstand.streaming import counters, loads, rides, sessions
from kickstand.streaming.job import StreamJob
from kickstand.streaming.replay import replay


def _replay_and_read(
    spark: SparkSession, data_dir: str, job: StreamJob, table: Table
) -> DataFrame:
    warehouse = scratch_warehouse(spark)
    replay(job, warehouse, read_events(spark, data_dir))
    return warehouse.read(table).select(*table.columns)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live session table, including sessions extended or merged by late events."""
    return _replay_and_read(
        spark, data_dir, sessions.live_sessions_job(), sessions.LIVE_SESSIONS
    )


def stream_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed sessions, each emitted once, excluding events over an hour late."""
    warehouse = scratch_warehouse(spark)
    replay(sessions.closed_sessions_job(), warehouse, read_events(spark, data_dir))
    sessions.close_remaining_sessions(warehouse)
    return warehouse.read(sessions.CLOSED_SESSIONS).drop("rides", "end_date")


def stream_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of rides and their durations."""
    return _replay_and_read(spark, data_dir, rides.live_rides_job(), rides.LIVE_RIDES)


def stream_abandoned_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of app openings not followed by a ride start within 15 minutes."""
    return _replay_and_read(
        spark, data_dir, rides.abandoned_openings_job(), rides.ABANDONED_OPENINGS
    )


def stream_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live counts per city and 15-minute window."""
    return _replay_and_read(
        spark, data_dir, counters.zone_activity_job(), counters.ZONE_ACTIVITY
    )


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each user and device."""
    return _replay_and_read(
        spark, data_dir, counters.device_state_job(), counters.DEVICE_STATE
    )
