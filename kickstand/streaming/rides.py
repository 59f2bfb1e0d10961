"""Streaming jobs for live rides and abandoned app openings that handle out-of-order events.

All tables here are partitioned by day and user bucket. A batch reads only the partitions its events
can affect, so the amount read does not grow with the stream's history or an event's lateness.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.analytics.rides import pair_rides
from kickstand.analytics.sequences import named, with_keys
from kickstand.functions.ordering import sort_key_struct
from kickstand.functions.times import (
    time_bucket_start,
    date_of,
    days_between,
    interval_literal,
)
from kickstand.operators.joins import join_on, lookup_join, semi_join
from kickstand.rules import APP_OPENED, RIDE_MARKERS, RIDE_STARTED
from kickstand.runtime import materialize
from kickstand.schema import (
    EVENT_COLUMNS,
    EVENT_ORDER,
    EVENT_SCHEMA,
    SEQUENCE_KEYS,
    SEQUENCE_SCHEMA,
)
from kickstand.storage.merge import merge_rows, read_affected_partitions
from kickstand.storage.tables import bucket_by_user, daily_table
from kickstand.storage.warehouse import Transaction
from kickstand.streaming.job import StreamJob

_RIDE_SCHEMA = (
    f"{SEQUENCE_SCHEMA}, business_zoned string, started_at timestamp_ntz, done_at timestamp_ntz, "
    "duration_us bigint"
)
LIVE_RIDES = bucket_by_user(
    daily_table("live_rides", _RIDE_SCHEMA, "done_date", "done_at")
)
SEEN_RIDE_EVENTS = bucket_by_user(
    daily_table(
        "seen_ride_events", f"{SEQUENCE_SCHEMA}, {EVENT_SCHEMA}", "day", "created_at"
    )
)

_OPENING_SCHEMA = f"{SEQUENCE_SCHEMA}, opened_at timestamp_ntz, zone string"
ABANDONED_OPENINGS = bucket_by_user(
    daily_table("abandoned_openings", _OPENING_SCHEMA, "opened_date", "opened_at")
)
# Time ranges in which an app opening counts as converted because a ride start follows in time.
_CONVERSION_WINDOW_SCHEMA = f"{SEQUENCE_SCHEMA}, cell timestamp_ntz, answered_from timestamp_ntz, answered_to timestamp_ntz"
CONVERSION_WINDOWS = bucket_by_user(
    daily_table("answered_times", _CONVERSION_WINDOW_SCHEMA, "cell_date", "cell")
)

_SEQUENCE_DAY_KEYS = (*SEQUENCE_KEYS, "day")


def live_rides_job() -> StreamJob:
    """Keep ``LIVE_RIDES`` consistent with a batch run, even when late events change ride pairings.

    A new start or end event can affect rides ending on the same day or on the sequence's next day
    with ride events. Those rides start no earlier than its previous such day. Spark's state store
    tracks these days per sequence, so only those three are read, however far apart they are.
    """

    def union_with_active_days(events: DataFrame) -> DataFrame:
        ride_events = with_keys(events.where(named(*RIDE_MARKERS)))
        days = F.sort_array(F.collect_set(date_of("created_at"))).alias("days")
        active_days = ride_events.groupBy(*SEQUENCE_KEYS).agg(days)
        return ride_events.unionByName(active_days, allowMissingColumns=True)

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df, "ride-batch")
        new_events = batch_df.where("days IS NULL").drop("days")
        tx.append(SEEN_RIDE_EVENTS, new_events)
        days = materialize(
            _find_affected_days(new_events, batch_df.where("days IS NOT NULL")),
            "ride-days",
        )

        stored_events = read_affected_partitions(
            tx, SEEN_RIDE_EVENTS, days, day=F.col("day")
        )
        # Keep only the last of each day's unaffected events. Duplicates add no rides, so they are
        # collapsed as well.
        sort_key = sort_key_struct(EVENT_ORDER)
        candidate_events = (
            lookup_join(stored_events, days, _SEQUENCE_DAY_KEYS, "inner")
            .groupBy(
                *_SEQUENCE_DAY_KEYS,
                F.when(F.col("created_at") >= F.col("since"), sort_key),
            )
            .agg(F.max(sort_key).alias("last"))
            .select(*(f"last.{name}" for name in EVENT_COLUMNS))
        )

        def filter_affected(rides: DataFrame) -> DataFrame:
            dated_rides = rides.withColumn("day", date_of("done_at"))
            is_affected = "done_at >= since"
            return lookup_join(
                dated_rides,
                days,
                _SEQUENCE_DAY_KEYS,
                "left_semi",
                also=F.expr(is_affected),
            )

        rides = filter_affected(
            pair_rides(materialize(candidate_events, "ride-events"))
        )
        stored_rides = read_affected_partitions(
            tx, LIVE_RIDES, days.dropna(subset="since"), done_date=F.col("day")
        )
        merge_rows(
            tx,
            LIVE_RIDES,
            (*SEQUENCE_KEYS, "done_at"),
            rides,
            deleted=filter_affected(stored_rides),
        )

    return StreamJob(LIVE_RIDES.name, apply_batch, union_with_active_days)


def _find_affected_days(new_events: DataFrame, active_days: DataFrame) -> DataFrame:
    """Return each ``day`` to read per sequence.

    ``since`` is the time from which that day's rides may change, or null if they cannot.
    """
    updated_days = new_events.groupBy(
        *SEQUENCE_KEYS, date_of("created_at").alias("new_day")
    ).agg(F.min("created_at").alias("first_new"))
    adjacent_days_expr = """stack(3,
        get(days, place - 1), NULL, new_day, first_new, get(days, place + 1), first_new
    ) AS (day, since)"""
    return (
        join_on(
            updated_days,
            active_days.select(*SEQUENCE_KEYS, "days"),
            SEQUENCE_KEYS,
            "inner",
        )
        .withColumn("place", F.expr("int(array_position(days, new_day)) - 1"))
        .selectExpr(*SEQUENCE_KEYS, adjacent_days_expr)
        .where("day IS NOT NULL")
        .groupBy(*_SEQUENCE_DAY_KEYS)
        .agg(F.min("since").alias("since"))
    )


def abandoned_openings_job(patience: timedelta = timedelta(minutes=15)) -> StreamJob:
    """Maintain ``ABANDONED_OPENINGS``: app openings with no ride start within ``patience``.

    An opening is inserted on arrival and deleted whenever a matching ride start arrives. Time is
    split into buckets (``cell``) of width ``patience``. The ride starts in a bucket define one
    contiguous conversion window that begins in the previous bucket and ends in their own, so
    openings can be matched to starts with an equi-join on the bucket.
    """
    timeout_us = patience // timedelta(microseconds=1)
    opening_keys = (*SEQUENCE_KEYS, "opened_at")
    bucket_keys = (*SEQUENCE_KEYS, "cell")

    def apply_batch(tx: Transaction, events: DataFrame) -> None:
        bucket_width = interval_literal(timeout_us)
        events = with_keys(events).withColumn(
            "cell", time_bucket_start("created_at", timeout_us)
        )
        new_windows = tx.append_and_read(
            CONVERSION_WINDOWS,
            events.where(named(RIDE_STARTED))
            .groupBy(*bucket_keys)
            .agg(
                (F.min("created_at") - bucket_width).alias("answered_from"),
                F.max("created_at").alias("answered_to"),
            )
            .withColumn(
                "cell", F.explode(F.array(F.col("cell") - bucket_width, "cell"))
            ),
        )
        new_openings = events.where(named(APP_OPENED)).selectExpr(
            *bucket_keys, "created_at AS opened_at", "business_zoned AS zone"
        )

        affected_buckets = new_windows.select(*bucket_keys).union(
            new_openings.select(*bucket_keys)
        )
        affected_buckets = materialize(affected_buckets.distinct(), "touched-cells")
        bucket_dates = F.explode(
            days_between("cell", F.col("cell") + interval_literal(timeout_us - 1))
        )
        stored_openings = (
            read_affected_partitions(
                tx, ABANDONED_OPENINGS, affected_buckets, opened_date=bucket_dates
            )
            .withColumn("cell", time_bucket_start("opened_at", timeout_us))
            .select(*new_openings.columns)
        )
        affected_openings = semi_join(stored_openings, affected_buckets, bucket_keys)
        candidates = (
            affected_openings.union(new_openings)
            .groupBy(*opening_keys, "cell")
            .agg(F.min("zone").alias("zone"))
        )
        windows = read_affected_partitions(tx, CONVERSION_WINDOWS, affected_buckets)
        is_converted = F.col("opened_at").between(
            F.col("answered_from"), F.col("answered_to")
        )
        abandoned = join_on(
            candidates, windows, bucket_keys, "left_anti", also=is_converted
        )
        merge_rows(
            tx, ABANDONED_OPENINGS, opening_keys, abandoned, deleted=affected_openings
        )

    return StreamJob(ABANDONED_OPENINGS.name, apply_batch)
