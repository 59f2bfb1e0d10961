"""Ride metrics: time to start, duration and concurrency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.analytics.sequences import build_event_timeline, named, with_keys
from kickstand.functions.times import date_of, micros_between
from kickstand.operators.timeline import (
    Timeline,
    first_before,
    first_in_session,
    next_value,
    next_in_session,
    previous_value,
    running_total,
)
from kickstand.rules import (
    APP_OPENED,
    DEFAULT_RULES,
    OPEN_MARKERS,
    RIDE_DONE,
    RIDE_MARKERS,
    RIDE_STARTED,
    SessionRules,
)
from kickstand.runtime import materialize
from kickstand.schema import SEQUENCE_KEYS


def adjacent_pairs(events: DataFrame, markers: Sequence[str]) -> DataFrame:
    """Return second-marker events that directly follow a first-marker event, ignoring non-markers.

    Each row includes ``earlier``, the first event's city and time, and the elapsed ``duration_us``.
    """
    first, second = markers
    timeline = build_event_timeline(
        events.where(named(*markers)), "business_zoned"
    ).measure(
        earlier=previous_value(
            F.struct(named(first).alias("is_first"), "business_zoned", "created_at")
        )
    )
    return timeline.rows.where(named(second) & F.col("earlier.is_first")).withColumn(
        "duration_us", micros_between("earlier.created_at", "created_at")
    )


def pair_rides(events: DataFrame) -> DataFrame:
    """Return one row per ride: a successful start whose next ride marker is a successful end."""
    return adjacent_pairs(events, RIDE_MARKERS).select(
        *SEQUENCE_KEYS,
        "earlier.business_zoned",
        F.col("earlier.created_at").alias("started_at"),
        F.col("created_at").alias("done_at"),
        "duration_us",
    )


def find_unmatched_ride_events(events: DataFrame) -> DataFrame:
    """Return ride starts without a matching end and ride ends without a matching start."""
    is_start = named(RIDE_STARTED)
    timeline = build_event_timeline(
        events.where(named(*RIDE_MARKERS)), "business_zoned"
    ).measure(after_start=previous_value(is_start), before_done=next_value(~is_start))
    is_matched = F.when(is_start, F.col("before_done")).otherwise(F.col("after_start"))
    return timeline.rows.where(~is_matched.eqNullSafe(True)).select(
        *SEQUENCE_KEYS,
        "business_zoned",
        "created_at",
        F.when(is_start, "no_done").otherwise("no_start").alias("problem"),
    )


def time_to_start(events: DataFrame) -> DataFrame:
    """Compute each ride start's elapsed time and event count since the last app open or start.

    Falls back to the first event of the sequence if neither exists.
    """
    timeline = (
        build_event_timeline(events, "business_zoned")
        .measure(event_no=running_total(F.lit(1)))
        .where(named(*OPEN_MARKERS) | (F.col("event_no") == 1))
        .measure(
            anchor=previous_value(F.struct("event_name", "created_at", "event_no"))
        )
    )
    return timeline.rows.where(named(RIDE_STARTED)).select(
        *SEQUENCE_KEYS,
        "business_zoned",
        F.col("created_at").alias("started_at"),
        F.col("anchor.event_name").alias("preceeding_event"),
        micros_between("anchor.created_at", "created_at").alias("event_interval_us"),
        (F.col("event_no") - F.col("anchor.event_no") - 1).alias("events_between"),
    )


def time_to_finish(events: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Compute each ride end's elapsed time since the last start or end, with a same-session flag.

    Falls back to the first event of the sequence if neither exists.
    """
    event_struct = F.struct("event_name", "created_at")
    timeline = build_event_timeline(
        events, "business_zoned", rules=rules
    ).with_sessions(
        marker=previous_value(F.when(named(*RIDE_MARKERS), event_struct)),
        first_event=first_before(event_struct),
        session_start=first_in_session(F.col("created_at")),
    )
    reference_event = F.coalesce("marker", "first_event")
    return timeline.rows.where(named(RIDE_DONE)).select(
        *SEQUENCE_KEYS,
        "business_zoned",
        F.col("created_at").alias("done_at"),
        reference_event["event_name"].alias("preceeding_event"),
        micros_between(reference_event["created_at"], "created_at").alias(
            "event_interval_us"
        ),
        (reference_event["created_at"] >= F.col("session_start")).alias("same_session"),
    )


def judge_app_openings(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Flag whether each app open led to a ride start in the same session before the next open."""
    marker = F.struct(named(RIDE_STARTED).alias("is_start"), "created_at")
    timeline = build_event_timeline(events, "event_name", rules=rules).with_sessions(
        open_no=running_total(named(APP_OPENED)),
        next=next_in_session(F.when(named(*OPEN_MARKERS), marker)),
    )
    led_to_ride = F.col("next.is_start")
    return timeline.rows.where(named(APP_OPENED)).select(
        *SEQUENCE_KEYS,
        "open_no",
        F.col("created_at").alias("opened_at"),
        led_to_ride.eqNullSafe(True).alias("led_to_ride"),
        F.when(led_to_ride, micros_between("created_at", "next.created_at")).alias(
            "wait_us"
        ),
    )


def count_daily_rides(events: DataFrame) -> DataFrame:
    """Count ride starts and ends per user and day, with a running total of starts per user."""
    user_window = Window.partitionBy("user_key").orderBy("ride_date")
    return (
        with_keys(events.where(named(*RIDE_MARKERS)))
        .groupBy("user_key", date_of("created_at").alias("ride_date"))
        .agg(
            F.count_if(named(RIDE_STARTED)).alias("rides_started"),
            F.count_if(named(RIDE_DONE)).alias("rides_done"),
        )
        .withColumn("started_to_date", F.sum("rides_started").over(user_window))
    )


def find_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return rides started, peak concurrency and the earliest peak time per city and day."""
    deltas = (
        pair_rides(events)
        .where(F.col("duration_us") > 0)
        .selectExpr(
            "business_zoned AS zone",
            "stack(2, started_at, 1, done_at, -1) AS (changed_at, change)",
        )
        .groupBy("zone", "changed_at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    timeline = Timeline.of(
        materialize(deltas, "ride-changes"), ("zone",), ("changed_at",)
    )
    timeline = timeline.measure(under_way=running_total(F.col("change")))
    return (
        timeline.rows.where(F.col("starts") > 0)
        .groupBy("zone", date_of("changed_at").alias("ride_date"))
        .agg(
            F.sum("starts").alias("rides"),
            F.max("under_way").alias("peak_rides"),
            F.min_by("changed_at", F.struct(-F.col("under_way"), "changed_at")).alias(
                "peak_at"
            ),
        )
    )
