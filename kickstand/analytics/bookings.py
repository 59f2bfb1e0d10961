"""Booking conversion metrics by location, time and app release."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.analytics.sequences import (
    event_sessions,
    first_non_null,
    first_row,
    named,
    with_keys,
)
from kickstand.functions.text import contains_any
from kickstand.functions.times import date_of, micros_between
from kickstand.operators.slices import SLICE
from kickstand.operators.spans import SpanAggregate, agg_any, agg_min
from kickstand.operators.timeline import Timeline
from kickstand.rules import (
    APP_OPENED,
    DEFAULT_RULES,
    MAP_VIEWED,
    NO_VEHICLE_NEARBY,
    RATING_SCREEN,
    RIDE_DONE,
    RIDE_START_FAILED,
    RIDE_STARTED,
    VEHICLE_SELECTED,
    SessionRules,
)
from kickstand.schema import SEQUENCE_KEYS

FUNNEL_STAGES = (APP_OPENED, VEHICLE_SELECTED, RIDE_STARTED, RIDE_DONE, RATING_SCREEN)


def _first_matching_class(classes: Mapping[str, Column]) -> SpanAggregate:
    """Build an aggregate for the index of the first class matched by any event in the session."""
    indices = (
        F.when(condition, index) for index, condition in enumerate(classes.values())
    )
    return agg_min(F.coalesce(*indices))


def _class_counts(classes: Mapping[str, Column]) -> list[Column]:
    return [
        F.count("*").alias("sessions"),
        *(
            F.count_if(F.col("class") == index).alias(name)
            for index, name in enumerate(classes)
        ),
    ]


def count_search_outcomes(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Count sessions per city and hour: booked, no scooter nearby, browsed only, or no search."""
    classes = {
        "booked": rules.marks_booking(),
        "none_nearby": named(NO_VEHICLE_NEARBY),
        "looked_only": named(MAP_VIEWED, VEHICLE_SELECTED),
        "not_looking": F.lit(True),
    }
    aggregates = {
        "class": _first_matching_class(classes),
        "zone": first_non_null("business_zoned"),
    }
    return (
        event_sessions(events, rules, **aggregates)
        .groupBy(
            F.col("zone.value").alias("zone"),
            F.hour("session_start").alias("hour_of_day"),
        )
        .agg(*_class_counts(classes))
    )


def audit_booking_flag(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Count daily sessions by booking reason: successful start, ride end only, or attempt only.

    The booking flag matches substrings of event names, so it is also set for failed starts and for
    the second half of a ride that spans a session boundary.
    """
    classes = {
        "started": named(RIDE_STARTED),
        "ending_only": contains_any(
            "event_name", (*rules.ride_patterns, RATING_SCREEN)
        ),
        "attempt_only": rules.marks_booking(),
        "unbooked": F.lit(True),
    }
    return (
        event_sessions(events, rules, **{"class": _first_matching_class(classes)})
        .groupBy(date_of("session_start").alias("session_date"))
        .agg(*_class_counts(classes))
    )


def booking_rate_per_day(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the daily and rolling seven-day session booking rates for each city."""
    window_7d = (
        Window.partitionBy("zone")
        .orderBy(F.unix_date("session_date"))
        .rangeBetween(-6, 0)
    )
    return (
        event_sessions(events, rules, zone=first_non_null("business_zoned"))
        .groupBy(
            F.col("zone.value").alias("zone"),
            date_of("session_start").alias("session_date"),
        )
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("booked").alias("booked_sessions"),
        )
        .withColumn("booking_rate", F.col("booked_sessions") / F.col("sessions"))
        .withColumn(
            "booking_rate_7d",
            F.sum("booked_sessions").over(window_7d)
            / F.sum("sessions").over(window_7d),
        )
    )


def booking_rate_per_release(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Roll up bookings and failed starts by OS and release, with subtotals and a grand total."""
    release_cols = ("context_os_name", "context_app_version")
    sessions = event_sessions(
        events,
        rules,
        first=first_row(*release_cols),
        failed_start=agg_any(named(RIDE_START_FAILED)),
    )
    rollup_level = (
        F.when(F.grouping("context_os_name") == 1, "all")
        .when(F.grouping("context_app_version") == 1, "system")
        .otherwise("release")
    )
    return (
        sessions.select(
            *(f"first.{name}" for name in release_cols), "booked", "failed_start"
        )
        .rollup(*release_cols)
        .agg(
            rollup_level.alias("level"),
            F.count("*").alias("sessions"),
            F.count_if("booked").alias("booked_sessions"),
            F.count_if("failed_start").alias("failed_start_sessions"),
        )
        .select(
            "level",
            *release_cols,
            "sessions",
            "booked_sessions",
            "failed_start_sessions",
        )
        .withColumn("booking_rate", F.col("booked_sessions") / F.col("sessions"))
    )


def time_to_rebook(events: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """For each unbooked session, find the time to the same user and device's next booked session."""
    latest_first = Window.partitionBy(*SEQUENCE_KEYS).orderBy(F.desc("sess_count"))

    def get_next_booking_value(column: str) -> Column:
        return F.min(F.when(F.col("booked"), F.col(column))).over(latest_first)

    sessions = event_sessions(events, rules).withColumns(
        {
            "next_booked_start": get_next_booking_value("session_start"),
            "unbooked_between": get_next_booking_value("sess_count")
            - F.col("sess_count")
            - 1,
        }
    )
    return sessions.where(~F.col("booked")).select(
        *SEQUENCE_KEYS,
        "session_start",
        "session_end",
        "next_booked_start",
        micros_between("session_end", "next_booked_start").alias("wait_us"),
        "unbooked_between",
    )


def count_funnel(
    events: DataFrame,
    stages: Sequence[str] = FUNNEL_STAGES,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Count sessions that reach each funnel stage in order. Timestamp ties count as in order."""
    if len(set(stages)) < len(stages):
        raise ValueError("a funnel cannot have the same stage twice")

    def count_reached(stage_no: int) -> Column:
        return F.count(f"reached_{stage_no}")

    stage_metrics = (
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(name).alias("stage_name"),
            count_reached(stage_no).alias("sessions"),
            F.when(
                F.lit(stage_no > 1),
                F.try_divide(count_reached(stage_no), count_reached(stage_no - 1)),
            ).alias("share_of_previous"),
        )
        for stage_no, name in enumerate(stages, start=1)
    )
    sessions = _funnel_stage_slices(events, stages, rules)
    return sessions.agg(F.array(*stage_metrics).alias("figures")).select(
        F.inline("figures")
    )


def _funnel_stage_slices(
    events: DataFrame, stages: Sequence[str], rules: SessionRules
) -> DataFrame:
    """Return sessions with ``reached_<n>`` set to the slice where stage n was reached, or null.

    A very large session spans many slices, each processed without the funnel state of earlier ones.
    For each stage, a slice therefore records an entry stage: the lowest stage from which its own
    events lead there without skipping a stage. The session reaches the stage in the first slice
    whose entry stage is stage 1 or directly follows a stage reached in an earlier slice.
    """
    stage_numbers = range(1, len(stages) + 1)
    stage = F.coalesce(
        *(
            F.when(named(name), stage_no)
            for stage_no, name in zip(stage_numbers, stages)
        )
    )
    keyed_events = with_keys(events).select(
        *SEQUENCE_KEYS, "created_at", stage.alias("stage")
    )
    order_cols = ("created_at", "stage")
    timeline = Timeline.of(
        keyed_events, SEQUENCE_KEYS, order_cols, rules.gap_us
    ).with_sessions()

    slice_keys = (*SEQUENCE_KEYS, SLICE, "sess_count")
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    funnel_events = timeline.rows.where(F.col("stage").isNotNull()).withColumn(
        "entry_0", F.lit(1)
    )
    for stage_no in stage_numbers:
        entry_stage = F.when(
            F.col("stage") == stage_no,
            F.coalesce(f"entry_{stage_no - 1}", F.lit(stage_no)),
        )
        funnel_events = funnel_events.withColumn(
            f"entry_{stage_no}", F.min(entry_stage).over(running_window)
        )

    session_keys = (*SEQUENCE_KEYS, "sess_count")
    slice_summaries = (
        funnel_events.groupBy(*slice_keys)
        .agg(
            *(
                F.min(f"entry_{stage_no}").alias(f"entry_{stage_no}")
                for stage_no in stage_numbers
            )
        )
        .withColumn(
            "slice_no",
            F.row_number().over(Window.partitionBy(*session_keys).orderBy(SLICE)),
        )
        .withColumn("reached_0", F.lit(0))
    )
    for stage_no in stage_numbers:
        reached_slices = F.array(
            *(f"reached_{prior_stage}" for prior_stage in range(stage_no))
        )
        can_enter = F.get(reached_slices, F.col(f"entry_{stage_no}") - 1) < F.col(
            "slice_no"
        )
        first_slice = F.min(F.when(can_enter, F.col("slice_no"))).over(
            Window.partitionBy(*session_keys)
        )
        slice_summaries = slice_summaries.withColumn(f"reached_{stage_no}", first_slice)
    return slice_summaries.where(F.col("slice_no") == 1)
