"""Sessionize events and flag the sessions that reached a booking.

The column names ``succesful_booking`` and ``preceeding_event`` are misspelled for compatibility
with existing reports.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.analytics.rides import pair_rides
from kickstand.analytics.sequences import (
    event_sessions,
    build_event_timeline,
    last_row,
    named,
    with_keys,
)
from kickstand.functions.text import yes_no
from kickstand.functions.times import (
    HOUR_US,
    SECOND_US,
    micros_between,
    time_bucket,
    week_of,
    whole_minutes,
)
from kickstand.operators.percentiles import exact_percentiles
from kickstand.operators.spans import (
    SpanAggregate,
    agg_any,
    build_cell_spans,
    agg_count,
    merge_spans,
    sessionize,
)
from kickstand.operators.timeline import (
    WindowMeasure,
    Timeline,
    any_in_session,
    first_before,
    max_before,
    previous_value,
    running_total,
)
from kickstand.rules import (
    DEFAULT_RULES,
    OPEN_MARKERS,
    RIDE_DONE,
    RIDE_MARKERS,
    RIDE_STARTED,
    SessionRules,
)
from kickstand.schema import EVENT_COLUMNS, EVENT_ORDER, SEQUENCE_KEYS

LABEL_COLUMNS = (
    "minute_diff_between_events",
    "running_ride_count",
    "sess_count",
    "succesful_booking",
)

# Aggregations for merging partial summaries of the same session. 'Y' sorts after 'N'.
SUMMARY_MERGE_FUNCTIONS = {"events": F.sum, "rides": F.sum, "succesful_booking": F.max}

_INFINITE_GAP_US = (1 << 63) - 1


def label_events(events: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Label each event with its preceding gap, running ride count, session and booking flag.

    Additional input columns, such as the event hash, are preserved.
    """
    timeline = Timeline.of(with_keys(events), SEQUENCE_KEYS, EVENT_ORDER, rules.gap_us)
    return _with_labels(timeline, rules).select(*events.columns, *LABEL_COLUMNS)


def label_events_incrementally(
    events: DataFrame, prior_state: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Label each sequence's later sessions like ``label_events``, without reading earlier ones.

    For each sequence with earlier sessions, ``prior_state`` holds the keys, ``created_at``,
    ``running_ride_count`` and ``sess_count`` of the last event in those sessions. That row seeds
    the running counts, so no other history is needed.
    """
    counts = ("running_ride_count", "sess_count")
    seed_rows = prior_state.select(
        *SEQUENCE_KEYS, "created_at", F.struct(*counts).alias("counts")
    )
    rows = with_keys(events.select(*EVENT_COLUMNS)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    timeline = Timeline.of(rows, SEQUENCE_KEYS, EVENT_ORDER, rules.gap_us)
    return (
        _with_labels(timeline, rules, past=previous_value(F.col("counts")))
        .where(F.isnull("counts"))
        .withColumns(
            {
                name: F.col(name) + F.coalesce(f"past.{name}", F.lit(0))
                for name in counts
            }
        )
        .select(*EVENT_COLUMNS, *LABEL_COLUMNS)
    )


def _with_labels(
    timeline: Timeline, rules: SessionRules, **more: WindowMeasure
) -> DataFrame:
    timeline = timeline.with_sessions(
        previous_at=max_before(F.col("created_at")), **_session_labels(rules), **more
    )
    minutes = whole_minutes(micros_between("previous_at", "created_at"))
    return timeline.rows.withColumns(
        {
            "minute_diff_between_events": F.coalesce(minutes, F.lit(0)),
            "succesful_booking": yes_no(F.col("booked")),
        }
    )


def label_events_with_intervals(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Label each event with its session, adding the elapsed time for ride starts and ends.

    A start is measured from the last app open or start, and an end from the last start or end.
    If there is none, the reference event is the first event of the sequence, regardless of type.
    """
    timeline = build_event_timeline(events, *EVENT_COLUMNS, rules=rules).with_sessions(
        **_session_labels(rules), **_reference_event_measures()
    )
    reference_event = F.when(
        named(RIDE_STARTED), F.coalesce("open_marker", "first_event")
    ).when(named(RIDE_DONE), F.coalesce("ride_marker", "first_event"))
    return timeline.rows.select(
        "anonymous_id",
        "business_zoned",
        "context_app_version",
        "context_device_id",
        "context_os_name",
        "created_at",
        "running_ride_count",
        "sess_count",
        yes_no(F.col("booked")).alias("succesful_booking"),
        reference_event["event_name"].alias("preceeding_event"),
        "event_name",
        micros_between(reference_event["created_at"], "created_at").alias(
            "event_interval_us"
        ),
    )


def label_marker_blocks(events: DataFrame) -> DataFrame:
    """Label each event with its booking attempt and ride phase.

    A new ``open`` block begins at each app open or ride start, and a new ``ride`` block at each
    ride start or end. Blocks are numbered from 1 and labeled with their starting event. Events
    before the first marker have a null block number and use the sequence's first event instead.
    """
    markers = {"open": named(*OPEN_MARKERS), "ride": named(*RIDE_MARKERS)}
    timeline = build_event_timeline(events, "event_name").measure(
        **{
            f"{kind}_block": running_total(F.when(cond, 1))
            for kind, cond in markers.items()
        },
        **_reference_event_measures(),
    )
    block_columns = []
    for kind, cond in markers.items():
        start_event = F.coalesce(
            F.when(cond, _event_struct()),
            f"{kind}_marker",
            "first_event",
            _event_struct(),
        )
        block_columns += [
            f"{kind}_block",
            start_event["event_name"].alias(f"{kind}_block_event"),
            start_event["created_at"].alias(f"{kind}_block_start"),
        ]
    return timeline.rows.select(
        *SEQUENCE_KEYS, "created_at", "event_name", *block_columns
    )


def _session_labels(rules: SessionRules) -> dict[str, WindowMeasure]:
    return {
        "running_ride_count": running_total(rules.counts_ride()),
        "booked": any_in_session(rules.marks_booking()),
    }


def _event_struct() -> Column:
    return F.struct("event_name", "created_at")


def _reference_event_measures() -> dict[str, WindowMeasure]:
    return {
        "open_marker": previous_value(F.when(named(*OPEN_MARKERS), _event_struct())),
        "ride_marker": previous_value(F.when(named(*RIDE_MARKERS), _event_struct())),
        "first_event": first_before(_event_struct()),
    }


def sort_by_user_and_time(labeled_events: DataFrame) -> DataFrame:
    """Sort labeled events by user, then time. Left to the caller, as it adds a second shuffle."""
    return labeled_events.orderBy(
        F.lower("anonymous_id").asc_nulls_last(), "created_at"
    )


def summarize_log(
    log: DataFrame,
    keys: Sequence[str],
    time_column: str,
    name_column: str,
    rules: SessionRules,
    **more: SpanAggregate,
) -> DataFrame:
    """Return one row per session of any event log, dropping rows with a null timestamp."""
    aggs = {
        "events": agg_count(),
        **more,
        "rides": agg_count(rules.counts_ride(name_column)),
        "succesful_booking": agg_any(rules.marks_booking(name_column)),
    }
    valid_events = log.where(F.col(time_column).isNotNull())
    return sessionize(valid_events, keys, time_column, rules.gap_us, aggs).withColumn(
        "succesful_booking", yes_no(F.col("succesful_booking"))
    )


def summarize_sessions(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES, **more: SpanAggregate
) -> DataFrame:
    """Summarize each app session with its time range, event count, ride count and booking flag."""
    keyed_events = with_keys(events)
    return summarize_log(
        keyed_events, SEQUENCE_KEYS, "created_at", "event_name", rules, **more
    )


def find_unbooked_sessions(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return sessions without a booking, with the name and city of their last event."""
    sessions = event_sessions(
        events, rules, events=agg_count(), last=last_row("event_name", "business_zoned")
    )
    return sessions.where(~F.col("booked")).select(
        *SEQUENCE_KEYS,
        "sess_count",
        "session_start",
        "session_end",
        "events",
        F.col("last.event_name").alias("last_event"),
        F.col("last.business_zoned").alias("last_zone"),
    )


def summarize_ride_aware_sessions(
    events: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
    max_ride_us: int = 2 * HOUR_US,
) -> DataFrame:
    """Summarize sessions, ignoring inactivity during a ride so that each trip is counted once.

    Each ride is added as a span with no events, which merges the activity spans it overlaps.
    ``bridged_gaps`` counts the session boundaries removed this way.
    """
    aggs = {"events": agg_count(), "booked": agg_any(rules.marks_booking())}
    activity = build_cell_spans(
        with_keys(events), SEQUENCE_KEYS, "created_at", rules.gap_us, aggs
    )
    ride_spans = (
        pair_rides(events)
        .where(F.col("duration_us").between(rules.gap_us, max_ride_us))
        .groupBy(*SEQUENCE_KEYS, time_bucket("started_at", rules.gap_us).alias("cell"))
        .agg(
            F.min("started_at").alias("session_start"),
            F.max("done_at").alias("session_end"),
        )
    )

    preceding_window = (
        Window.partitionBy(*SEQUENCE_KEYS)
        .orderBy("session_start", "session_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_events = F.col("events").isNotNull()
    last_event_at = F.max(F.when(has_events, F.col("session_end"))).over(
        preceding_window
    )
    is_new_session = has_events & (
        micros_between(last_event_at, "session_start") >= rules.gap_us
    )
    spans = activity.unionByName(ride_spans, allowMissingColumns=True).withColumn(
        "plain_sessions", F.coalesce(is_new_session, F.lit(True)).cast("bigint")
    )
    merge_functions = {"events": F.sum, "plain_sessions": F.sum, "booked": F.max}
    return merge_spans(spans, SEQUENCE_KEYS, rules.gap_us, merge_functions).select(
        *SEQUENCE_KEYS,
        "session_start",
        "session_end",
        "events",
        (F.col("plain_sessions") - 1).alias("bridged_gaps"),
        yes_no(F.col("booked")).alias("succesful_booking"),
    )


def compare_session_gaps(
    events: DataFrame,
    gaps_in_minutes: Sequence[int] = (5, 10, 15, 30, 60, 360),
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute session counts, bookings and mean length for several gap thresholds in one pass.

    Events are sessionized once, at the smallest threshold. A larger threshold can only merge these
    base sessions, so its metrics can be derived from the gaps between them.
    """
    base_sessions = event_sessions(
        events, replace(rules, gap_minutes=min(gaps_in_minutes)), events=agg_count()
    )
    sequence_window = Window.partitionBy(*SEQUENCE_KEYS).orderBy("sess_count")
    infinite_gap = F.lit(_INFINITE_GAP_US)
    gap_before = micros_between(
        F.lag("session_end").over(sequence_window), "session_start"
    )
    gap_after = micros_between(
        "session_end", F.lead("session_start").over(sequence_window)
    )
    preceding_window = sequence_window.rowsBetween(Window.unboundedPreceding, -1)
    base_sessions = base_sessions.withColumns(
        {
            "length": micros_between("session_start", "session_end"),
            "pause_before": F.coalesce(gap_before, infinite_gap),
            "pause_after": F.coalesce(gap_after, infinite_gap),
            "bookings_before": F.count_if("booked").over(preceding_window),
        }
    ).withColumn(
        "longest_pause_since_booking",
        F.max("pause_before").over(
            Window.partitionBy(*SEQUENCE_KEYS, "bookings_before")
        ),
    )

    def build_metrics(gap_minutes: int) -> Column:
        gap_us = replace(rules, gap_minutes=gap_minutes).gap_us
        return F.expr(f"""struct(
            {gap_minutes} AS gap_minutes,
            count_if(pause_before >= {gap_us}) AS sessions,
            count_if(booked AND longest_pause_since_booking >= {gap_us}) AS booked_sessions,
            count_if(events = 1 AND least(pause_before, pause_after) >= {gap_us})
                AS single_event_sessions,
            sum(double(length + if(pause_before < {gap_us}, pause_before, 0)))
                / {SECOND_US} / count_if(pause_before >= {gap_us}) AS mean_seconds
        )""")

    gap_metrics = base_sessions.agg(
        F.array(*map(build_metrics, gaps_in_minutes)).alias("figures")
    )
    return gap_metrics.select(F.inline("figures"))


def weekly_length_percentiles(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact session length percentiles per week for booked and unbooked sessions."""
    lengths = event_sessions(events, rules).select(
        week_of("session_start").alias("week_start"),
        yes_no(F.col("booked")).alias("succesful_booking"),
        micros_between("session_start", "session_end").alias("length_us"),
    )
    percentiles = {"p50_us": 50, "p90_us": 90, "p99_us": 99}
    return exact_percentiles(
        lengths,
        ("week_start", "succesful_booking"),
        "length_us",
        percentiles,
        count_as="sessions",
    )
