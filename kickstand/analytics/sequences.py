"""Event-level and session-level views shared by all analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.ordering import sort_key_struct
from kickstand.operators.spans import (
    SpanAggregate,
    agg_any,
    agg_max,
    agg_min,
    sessionize,
)
from kickstand.operators.timeline import Timeline
from kickstand.rules import DEFAULT_RULES, SessionRules
from kickstand.schema import EVENT_ORDER, KEY_SOURCES, SEQUENCE_KEYS


def key_expressions() -> dict[str, Column]:
    """Return the expressions that derive ``user_key`` and ``device_key`` from event columns."""
    return {key: F.lower(column) for key, column in KEY_SOURCES.items()}


def with_keys(events: DataFrame) -> DataFrame:
    """Add ``user_key`` and ``device_key``."""
    return events.withColumns(key_expressions())


def named(*names: str) -> Column:
    """Return whether ``event_name`` exactly matches any of ``names``, or null if it is null."""
    return F.col("event_name").isin(*names)


def event_order_prefix(*columns: str) -> tuple[str, ...]:
    """Return the shortest non-empty prefix of ``EVENT_ORDER`` that includes ``columns``.

    A job using only these columns cannot distinguish tied rows, so the rest can be pruned.
    """
    return EVENT_ORDER[: max(map(EVENT_ORDER.index, columns), default=0) + 1]


def build_event_timeline(
    events: DataFrame, *columns: str, rules: SessionRules = DEFAULT_RULES
) -> Timeline:
    """Build an ordered timeline per sequence with at least its keys, ``created_at`` and columns."""
    sort_columns = event_order_prefix(*columns)
    keyed_events = with_keys(events).select(*SEQUENCE_KEYS, *sort_columns)
    return Timeline.of(keyed_events, SEQUENCE_KEYS, sort_columns, rules.gap_us)


def event_sessions(
    events: DataFrame, rules: SessionRules, /, **aggs: SpanAggregate
) -> DataFrame:
    """Return one row per session with its keys, number, start, end, ``booked`` and aggregates."""
    aggs = {"booked": agg_any(rules.marks_booking()), **aggs}
    return sessionize(
        with_keys(events), SEQUENCE_KEYS, "created_at", rules.gap_us, aggs
    )


def first_row(*columns: str) -> SpanAggregate:
    """Return an aggregate for a session's first event, as a struct that includes ``columns``."""
    return agg_min(sort_key_struct(event_order_prefix(*columns)))


def last_row(*columns: str) -> SpanAggregate:
    """Return an aggregate for a session's last event, as a struct that includes ``columns``."""
    return agg_max(sort_key_struct(event_order_prefix(*columns)))


def first_non_null(column: str) -> SpanAggregate:
    """Return an aggregate for a session's first non-null value as ``struct(created_at, value)``."""
    timestamped_value = F.struct("created_at", F.col(column).alias("value"))
    return agg_min(F.when(F.col(column).isNotNull(), timestamped_value))
