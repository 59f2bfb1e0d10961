"""Aggregate events into sessions without sorting each key's events.

Time is divided into buckets as wide as the session gap. Events in the same bucket are less than a
gap apart, so a key's events in one bucket always share a session and can be pre-aggregated by a
plain ``groupBy`` before the shuffle. Only the resulting *spans* are sorted and merged into
sessions. A key has at most one span per bucket, about 35,000 a year, whether it has a hundred
events or a third of the table.

Sessions are also spans, so the same logic merges new events into previously stored sessions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.times import micros_between, time_bucket

Merge = Callable[[str], Column]


@dataclass(frozen=True)
class SpanAggregate:
    """A two-phase aggregate: first over a span's rows, then over a session's spans."""

    of_rows: Column
    of_spans: Merge


def agg_count(condition: Column | None = None) -> SpanAggregate:
    """Count all rows, or only those matching ``condition``."""
    return SpanAggregate(
        F.count("*") if condition is None else F.count_if(condition), F.sum
    )


def agg_any(condition: Column) -> SpanAggregate:
    """Check whether any row matches ``condition``. The result is never null."""
    return SpanAggregate(F.count_if(condition) > 0, F.max)


def agg_min(value: Column) -> SpanAggregate:
    """Compute the minimum non-null value."""
    return SpanAggregate(F.min(value), F.min)


def agg_max(value: Column) -> SpanAggregate:
    """Compute the maximum non-null value."""
    return SpanAggregate(F.max(value), F.max)


def build_cell_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_us: int,
    aggs: Mapping[str, SpanAggregate],
) -> DataFrame:
    """Compute ``session_start``, ``session_end`` and ``aggs`` per key and time bucket (``cell``)."""
    return df.groupBy(*keys, time_bucket(time_col, gap_us).alias("cell")).agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
        *(agg.of_rows.alias(name) for name, agg in aggs.items()),
    )


def number_spans(spans: DataFrame, keys: Sequence[str], gap_us: int) -> DataFrame:
    """Add a zero-based ``sess_count``, shared by spans that overlap or are under a gap apart."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = micros_between(max_prev_end, "session_start") >= gap_us
    return (
        spans.withColumn("_opens_session", is_session_start)
        .withColumn("sess_count", F.count_if("_opens_session").over(window))
        .drop("_opens_session")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_us: int, merge_funcs: Mapping[str, Merge]
) -> DataFrame:
    """Merge spans into numbered sessions, aggregating the columns named in ``merge_funcs``."""
    return (
        number_spans(spans, keys, gap_us)
        .groupBy(*keys, "sess_count")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(merge(name).alias(name) for name, merge in merge_funcs.items()),
        )
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_us: int,
    aggs: Mapping[str, SpanAggregate],
) -> DataFrame:
    """Return one row per session with its keys, ``sess_count``, start, end and aggregates."""
    spans = build_cell_spans(df, keys, time_col, gap_us, aggs)
    return merge_spans(
        spans, keys, gap_us, {name: agg.of_spans for name, agg in aggs.items()}
    )
