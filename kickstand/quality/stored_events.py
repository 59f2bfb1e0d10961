"""Audits of stored events: event names, duplicates and late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.analytics.sequences import named, with_keys
from kickstand.functions.times import DAY_US, MINUTE_US, date_of, micros_between
from kickstand.operators.timeline import Timeline, max_before
from kickstand.rules import DEFAULT_RULES, OPEN_MARKERS, RIDE_MARKERS, SessionRules
from kickstand.schema import EVENT_COLUMNS, EVENT_IDENTITY, SEQUENCE_KEYS


def catalog_event_names(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """List event names with counts and matching rules, to catch false negatives and positives."""
    return (
        events.groupBy("event_name")
        .agg(F.count("*").alias("events"), F.min("created_at").alias("first_at"))
        .withColumns(
            {
                "marks_booking": rules.marks_booking(),
                "counts_ride": rules.counts_ride(),
                "open_marker": named(*OPEN_MARKERS).eqNullSafe(True),
                "ride_marker": named(*RIDE_MARKERS).eqNullSafe(True),
            }
        )
    )


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Find events stored more than once. ``versions`` is 1 for exact duplicates, more if resent."""
    version_counts = events.groupBy(*EVENT_COLUMNS).count()
    return (
        with_keys(version_counts)
        .groupBy(*EVENT_IDENTITY)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") > 1)
    )


def measure_delivery_delays(events: DataFrame) -> DataFrame:
    """Summarize delivery delays and out-of-order events per received date and OS.

    An event is out of order if a newer event in its sequence was received before it. Ties on
    ``received_at`` are ordered by ``created_at``, so events received together are never out of
    order relative to each other.
    """
    order_columns = ("received_at", "created_at")
    keyed_df = with_keys(events).select(
        *SEQUENCE_KEYS, *order_columns, "context_os_name"
    )
    timeline = Timeline.of(keyed_df, SEQUENCE_KEYS, order_columns).measure(
        newest_before=max_before(F.col("created_at"))
    )
    delay = F.col("delay")
    return (
        timeline.rows.withColumn("delay", micros_between("created_at", "received_at"))
        .groupBy(date_of("received_at").alias("received_date"), "context_os_name")
        .agg(
            F.count("*").alias("events"),
            F.count_if(delay < 0).alias("negative"),
            F.count_if(delay > 15 * MINUTE_US).alias("over_15_minutes"),
            F.count_if(delay > DAY_US).alias("over_1_day"),
            F.count_if(F.col("newest_before") > F.col("created_at")).alias(
                "out_of_order"
            ),
            F.max(delay).alias("max_delay_us"),
        )
    )
