"""Running aggregates held in Spark's state store and written to tables as they change.

There is no watermark, so late events are never dropped. With many devices, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.analytics.sequences import named, event_order_prefix, with_keys
from kickstand.functions.ordering import sort_key_struct
from kickstand.rules import (
    APP_OPENED,
    DEFAULT_RULES,
    RIDE_DONE,
    RIDE_MARKERS,
    RIDE_STARTED,
    SessionRules,
)
from kickstand.schema import SEQUENCE_KEYS, SEQUENCE_SCHEMA
from kickstand.storage.merge import compact_in_transaction, merge_rows
from kickstand.storage.table import Table
from kickstand.storage.tables import daily_table
from kickstand.storage.warehouse import Transaction
from kickstand.streaming.job import StreamJob

ZONE_ACTIVITY = daily_table(
    "zone_activity",
    "window_start timestamp_ntz, business_zoned string, events bigint, opens bigint, "
    "ride_starts bigint, ride_ends bigint",
    "window_date",
    "window_start",
)
DEVICE_STATE_SCHEMA = (
    f"{SEQUENCE_SCHEMA}, events bigint, running_ride_count bigint, last_event string, "
    "last_at timestamp_ntz, on_ride boolean"
)
# Updates are appended. Readers see the latest state (highest event count) per user and device.
DEVICE_STATE = Table(
    "device_state",
    DEVICE_STATE_SCHEMA,
    sort_by=SEQUENCE_KEYS,
    shown_as="""
        SELECT * EXCEPT (age) FROM (
            SELECT *, row_number() OVER (PARTITION BY user_key, device_key ORDER BY events DESC) age
            FROM {rows}
        ) WHERE age = 1""",
)


def zone_activity_job(window: str = "15 minutes") -> StreamJob:
    """Maintain ``ZONE_ACTIVITY``: event, app open and ride start/end counts per city and window."""

    def aggregate(events: DataFrame) -> DataFrame:
        return (
            events.groupBy(F.window("created_at", window), "business_zoned")
            .agg(
                F.count("*").alias("events"),
                F.count_if(named(APP_OPENED)).alias("opens"),
                F.count_if(named(RIDE_STARTED)).alias("ride_starts"),
                F.count_if(named(RIDE_DONE)).alias("ride_ends"),
            )
            .withColumn("window_start", F.col("window.start"))
        )

    def apply_batch(tx: Transaction, updates: DataFrame) -> None:
        merge_rows(tx, ZONE_ACTIVITY, ("window_start", "business_zoned"), updates)

    return StreamJob(ZONE_ACTIVITY.name, apply_batch, aggregate)


def device_state_job(
    rules: SessionRules = DEFAULT_RULES, fold_every: int = 200
) -> StreamJob:
    """Maintain counts, the latest event and a ride-in-progress flag per user and device.

    Each batch appends only the updated states, without reading the table. Every ``fold_every``
    batches, compaction removes superseded states from the table's files.
    """

    def aggregate(events: DataFrame) -> DataFrame:
        sort_key = sort_key_struct(event_order_prefix("event_name"))
        last_ride_event = F.max(F.when(named(*RIDE_MARKERS), sort_key))["event_name"]
        return (
            with_keys(events)
            .groupBy(*SEQUENCE_KEYS)
            .agg(
                F.count("*").alias("events"),
                F.count_if(rules.counts_ride()).alias("running_ride_count"),
                F.max(sort_key)["event_name"].alias("last_event"),
                F.max("created_at").alias("last_at"),
                last_ride_event.eqNullSafe(RIDE_STARTED).alias("on_ride"),
            )
        )

    def apply_batch(tx: Transaction, updates: DataFrame) -> None:
        tx.append(DEVICE_STATE, updates)
        compact_in_transaction(tx, DEVICE_STATE, max_writes=fold_every)

    return StreamJob(DEVICE_STATE.name, apply_batch, aggregate)
