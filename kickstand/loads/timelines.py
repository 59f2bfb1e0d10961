"""Store events clustered by user, device and time for index-like lookups on those columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.analytics.sequences import with_keys
from kickstand.operators.joins import semi_join
from kickstand.operators.timeline import Timeline, running_total
from kickstand.runtime import materialize, create_small_df
from kickstand.schema import (
    EVENT_COLUMNS,
    EVENT_ORDER,
    EVENT_SCHEMA,
    SEQUENCE_KEYS,
    SEQUENCE_SCHEMA,
)
from kickstand.storage.merge import read_affected_partitions
from kickstand.storage.table import Table
from kickstand.storage.tables import bucket_by_user
from kickstand.storage.warehouse import Warehouse

TIMELINES_TABLE = "user_timelines"

_ROWS_PER_BUCKET = 50_000_000
_MIN_BUCKETS = 16


def store_timelines(
    warehouse: Warehouse, events: DataFrame, num_buckets: int | None = None
) -> None:
    """Append events, hash-bucketed by user and sorted within each file.

    A lookup reads one bucket per user and skips pages whose min/max range excludes that user. The
    first call fixes the bucket count, which by default targets a few gigabytes per bucket.
    """
    num_buckets = num_buckets or max(_MIN_BUCKETS, events.count() // _ROWS_PER_BUCKET)
    schema = f"{SEQUENCE_SCHEMA}, {EVENT_SCHEMA}"
    table = Table(TIMELINES_TABLE, schema, sort_by=(*SEQUENCE_KEYS, "created_at"))
    with warehouse.transaction() as tx:
        tx.append(bucket_by_user(table, buckets=num_buckets), with_keys(events))


def fetch_timelines(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Return the events for each ``user_key`` in ``users``, numbered from 1 per device."""
    user_events = semi_join(_read_user_buckets(warehouse, users), users, ("user_key",))
    return _with_event_numbers(materialize(user_events, "timelines"))


def fetch_timelines_by_id(
    warehouse: Warehouse, anonymous_ids: Sequence[str]
) -> DataFrame:
    """Like ``fetch_timelines``, but pushes a short list of IDs down into the Parquet scan."""
    keys = [anonymous_id.lower() for anonymous_id in anonymous_ids]
    users = create_small_df(
        warehouse.spark, [(key,) for key in keys], "user_key string"
    )
    return _with_event_numbers(
        _read_user_buckets(warehouse, users).where(F.col("user_key").isin(keys))
    )


def _read_user_buckets(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    return read_affected_partitions(warehouse.snapshot(), TIMELINES_TABLE, users)


def _with_event_numbers(events: DataFrame) -> DataFrame:
    timeline = Timeline.of(events.drop("user_bucket"), SEQUENCE_KEYS, EVENT_ORDER)
    numbered = timeline.measure(event_no=running_total(F.lit(1))).rows
    return numbered.select(*SEQUENCE_KEYS, "event_no", *EVENT_COLUMNS)
