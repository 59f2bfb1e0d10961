"""Incremental loads that write only the events not already present in the target table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from kickstand.analytics.sequences import key_expressions, with_keys
from kickstand.functions.ordering import nulls_last, sort_key_struct
from kickstand.functions.row_hash import with_row_hash
from kickstand.functions.times import (
    MINUTE_US,
    micros_between,
    time_bucket,
    time_literal,
)
from kickstand.loads.ingest import append_hashed, quarantine_invalid
from kickstand.operators.heavy_keys import find_hot_keys, heavy_rows, is_hot_key
from kickstand.operators.joins import semi_join, anti_join, split_by_bloom_filter
from kickstand.operators.ranges import range_partition_with_window
from kickstand.runtime import fits_broadcast, materialize, repartition_small_input
from kickstand.schema import EVENT_COLUMNS, EVENT_IDENTITY, KEY_SOURCES, SEQUENCE_KEYS
from kickstand.storage.merge import merge_rows, read_affected_partitions
from kickstand.storage.table import Table
from kickstand.storage.tables import EVENTS, EVENTS_BY_USER
from kickstand.storage.warehouse import Snapshot, Transaction, Warehouse

CURRENT_EVENTS = EVENTS_BY_USER.named("current_events")

_IDENTITY_SOURCES = tuple(KEY_SOURCES.get(name, name) for name in EVENT_IDENTITY)
# Time range of a sequence matched in one task, similar to timeline slices. Repeated IDs within a
# bucket compress well in the shuffle, while a day of a placeholder ID spreads across many tasks.
_MATCH_BUCKET_US = 15 * MINUTE_US


def find_new_rows(snapshot: Snapshot, table: Table, incoming: DataFrame) -> DataFrame:
    """Return rows not in the table, matching by hash if it has one. Input duplicates are kept.

    Identical rows have identical timestamps, so the scan is pruned to the input's date partitions
    and skips rows received before the earliest incoming row. Stored rows are filtered to the
    incoming keys first, so none are shuffled when the delta can be broadcast. For larger deltas,
    Bloom filters limit the shuffle on both sides to likely matches.
    """
    columns = snapshot.definition(table).columns
    has_hash = "col_hash" in columns
    incoming = incoming.select(*(name for name in incoming.columns if name in columns))
    if has_hash:
        # Repartitioning a large delta would scatter each user's events and hurt compression.
        incoming = with_row_hash(
            repartition_small_input(incoming) if fits_broadcast(incoming) else incoming
        )
    incoming = materialize(incoming, "incoming")
    min_received_at = incoming.agg(F.min("received_at")).first()[0]
    if min_received_at is None:
        return incoming
    stored = read_affected_partitions(snapshot, table, incoming)
    stored = stored.where(F.col("received_at") >= time_literal(min_received_at))
    if has_hash:
        # Parquet null-count statistics let this second scan skip row groups with no null hashes.
        stored = stored.union(with_row_hash(stored.where(F.col("col_hash").isNull())))
    join_keys = ("col_hash",) if has_hash else EVENT_COLUMNS
    if fits_broadcast(incoming):
        return anti_join(incoming, semi_join(stored, incoming, join_keys), join_keys)
    stored_keys = materialize(
        split_by_bloom_filter(stored.select(*join_keys), incoming, join_keys)[0],
        "rivals",
    )
    possible_duplicates, new_rows = split_by_bloom_filter(
        incoming, stored_keys, join_keys
    )
    return new_rows.union(anti_join(possible_duplicates, stored_keys, join_keys))


def load_new_rows(
    warehouse: Warehouse, records: DataFrame, table: Table = EVENTS
) -> DataFrame:
    """Append the valid records whose hash is new, and return them as read back from the table."""
    with warehouse.transaction() as tx:
        return insert_new_rows(tx, table, records)


def insert_new_rows(tx: Transaction, table: Table, records: DataFrame) -> DataFrame:
    """Like ``load_new_rows``, but within an existing transaction."""
    valid = quarantine_invalid(tx, table, records)
    return tx.append_and_read(table, find_new_rows(tx, table, valid))


def load_new_events(
    warehouse: Warehouse,
    records: DataFrame,
    identity: Sequence[str] = EVENT_IDENTITY,
    table: Table = EVENTS,
) -> DataFrame:
    """Append the earliest received row for each event identity not already in the table.

    ``identity`` can include event columns, ``user_key`` and ``device_key``. Returns the inserted
    events, with each event's row count before deduplication in ``copies``.
    """
    with warehouse.transaction() as tx:
        valid = quarantine_invalid(tx, table, records)
        deduplicated = materialize(
            _deduplicate_by_identity(valid, identity, F.col("received_at")), "incoming"
        )
        stored = (
            read_affected_partitions(tx, table, deduplicated)
            if "created_at" in identity
            else tx.read(table)
        )
        existing = semi_join(with_keys(stored), deduplicated, identity)
        new_events = anti_join(deduplicated, existing, identity).select(
            *EVENT_COLUMNS, "copies"
        )
        new_events = materialize(new_events, "inserted")
        append_hashed(tx, table, new_events)
    return new_events


def get_latest_versions(events: DataFrame) -> DataFrame:
    """Return the latest received row for each event identity, clustered by day.

    Hot keys are deduplicated first so that heavily resent events do not cause task skew.
    """
    events = events.select(*EVENT_COLUMNS)
    keyed = with_keys(events)
    latest_first = micros_between("received_at", "created_at")
    if hot_keys := find_hot_keys(keyed, EVENT_IDENTITY):
        is_hot = is_hot_key(EVENT_IDENTITY, hot_keys)
        deduplicated = _deduplicate_by_identity(
            keyed.where(is_hot), EVENT_IDENTITY, latest_first
        )
        events = (
            keyed.where(~is_hot)
            .select(*EVENT_COLUMNS)
            .union(deduplicated.select(*EVENT_COLUMNS))
        )
    events, identity_window = _partition_by_identity(events)
    row_number = F.row_number().over(
        identity_window.orderBy(*nulls_last(("rank", *EVENT_COLUMNS)))
    )
    ranked = events.withColumn("rank", latest_first).withColumn("place", row_number)
    return with_keys(ranked.where("place = 1").select(*EVENT_COLUMNS))


def upsert_latest(
    warehouse: Warehouse, records: DataFrame, table: Table = CURRENT_EVENTS
) -> DataFrame:
    """Upsert events, keeping only the latest received row for each identity.

    Returns the written rows, with ``merge_action`` set to 'inserted' or 'updated'.
    """
    with warehouse.transaction() as tx:
        valid = materialize(
            quarantine_invalid(tx, table, records).select(*EVENT_COLUMNS), "valid"
        )
        incoming = materialize(
            get_latest_versions(valid).select(*EVENT_COLUMNS), "incoming"
        )
        action = F.when(
            F.col("is_offered") & F.col("stored_at").isNull(), "inserted"
        ).when(F.col("received_at") > F.col("stored_at"), "updated")
        compared = (
            _with_stored_times(incoming, read_affected_partitions(tx, table, incoming))
            .select(*EVENT_COLUMNS, action.alias("merge_action"), "in_flood")
            .where("merge_action IS NOT NULL OR in_flood")
        )
        compared = materialize(compared, "upserts")
        changes = compared.where("merge_action IS NOT NULL").drop("in_flood")
        merge_rows(
            tx,
            table,
            EVENT_IDENTITY,
            with_row_hash(changes),
            derived=key_expressions(),
            materialized=True,
            may_be_heavy=not compared.where("in_flood").isEmpty(),
        )
    return with_keys(changes).select(*SEQUENCE_KEYS, *changes.columns)


def with_merge_actions(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the ``merge_action`` from ``upsert_latest`` to current events, defaulting to 'kept'."""
    actions = changes.select(*_IDENTITY_SOURCES, F.col("merge_action").alias("_action"))
    combined, identity_window = _union_with_identity_window(events, actions)
    action = F.coalesce(F.max("_action").over(identity_window), F.lit("kept"))
    return (
        combined.withColumn("merge_action", action)
        .where(F.isnull("_action"))
        .drop("_action")
    )


def _with_stored_times(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Left-join deduplicated events to each stored version's ``received_at``, as ``stored_at``.

    Hot-key rows are flagged with ``in_flood``. They are returned even when there is no incoming
    version (``is_offered`` is false), so the merge does not need to scan the table for hot keys.
    """
    # ID casing can differ between versions, so the incoming IDs are included in the value columns.
    value_columns = [name for name in EVENT_COLUMNS if name not in EVENT_IDENTITY]
    source = incoming.select(*_IDENTITY_SOURCES, F.struct(*value_columns).alias("own"))
    target = stored.select(*_IDENTITY_SOURCES, F.col("received_at").alias("stored_at"))
    combined, identity_window = _union_with_identity_window(source, target)
    source_values = F.first("own", ignorenulls=True)
    version_count = F.count("*")
    return (
        combined.withColumns(
            {
                "offer": source_values.over(identity_window),
                "versions": version_count.over(identity_window),
            }
        )
        .withColumn("is_offered", F.isnotnull("offer"))
        .withColumn("in_flood", F.col("versions") >= heavy_rows(stored.sparkSession))
        .where("(is_offered OR in_flood) AND (own IS NULL OR versions = 1)")
        .select(
            "offer.*", "event_name", "created_at", "stored_at", "is_offered", "in_flood"
        )
    )


def _union_with_identity_window(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, WindowSpec]:
    """Return the union of both inputs, each scanned once, and a window partitioned by identity."""
    bucket_keys = (
        *key_expressions().values(),
        time_bucket("created_at", _MATCH_BUCKET_US),
    )
    return _partition_by_identity(
        left.unionByName(right, allowMissingColumns=True), bucket_keys
    )


def _partition_by_identity(
    events: DataFrame, bucket_keys: Sequence[Column] = ()
) -> tuple[DataFrame, WindowSpec]:
    return range_partition_with_window(
        events,
        "created_at",
        *key_expressions().values(),
        "event_name",
        cells=bucket_keys,
    )


def _deduplicate_by_identity(
    events: DataFrame, identity: Sequence[str], rank: Column
) -> DataFrame:
    """Keep the row with the smallest ``rank`` per identity, breaking ties by ascending event columns."""
    min_row = F.min(sort_key_struct(("rank", *EVENT_COLUMNS)))
    deduplicated = (
        with_keys(events)
        .withColumn("rank", rank)
        .groupBy(*identity)
        .agg(min_row.alias("winner"), F.count("*").alias("copies"))
    )
    return with_keys(
        deduplicated.select(*(f"winner.{name}" for name in EVENT_COLUMNS), "copies")
    )
