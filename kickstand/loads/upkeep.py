"""Event table maintenance: row hash backfills, UUID keys and user data erasure."""

import logging
import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.analytics.sequences import with_keys
from kickstand.functions.row_hash import with_row_hash
from kickstand.functions.uuids import SERIAL_BITS, time_uuid
from kickstand.operators.joins import semi_join, anti_join
from kickstand.runtime import materialize, scratch_scope
from kickstand.schema import EVENT_SCHEMA
from kickstand.storage.table import Table
from kickstand.storage.tables import EVENTS
from kickstand.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

KEYED_EVENTS = Table("keyed_events", f"event_uuid string, {EVENT_SCHEMA}")


def backfill_hashes(warehouse: Warehouse, table: Table = EVENTS) -> None:
    """Add ``col_hash`` to a table and backfill nulls, rewriting only the affected date partitions.

    Writes sort the rows in each task, and a Parquet split decompresses to many times its size on
    disk. Rows are therefore split into smaller partitions first, before the hashes widen them.
    """
    with warehouse.transaction() as tx:
        tx.add_column(table, "col_hash", "string")
        unhashed = tx.read(table).where(F.col("col_hash").isNull())
        if not unhashed.isEmpty():
            table = tx.definition(table)
            partition_filter = table.partitions_of(unhashed)
            repartitioned = table.gather(tx.read(table).where(partition_filter))
            tx.overwrite(
                table, with_row_hash(repartitioned), partition_filter, gathered=True
            )


def store_with_uuids(
    warehouse: Warehouse, events: DataFrame, table: Table = KEYED_EVENTS
) -> None:
    """Append events keyed by time-based UUIDs, committing only if all keys are unique.

    Rows with the same timestamp are distinguished by a per-write serial number, which needs no
    shuffle. Serial numbers start at a random offset to avoid collisions with other writes.
    """
    serial_offset = secrets.randbits(SERIAL_BITS)
    event_uuid = time_uuid(
        F.col("created_at"), F.monotonically_increasing_id() + serial_offset
    )
    with warehouse.transaction() as tx:
        tx.append(table, events.withColumn("event_uuid", event_uuid))
        n_rows, n_keys = (
            tx.read(table).agg(F.count("*"), F.count_distinct("event_uuid")).first()
        )
        if n_rows != n_keys:
            raise ValueError(
                f"{n_rows - n_keys} rows of {table.name} would have no key of their own"
            )


def requested_users(requests: DataFrame, kind: str) -> DataFrame:
    """Return the ``user_key`` of each request of the given kind, skipping null IDs."""
    matching = requests.where(
        (F.col("kind") == kind) & F.col("anonymous_id").isNotNull()
    )
    return matching.select(F.lower("anonymous_id").alias("user_key"))


def erase_events(warehouse: Warehouse, users: DataFrame, table: Table = EVENTS) -> int:
    """Delete the given users' events and return the number of rows deleted.

    Only the affected date partitions are rewritten. The replaced files are no longer referenced by
    the table; see ``Warehouse.unused_folders``.
    """
    with scratch_scope(warehouse.spark), warehouse.transaction() as tx:
        stored = with_keys(tx.read(table))
        to_delete = materialize(semi_join(stored, users, ("user_key",)), "erased")
        if deleted_count := to_delete.count():
            partition_filter = tx.definition(table).partitions_of(to_delete)
            retained = anti_join(stored.where(partition_filter), users, ("user_key",))
            tx.overwrite(table, retained, partition_filter)
    logger.info("%d rows erased from %s", deleted_count, table.name)
    return deleted_count
