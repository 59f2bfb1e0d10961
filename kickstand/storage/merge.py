"""Row-level upserts and deletes that rewrite only the affected partitions of a table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.operators.heavy_keys import find_hot_keys
from kickstand.operators.joins import anti_join
from kickstand.operators.ranges import range_partition_with_window
from kickstand.runtime import fits_broadcast, materialize
from kickstand.storage.table import Table
from kickstand.storage.warehouse import Snapshot, Transaction, Warehouse


def read_affected_partitions(
    snapshot: Snapshot, table: Table | str, df: DataFrame, **overrides: Column | None
) -> DataFrame:
    """Read the partitions that the rows of ``df`` belong to. See ``Table.partitions_of``."""
    return snapshot.read(table).where(
        snapshot.definition(table).partitions_of(df, **overrides)
    )


def merge_rows(
    tx: Transaction,
    table: Table,
    keys: Sequence[str],
    upserts: DataFrame,
    deleted: DataFrame | None = None,
    derived: Mapping[str, Column] | None = None,
    *,
    materialized: bool = False,
    may_be_heavy: bool = True,
) -> None:
    """Upsert rows, replacing all existing rows with the same key, and delete keys in ``deleted``.

    If a row moves to another partition, its old version must also be included in ``deleted``.
    ``derived`` provides expressions for key columns that the table does not store.

    Set ``materialized`` if the input is already materialized, to avoid copying it again. Set
    ``may_be_heavy=False`` to skip the skew scan when neither new nor existing rows have hot keys.
    """
    table, derived = tx.create(table), dict(derived or {})
    if not tx.folders[table.name]:
        tx.append(table, upserts)
        return
    columns = table.columns
    changes = upserts.select(*columns, F.lit(False).alias("_deleted"))
    if deleted is not None:
        changes = changes.union(deleted.select(*columns, F.lit(True)))
    if not materialized:
        changes = materialize(changes, "changes")

    if changes.isEmpty():
        return
    partition_filter = table.partitions_of(changes)
    existing = tx.read(table).where(partition_filter).select(*columns)
    combined = changes.unionByName(existing, allowMissingColumns=True)
    if fits_broadcast(changes) or (
        may_be_heavy and find_hot_keys(combined.withColumns(derived), keys)
    ):
        unchanged = anti_join(
            existing.withColumns(derived), changes.withColumns(derived), keys
        )
        merged = unchanged.select(*columns).union(
            changes.where("NOT _deleted").select(*columns)
        )
        tx.overwrite(table, merged, partition_filter)
    else:
        merged = _merge_range_partitioned(
            table, combined, [derived.get(name, name) for name in keys]
        )
        tx.overwrite(table, merged, partition_filter, gathered=True)


def _merge_range_partitioned(
    table: Table, df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Merge changes into existing rows (null ``_deleted``), sharing one shuffle with the write."""
    df, key_window = range_partition_with_window(
        df, *table.partition_values.values(), *keys
    )
    with_change_counts = df.withColumn("_changes", F.count("_deleted").over(key_window))
    return with_change_counts.where("_changes = 0 OR NOT _deleted")


def compact(warehouse: Warehouse, table: Table | str, max_writes: int = 1) -> list[str]:
    """Compact partitions made up of more than ``max_writes`` writes and return their names.

    Late events add small files to many old date partitions on every load, which slows later reads.
    """
    with warehouse.transaction() as tx:
        return compact_in_transaction(tx, table, max_writes)


def compact_in_transaction(
    tx: Transaction, table: Table | str, max_writes: int
) -> list[str]:
    """Run ``compact`` within an existing transaction."""
    table = tx.definition(table)
    writes = defaultdict(list)
    for folder in tx.folders.get(table.name, ()):
        writes[folder.partition("/")[2]].append(folder)
    fragmented = sorted(
        partition for partition in writes if len(writes[partition]) > max_writes
    )
    if folders := [folder for partition in fragmented for folder in writes[partition]]:
        # Compaction does not change the rows, so data derived from this revision stays valid.
        saved_marks = dict(tx.marks)
        tx.append(table, tx.read(table, folders))
        tx.retire(table, folders)
        tx.marks = saved_marks
    return fragmented
