"""A Bloom filter over stored row hashes that detects definitely new rows without a table lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.row_hash import with_row_hash
from kickstand.operators.bloom import (
    FILTER_SCHEMA,
    required_blocks,
    build_filter,
    probe_filter,
)
from kickstand.runtime import repartition_small_input
from kickstand.storage.table import Table
from kickstand.storage.warehouse import Warehouse

HASH_FILTER = Table("hash_filter", FILTER_SCHEMA)
_BLOCK_COUNT_PROPERTY = "hash_filter.blocks"


def store_hash_filter(warehouse: Warehouse, stored_events: DataFrame) -> None:
    """Rebuild the stored Bloom filter from the given events, using about two bytes per event."""
    num_blocks = required_blocks(stored_events.count())
    with warehouse.transaction() as tx:
        tx.overwrite(
            HASH_FILTER,
            build_filter(with_row_hash(stored_events), "col_hash", num_blocks),
        )
        tx.marks[_BLOCK_COUNT_PROPERTY] = num_blocks


def probe_hash_filter(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Return ``copies`` and ``maybe_stored`` for each distinct hash, with no false negatives."""
    snapshot = warehouse.snapshot()
    hash_counts = (
        with_row_hash(repartition_small_input(df))
        .groupBy("col_hash")
        .agg(F.count("*").alias("copies"))
    )
    bloom_filter = snapshot.read(HASH_FILTER)
    num_blocks = snapshot.marks[_BLOCK_COUNT_PROPERTY]
    return probe_filter(
        hash_counts, "col_hash", bloom_filter, num_blocks, result="maybe_stored"
    )
