"""Split hot keys into ordered slices so that window functions over them run in parallel.

A hot key is split into time buckets. If its largest bucket is still oversized, much narrower
buckets are used, which is enough for a placeholder id covering a third of a very large table. A key
is split by rank only when time bucketing cannot distribute it (bursts, stuck clocks, mass
duplicates), at the cost of an extra shuffle of that key's rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.ordering import nulls_last
from kickstand.functions.times import time_bucket
from kickstand.operators.heavy_keys import (
    MAX_NAMED_KEYS,
    find_hot_keys,
    heavy_rows,
    is_hot_key,
)
from kickstand.runtime import materialize, shuffle_partitions

SLICE = "_slice"

# If the hot key list is full and even its smallest key exceeds the threshold by this factor,
# unlisted keys may also be too large, so every key is sliced.
UNNAMED_KEY_TOLERANCE = 50

_NARROWING = 64
# A slice id is the time bucket followed by this many bits for the sub-partition id.
_PART_BITS = 24


def slice_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], width_us: int
) -> tuple[DataFrame, bool]:
    """Return the rows with a ``SLICE`` column, and whether any key was sliced.

    ``SLICE`` is non-decreasing within a hot key and null for all other keys. No slice spans more
    than ``width_us`` in the first of ``order_cols``, which must be a non-null timestamp.
    """
    time_col = order_cols[0]
    threshold = heavy_rows(rows.sparkSession)
    hot_keys = find_hot_keys(rows, keys, time_bucket(time_col, width_us))
    if (
        len(hot_keys) == MAX_NAMED_KEYS
        and hot_keys[-1].rows > threshold * UNNAMED_KEY_TOLERANCE
    ):
        slice_id = _slice_number(time_col, width_us)
    else:
        slice_id = F.when(is_hot_key(keys, hot_keys), _slice_number(time_col, width_us))

    if oversized_keys := [key for key in hot_keys if key.is_crowded]:
        is_oversized = is_hot_key(keys, oversized_keys)
        narrow_us = width_us // _NARROWING
        slice_id = F.when(is_oversized, _slice_number(time_col, narrow_us)).otherwise(
            slice_id
        )
        rebucketed_keys = find_hot_keys(rows, keys, time_bucket(time_col, narrow_us))
        oversized_keys = [key for key in rebucketed_keys if key.is_crowded]

    rows = rows.withColumn(SLICE, slice_id)
    if oversized_keys:
        rows = _split_by_rank(
            rows, is_hot_key(keys, oversized_keys), (*keys, *order_cols)
        )
    return rows, bool(hot_keys)


def _slice_number(time_col: str, width_us: int) -> Column:
    return F.shiftleft(time_bucket(time_col, width_us), _PART_BITS)


def _split_by_rank(
    rows: DataFrame, is_oversized: Column, order_cols: Sequence[str]
) -> DataFrame:
    """Split keys that time bucketing cannot distribute: bursts, stuck clocks, mass duplicates.

    Range partitioning balances any distribution. Duplicates get a tiebreaker id that is
    deterministic across task retries. The result is materialized because Spark would sample
    different range boundaries on each recomputation.
    """
    partitioned = (
        rows.where(is_oversized)
        .sortWithinPartitions(*rows.columns)
        .withColumn("_copy", F.monotonically_increasing_id())
        .repartitionByRange(
            2 * shuffle_partitions(rows.sparkSession), *nulls_last(order_cols), "_copy"
        )
        .withColumn(SLICE, F.col(SLICE) + F.spark_partition_id())
        .drop("_copy")
    )
    return rows.where(~is_oversized).unionByName(
        materialize(partitioned, "crowded-keys")
    )
