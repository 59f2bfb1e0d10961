"""Detection of hot keys with too many rows for one task, e.g. placeholder IDs or mass duplicates.

Row counts are estimated from a sample unless exact counts are already available. They only affect
how work is distributed, never the results.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.runtime import shuffle_partitions

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS_SETTING = "spark.kickstand.heavyKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Hot key hashes are inlined in the query plan, so only this many of the largest keys are kept.
MAX_NAMED_KEYS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 50
# A group is skewed if it is hot and reaches this fraction of an average shuffle partition.
_SKEW_FRACTION = 0.25


class HotKey(NamedTuple):
    hash: int
    rows: float
    is_crowded: bool


def heavy_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], bucket: Column | None = None
) -> list[HotKey]:
    """Return up to ``MAX_NAMED_KEYS`` hot keys in descending order of estimated row count.

    ``is_crowded`` marks keys that would skew a shuffle even after being split by ``bucket``.
    """
    hot_threshold = heavy_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_threshold)
    counts = (
        df.sample(fraction=fraction, seed=0)
        .groupBy(
            F.expr(_key_hash_sql(keys)).alias("hash"),
            *([] if bucket is None else [bucket]),
        )
        .agg((F.count("*") / fraction).alias("rows"))
        .rollup("hash")
        .agg(F.sum("rows").alias("rows"), F.max("rows").alias("largest_part"))
        .where(F.col("rows") >= hot_threshold)
        .orderBy(F.isnotnull("hash"), F.desc("rows"))
        .limit(1 + MAX_NAMED_KEYS)
        .collect()
    )
    if not counts:
        return []
    # The rollup's grand total has a null hash, so it sorts first.
    total, *hot_keys = counts
    skew_threshold = _get_skew_threshold(df.sparkSession, total.rows)
    return [
        HotKey(key.hash, key.rows, key.largest_part >= skew_threshold)
        for key in hot_keys
    ]


def find_hot_keys_from_counts(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> list[HotKey]:
    """Find hot keys as in ``find_hot_keys``, using precomputed per-key counts in ``count_col``."""
    hot_keys = (
        df.where(F.col(count_col) >= heavy_rows(df.sparkSession))
        .select(
            F.expr(_key_hash_sql(keys)).alias("hash"), F.col(count_col).alias("rows")
        )
        .orderBy(F.desc("rows"))
        .limit(MAX_NAMED_KEYS)
        .collect()
    )
    if not hot_keys:
        return []
    skew_threshold = _get_skew_threshold(
        df.sparkSession, df.agg(F.sum(count_col)).first()[0]
    )
    return [HotKey(key.hash, key.rows, key.rows >= skew_threshold) for key in hot_keys]


def is_hot_key(keys: Sequence[str], hot_keys: Sequence[HotKey]) -> Column:
    """Return whether a row's key hash matches one of ``hot_keys``. The result is never null."""
    hashes = ", ".join(f"{key.hash}L" for key in hot_keys)
    return F.expr(f"{_key_hash_sql(keys)} IN ({hashes})") if hot_keys else F.lit(False)


def _get_skew_threshold(spark: SparkSession, n_rows: float) -> float:
    return max(heavy_rows(spark), _SKEW_FRACTION * n_rows / shuffle_partitions(spark))


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
