"""Null-safe joins with handling for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.operators.bloom import required_blocks, build_filter, probe_filter
from kickstand.operators.heavy_keys import HotKey, find_hot_keys, is_hot_key
from kickstand.runtime import fits_broadcast, materialize

# Maximum size of a broadcast Bloom filter: 32 MB of bits, sized for 18 million keys.
_MAX_BLOOM_BLOCKS = 1_000_000


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    also: Column | None = None,
) -> DataFrame:
    """Join on null-safe key equality and an optional extra condition, ``also``.

    Each key column appears once in the result. This does not handle skew; see ``lookup_join``.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    condition = keys_match if also is None else keys_match & also
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    also: Column | None = None,
    heavy: Sequence[HotKey] | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    A lookup table under Spark's broadcast threshold is broadcast in full. Otherwise, only its
    entries for skewed keys (at most ``MAX_NAMED_KEYS``) are broadcast, and only rows with other
    keys are shuffled. ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.

    Pass known hot keys as ``heavy`` to avoid the scan of ``df`` needed to detect them.
    """
    if fits_broadcast(lookup_df):
        return join_on(df, lookup_df, keys, how, also)
    if heavy is None:
        heavy = find_hot_keys(df, keys)
    skewed_keys = [key for key in heavy if key.is_crowded]
    if not skewed_keys:
        return join_on(df, lookup_df, keys, how, also)
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"{list(keys)} must have the same types on both sides to hash alike"
        )

    lookup_df = materialize(lookup_df, "lookup")
    is_hot = is_hot_key(keys, skewed_keys)
    hot_joined = join_on(
        df.where(is_hot), F.broadcast(lookup_df.where(is_hot)), keys, how, also
    )
    return hot_joined.union(join_on(df.where(~is_hot), lookup_df, keys, how, also))


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key exists in ``right``."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key does not exist in ``right``."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_anti")


def split_by_bloom_filter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``left`` into rows that may match a key in ``right`` and rows that definitely do not.

    The keys of ``right``, which should already be materialized, are broadcast as a Bloom filter, so
    ``left`` is not shuffled and only the candidate matches need joining. An overfull filter yields
    more false positives. All rows are returned as candidates if ``right`` is small enough to
    broadcast, or if the key types differ and would hash differently.
    """
    if fits_broadcast(right) or left.select(*keys).dtypes != right.select(*keys).dtypes:
        return left, left.limit(0)
    key = F.xxhash64(*keys).alias("key")
    blocks = required_blocks(right.count())
    blocks = min(blocks, _MAX_BLOOM_BLOCKS)
    bloom = F.broadcast(
        materialize(build_filter(right.select(key), "key", blocks), "key-filter")
    )
    probed = probe_filter(
        left.select(key, F.struct("*").alias("row")), "key", bloom, blocks, "hit"
    )
    return probed.where("hit").select("row.*"), probed.where("NOT hit").select("row.*")
