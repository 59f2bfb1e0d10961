"""Size-balanced sharding that keeps each group of documents in a single shard.

Groups are assigned, largest first, to the least-loaded shard (Graham's longest-processing-time
rule). A large corpus has too many groups for one heap, so they are hash-partitioned into buckets
(the ``lane`` column), and each bucket is balanced across all shards independently. Groups that are
large relative to a bucket's share of a shard are assigned first by the same algorithm, and the
resulting shard loads become the buckets' initial loads.
"""

import heapq
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.numbering import with_row_number
from kickstand.llm.tasks import prepare_executors
from kickstand.operators.joins import lookup_join
from kickstand.runtime import materialize

# Storage overhead per document in addition to its text: an id and a length.
ROW_OVERHEAD_BYTES = 16

# A group is assigned first if it exceeds this fraction of a bucket's share of a shard.
_LARGE_GROUP_FRACTION = 0.25


def assign_shards(
    docs: DataFrame, num_shards: int, group_by: str = "text", groups_per_part: int = 250
) -> DataFrame:
    """Assign each document to a shard and return the manifest.

    The manifest has ``doc_id``, ``group``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Rows with the same ``group_by`` value share a shard (null is treated as empty), so an oversized
    group produces an oversized shard. Sizes are UTF-8 bytes plus the row overhead; null text has
    zero bytes. ``slot`` is the 0-based row number within a shard, ordered by id with nulls last.
    Duplicate rows each get a slot, and ties in group size are broken by hash, so the result does
    not depend on input order.

    Empty input returns an empty manifest, and other columns are ignored. Each bucket holds about
    ``groups_per_part`` groups per shard.
    """
    if num_shards < 1 or groups_per_part * _LARGE_GROUP_FRACTION < 2:
        raise ValueError("there must be a shard, and at least 8 groups per part")
    prepare_executors(docs.sparkSession)
    text_bytes = F.coalesce(docs["text"], F.lit("")).cast("binary")
    doc_sizes = docs.select(
        "doc_id",
        _group_key(docs, group_by).alias("group"),
        (F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    groups = materialize(
        doc_sizes.groupBy("group").agg(F.sum("size").alias("size")), "groups"
    )
    assignments = _assign_groups_to_shards(groups, num_shards, groups_per_part).select(
        "group", "shard"
    )
    sort_order = [F.asc_nulls_last(name) for name in doc_sizes.columns]
    sharded_docs = lookup_join(doc_sizes, assignments, ("group",), "inner")
    return with_row_number(sharded_docs, "shard", sort_order, "slot").drop("row")


def write_shards(
    docs: DataFrame, manifest: DataFrame, path: str, group_by: str = "text"
) -> None:
    """Write the manifest's documents to a new path, partitioned into ``shard=N`` directories.

    Reading a shard's files in name order yields its rows in slot order. Multiple tasks can write
    one shard, regardless of its size. An existing ``shard`` column in ``docs`` is replaced.
    """
    assignments = manifest.groupBy("doc_id", "group", "shard").agg(
        F.min("slot").alias("slot")
    )
    join_condition = docs["doc_id"].eqNullSafe(assignments["doc_id"]) & (
        _group_key(docs, group_by) == assignments["group"]
    )
    (
        docs.join(assignments, join_condition)
        .select(
            F.struct(docs["*"]).alias("document"),
            assignments["shard"],
            assignments["slot"],
        )
        .orderBy("shard", "slot")
        .select(F.col("document").dropFields("shard").alias("document"), "shard")
        .select("document.*", "shard")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _group_key(docs: DataFrame, group_by: str) -> Column:
    """Hash the grouping column. A collision only puts two groups in the same shard."""
    return F.xxhash64(F.coalesce(docs[group_by].cast("string"), F.lit("")))


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, groups_per_part: int
) -> DataFrame:
    """Assign each ``group`` a ``shard``, balancing by ``size``.

    Recurses on the large groups, which make up at most half of the input.
    """
    num_groups, total_size = groups.agg(F.count("*"), F.sum("size")).first()
    num_buckets = math.ceil(num_groups / (num_shards * groups_per_part))
    if num_buckets <= 1:
        return _balance_within_partitions(groups, 1, [0] * num_shards)

    is_large = F.col("size") > _LARGE_GROUP_FRACTION * total_size / (
        num_buckets * num_shards
    )
    large_groups = _assign_groups_to_shards(
        groups.where(is_large), num_shards, groups_per_part
    )
    shard_loads = dict(large_groups.groupBy("shard").sum("size").collect())
    initial_loads = [
        shard_loads.get(shard, 0) / num_buckets for shard in range(num_shards)
    ]
    return large_groups.union(
        _balance_within_partitions(groups.where(~is_large), num_buckets, initial_loads)
    )


def _balance_within_partitions(
    groups: DataFrame, num_buckets: int, initial_loads: list[float]
) -> DataFrame:
    def balance_bucket(bucket: pa.Table) -> pa.Table:
        # Rotate the tie-break order per bucket so that buckets don't all favour the same shards.
        bucket_id = bucket["lane"][0].as_py()
        num_shards = len(initial_loads)
        heap = sorted(
            (load, (shard + bucket_id) % num_shards, shard)
            for shard, load in enumerate(initial_loads)
        )
        bucket = bucket.sort_by([("size", "descending"), ("group", "ascending")])
        shard_ids = []
        for size in bucket["size"].to_pylist():
            load, tie_break, shard = heap[0]
            heapq.heapreplace(heap, (load + size, tie_break, shard))
            shard_ids.append(shard)
        return bucket.select(["group", "size"]).append_column(
            "shard", pa.array(shard_ids, pa.int32())
        )

    buckets = groups.withColumn("lane", F.pmod("group", F.lit(num_buckets))).groupBy(
        "lane"
    )
    return materialize(
        buckets.applyInArrow(balance_bucket, "group long, size long, shard int"),
        "homes",
    )
