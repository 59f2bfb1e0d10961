"""Approximate metrics from sketches whose size is independent of the event count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.analytics.rides import adjacent_pairs
from kickstand.analytics.sequences import with_keys
from kickstand.functions.times import date_of
from kickstand.rules import OPEN_MARKERS, RIDE_MARKERS
from kickstand.schema import SEQUENCE_KEYS
from kickstand.storage.table import Table

DAILY_USER_SKETCHES = Table(
    "daily_user_sketches",
    "business_zoned string, event_date date, events bigint, users binary",
)

# 2^14 HyperLogLog registers: at most 16 kB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Pre-merge frequent-item sketches in this many groups so that no single task merges them all.
_MERGE_GROUPS = 512


def sketch_daily_users(events: DataFrame) -> DataFrame:
    """Compute the event count and a mergeable HyperLogLog sketch of users per city and day."""
    # Hash user keys because the sketch would otherwise ignore an empty-string ID.
    user_hash = F.when(F.col("user_key").isNotNull(), F.xxhash64("user_key"))
    return (
        with_keys(events)
        .groupBy("business_zoned", date_of("created_at").alias("event_date"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg(user_hash, _HLL_LG_CONFIG_K).alias("users"),
        )
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active users per city from the daily sketches."""
    trailing_window = (
        Window.partitionBy("business_zoned")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "business_zoned",
        "event_date",
        "events",
        F.hll_sketch_estimate("users").alias("daily_users"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(trailing_window)).alias(
            "weekly_users"
        ),
    )


def estimate_interval_quantiles(events: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate p50/p90/p99 of time to book and ride duration per city (rank error 1/accuracy)."""
    open_to_start, start_to_done = (
        adjacent_pairs(events, markers).select(
            F.lit(kind).alias("kind"),
            F.col("business_zoned").alias("zone"),
            "duration_us",
        )
        for kind, markers in (
            ("open_to_start", OPEN_MARKERS),
            ("start_to_done", RIDE_MARKERS),
        )
    )
    probabilities = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}
    quantiles = F.percentile_approx(
        "duration_us", list(probabilities.values()), accuracy
    )
    return (
        open_to_start.union(start_to_done)
        .groupBy("kind", "zone")
        .agg(
            F.count("*").alias("intervals"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def estimate_heavy_sequences(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every sequence with at least ``share`` of all events, and none below ``share / 2``.

    Builds one Misra-Gries sketch per task in a single pass, without shuffling events. With k
    tracked items, the error is at most 3.5/k of the total event count, here under ``share / 4``.
    """
    max_items_tracked = int(16 / share)
    top_k = int(2 / share)
    merged = (
        with_keys(events)
        .select(
            F.to_json(F.array(*SEQUENCE_KEYS)).alias("sequence"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(sequence, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("events"),
        )
        # Group by a constant so that empty input yields no rows rather than a null sketch.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("events").alias("total_events"),
        )
    )
    keys = F.from_json("item", "array<string>")
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_events"
        )
        .where(F.col("count") >= F.col("total_events") * (0.75 * share))
        .select(
            *(F.get(keys, index).alias(key) for index, key in enumerate(SEQUENCE_KEYS)),
            F.col("count").alias("estimated_events"),
            "total_events",
        )
    )
