"""Identity resolution: cluster users who share devices, either directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.functions.text import null_if_empty, yes_no
from kickstand.operators.components import connected_components
from kickstand.operators.joins import join_on, lookup_join
from kickstand.operators.spans import agg_any, build_cell_spans, agg_count, number_spans
from kickstand.rules import DEFAULT_RULES, SessionRules
from kickstand.runtime import materialize
from kickstand.schema import KEY_SOURCES, SEQUENCE_KEYS
from kickstand.storage.table import Table

USER_CLUSTERS = Table(
    "user_clusters",
    "user_key string, cluster_key string, cluster_users bigint, cluster_devices bigint",
)


def cluster_users(events: DataFrame) -> DataFrame:
    """Return each user's cluster key (the cluster's smallest user key) and cluster size."""
    links = _cluster_user_device_pairs(_with_non_empty_keys(events))
    cluster_sizes = links.groupBy("cluster_key").agg(
        F.count_distinct("user_key").alias("cluster_users"),
        F.count_distinct("device_key").alias("cluster_devices"),
    )
    users = links.select("user_key", "cluster_key").distinct()
    return lookup_join(users, cluster_sizes, ("cluster_key",), "inner")


def summarize_cluster_sessions(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize sessions per cluster, so switching devices or reinstalling does not split them.

    Events without a user are assigned to their device's cluster, or dropped if there is none.
    """
    aggregates = {"events": agg_count(), "booked": agg_any(rules.marks_booking())}
    spans = build_cell_spans(
        _with_non_empty_keys(events),
        SEQUENCE_KEYS,
        "created_at",
        rules.gap_us,
        aggregates,
    )
    spans = materialize(spans, "spans")

    links = _cluster_user_device_pairs(spans)
    device_clusters = (
        links.where(F.col("device_key").isNotNull()).drop("user_key").distinct()
    )
    clusters = links.unionByName(device_clusters, allowMissingColumns=True)
    spans = materialize(
        join_on(spans, clusters, SEQUENCE_KEYS, "inner"), "cluster-spans"
    )

    cells = spans.groupBy("cluster_key", "cell").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    )
    numbered_cells = number_spans(cells, ("cluster_key",), rules.gap_us)
    join_keys = ("cluster_key", "cell")
    return (
        lookup_join(
            spans, numbered_cells.select(*join_keys, "sess_count"), join_keys, "inner"
        )
        .groupBy("cluster_key", "sess_count")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.count_distinct("user_key").alias("users"),
            F.count_distinct("device_key").alias("devices"),
            yes_no(F.max("booked")).alias("succesful_booking"),
        )
        .drop("sess_count")
    )


def _with_non_empty_keys(events: DataFrame) -> DataFrame:
    """Add lowercase key columns, converting empty ids to null so they cannot link users."""
    return events.withColumns(
        {
            key: F.lower(null_if_empty(F.col(column)))
            for key, column in KEY_SOURCES.items()
        }
    )


def _cluster_user_device_pairs(df: DataFrame) -> DataFrame:
    """Return distinct (user, device) pairs with their ``cluster_key``. The device may be null.

    Each user of a device gets an edge to its smallest user key instead of to every other user. Most
    devices have one user, so connected components runs on only a small fraction of the links.
    """
    pairs = df.select(*SEQUENCE_KEYS).where(F.col("user_key").isNotNull())
    links = materialize(pairs.distinct(), "links")
    device_links = links.where(F.col("device_key").isNotNull())
    shared_devices = (
        device_links.groupBy("device_key")
        .agg(F.min("user_key").alias("other"), F.count("*").alias("users"))
        .where(F.col("users") > 1)
    )
    edges = (
        lookup_join(device_links, shared_devices, ("device_key",), "inner")
        .withColumnRenamed("user_key", "node")
        .where(F.col("node") != F.col("other"))
    )
    components = connected_components(edges)
    cluster_keys = components.groupBy("component").agg(
        F.min("node").alias("cluster_key")
    )
    linked_users = lookup_join(
        components, cluster_keys, ("component",), "inner"
    ).select(F.col("node").alias("user_key"), "cluster_key")
    clustered_links = lookup_join(
        links, linked_users, ("user_key",), "left"
    ).withColumn("cluster_key", F.coalesce("cluster_key", "user_key"))
    return materialize(clustered_links, "clustered-links")
