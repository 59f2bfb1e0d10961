"""User profiles and cohort retention across devices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.analytics.sequences import event_sessions, named, with_keys
from kickstand.functions.times import date_of, week_of
from kickstand.operators.spans import agg_count
from kickstand.rules import DEFAULT_RULES, RIDE_STARTED, SessionRules
from kickstand.storage.table import Table

USERS = Table(
    "users",
    "user_key string, devices bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "active_days bigint, sessions bigint, booked_sessions bigint, rides bigint, home_zone string",
)


def profile_users(events: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per user with activity, sessions, bookings and top city by event count."""
    events = events.where(F.col("anonymous_id").isNotNull())
    is_first_device_session = (F.col("sess_count") == 0) & F.col(
        "device_key"
    ).isNotNull()
    session_stats = (
        event_sessions(events, rules, rides=agg_count(rules.counts_ride()))
        .groupBy("user_key")
        .agg(
            F.count_if(is_first_device_session).alias("devices"),
            F.min("session_start").alias("first_seen"),
            F.max("session_end").alias("last_seen"),
            F.count("*").alias("sessions"),
            F.count_if("booked").alias("booked_sessions"),
            F.sum("rides").alias("rides"),
        )
    )

    zone = F.col("business_zoned")
    zone_sort_key = F.when(zone.isNotNull(), F.struct(-F.col("zone_events"), zone))
    activity_stats = (
        with_keys(events)
        .groupBy("user_key", zone, date_of("created_at").alias("day"))
        .count()
        .repartition("user_key")
        .withColumn(
            "zone_events", F.sum("count").over(Window.partitionBy("user_key", zone))
        )
        .groupBy("user_key")
        .agg(
            F.count_distinct("day").alias("active_days"),
            F.min_by(zone, zone_sort_key).alias("home_zone"),
        )
    )
    return session_stats.join(activity_stats, "user_key").select(*USERS.columns)


def follow_weekly_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, split by whether users rode in their first week."""
    user_window = Window.partitionBy("user_key").orderBy("week")
    cohort = ("cohort_week", "rode_first_week")
    return (
        with_keys(events.where(F.col("anonymous_id").isNotNull()))
        .groupBy("user_key", week_of("created_at").alias("week"))
        .agg((F.count_if(named(RIDE_STARTED)) > 0).alias("rode"))
        .withColumn("cohort_week", F.first("week").over(user_window))
        .withColumn("rode_first_week", F.first("rode").over(user_window))
        .groupBy(
            *cohort,
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
        )
        .agg(
            F.count("*").alias("active_users"), F.count_if("rode").alias("riding_users")
        )
        .withColumn(
            "cohort_users", F.max("active_users").over(Window.partitionBy(*cohort))
        )
        .select(*cohort, "week_offset", "cohort_users", "active_users", "riding_users")
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )
