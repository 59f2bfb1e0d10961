"""Entry points that run each analysis on a data directory with its default settings.

Queries that persist a table write it to a new temporary warehouse and return the data read back.
"""

from pyspark.sql import DataFrame, SparkSession

from kickstand.analytics import (
    bookings,
    identity,
    paths,
    rides,
    sessions,
    sketches,
    users,
)
from kickstand.analytics.search import WordSearch, search_event_names
from kickstand.rules import SessionRules
from kickstand.sources.inputs import read_events, read_input
from kickstand.storage.scratch import store_and_read
from kickstand.storage.tables import SESSIONS

NAME_SEARCHES = {
    "ride_failures": WordSearch(all_words=("ride", "failed")),
    "feedback": WordSearch(any_words=("rating", "help")),
    "other_ride_events": WordSearch(
        all_words=("ride",), no_words=("successful", "failed")
    ),
}
SHOP_RULES = SessionRules(
    gap_minutes=360, booking_patterns=("purchase",), ride_patterns=()
)


def sessions_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event with its session, running ride count and session booking flag."""
    return sessions.label_events(read_events(spark, data_dir))


def sessions_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event with its session and the open-to-start and start-to-end intervals."""
    return sessions.label_events_with_intervals(read_events(spark, data_dir))


def marker_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event with its booking attempt and ride phase."""
    return sessions.label_marker_blocks(read_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table: time range, event count, ride count and booking flag."""
    return store_and_read(
        SESSIONS, sessions.summarize_sessions(read_events(spark, data_dir))
    )


def unbooked_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions without a booking, with their last event and city."""
    return sessions.find_unbooked_sessions(read_events(spark, data_dir))


def ride_aware_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sessions without splitting them during rides of up to two hours."""
    return sessions.summarize_ride_aware_sessions(read_events(spark, data_dir))


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session metrics for inactivity gaps from five minutes to six hours."""
    return sessions.compare_session_gaps(read_events(spark, data_dir))


def sessions_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a shop's clickstream with a six-hour gap, treating purchases as bookings."""
    log = read_input(spark, data_dir, "events")
    return sessions.summarize_log(
        log, ("user_id",), "ts", "event_type", SHOP_RULES
    ).drop("rides")


def session_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact session length percentiles per week and booking flag."""
    return sessions.weekly_length_percentiles(read_events(spark, data_dir))


def open_to_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed time and event count from app open to each ride start."""
    return rides.time_to_start(read_events(spark, data_dir))


def start_to_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from ride start to end, and whether both are in the same session."""
    return rides.time_to_finish(read_events(spark, data_dir))


def unmatched_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride starts without an end and ride ends without a start."""
    return rides.find_unmatched_ride_events(read_events(spark, data_dir))


def app_open_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether, and how soon, each app open led to a ride."""
    return rides.judge_app_openings(read_events(spark, data_dir))


def daily_rides_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per user and day, with a running total."""
    return rides.count_daily_rides(read_events(spark, data_dir))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent rides per city and day."""
    return rides.find_peak_concurrency(read_events(spark, data_dir))


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scooter search and booking outcomes per city and hour of day."""
    return bookings.count_search_outcomes(read_events(spark, data_dir))


def booking_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booked sessions with and without a successful ride start per day."""
    return bookings.audit_booking_flag(read_events(spark, data_dir))


def daily_booking_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking rate per city and day, with its seven-day trend."""
    return bookings.booking_rate_per_day(read_events(spark, data_dir))


def booking_rate_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booking rate and failed starts per operating system and app release."""
    return bookings.booking_rate_per_release(read_events(spark, data_dir))


def booking_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel stage, from app open to ride rating."""
    return bookings.count_funnel(read_events(spark, data_dir))


def rebooking_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how soon users booked after an unbooked session."""
    return bookings.time_to_rebook(read_events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive events within a session."""
    return paths.count_transitions(read_events(spark, data_dir))


def steps_to_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the duration of each step leading to a ride start."""
    return paths.time_steps_to_goal(read_events(spark, data_dir))


def booking_probability_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching a ride start from each event."""
    return paths.chance_of_goal(read_events(spark, data_dir))


def top_abandon_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 exit paths of unbooked sessions per operating system."""
    return paths.rank_abandon_paths(read_events(spark, data_dir))


def frequent_event_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of up to four events that co-occur in at least 5% of sessions."""
    return paths.find_frequent_event_sets(read_events(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user table: activity, sessions, bookings and home city."""
    return store_and_read(
        users.USERS, users.profile_users(read_events(spark, data_dir))
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by cohort week and by whether users rode in their first week."""
    return users.follow_weekly_cohorts(read_events(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table mapping each user to a cluster of users linked by shared devices."""
    clusters = identity.cluster_users(read_events(spark, data_dir))
    return store_and_read(identity.USER_CLUSTERS, clusters)


def cross_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sessions per cluster of linked users and devices."""
    return identity.summarize_cluster_sessions(read_events(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day active users per city from stored daily sketches."""
    daily = sketches.sketch_daily_users(read_events(spark, data_dir))
    return sketches.estimate_active_users(
        store_and_read(sketches.DAILY_USER_SKETCHES, daily)
    )


def approx_interval_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of time to book and ride duration per city."""
    return sketches.estimate_interval_quantiles(read_events(spark, data_dir))


def approx_heavy_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user-device pairs that are heavy hitters by estimated event count."""
    return sketches.estimate_heavy_sequences(read_events(spark, data_dir))


def event_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ride failure, feedback and other ride events by keyword."""
    return search_event_names(read_events(spark, data_dir), NAME_SEARCHES)
