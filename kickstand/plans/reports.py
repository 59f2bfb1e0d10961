"""Registry of event table reports that can be saved from a plan or the CLI."""

from kickstand.analytics import (
    bookings,
    identity,
    paths,
    rides,
    sessions,
    sketches,
    users,
)
from kickstand.models import anomalies, pauses
from kickstand.quality import stored_events

REPORTS = {
    "sessions_simple": sessions.label_events,
    "sessions_extended": sessions.label_events_with_intervals,
    "marker_blocks": sessions.label_marker_blocks,
    "session_summary": sessions.summarize_sessions,
    "unbooked_sessions": sessions.find_unbooked_sessions,
    "ride_aware_sessions": sessions.summarize_ride_aware_sessions,
    "session_gap_sweep": sessions.compare_session_gaps,
    "session_length_percentiles": sessions.weekly_length_percentiles,
    "rides": rides.pair_rides,
    "open_to_start": rides.time_to_start,
    "start_to_done": rides.time_to_finish,
    "unmatched_ride_events": rides.find_unmatched_ride_events,
    "app_open_outcomes": rides.judge_app_openings,
    "daily_rides_per_user": rides.count_daily_rides,
    "peak_concurrent_rides": rides.find_peak_concurrency,
    "search_outcomes": bookings.count_search_outcomes,
    "booking_flag_audit": bookings.audit_booking_flag,
    "daily_booking_rate": bookings.booking_rate_per_day,
    "booking_rate_by_release": bookings.booking_rate_per_release,
    "booking_funnel": bookings.count_funnel,
    "rebooking_after_failure": bookings.time_to_rebook,
    "event_transitions": paths.count_transitions,
    "steps_to_booking": paths.time_steps_to_goal,
    "booking_probability_by_event": paths.chance_of_goal,
    "top_abandon_paths": paths.rank_abandon_paths,
    "frequent_event_sets": paths.find_frequent_event_sets,
    "user_profiles": users.profile_users,
    "weekly_retention": users.follow_weekly_cohorts,
    "identity_clusters": identity.cluster_users,
    "cross_device_sessions": identity.summarize_cluster_sessions,
    "daily_user_sketches": sketches.sketch_daily_users,
    "approx_interval_quantiles": sketches.estimate_interval_quantiles,
    "approx_heavy_sequences": sketches.estimate_heavy_sequences,
    "event_name_catalog": stored_events.catalog_event_names,
    "duplicate_events": stored_events.find_duplicate_events,
    "delivery_delays": stored_events.measure_delivery_delays,
    "learned_session_gap": pauses.fit_pause_mixture,
    "anomalous_sequences": anomalies.score_sequences,
}
