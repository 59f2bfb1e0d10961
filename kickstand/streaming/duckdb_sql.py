"""DuckDB batch queries that compute the expected final contents of each streaming job's table."""

from kickstand.analytics.duckdb_sql import (
    KEYED_EVENTS,
    NUMBERED_EVENTS,
    RIDES,
    SESSION_SUMMARY,
)
from kickstand.loads.duckdb_sql import DELTA_LOAD

STREAM_DELTA_LOAD = f"SELECT DISTINCT * FROM ({DELTA_LOAD})"

STREAM_SESSIONS = f"SELECT * EXCLUDE (sess_count) FROM ({SESSION_SUMMARY})"

STREAM_CLOSED_SESSIONS = (
    f"SELECT * EXCLUDE (sess_count, rides) FROM ({SESSION_SUMMARY})".replace(
        "FROM mobile_events",
        "FROM mobile_events WHERE received_at <= created_at + INTERVAL 1 HOUR",
    )
)

STREAM_RIDES = f"""WITH {RIDES}
SELECT user_key, device_key, business_zoned, started_at, done_at, duration_us FROM rides"""

STREAM_ABANDONED_OPENS = f"""WITH {NUMBERED_EVENTS}
SELECT user_key, device_key, created_at AS opened_at, min(business_zoned) AS zone
FROM e
WHERE is_open AND NOT EXISTS (
    SELECT 1 FROM e later
    WHERE later.seq = e.seq AND later.is_start AND later.us BETWEEN e.us AND e.us + 900000000
)
GROUP BY ALL"""

STREAM_ZONE_ACTIVITY = f"""WITH {KEYED_EVENTS}
SELECT time_bucket(INTERVAL 15 MINUTE, created_at) AS window_start, business_zoned,
    count(*) AS events, count(*) FILTER (is_open) AS opens,
    count(*) FILTER (is_start) AS ride_starts, count(*) FILTER (is_done) AS ride_ends
FROM keyed GROUP BY 1, 2"""

STREAM_DEVICE_STATE = f"""WITH {NUMBERED_EVENTS}
SELECT user_key, device_key, count(*) AS events, count(*) FILTER (is_ride) AS running_ride_count,
    last(event_name ORDER BY n) AS last_event, max(created_at) AS last_at,
    coalesce(last(is_start ORDER BY n) FILTER (is_start OR is_done), false) AS on_ride
FROM e GROUP BY 1, 2"""
