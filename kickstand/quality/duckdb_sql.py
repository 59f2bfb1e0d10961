"""DuckDB SQL reference implementations of the audits, used by tests to verify results."""

from kickstand.analytics.duckdb_sql import KEYED_EVENTS
from kickstand.loads.duckdb_sql import EVENT, INCOMING

CONSTRAINT_VIOLATIONS = """
WITH texts AS (
    SELECT batch_id,
        unnest(['anonymous_id', 'business_zoned', 'context_app_version', 'context_device_id',
            'context_os_name', 'event_name']) AS column_name,
        unnest([anonymous_id, business_zoned, context_app_version, context_device_id,
            context_os_name, event_name]) AS text,
        unnest([36, 7, 6, 36, 7, 51]) AS most
    FROM event_batches
),
times AS (
    SELECT batch_id, unnest(['received_at', 'created_at']) AS column_name,
        unnest([received_at, created_at]) AS time
    FROM event_batches
)
SELECT batch_id, column_name, 'too_long' AS rule, count(*) AS violations,
    max(length(text))::INTEGER AS longest
FROM texts WHERE length(text) > most GROUP BY 1, 2
UNION ALL
SELECT batch_id, column_name, 'missing', count(*), NULL
FROM times WHERE time IS NULL GROUP BY 1, 2"""

RESPONSE_FORMATS = """
SELECT response_id, dataset_name, CASE
    WHEN coalesce(body, '') = '' THEN 'empty'
    WHEN body[1] IN ('{', '[') THEN 'json'
    WHEN dataset_name = 'agency_csv' THEN 'delimited'
    WHEN dataset_name = 'legacy_fixed' THEN 'fixed_width'
    ELSE 'uncovered'
END AS body_format, coalesce(length(body), 0)::INTEGER AS body_chars
FROM api_responses"""

RECONCILE_DELIVERIES = f"""WITH {INCOMING},
judged AS (
    SELECT batch_id, CASE
        WHEN NOT valid THEN 1
        WHEN col_hash IN (SELECT col_hash FROM history) THEN 2
        WHEN batch_id > min(batch_id) OVER (PARTITION BY col_hash) THEN 3
        WHEN row_number() OVER (PARTITION BY col_hash, batch_id) > 1 THEN 4
        ELSE 5
    END AS heading
    FROM incoming
)
SELECT batch_id, count(*) AS delivered, count(*) FILTER (heading = 1) AS invalid,
    count(*) FILTER (heading = 2) AS already_stored,
    count(*) FILTER (heading = 3) AS delivered_earlier,
    count(*) FILTER (heading = 4) AS repeated, count(*) FILTER (heading = 5) AS fresh
FROM judged GROUP BY 1"""

EVENT_NAME_CATALOG = f"""WITH {KEYED_EVENTS}
SELECT event_name, count(*) AS events, min(created_at) AS first_at, books AS marks_booking,
    is_ride AS counts_ride, is_open OR is_start AS open_marker, is_start OR is_done AS ride_marker
FROM keyed GROUP BY ALL"""

DUPLICATE_EVENTS = f"""WITH {KEYED_EVENTS}
SELECT user_key, device_key, event_name, created_at, count(*) AS copies,
    count(DISTINCT ({EVENT})) AS versions, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM keyed GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""

DELIVERY_DELAYS = f"""WITH {KEYED_EVENTS},
arrivals AS (
    SELECT *, epoch_us(received_at) - us AS delay, max(us) OVER (
        PARTITION BY user_key, device_key ORDER BY epoch_us(received_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) > us AS overtaken
    FROM keyed
)
SELECT received_at::DATE AS received_date, context_os_name, count(*) AS events,
    count(*) FILTER (delay < 0) AS negative, count(*) FILTER (delay > 900000000) AS over_15_minutes,
    count(*) FILTER (delay > 86400000000) AS over_1_day,
    count(*) FILTER (overtaken) AS out_of_order, max(delay) AS max_delay_us
FROM arrivals GROUP BY 1, 2"""
