"""DuckDB reference queries that the tests use to verify the output of each load."""

from kickstand.analytics.duckdb_sql import (
    NUMBERED_EVENTS,
    SESSION_SUMMARY,
    SESSIONS_SIMPLE,
)

TEXTS = """anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name,
    event_name"""
EVENT = f"{TEXTS}, received_at, created_at"

HASH_OF_ROW = r"""md5('(' || array_to_string(list_transform(
    [anonymous_id, business_zoned, context_app_version, context_device_id, context_device_id,
        context_os_name, event_name, received_at::VARCHAR, created_at::VARCHAR],
    lambda field: CASE
        WHEN field IS NULL THEN ''
        WHEN regexp_full_match(field, '[^ \t\n\r\v\f,()"\\]+') THEN field
        ELSE '"' || regexp_replace(field, '["\\]', '\0\0', 'g') || '"'
    END), ',') || ')')"""

WITHIN_LIMITS = """coalesce(length(anonymous_id), 0) <= 36
    AND coalesce(length(business_zoned), 0) <= 7
    AND coalesce(length(context_app_version), 0) <= 6
    AND coalesce(length(context_device_id), 0) <= 36
    AND coalesce(length(context_os_name), 0) <= 7
    AND coalesce(length(event_name), 0) <= 51"""

INCOMING = f"""
blanked AS (
    SELECT batch_id, nullif(COLUMNS(* EXCLUDE (batch_id, received_at, created_at)), ''),
        received_at, created_at
    FROM event_batches
),
incoming AS MATERIALIZED (
    SELECT *, {HASH_OF_ROW} AS col_hash,
        received_at IS NOT NULL AND created_at IS NOT NULL AND {WITHIN_LIMITS} AS valid
    FROM blanked
),
history AS MATERIALIZED (SELECT *, {HASH_OF_ROW} AS col_hash FROM mobile_events),
delta AS (FROM incoming WHERE valid AND col_hash NOT IN (SELECT col_hash FROM history))"""

SAME_EVENT = (
    "PARTITION BY lower(anonymous_id), lower(context_device_id), event_name, created_at"
)


def _after_delta(statement: str) -> str:
    """Rewrite a query on ``mobile_events`` to read the union of the history and the delta."""
    union_sql = f"(SELECT {EVENT} FROM history UNION ALL SELECT {EVENT} FROM delta)"
    return statement.replace("FROM mobile_events", f"FROM {union_sql}")


ROW_HASH = f"SELECT *, {HASH_OF_ROW} AS col_hash FROM mobile_events"

RESUME_STOPPED_LOAD = f"""WITH {INCOMING}
SELECT batch_id, {EVENT}, col_hash FROM incoming
QUALIFY bool_and(valid) OVER (PARTITION BY batch_id)"""

INGEST_PARQUET_BATCHES = f"SELECT * EXCLUDE (batch_id) FROM ({RESUME_STOPPED_LOAD})"

INGEST_DECLARED_TABLE = """
SELECT ts AS clicked_at, user_id, nullif(event_type, '') AS action FROM events
WHERE ts IS NOT NULL AND coalesce(length(event_type), 0) <= 8"""

DELTA_LOAD = f"WITH {INCOMING} SELECT {EVENT}, col_hash FROM delta"

DELTA_LOAD_REQUIRED_COLUMNS = f"""WITH {INCOMING},
together AS (
    SELECT {EVENT}, true AS is_stored FROM history
    UNION ALL SELECT {EVENT}, false FROM incoming WHERE valid
)
SELECT {EVENT}, count(*) OVER ({SAME_EVENT}) AS copies FROM together
QUALIFY NOT bool_or(is_stored) OVER ({SAME_EVENT})
    AND row_number() OVER ({SAME_EVENT} ORDER BY received_at, {TEXTS}) = 1"""

UPSERT_EVENTS = f"""WITH {INCOMING},
together AS (
    SELECT {EVENT}, true AS is_stored FROM history
    UNION ALL SELECT {EVENT}, false FROM incoming WHERE valid
)
SELECT {EVENT}, CASE
    WHEN is_stored THEN 'kept'
    WHEN bool_or(is_stored) OVER ({SAME_EVENT}) THEN 'updated'
    ELSE 'inserted'
END AS merge_action
FROM together
QUALIFY row_number() OVER ({SAME_EVENT} ORDER BY received_at DESC, is_stored DESC, {TEXTS}) = 1"""

INCREMENTAL_SESSIONS = f"""WITH {INCOMING},
versions AS (
    SELECT *, false AS is_new FROM ({SESSION_SUMMARY})
    UNION ALL SELECT *, true FROM ({_after_delta(SESSION_SUMMARY)})
)
SELECT user_key, device_key, sess_count, arg_max(session_start, is_new::INTEGER) AS session_start,
    arg_max(session_end, is_new::INTEGER) AS session_end,
    arg_max(events, is_new::INTEGER) AS events,
    arg_max(succesful_booking, is_new::INTEGER) AS succesful_booking,
    CASE
        WHEN bool_and(is_new) THEN 'inserted'
        WHEN NOT bool_or(is_new) THEN 'deleted'
        WHEN count(DISTINCT (session_start, session_end, events, succesful_booking)) > 1
            THEN 'updated'
        ELSE 'kept'
    END AS merge_action
FROM versions GROUP BY user_key, device_key, sess_count"""

INCREMENTAL_EVENT_SESSIONS = (
    f"WITH {INCOMING} SELECT * FROM ({_after_delta(SESSIONS_SIMPLE)})"
)

COMPACT_EVENT_TABLE = f"""WITH {INCOMING}
SELECT {EVENT} FROM mobile_events UNION ALL SELECT {EVENT} FROM incoming WHERE valid"""

DATE_PARTITIONED_APPEND = f"""WITH {INCOMING}
SELECT created_at::DATE AS event_date, count(*) - count(batch_id) AS rows_before,
    count(batch_id) AS rows_added, count(*) AS rows_after, max(received_at) AS last_received_at
FROM (FROM mobile_events UNION ALL BY NAME FROM incoming WHERE valid) GROUP BY 1"""

ERASE_USERS = """
SELECT * FROM mobile_events e
WHERE NOT EXISTS (
    SELECT 1 FROM user_requests r
    WHERE r.kind = 'erase' AND lower(r.anonymous_id) = lower(e.anonymous_id)
)"""

USER_TIMELINE_LOOKUP = f"""WITH {NUMBERED_EVENTS}
SELECT user_key, device_key, n AS event_no, {EVENT} FROM e
WHERE user_key IN (SELECT lower(anonymous_id) FROM user_requests WHERE kind = 'lookup')"""

EXPORT_EVENTS_CSV = """
SELECT nullif(COLUMNS(* EXCLUDE (received_at, created_at)), ''), received_at, created_at
FROM mobile_events"""
