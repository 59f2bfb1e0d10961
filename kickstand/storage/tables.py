"""Table definitions shared across jobs."""

from dataclasses import replace

from kickstand.schema import DOCUMENT_SCHEMA, EVENT_DECLARATION, SEQUENCE_SCHEMA
from kickstand.storage.table import BUCKETS, Table


def daily_table(name: str, ddl: str, date_column: str, time_sql: str) -> Table:
    """Define a date-partitioned table. Each partition is created on its first write."""
    return Table(name, ddl, {f"{date_column} date": time_sql})


def bucket_by_user(
    table: Table, user_sql: str = "user_key", buckets: int | str = BUCKETS
) -> Table:
    """Add partitioning by user hash bucket, so updating a few users rewrites little data."""
    bucket_partition = {"user_bucket int": f"pmod(xxhash64({user_sql}), {buckets})"}
    return replace(table, partition_by={**bucket_partition, **table.partition_by})


UNHASHED_EVENTS = daily_table(
    "mobile_events", EVENT_DECLARATION, "event_date", "created_at"
)
# Layout for event tables whose rows are updated in place.
EVENTS_BY_USER = bucket_by_user(UNHASHED_EVENTS, "lower(anonymous_id)")
EVENTS = UNHASHED_EVENTS.with_columns("col_hash string")

# Lineage columns that trace each row back to its source delivery and line.
LINEAGE_SCHEMA = "source string, delivery string, record_no bigint"
EVENTS_WITH_LINEAGE = EVENTS.with_columns(LINEAGE_SCHEMA)
PAGED_EVENTS = EVENTS.named("paged_events").with_columns("page_id bigint")
STAGED_DOCUMENTS = Table("staged_documents", f"{LINEAGE_SCHEMA}, {DOCUMENT_SCHEMA}")

_SESSION_SCHEMA = (
    f"{SEQUENCE_SCHEMA}, sess_count bigint, session_start timestamp_ntz, "
    "session_end timestamp_ntz, events bigint, rides bigint, succesful_booking string"
)
SESSIONS = bucket_by_user(
    daily_table("sessions", _SESSION_SCHEMA, "session_date", "session_start")
)


def delivery_log_table(table: Table) -> Table:
    """Define the persistent audit log of a table's accepted and rejected deliveries."""
    return Table(
        f"{table.name}_deliveries",
        "source string, delivery string, status string, records bigint, "
        "invalid_records bigint, reason string, first_invalid_record bigint, fingerprint string",
    )


def quarantine_table(table: Table) -> Table:
    """Define the quarantine table that holds individually rejected records in raw form."""
    return Table(
        f"{table.name}_quarantine", f"{LINEAGE_SCHEMA}, reason string, raw string"
    )
