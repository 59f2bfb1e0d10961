"""Schemas, keys and sort order for app events."""

# The text columns in table order, each with its length limit in code points.
TEXT_LIMITS = {
    "anonymous_id": 36,
    "business_zoned": 7,
    "context_app_version": 6,
    "context_device_id": 36,
    "context_os_name": 7,
    "event_name": 51,
}
# Both timestamps are required, and neither has a time zone.
TIME_COLUMNS = ("received_at", "created_at")

EVENT_COLUMNS = (*TEXT_LIMITS, *TIME_COLUMNS)
EVENT_SCHEMA = ", ".join(
    f"{name} {'string' if name in TEXT_LIMITS else 'timestamp_ntz'}"
    for name in EVENT_COLUMNS
)
# The same columns with the constraints enforced at load time.
EVENT_DECLARATION = ", ".join(
    [
        *(f"{name} varchar({limit})" for name, limit in TEXT_LIMITS.items()),
        *(f"{name} timestamp_ntz NOT NULL" for name in TIME_COLUMNS),
    ]
)
# An event as a flattened JSON document: unvalidated, with timestamps still as strings.
DOCUMENT_SCHEMA = ", ".join(
    [*(f"{name} string" for name in EVENT_COLUMNS), "tags array<string>"]
)

# A sequence is the events of one user on one device. IDs are case-insensitive, so each
# key is a lowercased ID column.
KEY_SOURCES = {"user_key": "anonymous_id", "device_key": "context_device_id"}
SEQUENCE_KEYS = tuple(KEY_SOURCES)
SEQUENCE_SCHEMA = "user_key string, device_key string"

# Deduplication key: identifies an event even if it is resent later or with different ID casing.
EVENT_IDENTITY = (*SEQUENCE_KEYS, "event_name", "created_at")

# Sort order within a sequence, nulls last. Includes every column, so only exact duplicates tie.
EVENT_ORDER = (
    "created_at",
    "received_at",
    "event_name",
    "anonymous_id",
    "business_zoned",
    "context_app_version",
    "context_device_id",
    "context_os_name",
)
