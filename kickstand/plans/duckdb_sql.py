"""DuckDB reference queries used in tests to verify the event table the built-in plans produce."""

from kickstand.functions.text import MISSING_TOKENS
from kickstand.loads.duckdb_sql import EVENT, HASH_OF_ROW, WITHIN_LIMITS
from kickstand.schema import TEXT_LIMITS

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_NULL_NORMALIZED_COLUMNS_SQL = ", ".join(
    f"if({name} IN ({_MISSING_TOKENS_SQL}), NULL, {name}) AS {name}"
    for name in TEXT_LIMITS
)

DISTINCT_VALID_EVENTS = f"""
SELECT *, {HASH_OF_ROW} AS col_hash
FROM (SELECT {EVENT} FROM mobile_events UNION SELECT {EVENT} FROM event_batches)
WHERE received_at IS NOT NULL AND created_at IS NOT NULL AND {WITHIN_LIMITS}"""

RESTORED_EVENTS = f"""
SELECT *, {HASH_OF_ROW} AS col_hash
FROM (SELECT {_NULL_NORMALIZED_COLUMNS_SQL}, received_at, created_at FROM mobile_events)
WHERE {WITHIN_LIMITS}"""
