"""The row hash used to deduplicate incoming events against those already stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.schema import EVENT_SCHEMA, TIME_COLUMNS

# Hash input fields, in order. The device ID appears twice; stored hashes depend on this.
HASHED_FIELDS = (
    "anonymous_id",
    "business_zoned",
    "context_app_version",
    "context_device_id",
    "context_device_id",
    "context_os_name",
    "event_name",
    "received_at",
    "created_at",
)


def _field_sql(name: str) -> str:
    if name in TIME_COLUMNS:
        return f"""coalesce('"' || cast({name} AS string) || '"', '')"""
    return rf"""CASE
        WHEN {name} IS NULL THEN ''
        WHEN {name} RLIKE r'\A[^ \t\n\x0B\f\r(),"\\]+\z' THEN {name}
        ELSE '"' || replace(replace({name}, '\\', '\\\\'), '"', '""') || '"'
    END"""


# Serialize the row as a PostgreSQL composite literal: nulls are left blank, and a field is quoted
# if it is empty or contains whitespace or special characters. Distinct rows serialize differently.
ROW_TEXT_SQL = (
    f"'(' || concat_ws(',', {', '.join(map(_field_sql, HASHED_FIELDS))}) || ')'"
)
ROW_HASH_SQL = f"md5({ROW_TEXT_SQL})"


def with_row_hash(events: DataFrame) -> DataFrame:
    """Add ``col_hash`` to each event, preserving any existing hash."""
    computed_hash = F.expr(ROW_HASH_SQL)
    return events.withColumn(
        "col_hash",
        (
            F.coalesce("col_hash", computed_hash)
            if "col_hash" in events.columns
            else computed_hash
        ),
    )


def register_row_hash(spark: SparkSession) -> None:
    """Register ``row_hash`` as a temporary SQL function that takes the eight event columns."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION row_hash({EVENT_SCHEMA}) "
        f"RETURNS string RETURN {ROW_HASH_SQL}"
    )
