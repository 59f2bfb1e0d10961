"""Input tables in a data directory, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.schema import EVENT_SCHEMA

LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
RESPONSES_SCHEMA = "response_id bigint, dataset_name string, body string"
BATCHES_SCHEMA = f"batch_id bigint, {EVENT_SCHEMA}"

INPUT_SCHEMAS = {
    "mobile_events": EVENT_SCHEMA,
    "event_batches": BATCHES_SCHEMA,
    "csv_lines": LINES_SCHEMA,
    "fixed_lines": LINES_SCHEMA,
    "api_responses": RESPONSES_SCHEMA,
    "user_requests": "request_id bigint, anonymous_id string, kind string",
    "events": "ts timestamp_ntz, user_id bigint, event_type string",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored history of app events."""
    return read_input(spark, data_dir, "mobile_events")
