"""Entry points that run each audit on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.quality import deliveries, stored_events
from kickstand.quality.json_paths import list_json_paths
from kickstand.sources import feeds
from kickstand.sources.inputs import read_events, read_input
from kickstand.storage.scratch import scratch_warehouse

TEXT_FEEDS = {"agency_csv": "delimited", "legacy_fixed": "fixed_width"}


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the constraint violations that would fail the load of each Parquet export."""
    return deliveries.count_constraint_violations(
        read_input(spark, data_dir, "event_batches")
    )


def null_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in the delimited files that are parsed as null, per column."""
    lines = read_input(spark, data_dir, "csv_lines")
    return deliveries.count_missing_tokens(lines, feeds.EVENT_CSV)


def response_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the format of each landed response and report those without a reader."""
    formats_df = deliveries.detect_response_formats(
        read_input(spark, data_dir, "api_responses"), TEXT_FEEDS
    )
    deliveries.report_unread_responses(scratch_warehouse(spark), formats_df)
    return formats_df


def json_path_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key path in the JSON feeds with its types."""
    return list_json_paths(read_input(spark, data_dir, "api_responses"))


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, already stored, previously delivered, duplicate and new rows per export."""
    records = feeds.parquet_exports(data_dir).records(spark)
    return deliveries.reconcile(records, read_events(spark, data_dir))


def event_name_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every event name with its count and the session rules it matches."""
    return stored_events.catalog_event_names(read_events(spark, data_dir))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are stored more than once."""
    return stored_events.find_duplicate_events(read_events(spark, data_dir))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving and out-of-order events."""
    return stored_events.measure_delivery_delays(read_events(spark, data_dir))
