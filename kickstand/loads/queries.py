"""Queries that run each load from a data directory into a new scratch warehouse and read it back."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.analytics.sequences import with_keys
from kickstand.analytics.sessions import label_events
from kickstand.functions.row_hash import with_row_hash
from kickstand.functions.uuids import uuid_time
from kickstand.loads import delta, screen, session_tables, timelines, upkeep
from kickstand.loads.ingest import (
    LoadStopped,
    append_hashed,
    insert_valid_records,
    load_deliveries,
    load_valid_records,
)
from kickstand.operators.joins import join_on
from kickstand.runtime import scratch_folder, repartition_small_input
from kickstand.schema import EVENT_COLUMNS, EVENT_SCHEMA
from kickstand.sources import feeds
from kickstand.sources.datasets import Dataset
from kickstand.sources.inputs import read_events, read_input
from kickstand.sources.records import with_source, is_valid, stored_schema
from kickstand.storage.csv_export import export_csv, read_export
from kickstand.storage.merge import compact
from kickstand.storage.scratch import scratch_warehouse, scratch_warehouse_with_table
from kickstand.storage.table import Table
from kickstand.storage.tables import (
    EVENTS,
    PAGED_EVENTS,
    SESSIONS,
    STAGED_DOCUMENTS,
    EVENTS_WITH_LINEAGE,
    UNHASHED_EVENTS,
    delivery_log_table,
    quarantine_table,
)


def _load_events(spark: SparkSession, dataset: Dataset) -> DataFrame:
    warehouse = scratch_warehouse(spark)
    load_deliveries(warehouse, dataset)
    return warehouse.read(EVENTS).select(*EVENTS.columns)


def _read_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.parquet_exports(data_dir).records(spark)


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load semicolon-delimited files into the hashed event table, all-or-nothing per file."""
    return _load_events(spark, feeds.csv_files(data_dir))


def ingest_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fixed-width files and responses into the hashed event table."""
    return _load_events(spark, feeds.fixed_width_deliveries(data_dir))


def ingest_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON batches into the hashed event table, adding envelope fields to each event."""
    return _load_events(spark, feeds.track_batches(data_dir))


def ingest_delimited_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV responses into the hashed event table, dropping agency-specific columns."""
    return _load_events(spark, feeds.agency_responses(data_dir))


def ingest_parquet_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Parquet exports into the hashed event table and write a CSV copy of the full input."""
    return _load_events(
        spark, feeds.parquet_exports(data_dir, scratch_folder(spark, "exports"))
    )


def ingest_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten JSON documents and load them into the staging table."""
    warehouse = scratch_warehouse(spark)
    load_deliveries(warehouse, feeds.track_documents(data_dir), STAGED_DOCUMENTS)
    return warehouse.read(STAGED_DOCUMENTS).select(
        F.col("delivery").cast("bigint").alias("response_id"),
        F.col("record_no").cast("int").alias("document_no"),
        *EVENT_COLUMNS,
        "tags",
    )


def ingest_csv_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delimited files and report whether each line was loaded or quarantined."""
    warehouse = scratch_warehouse(spark)
    load_valid_records(warehouse, feeds.csv_files(data_dir), EVENTS_WITH_LINEAGE)
    lineage_exprs = ("cast(delivery AS bigint) AS file_id", "record_no AS line_no")
    loaded = warehouse.read(EVENTS_WITH_LINEAGE).selectExpr(
        *lineage_exprs, "'loaded' AS outcome", "col_hash"
    )
    rejected = warehouse.read(quarantine_table(EVENTS_WITH_LINEAGE)).selectExpr(
        *lineage_exprs, "reason AS outcome", "raw AS rejected_line"
    )
    return loaded.unionByName(rejected, allowMissingColumns=True)


def ingest_declared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load shop clicks that pass their declared validation rules into a separate table."""
    warehouse = scratch_warehouse(spark)
    clicks = feeds.shop_clicks(data_dir)
    table = Table("shop_clicks", stored_schema(clicks.format.columns))
    load_valid_records(warehouse, clicks, table)
    return warehouse.read(table)


def csv_load_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV load's delivery log: record counts, status and refusal reason per file."""
    warehouse = scratch_warehouse(spark)
    load_deliveries(warehouse, feeds.csv_files(data_dir))
    return warehouse.read(delivery_log_table(EVENTS)).selectExpr(
        "cast(delivery AS bigint) AS file_id",
        "* EXCEPT (source, delivery, fingerprint)",
    )


def csv_files_to_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw delimited files into the hashed event table and build the session report."""
    warehouse = scratch_warehouse(spark)
    session_tables.load_and_report_sessions(warehouse, feeds.csv_files(data_dir))
    return warehouse.read(session_tables.SESSION_REPORT).select(
        *session_tables.SESSION_KEY,
        "session_start",
        "session_end",
        "events",
        "distinct_events",
        "rides",
        "succesful_booking",
    )


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with the MD5 hash of its serialized row."""
    return with_row_hash(read_events(spark, data_dir))


def approx_delta_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming hashes that may already be stored, using only a Bloom filter."""
    warehouse = scratch_warehouse(spark)
    screen.store_hash_filter(warehouse, read_events(spark, data_dir))
    return screen.probe_hash_filter(
        warehouse, _read_incoming(spark, data_dir).where(is_valid())
    )


def _with_merge_action(
    table: DataFrame, changes: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    joined = join_on(table, changes.select(*key, "merge_action"), key, "left")
    return joined.fillna("kept", ["merge_action"])


def upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports and return all current events with their ``merge_action``."""
    history = delta.get_latest_versions(read_events(spark, data_dir))
    warehouse = scratch_warehouse_with_table(
        delta.CURRENT_EVENTS, history, gathered=True
    )
    changes = delta.upsert_latest(warehouse, _read_incoming(spark, data_dir))
    merged = warehouse.read(delta.CURRENT_EVENTS).select(*EVENT_COLUMNS)
    return delta.with_merge_actions(merged, changes)


def incremental_event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-event session table after an incremental refresh."""
    table = session_tables.EVENT_SESSIONS
    warehouse = scratch_warehouse_with_table(
        table, label_events(read_events(spark, data_dir))
    )
    session_tables.refresh_event_sessions(warehouse, _read_incoming(spark, data_dir))
    return warehouse.read(table).select(*table.columns)


def date_partitioned_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day before and after appending the exports to the date-partitioned table."""
    warehouse = scratch_warehouse_with_table(
        UNHASHED_EVENTS, read_events(spark, data_dir)
    )
    snapshot_before = warehouse.snapshot()
    load_valid_records(warehouse, feeds.parquet_exports(data_dir), UNHASHED_EVENTS)
    existing = snapshot_before.read(UNHASHED_EVENTS).withColumn("added", F.lit(False))
    appended = warehouse.snapshot().read_written_since(snapshot_before, UNHASHED_EVENTS)
    return (
        existing.union(appended.withColumn("added", F.lit(True)))
        .groupBy("event_date")
        .agg(
            F.count_if(~F.col("added")).alias("rows_before"),
            F.count_if("added").alias("rows_added"),
            F.count("*").alias("rows_after"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def compact_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append late-arriving rows, compact the affected partitions and return the event table."""
    warehouse = scratch_warehouse_with_table(
        UNHASHED_EVENTS, read_events(spark, data_dir)
    )
    load_valid_records(warehouse, feeds.parquet_exports(data_dir), UNHASHED_EVENTS)
    compact(warehouse, UNHASHED_EVENTS)
    return warehouse.read(UNHASHED_EVENTS).select(*EVENT_COLUMNS)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event table after applying user erasure requests."""
    warehouse = scratch_warehouse_with_table(
        UNHASHED_EVENTS, read_events(spark, data_dir)
    )
    users = upkeep.requested_users(
        read_input(spark, data_dir, "user_requests"), "erase"
    )
    upkeep.erase_events(warehouse, users, UNHASHED_EVENTS)
    return warehouse.read(UNHASHED_EVENTS).select(*EVENT_COLUMNS)


def event_uuid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events keyed by time-based UUIDs, with the timestamp decoded from each key."""
    warehouse = scratch_warehouse(spark)
    upkeep.store_with_uuids(warehouse, read_events(spark, data_dir))
    keyed = warehouse.read(upkeep.KEYED_EVENTS)
    return keyed.withColumn("uuid_time", uuid_time(F.col("event_uuid")))


def user_timeline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested users' ordered events in a table bucketed by user."""
    warehouse = scratch_warehouse(spark)
    timelines.store_timelines(warehouse, read_events(spark, data_dir))
    users = upkeep.requested_users(
        read_input(spark, data_dir, "user_requests"), "lookup"
    )
    return timelines.fetch_timelines(warehouse, users)


def export_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events to CSV and read them back."""
    export_dir = scratch_folder(spark, "exports")
    export_csv(read_events(spark, data_dir), export_dir, "mobile_events")
    return read_export(spark, export_dir, "mobile_events", EVENT_SCHEMA)
