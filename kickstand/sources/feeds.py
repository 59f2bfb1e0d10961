"""Dataset definitions for the scooter service's incoming feeds in a data directory."""

from kickstand.schema import DOCUMENT_SCHEMA, EVENT_DECLARATION
from kickstand.sources.datasets import Dataset, LineTable, ParquetFiles, ResponseTable
from kickstand.sources.inputs import BATCHES_SCHEMA, INPUT_SCHEMAS, input_path
from kickstand.sources.json_formats import JsonDocuments, JsonRecords
from kickstand.sources.text_formats import Delimited, FixedWidth
from kickstand.sources.typed_rows import TypedRows

_CONTEXT_SCHEMA = "struct<app: struct<version: string>, device: struct<id: string>, os: struct<name: string>>"

EVENT_CSV = Delimited(separator=";")
AGENCY_CSV = Delimited(separator=",", drop_columns=("row_no", "agency_note"))
EVENT_EXPORT = TypedRows(drop_columns=("batch_id",), delivery_column="batch_id")
LEGACY_FIXED = FixedWidth(
    positions={
        "anonymous_id": (0, 40),
        "business_zoned": (40, 52),
        "context_app_version": (52, 62),
        "context_device_id": (62, 102),
        "context_os_name": (102, 112),
        "event_name": (112, 168),
        "received_at": (168, 196),
        "created_at": (196, 224),
        "feed_code": (224, 234),
    },
    drop_columns=("feed_code",),
)
TRACK_BATCH = JsonRecords(
    schema=f"anonymous_id string, context {_CONTEXT_SCHEMA}, batch array<struct<event_name: string, "
    "business_zoned: string, received_at: string, created_at: string, "
    "debug: struct<queued: bigint, attempt: bigint>>>",
    record_path="batch",
    envelope=(
        "anonymous_id",
        "context.app.version",
        "context.device.id",
        "context.os.name",
    ),
    drop_columns=("debug",),
)
TRACK_PAGE = JsonRecords(
    schema=f"page_id bigint, uploads array<struct<{TRACK_BATCH.schema}>>",
    record_path="uploads.batch",
    envelope=("page_id", *(f"uploads.{path}" for path in TRACK_BATCH.envelope)),
    drop_columns=TRACK_BATCH.drop_columns,
    columns=f"page_id bigint, {EVENT_DECLARATION}",
)
TRACK_DOCUMENT = JsonDocuments(
    schema=f"anonymous_id string, business_zoned string, context {_CONTEXT_SCHEMA}, event_name string, "
    "received_at string, created_at string, tags array<string>",
    columns=DOCUMENT_SCHEMA,
)
SHOP_CLICKS = TypedRows(
    columns="clicked_at timestamp_ntz NOT NULL, user_id bigint, action varchar(8)"
)


def _response_table(data_dir: str, feed: str) -> ResponseTable:
    return ResponseTable(input_path(data_dir, "api_responses"), feed)


def csv_files(data_dir: str) -> Dataset:
    """Return the dataset of semicolon-separated event files."""
    return Dataset("csv", (LineTable(input_path(data_dir, "csv_lines")),), EVENT_CSV)


def fixed_width_deliveries(data_dir: str) -> Dataset:
    """Return the fixed-width dataset, which arrives as both files and API responses."""
    file_source = LineTable(input_path(data_dir, "fixed_lines"))
    return Dataset(
        "fixed", (file_source, _response_table(data_dir, "legacy_fixed")), LEGACY_FIXED
    )


def track_batches(data_dir: str, csv_copy_dir: str | None = None) -> Dataset:
    """Return the dataset of event batches from the app's tracker, one JSON envelope per batch."""
    return Dataset(
        "json", (_response_table(data_dir, "track_batches"),), TRACK_BATCH, csv_copy_dir
    )


def track_documents(data_dir: str) -> Dataset:
    """Return the dataset of events sent as standalone JSON documents with tags."""
    return Dataset(
        "documents", (_response_table(data_dir, "track_documents"),), TRACK_DOCUMENT
    )


def agency_responses(data_dir: str, csv_copy_dir: str | None = None) -> Dataset:
    """Return the dataset of CSV responses from the agency, dropping its two extra columns."""
    return Dataset(
        "delimited",
        (_response_table(data_dir, "agency_csv"),),
        AGENCY_CSV,
        csv_copy_dir,
    )


def parquet_exports(data_dir: str, csv_copy_dir: str | None = None) -> Dataset:
    """Return the dataset of typed exports from the object store, identified by ``batch_id``."""
    exports = ParquetFiles(input_path(data_dir, "event_batches"), BATCHES_SCHEMA)
    return Dataset("parquet", (exports,), EVENT_EXPORT, csv_copy_dir)


def shop_clicks(data_dir: str) -> Dataset:
    """Return the web shop's clickstream dataset, which has its own schema and constraints."""
    click_source = ParquetFiles(input_path(data_dir, "events"), INPUT_SCHEMAS["events"])
    return Dataset("clicks", (click_source,), SHOP_CLICKS)
