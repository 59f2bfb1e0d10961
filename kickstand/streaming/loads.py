"""Streaming ingestion of events."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.loads.delta import find_new_rows
from kickstand.loads.ingest import insert_valid_records, quarantine_invalid
from kickstand.schema import EVENT_COLUMNS
from kickstand.sources.datasets import FILES, LineFormat
from kickstand.sources.lines import number_lines, read_text_blocks
from kickstand.sources.records import with_source
from kickstand.storage.table import Table
from kickstand.storage.tables import EVENTS
from kickstand.storage.warehouse import Transaction
from kickstand.streaming.job import StreamJob


def watch_text_files(
    spark: SparkSession, landing_dir: str, max_batch_bytes: int = 1 << 40
) -> DataFrame:
    """Stream the lines of new files in a landing directory, as input for ``text_ingest_job``."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    return read_text_blocks(reader, landing_dir)


def text_ingest_job(
    data_format: LineFormat, table: Table = EVENTS, name: str = "text_ingest"
) -> StreamJob:
    """Build a job that hashes and appends each new file's valid lines and quarantines the rest.

    It tracks deliveries the same way as the batch loads, so it can take over from one.
    """

    def apply_batch(tx: Transaction, blocks: DataFrame) -> None:
        records = with_source(data_format.parse_lines(number_lines(blocks)), FILES)
        insert_valid_records(tx, table, records)

    return StreamJob(name, apply_batch)


def delta_load_job(table: Table = EVENTS, name: str = "delta_load") -> StreamJob:
    """Build a job that deduplicates valid records and appends those not already in the table.

    Records are deduplicated against the target table itself, so duplicates of any age are detected
    and there is no state store to grow unbounded.
    """

    def apply_batch(tx: Transaction, records: DataFrame) -> None:
        valid_df = quarantine_invalid(tx, table, with_source(records, name))
        tx.append(
            table,
            find_new_rows(tx, table, valid_df.dropDuplicates(list(EVENT_COLUMNS))),
        )

    return StreamJob(name, apply_batch)
