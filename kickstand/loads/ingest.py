"""Load deliveries into a table, either all-or-nothing per delivery or record by record.

In both modes, each delivery's status is logged in the same transaction as its rows. Logged
deliveries are skipped, so an interrupted load can be resumed by rerunning it.

A delivery is identified by its location and a content fingerprint. A refused delivery is
revalidated when its content changes or ``retry_refused`` is set. New content at a previously loaded
location may duplicate existing rows, so it is refused as 'changed_after_load'. For feeds that
always write to the same path, set ``load_changed`` to treat changed content as a new delivery.
"""

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.row_hash import with_row_hash
from kickstand.operators.joins import join_on, lookup_join, anti_join
from kickstand.runtime import materialize
from kickstand.sources.datasets import Dataset
from kickstand.sources.records import is_record, is_valid, select_record_values
from kickstand.storage.csv_export import export_csv
from kickstand.storage.table import Table
from kickstand.storage.tables import EVENTS, delivery_log_table, quarantine_table
from kickstand.storage.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

DELIVERY_KEY = ("source", "delivery")

# The fingerprint is the sum of the record checksums, so it does not depend on processing order.
_CHECKSUM_COLUMN = "_checksum"
_FINGERPRINT_SQL = f"cast(sum({_CHECKSUM_COLUMN}) AS string) AS fingerprint"


@dataclass(frozen=True)
class LoadReport:
    """Row and delivery counts for one run, excluding deliveries skipped as already processed."""

    rows_added: int = 0
    deliveries_loaded: int = 0
    deliveries_refused: int = 0

    def __add__(self, other: "LoadReport") -> "LoadReport":
        return LoadReport(*map(sum, zip(astuple(self), astuple(other))))


class LoadStopped(Exception):
    """Raised when a load is stopped on request. Uncommitted writes are discarded."""


def load_deliveries(
    warehouse: Warehouse,
    dataset: Dataset,
    table: Table = EVENTS,
    *,
    retry_refused: bool = False,
    load_changed: bool = False,
    stages: int = 1,
    should_stop: Callable[[int], bool] = lambda stage: False,
) -> LoadReport:
    """Append each new delivery that is fully valid, and log the rest as refused with a reason.

    A large backlog can be split into ``stages`` that commit independently, so a failure loses at
    most one stage of work. ``should_stop`` is called just before each stage commits.
    """
    records = extract(warehouse.spark, dataset)
    delivery_stage = F.pmod(F.xxhash64("delivery"), F.lit(stages))
    total = LoadReport()
    for stage in range(stages):
        stage_records = (
            records.where(delivery_stage == stage) if stages > 1 else records
        )
        with warehouse.transaction() as tx:
            tx.create(table)
            pending = _pending_records(
                tx, table, stage_records, retry_refused, load_changed
            )
            pending = materialize(pending.drop("raw"), "records")
            if pending.isEmpty():
                continue
            log_entries = tx.append_and_read(
                delivery_log_table(table),
                _validate_deliveries(pending, refuse_invalid=True),
            )
            refused = log_entries.where(F.col("status") == "refused")
            append_hashed(
                tx, table, anti_join(pending.where(is_record()), refused, DELIVERY_KEY)
            )
            if should_stop(stage):
                raise LoadStopped(
                    f"{dataset.name} was stopped in stage {stage + 1} of {stages}"
                )
        total += _build_load_report(log_entries)
    _log_load_report(dataset, table, total)
    return total


def load_valid_records(
    warehouse: Warehouse,
    dataset: Dataset,
    table: Table = EVENTS,
    *,
    retry_refused: bool = False,
    load_changed: bool = False,
) -> LoadReport:
    """Append the valid records of every new delivery, and quarantine the invalid ones."""
    records = extract(warehouse.spark, dataset)
    with warehouse.transaction() as tx:
        report = insert_valid_records(tx, table, records, retry_refused, load_changed)
    _log_load_report(dataset, table, report)
    return report


def insert_valid_records(
    tx: Transaction,
    table: Table,
    records: DataFrame,
    retry_refused: bool = False,
    load_changed: bool = False,
) -> LoadReport:
    """Like ``load_valid_records``, but within an existing transaction."""
    tx.create(table)
    raw_if_invalid = F.when(F.col("problem").isNotNull(), F.col("raw"))
    pending = _pending_records(
        tx, table, records, retry_refused, load_changed
    ).withColumn("raw", raw_if_invalid)
    pending = materialize(pending, "records")
    if pending.isEmpty():
        return LoadReport()
    append_hashed(tx, table, quarantine_invalid(tx, table, pending))
    return _build_load_report(
        tx.append_and_read(
            delivery_log_table(table),
            _validate_deliveries(pending, refuse_invalid=False),
        )
    )


def append_hashed(tx: Transaction, table: Table, df: DataFrame) -> None:
    """Append rows, adding the row hash if the table has a ``col_hash`` column.

    Hashes do not compress, so computing them after the shuffle halves the shuffle size.
    """
    table = tx.definition(table)
    df = table.gather(df)
    tx.append(
        table, with_row_hash(df) if "col_hash" in table.columns else df, gathered=True
    )


def quarantine_invalid(tx: Transaction, table: Table, records: DataFrame) -> DataFrame:
    """Quarantine invalid records, skipping any already quarantined, and return the valid ones."""
    quarantine = quarantine_table(table)
    invalid = records.where(F.col("problem").isNotNull()).withColumnRenamed(
        "problem", "reason"
    )
    tx.append(quarantine, anti_join(invalid, tx.read(quarantine), quarantine.columns))
    return records.where(is_valid()).drop("raw", "problem")


def extract(spark: SparkSession, dataset: Dataset) -> DataFrame:
    """Return a dataset's records, first exporting a CSV copy if ``csv_copy_dir`` is set."""
    records = dataset.records(spark)
    if dataset.csv_copy_dir:
        export_csv(select_record_values(records), dataset.csv_copy_dir, dataset.name)
    return records


def _pending_records(
    tx: Transaction,
    table: Table,
    records: DataFrame,
    retry_refused: bool,
    load_changed: bool,
) -> DataFrame:
    """Return the records of new, changed or retried deliveries, with a checksum column."""
    records = records.withColumn(
        _CHECKSUM_COLUMN, F.xxhash64("raw").cast("decimal(19)")
    )
    if not tx.folders.get(delivery_log_table(table).name):
        return records
    delivery_log = tx.read(delivery_log_table(table))
    loaded = delivery_log.where(F.col("status") == "loaded")
    fingerprints = records.groupBy(*DELIVERY_KEY).agg(F.expr(_FINGERPRINT_SQL))
    processed = (loaded if retry_refused else delivery_log).select(
        *fingerprints.columns
    )
    loaded_keys = loaded.select(
        *DELIVERY_KEY, F.lit(not load_changed).alias("_is_taken")
    ).distinct()
    new_deliveries = join_on(
        fingerprints, processed, fingerprints.columns, "left_anti"
    ).drop("fingerprint")
    new_deliveries = materialize(
        join_on(new_deliveries, loaded_keys, DELIVERY_KEY, "left"), "new-deliveries"
    )
    if new_deliveries.isEmpty():
        return records.limit(0)
    problem = F.when(F.col("_is_taken"), "changed_after_load").otherwise(
        F.col("problem")
    )
    pending = lookup_join(records, new_deliveries, DELIVERY_KEY, "inner")
    return pending.withColumn("problem", problem).drop("_is_taken")


def _validate_deliveries(records: DataFrame, refuse_invalid: bool) -> DataFrame:
    """Return each delivery's record counts, fingerprint, status and first error (``reason``)."""
    counts = records.groupBy(*DELIVERY_KEY, "problem").agg(
        F.count("record_no").alias("records"),
        F.min("record_no").alias("first_record"),
        F.sum(_CHECKSUM_COLUMN).alias(_CHECKSUM_COLUMN),
    )
    has_error = F.col("problem").isNotNull()
    first_error = F.min(F.when(has_error, F.struct("first_record", "problem")))
    summary = counts.groupBy(*DELIVERY_KEY).agg(
        F.sum("records").alias("records"),
        F.sum(F.when(has_error, F.col("records")).otherwise(0)).alias(
            "invalid_records"
        ),
        first_error["problem"].alias("reason"),
        first_error["first_record"].alias("first_invalid_record"),
        F.expr(_FINGERPRINT_SQL),
    )
    all_invalid = F.col("invalid_records") == F.col("records")
    is_refused = F.col("reason").isNotNull() & (all_invalid | F.lit(refuse_invalid))
    return summary.withColumn(
        "status", F.when(is_refused, "refused").otherwise("loaded")
    )


def _build_load_report(log_entries: DataFrame) -> LoadReport:
    totals = log_entries.selectExpr(
        "coalesce(sum(records - invalid_records) FILTER (WHERE status = 'loaded'), 0)",
        "count_if(status = 'loaded')",
        "count_if(status = 'refused')",
    )
    return LoadReport(*totals.first())


def _log_load_report(dataset: Dataset, table: Table, report: LoadReport) -> None:
    logger.info("%s: %d rows added to %s", dataset.name, report.rows_added, table.name)
    if report.deliveries_refused:
        message = "%s: %d deliveries refused; the reasons are in %s"
        logger.warning(
            message,
            dataset.name,
            report.deliveries_refused,
            delivery_log_table(table).name,
        )
