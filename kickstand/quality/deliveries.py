"""Audits of raw deliveries, before a load rejects or normalizes them."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VarcharType

from kickstand.functions.json_text import looks_like_json
from kickstand.functions.times import time_literal
from kickstand.operators.joins import semi_join, anti_join
from kickstand.runtime import materialize
from kickstand.schema import EVENT_COLUMNS, EVENT_DECLARATION
from kickstand.sources.lines import is_empty_body
from kickstand.sources.records import parse_column_names, is_valid
from kickstand.sources.text_formats import Delimited
from kickstand.storage.table import Table
from kickstand.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

UNREAD_RESPONSES = Table(
    "unread_responses",
    "response_id bigint, dataset_name string, body_format string, body_chars int",
)


def count_constraint_violations(
    batches: DataFrame, schema: str = EVENT_DECLARATION
) -> DataFrame:
    """Count length and NOT NULL violations per ``batch_id`` and declared column."""
    violations = []
    for field in StructType.fromDDL(schema):
        if isinstance(field.dataType, VarcharType):
            length = F.length(field.name)
            violation = _violation_struct(field.name, "too_long", length)
            violations.append(F.when(length > field.dataType.length, violation))
        if not field.nullable:
            violation = _violation_struct(field.name, "missing", F.lit(None))
            violations.append(F.when(F.isnull(field.name), violation))
    return (
        batches.select("batch_id", F.inline(F.array(*violations)))
        .where(F.col("rule").isNotNull())
        .groupBy("batch_id", "column_name", "rule")
        .agg(F.count("*").alias("violations"), F.max("length").alias("longest"))
    )


def _violation_struct(column: str, rule: str, length: Column) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        length.cast("int").alias("length"),
    )


def count_missing_tokens(lines: DataFrame, data_format: Delimited) -> DataFrame:
    """Count null tokens per column, skipping lines whose field count does not match the schema."""
    column_names = parse_column_names(data_format.columns)
    column_name = F.array(*map(F.lit, column_names))[F.col("place")]
    complete_fields = F.when(F.size("fields") == len(column_names), F.col("fields"))
    return (
        lines.where(F.col("line_no") > data_format.header_lines)
        .withColumn("fields", data_format.split(F.col("line")))
        .select("file_id", F.posexplode(complete_fields).alias("place", "token"))
        .where(F.col("token").isin(*data_format.missing_tokens))
        .groupBy(column_name.alias("column_name"), "token")
        .agg(F.count("*").alias("cells"), F.count_distinct("file_id").alias("files"))
    )


def detect_response_formats(
    responses: DataFrame, text_formats: Mapping[str, str]
) -> DataFrame:
    """Detect each response's format, labeling it 'empty' or 'uncovered' if no reader applies.

    JSON is detected by its first character. Other formats are looked up by feed in
    ``text_formats``.
    """
    body_format = F.when(is_empty_body(), "empty").when(
        looks_like_json(F.col("body")), "json"
    )
    for feed, text_format in text_formats.items():
        body_format = body_format.when(F.col("dataset_name") == feed, text_format)
    return responses.select(
        "response_id",
        "dataset_name",
        body_format.otherwise("uncovered").alias("body_format"),
        F.coalesce(F.length("body"), F.lit(0)).alias("body_chars"),
    )


def report_unread_responses(warehouse: Warehouse, formats_df: DataFrame) -> None:
    """Overwrite ``UNREAD_RESPONSES`` with responses that have no reader, and warn if any exist."""
    with warehouse.transaction() as tx:
        unread_df = formats_df.where(F.col("body_format").isin("empty", "uncovered"))
        tx.overwrite(UNREAD_RESPONSES, unread_df)
    if count := warehouse.read(UNREAD_RESPONSES).count():
        logger.warning(
            "%d responses have no reader; they are in %s", count, UNREAD_RESPONSES.name
        )


def reconcile(records: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Count the records of each numbered delivery by their first matching category.

    The categories are ``invalid``, ``already_stored``, ``delivered_earlier`` (in a batch with a
    lower ID), ``repeated`` (within the batch) and ``fresh``. Duplicates are pre-aggregated into
    counts. ``delivered_earlier`` is derived by subtraction to avoid a self-join across batches.
    """
    batch_id = F.col("delivery").cast("bigint").alias("batch_id")
    record_counts = records.groupBy(
        batch_id, is_valid().alias("valid"), *EVENT_COLUMNS
    ).count()
    record_counts = materialize(record_counts, "delivered")
    batch_totals = record_counts.groupBy("batch_id").agg(
        F.sum("count").alias("delivered"),
        F.sum(F.when(F.col("valid"), F.col("count"))).alias("valid"),
    )

    valid_df = record_counts.where("valid")
    min_received_at = valid_df.agg(F.min("received_at")).first()[0] or datetime.max
    recent_df = stored_events.where(
        F.col("received_at") >= time_literal(min_received_at)
    )
    new_df = anti_join(
        valid_df, semi_join(recent_df, valid_df, EVENT_COLUMNS), EVENT_COLUMNS
    )
    new_df = materialize(new_df, "unstored")
    first_seen_totals = (
        new_df.groupBy(*EVENT_COLUMNS)
        .agg(
            F.min("batch_id").alias("batch_id"),
            F.min_by("count", "batch_id").alias("count"),
        )
        .groupBy("batch_id")
        .agg(F.sum("count").alias("first_seen"), F.count("*").alias("fresh"))
    )
    new_totals = new_df.groupBy("batch_id").agg(F.sum("count").alias("unstored"))
    return (
        batch_totals.join(new_totals, "batch_id", "left")
        .join(first_seen_totals, "batch_id", "left")
        .fillna(0)
        .selectExpr(
            "batch_id",
            "delivered",
            "delivered - valid AS invalid",
            "valid - unstored AS already_stored",
            "unstored - first_seen AS delivered_earlier",
            "first_seen - fresh AS repeated",
            "fresh",
        )
    )
