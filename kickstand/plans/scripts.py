"""Run SQL scripts that create, populate and overwrite warehouse tables by name.

Spark parses every statement and runs every query. Only CREATE TABLE and INSERT writes go through
the transaction, which enforces table constraints and commits atomically.
"""

import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kickstand.functions.row_hash import register_row_hash
from kickstand.plans.statements import (
    items,
    parse_statement,
    query_to_dataframe,
    split_script,
)
from kickstand.runtime import create_small_df
from kickstand.storage.table import Table
from kickstand.storage.warehouse import Transaction

_CREATE_TABLE_NODES = (
    "CreateTable",
    "CreateTableAsSelect",
    "ReplaceTable",
    "ReplaceTableAsSelect",
)
# Metadata key under which Spark stores a generated column's SQL expression.
_GENERATION_EXPRESSION_KEY = "GENERATION_EXPRESSION"


def run_script(tx: Transaction, script: str) -> None:
    """Run statements in order. Each sees earlier statements' writes and can call ``row_hash``.

    ``CREATE [OR REPLACE] TABLE``, ``INSERT INTO`` and ``INSERT OVERWRITE`` target the warehouse; a
    WITH clause must follow the table name. A table can be overwritten by a query that reads it.
    Partition columns must be declared as generated columns. Tables with a qualified name, a
    location, options or a non-Parquet format go to Spark's catalog, with no rollback on failure.

    The write option in ``INSERT INTO name WITH (gathered = true)`` skips the shuffle when the
    query's output is already clustered by partition.
    """
    register_row_hash(tx.spark)
    tx.register()
    for statement in split_script(tx.spark, script):
        plan = parse_statement(tx.spark, statement)
        node_name = plan.nodeName()
        is_warehouse_create = (
            node_name in _CREATE_TABLE_NODES and _is_plain_parquet_table(plan)
        )
        if is_warehouse_create and (
            name := _resolve_table_name(tx, plan.name().nameParts())
        ):
            _execute_create_table(tx, name, plan)
        elif (
            node_name == "InsertIntoStatement"
            and (name := _resolve_insert_target(tx, plan)) in tx.tables
        ):
            _execute_insert(tx, tx.tables[name], plan)
        elif (
            node_name == "DropTable"
            and (name := _resolve_table_name(tx, plan.child().nameParts())) in tx.tables
        ):
            raise ValueError(f"{name} cannot be dropped; use CREATE OR REPLACE TABLE")
        else:
            tx.spark.sql(statement)
            continue
        tx.read(name).createOrReplaceTempView(name)


def _is_plain_parquet_table(plan) -> bool:
    spec = plan.tableSpec()
    clauses = (
        spec.location(),
        spec.optionExpression().options(),
        spec.serde(),
        spec.constraints(),
    )
    is_parquet = spec.provider().isEmpty() or spec.provider().get().lower() == "parquet"
    return is_parquet and all(clause.isEmpty() for clause in clauses)


def _resolve_table_name(tx: Transaction, name_parts) -> str | None:
    """Resolve a table name case-insensitively; return None if it is invalid for the warehouse."""
    name = name_parts.mkString(".").lower()
    canonical_names = {table_name.lower(): table_name for table_name in tx.tables}
    return canonical_names.get(
        name, name if re.fullmatch(r"[a-z]\w*", name, re.ASCII) else None
    )


def _resolve_insert_target(tx: Transaction, plan) -> str | None:
    return _resolve_table_name(tx, plan.table().multipartIdentifier())


def _execute_create_table(tx: Transaction, name: str, plan) -> None:
    if name in tx.tables and plan.nodeName().startswith("Create"):
        if plan.ignoreIfExists():
            return
        raise ValueError(f"the table {name} exists already")
    partition_cols = [column.describe() for column in items(plan.partitioning())]
    if plan.nodeName().endswith("AsSelect"):
        df = query_to_dataframe(tx.spark, plan.query())
        table = _build_table_definition(name, df.schema.toNullable(), partition_cols)
    else:
        schema = StructType.fromJson(json.loads(plan.tableSchema().json()))
        table = _build_table_definition(name, schema, partition_cols)
        df = create_small_df(tx.spark, [], table.schema)
    tx.tables[name] = table
    tx.overwrite(table, df)


def _build_table_definition(
    name: str, schema: StructType, partition_cols: list[str]
) -> Table:
    if set(partition_cols) != {
        field.name for field in schema if _GENERATION_EXPRESSION_KEY in field.metadata
    }:
        raise ValueError(
            f"{name} must be partitioned by its generated columns, and by no others"
        )
    data_schema = StructType(
        [field for field in schema if field.name not in partition_cols]
    )
    partition_exprs = {
        f"{column} {schema[column].dataType.simpleString()}": schema[column].metadata[
            _GENERATION_EXPRESSION_KEY
        ]
        for column in partition_cols
    }
    return Table(name, data_schema.toDDL(), partition_exprs)


def _execute_insert(tx: Transaction, table: Table, plan) -> None:
    if not plan.partitionSpec().isEmpty():
        raise ValueError(f"{table.name} derives its partitions, so none can be named")
    df = query_to_dataframe(tx.spark, plan.query())
    df = _align_insert_columns(
        df, table, df.columns if plan.byName() else items(plan.userSpecifiedCols())
    )
    write = tx.overwrite if plan.overwrite() else tx.append
    write(table, df, gathered=plan.table().options().getBoolean("gathered", False))


def _align_insert_columns(
    df: DataFrame, table: Table, insert_cols: list[str]
) -> DataFrame:
    """Map ``df`` by position onto ``insert_cols``, or onto all table columns if none are listed.

    Omitted columns are filled with null. Partition column values are accepted, for example from
    ``SELECT *``, but are always recomputed.
    """
    all_cols = [*table.columns, *table.partition_values]
    insert_cols = insert_cols or (
        all_cols if len(df.columns) == len(all_cols) else table.columns
    )
    canonical_names = {name.lower(): name for name in all_cols}
    names = [canonical_names.get(name.lower()) for name in insert_cols]
    if None in names or not len(set(names)) == len(names) == len(df.columns):
        raise ValueError(
            f"cannot insert {df.columns} as {insert_cols}: {table.name} has {all_cols}"
        )
    missing_cols = {name: F.lit(None) for name in table.columns if name not in names}
    return df.toDF(*names).withColumns(missing_cols)
