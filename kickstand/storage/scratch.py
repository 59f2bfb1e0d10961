"""Temporary warehouses for running a job without modifying real tables."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.runtime import scratch_folder
from kickstand.storage.table import Table
from kickstand.storage.warehouse import Warehouse


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the cluster's shared scratch directory."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def scratch_warehouse_with_table(
    table: Table, df: DataFrame, **append_options: bool
) -> Warehouse:
    """Create a scratch warehouse with one table, loading ``df`` without enforcing constraints."""
    warehouse = scratch_warehouse(df.sparkSession)
    with warehouse.transaction() as tx:
        tx.append(table.without_rules(), df, **append_options)
    return warehouse


def store_and_read(table: Table, df: DataFrame) -> DataFrame:
    """Write a table to a scratch warehouse and read its columns back."""
    return scratch_warehouse_with_table(table, df).read(table).select(*table.columns)
