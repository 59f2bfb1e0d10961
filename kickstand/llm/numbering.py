"""Consecutive row numbers within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.operators.joins import join_on
from kickstand.runtime import materialize


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group. The ordering must have no ties.

    Rows are range-partitioned, sorted and materialized with their position in the partition. Row
    counts from the group's preceding partitions, one small row each, then give the offset that
    converts that position to a row number within the group.
    """
    sorted_df = df.repartitionByRange(group_col, *order_by).sortWithinPartitions(
        group_col, *order_by
    )
    position_cols = {
        "_part": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(position_cols), "ordered")

    rows_before = F.sum("rows").over(
        Window.partitionBy(group_col).orderBy("_part")
    ) - F.col("rows")
    offsets = (
        indexed_df.groupBy(group_col, "_part")
        .agg(F.count("*").alias("rows"), F.min("_place").alias("first_place"))
        .select(
            group_col, "_part", (rows_before - F.col("first_place")).alias("_shift")
        )
    )
    return join_on(
        indexed_df, materialize(offsets, "shifts"), (group_col, "_part"), "inner"
    ).select(*df.columns, (F.col("_place") + F.col("_shift")).alias(output_col))
