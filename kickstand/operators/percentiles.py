"""Exact percentiles computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.text import any_of
from kickstand.operators.joins import join_on
from kickstand.runtime import materialize

# Each bin is about 0.4% wide, so roughly 11,000 bins cover all 64-bit values.
_BINS_PER_LOG_UNIT = 256


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    count_as: str,
) -> DataFrame:
    """Return the row count and nearest-rank percentiles for each group.

    Values must be non-negative and non-null. A log-scale histogram locates the bin containing
    each target rank, so only the distinct values in those bins need sorting.
    """
    counts = materialize(
        df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_rows")), "values"
    )
    counts = counts.withColumn(
        "_band", F.floor(F.log1p(value_col) * _BINS_PER_LOG_UNIT)
    )
    target_ranks = {
        name: F.expr(f"greatest((_total * {percent} + 99) div 100, 1)")
        for name, percent in percentiles.items()
    }

    group_window = Window.partitionBy(*group_cols)
    rows_below = F.col("_below")
    cumulative_rows = F.col("_below") + F.col("_rows")
    target_bins = (
        counts.groupBy(*group_cols, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn(
            "_below",
            F.sum("_rows").over(group_window.orderBy("_band")) - F.col("_rows"),
        )
        .withColumn("_total", F.sum("_rows").over(group_window))
        .where(
            any_of(
                (rows_below < rank) & (rank <= cumulative_rows)
                for rank in target_ranks.values()
            )
        )
        .drop("_rows")
    )

    bin_window = Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    return (
        join_on(counts, target_bins, (*group_cols, "_band"), "inner")
        .withColumn("_rank", rows_below + F.sum("_rows").over(bin_window))
        .groupBy(*group_cols)
        .agg(
            F.max("_total").alias(count_as),
            *(
                F.min(F.when(F.col("_rank") >= rank, F.col(value_col))).alias(name)
                for name, rank in target_ranks.items()
            ),
        )
    )
