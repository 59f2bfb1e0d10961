"""Range partitioning that co-locates rows by a high-cardinality key while preserving locality.

Hash partitioning on such a key, as a join does, sends adjacent rows to different tasks. The shuffle
data compresses poorly, and a second shuffle is needed to write daily partitions. Range partitioning
on a key that starts with the timestamp or partition column keeps them together for the write.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec


def range_partition_with_window(
    df: DataFrame, *key_cols: Column | str, cells: Sequence[Column] = ()
) -> tuple[DataFrame, WindowSpec]:
    """Return the range-partitioned DataFrame and a per-key window that needs no extra shuffle.

    Key expressions are not included in the shuffle data. No key should be heavily skewed.

    Spark scans the input a second time to sample range boundaries. To avoid that, pass ``cells``:
    expressions that map the key to small, fixed-range buckets. Rows in a bucket are co-located but
    adjacent buckets are not, so avoid this option just before writing daily partitions.
    """
    if cells:
        return df.repartition(*cells), Window.partitionBy(*key_cols, *cells)
    return df.repartitionByRange(*key_cols), Window.partitionBy(*key_cols)
