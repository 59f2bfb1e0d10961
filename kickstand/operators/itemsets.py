"""Level-wise frequent itemset mining with a maximum itemset size (Agrawal and Srikant, 1994)."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.runtime import materialize


def find_frequent_itemsets(
    baskets: DataFrame, weight_cols: Sequence[str], min_support: int, max_size: int
) -> DataFrame:
    """Return the sorted ``items`` and summed weights of itemsets that reach ``min_support``.

    ``baskets`` must contain ``items``, a sorted array without duplicates, and ``weight_cols``, the
    first of which determines support. Identical baskets are merged first, and only frequent
    itemsets are extended. MLlib's FP-growth supports neither weights nor a size limit.
    """
    sums = [F.sum(name).alias(name) for name in weight_cols]
    prefixes = baskets.select(
        F.slice("items", 1, 0).alias("items"),
        F.col("items").alias("rest"),
        *weight_cols,
    )
    levels = []
    for _ in range(max_size):
        merged = materialize(prefixes.groupBy("items", "rest").agg(*sums), "baskets")
        candidates = merged.select(
            "*", F.posexplode("rest").alias("place", "item")
        ).select(
            F.array_append("items", F.col("item")).alias("items"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
            *weight_cols,
        )
        frequent = (
            candidates.groupBy("items")
            .agg(*sums)
            .where(F.col(weight_cols[0]) >= min_support)
        )
        levels.append(materialize(frequent, "frequent-sets"))
        prefixes = candidates.where(F.size("rest") > 0).join(
            levels[-1], "items", "left_semi"
        )
    return reduce(DataFrame.unionByName, levels)
