"""Consistent nulls-last ordering for windows and aggregations."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(order_by: Iterable[str]) -> list[Column]:
    """Return ascending, nulls-last sort keys for a window or an ``orderBy``."""
    return [F.asc_nulls_last(name) for name in order_by]


def sort_key_struct(order_by: Iterable[str]) -> Column:
    """Build a struct that sorts in ``nulls_last`` order and has each column as a field.

    Its ``min`` and ``max`` give the first and last row of a group. Unlike window functions, they
    are partially aggregated before the shuffle.
    """
    fields = ", ".join(
        f"`{name}` IS NULL AS `no_{name}`, `{name}`" for name in order_by
    )
    return F.expr(f"struct({fields})")
