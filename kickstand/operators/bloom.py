"""A Bloom filter stored as a table, so that it can exceed a single machine's memory.

It is a blocked filter (Putze, Sanders and Singler, 2007): all bits for a value are in one block,
and each block is one row. It is built by a ``groupBy`` with ``bit_or`` and probed by joining on the
block index.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.text import all_of

_WORDS = ("word_0", "word_1", "word_2", "word_3")
_BITS_SET_PER_WORD = 2
FILTER_SCHEMA = ", ".join(f"{name} bigint" for name in ("block", *_WORDS))


def required_blocks(n_values: int, bits_per_value: int = 14) -> int:
    """Return the block count for ``n_values``. 14 bits per value give ~0.3% false positives."""
    return n_values * bits_per_value // (64 * len(_WORDS)) + 1


def build_filter(df: DataFrame, column: str, n_blocks: int) -> DataFrame:
    """Build a Bloom filter from a column's values."""
    return df.groupBy(_block_index(column, n_blocks).alias("block")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in _bit_masks(column).items())
    )


def probe_filter(
    df: DataFrame, column: str, bloom: DataFrame, n_blocks: int, result: str
) -> DataFrame:
    """Add a boolean column that is false only if the value is definitely not in the filter."""
    is_hit = all_of(
        F.col(word).bitwiseAND(mask) == mask
        for word, mask in _bit_masks(column).items()
    )
    return (
        df.withColumn("block", _block_index(column, n_blocks))
        .join(bloom, "block", "left")
        .select(*df.columns, F.coalesce(is_hit, F.lit(False)).alias(result))
    )


def _block_index(column: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_blocks))


def _bit_masks(column: str) -> dict[str, Column]:
    """Return a value's bit mask for each word. Each 6-bit slice of a second hash selects a bit."""

    def select_bit(index: int) -> Column:
        return F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64(1, `{column}`), {6 * index}) & 63))"
        )

    return {
        word: reduce(
            lambda acc, bit: acc.bitwiseOR(bit),
            (
                select_bit(word_index * _BITS_SET_PER_WORD + i)
                for i in range(_BITS_SET_PER_WORD)
            ),
        )
        for word_index, word in enumerate(_WORDS)
    }
