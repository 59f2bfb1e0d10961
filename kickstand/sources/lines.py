"""Text as rows of ``delivery``, ``line_no`` and ``line``, so that no task needs a whole file."""

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from kickstand.functions.json_text import looks_like_json
from kickstand.runtime import materialize

# In these a line feed is one byte, so a file can be cut into blocks before it is decoded.
ENCODINGS = ("UTF-8", "ISO-8859-1")


def read_text_blocks(
    reader: DataFrameReader | DataStreamReader, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """The lines of all files under a path, each with its file and the block it was read in."""
    if encoding not in ENCODINGS:
        raise ValueError(f"encoding must be one of {ENCODINGS}, not {encoding!r}")
    text = F.col("value")
    if encoding != "UTF-8":
        text = F.decode(text.cast("binary"), encoding)
    return (
        reader.options(recursiveFileLookup=True, lineSep="\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("delivery"),
            F.col("_metadata.file_block_start").alias("block"),
            F.regexp_replace(text, r"\r\z", "").alias("line"),
        )
    )


def number_lines(blocks: DataFrame) -> DataFrame:
    """Number each file's lines from 1, although many tasks read a large file block by block.

    A line's number is its place in its block plus the sizes of the blocks before.
    """
    lines = materialize(
        blocks.withColumn("row", F.monotonically_increasing_id()), "lines"
    )
    through_block = F.sum("lines").over(Window.partitionBy("delivery").orderBy("block"))
    shifts = (
        lines.groupBy("delivery", "block")
        .agg(F.count("*").alias("lines"), F.max("row").alias("last_row"))
        .select("delivery", "block", (through_block - F.col("last_row")).alias("shift"))
    )
    # Written down, the shifts have a known size, and the lines are not shuffled if it is small.
    return lines.join(materialize(shifts, "line-shifts"), ["delivery", "block"]).select(
        "delivery", (F.col("row") + F.col("shift")).alias("line_no"), "line"
    )


def is_empty_body() -> Column:
    """Whether a response is null or has no characters."""
    return F.col("body").isNull() | (F.col("body") == "")


def split_bodies(bodies: DataFrame) -> DataFrame:
    """Each text response's ``lines``, or the ``problem`` that it is empty or a JSON reply."""
    problem = F.when(is_empty_body(), "empty_body").when(
        looks_like_json(F.col("body")), "unexpected_json"
    )
    lines = F.when(problem.isNull(), F.split("body", "\r?\n"))
    return bodies.select("delivery", problem.alias("problem"), lines.alias("lines"))


def explode_lines(split: DataFrame) -> DataFrame:
    """One row per element of ``lines``, and one for a response that has none."""
    return (
        split.select("*", F.posexplode_outer("lines").alias("line_no", "line"))
        .withColumn("line_no", F.col("line_no").cast("bigint") + 1)
        .drop("lines")
    )


def lines_as_records(lines: DataFrame, header_lines: int) -> DataFrame:
    """Add the record columns. Header lines and empty lines are not records."""
    holds_record = ~F.col("line_no").between(1, header_lines) & (F.col("line") != "")
    problem = (
        F.col("problem") if "problem" in lines.columns else F.lit(None).cast("string")
    )
    return lines.withColumns(
        {
            "record_no": F.when(holds_record, F.col("line_no")),
            "raw": F.col("line"),
            "problem": problem,
        }
    )
