"""Parsers for delimited and fixed-width text from files or HTTP response bodies.

Both formats have one record per line after the first ``header_lines`` lines. Fields that are not
dropped map to the declared ``columns`` by position, and any field matching one of the
``missing_tokens`` becomes null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.text import MISSING_TOKENS, all_of, split_delimited
from kickstand.operators.joins import lookup_join
from kickstand.schema import EVENT_DECLARATION
from kickstand.sources.lines import explode_lines, lines_as_records, split_bodies
from kickstand.sources.records import (
    validate_records,
    parse_column_names,
    is_record,
    without_columns,
)


@dataclass(frozen=True)
class Delimited:
    """Parser for delimited text. Fields may be quoted and are never trimmed.

    Columns to drop are looked up by name in the last header line of each delivery, so their
    positions may vary between deliveries.
    """

    separator: str = ","
    drop_columns: Sequence[str] = ()
    quote: str = '"'
    header_lines: int = 1
    missing_tokens: Sequence[str] = MISSING_TOKENS
    columns: str = EVENT_DECLARATION

    def __post_init__(self) -> None:
        if self.drop_columns and not self.header_lines:
            raise ValueError(f"cannot drop {list(self.drop_columns)} without a header")

    def split(self, line: Column) -> Column:
        return split_delimited(line, self.separator, self.quote)

    def read_multiline(
        self, spark: SparkSession, path: str, encoding: str
    ) -> DataFrame:
        """Read multiline records with Spark's CSV reader and serialize each as one ``line``."""
        names = [f"field_{index}" for index in range(self._field_count)]
        records = spark.read.csv(
            path,
            schema=", ".join(f"{name} string" for name in (*names, "_corrupt_record")),
            sep=self.separator,
            quote=self.quote,
            escape=self.quote,
            encoding=encoding,
            multiLine=True,
            recursiveFileLookup=True,
        )
        quote = F.lit(self.quote)
        escaped_quote = F.lit(self.quote * 2)
        fields = (
            F.replace(F.coalesce(name, F.lit("")), quote, escaped_quote)
            for name in names
        )
        line = F.concat_ws(
            self.separator, *(F.concat(quote, field, quote) for field in fields)
        )
        return records.select(
            F.col("_metadata.file_path").alias("delivery"),
            F.lit(0).alias("block"),
            F.coalesce("_corrupt_record", line).alias("line"),
        )

    def parse_lines(self, lines: DataFrame) -> DataFrame:
        if self.drop_columns:
            headers = lines.where(F.col("line_no") == self.header_lines).select(
                "delivery", "line"
            )
            indices_df = self._with_kept_places(headers, F.col("line")).drop("line")
            lines = lookup_join(lines, indices_df, ("delivery",), "left")
        return self._parse(lines)

    def parse_bodies(self, bodies: DataFrame) -> DataFrame:
        split_df = split_bodies(bodies).withColumn("lines", F.array_remove("lines", ""))
        if self.drop_columns:
            split_df = self._with_kept_places(
                split_df, F.get("lines", self.header_lines - 1)
            )
        return self._parse(explode_lines(split_df))

    @property
    def _kept_count(self) -> int:
        return len(parse_column_names(self.columns))

    @property
    def _field_count(self) -> int:
        return self._kept_count + len(self.drop_columns)

    def _with_kept_places(self, df: DataFrame, header: Column) -> DataFrame:
        """Add ``kept``, the indices of the fields to load, or null if the header is invalid."""
        names = F.col("names")
        kept_indices = F.filter(
            F.sequence(F.lit(0), F.size(names) - 1),
            lambda index: ~names[index].isin(*self.drop_columns),
        )
        is_valid_header = (
            all_of(F.array_contains(names, name) for name in self.drop_columns)
            & (F.size(names) == self._field_count)
            & (F.size(kept_indices) == self._kept_count)
        )
        return (
            df.withColumn("names", self.split(header))
            .withColumn("kept", F.when(is_valid_header, kept_indices))
            .drop("names")
        )

    def _parse(self, lines: DataFrame) -> DataFrame:
        indices = list(range(self._kept_count))
        problems = [
            F.when(is_record() & (F.size("fields") != self._field_count), "field_count")
        ]
        if self.drop_columns:
            indices = [F.get("kept", index) for index in indices]
            problems.insert(0, F.when(F.col("kept").isNull(), "bad_header"))
        records = (
            lines_as_records(lines, self.header_lines)
            .withColumn("fields", self.split(F.col("line")))
            .withColumn("problem", F.coalesce("problem", *problems))
        )
        fields = [F.get("fields", index) for index in indices]
        return validate_records(records, fields, self.columns, self.missing_tokens)


@dataclass(frozen=True)
class FixedWidth:
    """Parser for fixed-width fields padded with spaces or tabs.

    ``positions`` maps each field to its zero-based ``[start, end)`` range, in code points.
    """

    positions: Mapping[str, Sequence[int]]
    drop_columns: Sequence[str] = ()
    header_lines: int = 1
    missing_tokens: Sequence[str] = MISSING_TOKENS
    columns: str = EVENT_DECLARATION

    def parse_lines(self, lines: DataFrame) -> DataFrame:
        kept_names = without_columns(self.positions, self.drop_columns)
        fields = [
            F.btrim(F.substring("line", start + 1, end - start), F.lit(" \t"))
            for start, end in map(self.positions.get, kept_names)
        ]
        records = lines_as_records(lines, self.header_lines)
        return validate_records(records, fields, self.columns, self.missing_tokens)

    def parse_bodies(self, bodies: DataFrame) -> DataFrame:
        return self.parse_lines(explode_lines(split_bodies(bodies)))
