"""Dataset definitions: the source locations and format of their deliveries.

Each source type passes its content to a format for parsing and tags the records with a ``source``.
Loads track a delivery by its source and its name within that source.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.runtime import hadoop_path, repartition_small_input
from kickstand.schema import EVENT_SCHEMA
from kickstand.sources.inputs import LINES_SCHEMA, RESPONSES_SCHEMA
from kickstand.sources.json_formats import JsonDocuments, JsonRecords
from kickstand.sources.lines import number_lines, read_text_blocks
from kickstand.sources.records import with_source
from kickstand.sources.text_formats import Delimited, FixedWidth
from kickstand.sources.typed_rows import FILE_PATH, TypedRows

LineFormat = Delimited | FixedWidth
BodyFormat = LineFormat | JsonRecords | JsonDocuments

# Shared source for all deliveries identified by their full path, so a file is recognized
# regardless of which directory a load reads it through.
FILES = "files"


def _normalize_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with dot segments resolved and no trailing slash."""
    return hadoop_path(spark, path)[1].toString().rstrip("/")


@dataclass(frozen=True)
class TextFiles:
    """A text file or a directory of text files. Large files are split across tasks."""

    path: str
    encoding: str = "UTF-8"

    def read(self, spark: SparkSession, data_format: LineFormat) -> DataFrame:
        blocks = read_text_blocks(spark.read, self.path, self.encoding)
        return with_source(data_format.parse_lines(number_lines(blocks)), FILES)


@dataclass(frozen=True)
class CsvFiles:
    """Delimited files whose quoted fields may contain newlines. Each file is read by one task."""

    path: str
    encoding: str = "UTF-8"

    def read(self, spark: SparkSession, data_format: Delimited) -> DataFrame:
        records = data_format.read_multiline(spark, self.path, self.encoding)
        return with_source(data_format.parse_lines(number_lines(records)), FILES)


@dataclass(frozen=True)
class LineTable:
    """Text files that were landed as a Parquet table of ``file_id``, ``line_no`` and ``line``."""

    path: str

    def read(self, spark: SparkSession, data_format: LineFormat) -> DataFrame:
        raw_df = spark.read.schema(LINES_SCHEMA).parquet(self.path)
        lines = raw_df.select(
            F.col("file_id").cast("string").alias("delivery"), "line_no", "line"
        )
        return with_source(
            data_format.parse_lines(repartition_small_input(lines)),
            _normalize_path(spark, self.path),
        )


@dataclass(frozen=True)
class ResponseFiles:
    """API responses saved one per file."""

    path: str

    def read(self, spark: SparkSession, data_format: BodyFormat) -> DataFrame:
        files = spark.read.text(self.path, wholetext=True, recursiveFileLookup=True)
        bodies = files.select(
            F.col(FILE_PATH).alias("delivery"), F.col("value").alias("body")
        )
        return with_source(data_format.parse_bodies(bodies), FILES)


@dataclass(frozen=True)
class ResponseTable:
    """One feed's rows in a Parquet table of ``response_id``, ``dataset_name`` and ``body``."""

    path: str
    feed: str

    def read(self, spark: SparkSession, data_format: BodyFormat) -> DataFrame:
        responses = spark.read.schema(RESPONSES_SCHEMA).parquet(self.path)
        bodies = responses.where(F.col("dataset_name") == self.feed).select(
            F.col("response_id").cast("string").alias("delivery"), "body"
        )
        source = f"{_normalize_path(spark, self.path)}#{self.feed}"
        return with_source(
            data_format.parse_bodies(repartition_small_input(bodies)), source
        )


@dataclass(frozen=True)
class ParquetFiles:
    """Parquet exports on any file system or object store."""

    path: str
    schema: str = EVENT_SCHEMA

    def read(self, spark: SparkSession, data_format: TypedRows) -> DataFrame:
        records = data_format.parse_rows(
            spark.read.schema(self.schema).parquet(self.path)
        )
        keyed_by_file = data_format.delivery_column == FILE_PATH
        return with_source(
            records, FILES if keyed_by_file else _normalize_path(spark, self.path)
        )


Source = TextFiles | CsvFiles | LineTable | ResponseFiles | ResponseTable | ParquetFiles


@dataclass(frozen=True)
class Dataset:
    """Deliveries sharing a format. Loads optionally write a CSV copy to ``csv_copy_dir/name``."""

    name: str
    sources: Sequence[Source]
    format: BodyFormat | TypedRows
    csv_copy_dir: str | None = None

    def records(self, spark: SparkSession) -> DataFrame:
        """Read all sources and union their records."""
        source_dfs = (source.read(spark, self.format) for source in self.sources)
        return reduce(DataFrame.unionByName, source_dfs)
