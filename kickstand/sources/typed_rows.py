"""Parser for exports whose columns are already typed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.schema import EVENT_DECLARATION
from kickstand.sources.records import validate_records, without_columns

FILE_PATH = "_metadata.file_path"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class TypedRows:
    """Parser for Parquet rows. Columns that are not dropped map to the declared ones by position.

    By default, each file is one delivery and records are numbered by their row index in the file.
    Set ``delivery_column`` or ``number_column`` to take these from a data column instead.
    """

    drop_columns: Sequence[str] = ()
    delivery_column: str = FILE_PATH
    number_column: str = "_metadata.row_index"
    columns: str = EVENT_DECLARATION

    def parse_rows(self, df: DataFrame) -> DataFrame:
        """Convert a batch or streaming Parquet DataFrame to validated records."""
        kept_names = without_columns(df.columns, self.drop_columns)
        record = F.struct(*(f"`{name}`" for name in kept_names))
        records = df.select(
            F.col(self.delivery_column).cast("string").alias("delivery"),
            F.col(self.number_column).alias("record_no"),
            F.to_json(record, _JSON_OPTIONS).alias("raw"),
            F.lit(None).cast("string").alias("problem"),
            record.alias("record"),
        )
        return validate_records(
            records, [F.col("record")[name] for name in kept_names], self.columns
        )
