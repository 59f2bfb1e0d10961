"""Table definitions: declared schema and partition layout."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VarcharType

from kickstand.sources.records import parse_column_names, stored_schema

# Number of user buckets for new tables. Aim for about 1 GB per bucket per day.
BUCKETS_SETTING = "spark.kickstand.userBuckets"
DEFAULT_BUCKETS = 4
# Placeholder for the bucket count in partition expressions, resolved when the table is created.
BUCKETS = "<buckets>"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and layout. Once created, the stored definition takes precedence."""

    name: str
    # DDL such as "city varchar(7), n int NOT NULL". Length or NOT NULL violations fail the write.
    declaration: str
    # Generated partition columns, such as "event_date date", mapped to their SQL expressions.
    partition_by: Mapping[str, str] = field(default_factory=dict)
    # SQL expressions by which each file is sorted, so that lookups can skip row groups.
    sort_by: Sequence[str] = ()
    # Optional view query over the stored ``{rows}``, applied on read.
    shown_as: str | None = None

    @classmethod
    def like(cls, name: str, rows: DataFrame, **layout) -> "Table":
        """Create a table definition from a DataFrame's schema."""
        return cls(name, rows.schema.toNullable().toDDL(), **layout)

    @property
    def schema(self) -> str:
        return stored_schema(self.declaration)

    @property
    def columns(self) -> list[str]:
        return parse_column_names(self.declaration)

    @property
    def partition_values(self) -> dict[str, Column]:
        return {
            column.split()[0]: F.expr(sql).cast(column.split(maxsplit=1)[1])
            for column, sql in self.partition_by.items()
        }

    def named(self, name: str) -> "Table":
        return replace(self, name=name)

    def with_columns(self, ddl: str) -> "Table":
        return replace(self, declaration=f"{self.declaration}, {ddl}")

    def without_rules(self) -> "Table":
        """Return a copy without length or NOT NULL constraints, to load historical data as is."""
        return replace(self, declaration=self.schema)

    def sized_for(self, spark: SparkSession) -> "Table":
        """Return a copy with the bucket count resolved from the Spark session config."""
        buckets = spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        layout = {
            name: sql.replace(BUCKETS, buckets)
            for name, sql in self.partition_by.items()
        }
        return replace(self, partition_by=layout)

    def partitions_of(self, rows: DataFrame, **overrides: Column | None) -> Column:
        """Build a partition-pruning filter matching the partitions that ``rows`` belong to.

        ``overrides`` maps partition columns to replacement expressions, or None to match any value.
        """
        values = (self.partition_values | overrides).items()
        filter_cols = {
            name: value.alias(name) for name, value in values if value is not None
        }
        if not filter_cols:
            return F.lit(True)
        # Treat null and the empty string as equal, as partition directory names do.
        parts = ", ".join(
            f"url_encode(coalesce(cast({name} AS string), ''))" for name in filter_cols
        )
        key_sql = f"concat_ws('/', {parts})"
        partition_keys = (
            rows.select(*filter_cols.values()).distinct().selectExpr(key_sql).collect()
        )
        in_list = ", ".join(f"'{key}'" for (key,) in partition_keys)
        return F.expr(f"{key_sql} IN ({in_list})") if partition_keys else F.lit(False)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows to write few files per partition, splitting large ones across tasks."""
        values = self.partition_values
        return rows.withColumns(values).hint("rebalance", *values) if values else rows

    def write(self, rows: DataFrame, path: str) -> None:
        """Write the table's columns from ``rows`` to a new directory, enforcing constraints."""
        rows = rows.selectExpr(
            *map(_checked_value, StructType.fromDDL(self.declaration))
        )
        values = self.partition_values
        if sort_cols := [*values, *map(F.expr, self.sort_by)]:
            rows = rows.withColumns(values).sortWithinPartitions(*sort_cols)
        rows.write.partitionBy(*values).parquet(path)


def _checked_value(column: StructField) -> str:
    name = f"`{column.name}`"
    data_type = column.dataType
    checks = {} if column.nullable else {f"{name} IS NULL": "must not be null"}
    if isinstance(data_type, VarcharType):
        checks[f"length({name}) > {data_type.length}"] = (
            f"may have {data_type.length} characters at most"
        )
    sql = f"cast({name} AS {'string' if isinstance(data_type, VarcharType) else data_type.simpleString()})"
    for violation, message in checks.items():
        sql = f"if({violation}, raise_error('{column.name} {message}'), {sql})"
    return f"{sql} AS {name}"
