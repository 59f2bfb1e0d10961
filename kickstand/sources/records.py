"""The common record format returned by all readers, and its validation.

A DataFrame of *records* has these metadata columns in addition to its data columns:

``delivery``   the file, response or export that the row came from
``record_no``  its position in the delivery; null for a non-record row that represents the delivery
               itself, such as a header or an error response
``raw``        the record as received
``problem``    null, or the first error that prevents it from being loaded

Data columns are declared in DDL, as in ``city varchar(7), n int NOT NULL``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from kickstand.functions.text import null_if_in
from kickstand.functions.times import parse_time

RECORD_COLUMNS = ("delivery", "record_no", "raw", "problem")


def is_record() -> Column:
    """Check whether a row is a record rather than a placeholder for its delivery."""
    return F.col("record_no").isNotNull()


def is_valid() -> Column:
    """Check whether a row is a record that can be loaded."""
    return is_record() & F.col("problem").isNull()


def with_source(records: DataFrame, source: str) -> DataFrame:
    """Add ``source``, the namespace within which delivery names are unique."""
    return records.withColumn("source", F.lit(source))


def select_record_values(records: DataFrame) -> DataFrame:
    """Select only the data columns of all records, including invalid ones."""
    return records.where(is_record()).drop("source", *RECORD_COLUMNS)


def parse_column_names(ddl: str) -> list[str]:
    """Return the column names in a DDL string."""
    return StructType.fromDDL(ddl).names


def stored_schema(ddl: str) -> str:
    """Return the DDL schema as stored in Parquet, without length or NOT NULL constraints."""
    fields = [
        StructField(field.name, _stored_type(field))
        for field in StructType.fromDDL(ddl)
    ]
    return StructType(fields).toDDL()


def without_columns(names: Iterable[str], drop_columns: Sequence[str]) -> list[str]:
    """Return names not in ``drop_columns``. Unlike ``DataFrame.drop``, raise on unknown columns."""
    names = list(names)
    if unknown := [name for name in drop_columns if name not in names]:
        raise ValueError(f"cannot drop {unknown}: the columns are {names}")
    return [name for name in names if name not in drop_columns]


def validate_records(
    df: DataFrame,
    values: Sequence[Column],
    ddl: str,
    missing_tokens: Sequence[str] = ("",),
) -> DataFrame:
    """Cast values to the declared columns by position and flag each record's first problem.

    ``df`` must have the record metadata columns. A problem set by the reader takes precedence,
    followed by 'missing_time' or 'missing_value' for a null in a required column, then 'bad_time'
    or 'bad_value' for a failed cast, then 'too_long'.
    """
    schema = StructType.fromDDL(ddl)
    if len(values) != len(schema):
        raise ValueError(f"{len(values)} fields do not fit the columns {schema.names}")
    if reserved := {"source", *RECORD_COLUMNS}.intersection(schema.names):
        raise ValueError(
            f"loads need the column names {sorted(reserved)} for themselves"
        )

    raw_cols = [f"_given_{index}" for index in range(len(values))]
    typed_cols = [f"_typed_{index}" for index in range(len(values))]
    df = df.select(
        *RECORD_COLUMNS, *(value.alias(name) for name, value in zip(raw_cols, values))
    )
    raw_types = {name: df.schema[name].dataType for name in raw_cols}
    string_cols = (name for name in raw_cols if raw_types[name] == StringType())
    df = df.withColumns(
        {name: null_if_in(F.col(name), missing_tokens) for name in string_cols}
    )

    casts = {}
    null_checks = []
    type_checks = []
    length_checks = []
    for field, raw_col, typed_col in zip(schema, raw_cols, typed_cols):
        casts[typed_col] = _try_cast_to_field(F.col(raw_col), raw_types[raw_col], field)
        suffix = "time" if field.dataType == TimestampNTZType() else "value"
        if not field.nullable:
            null_checks.append(f"WHEN {raw_col} IS NULL THEN 'missing_{suffix}'")
        if isinstance(field.dataType, VarcharType):
            length_checks.append(
                f"WHEN length({typed_col}) > {field.dataType.length} THEN 'too_long'"
            )
        elif raw_types[raw_col] != field.dataType:
            type_checks.append(
                f"WHEN {raw_col} IS NOT NULL AND {typed_col} IS NULL THEN 'bad_{suffix}'"
            )

    checks = " ".join(
        ("WHEN record_no IS NULL THEN NULL", *null_checks, *type_checks, *length_checks)
    )
    return (
        df.withColumns(casts)
        .withColumn("problem", F.expr(f"coalesce(problem, CASE {checks} END)"))
        .select(*RECORD_COLUMNS, *typed_cols)
        .toDF(*RECORD_COLUMNS, *schema.names)
    )


def _stored_type(field: StructField) -> DataType:
    return StringType() if isinstance(field.dataType, VarcharType) else field.dataType


def _try_cast_to_field(
    value: Column, source_type: DataType, field: StructField
) -> Column:
    """Cast a value to the field's type, returning null on failure."""
    if (source_type, field.dataType) == (StringType(), TimestampNTZType()):
        return parse_time(value)
    return value.try_cast(_stored_type(field))
