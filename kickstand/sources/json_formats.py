"""Parsers for JSON responses, read as records under a path or as whole documents.

Nested objects are flattened into columns named by their underscore-joined path, and arrays stay
array columns. The columns left after dropping must match the declared ``columns``, in any order.
Missing keys, JSON null and empty strings become null. Tokens such as 'NA' are kept as strings.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from kickstand.functions.json_text import (
    flatten,
    exceeds_max_depth,
    is_well_formed,
    parse_json,
)
from kickstand.schema import EVENT_DECLARATION
from kickstand.sources.lines import is_empty_body
from kickstand.sources.records import (
    validate_records,
    parse_column_names,
    without_columns,
)

# Holds an object's raw JSON, alongside the envelope fields inherited from its ancestors.
_JSON_TEXT_COLUMN = "_json_text"
# Populated by Spark when a JSON string does not match the schema.
_CORRUPT_RECORD_COLUMN = "_corrupt_record"


@dataclass(frozen=True)
class JsonRecords:
    """Parser for an object whose array of records at ``record_path`` shares ``envelope`` fields.

    ``schema`` describes the whole object, and paths use dot notation. The record path may traverse
    arrays, whose records are concatenated in order. An envelope field may be inside any of those
    arrays, and each record inherits it from its enclosing element. The field is named by its path
    relative to that array, unless ``envelope`` maps names to paths.

    A response is unusable if an array on the path is missing. A type mismatch does not invalidate
    other records, but decimals in such a response are limited to double precision.
    """

    schema: str
    record_path: str
    envelope: Sequence[str] | Mapping[str, str] = ()
    drop_columns: Sequence[str] = ()
    columns: str = EVENT_DECLARATION

    def is_usable(self, body: Column) -> Column:
        """Check whether a response is a well-formed object with every array on the record path."""
        return self._entries(body).isNotNull()

    def parse_bodies(self, bodies: DataFrame) -> DataFrame:
        levels = self._levels()
        body = F.col("body")
        entry = F.col("pair.entry")
        envelope_cols = {
            name: entry[name] for level in levels for name in level.envelope
        }
        values = _flatten_declared_values(
            levels[-1].element, envelope_cols, self.drop_columns, self.columns
        )

        pairs = F.zip_with(
            self._entries(body),
            self._typed_records(body),
            lambda entry, typed: F.struct(entry.alias("entry"), typed.alias("typed")),
        )
        record = F.coalesce(
            "pair.typed", F.from_json(entry[_JSON_TEXT_COLUMN], levels[-1].element)
        )
        problem = F.coalesce(
            "problem",
            F.when(~entry[_JSON_TEXT_COLUMN].startswith("{"), "not_an_object"),
        )
        envelope = F.struct(
            *(value.alias(name) for name, value in envelope_cols.items())
        )
        records = (
            _explode_records(bodies.withColumn("records", pairs), "pair")
            .withColumns({"record": record, "problem": problem})
            .withColumn(
                "raw", F.to_json(F.struct(envelope.alias("envelope"), "record"))
            )
        )
        return validate_records(records, values, self.columns)

    def _typed_records(self, body: Column) -> Column:
        """Parse all records in a single pass. Return no records if any value has the wrong type."""
        parsed = F.from_json(
            body, StructType.fromDDL(self.schema).add(_CORRUPT_RECORD_COLUMN, "string")
        )
        values = F.filter(
            F.array(parsed), lambda value: value[_CORRUPT_RECORD_COLUMN].isNull()
        )
        for level in self._levels():
            values = F.flatten(F.transform(values, level.listed))
        return values

    def _entries(self, body: Column) -> Column:
        """Return each record's raw JSON and envelope fields, or null for an unusable response."""
        entries = F.array(F.struct(body.alias(_JSON_TEXT_COLUMN)))
        for level in self._levels():
            entries = level.descend(entries)
        return F.when(body.startswith("{") & is_well_formed(body), entries)

    def _levels(self) -> list["_Level"]:
        """Split the record path after each array and assign envelope fields to their levels."""
        levels, keys, prefix = {}, [], ""
        schema = data_type = StructType.fromDDL(self.schema)
        for key in self.record_path.split("."):
            keys = [*keys, key]
            data_type = data_type[key].dataType
            if isinstance(data_type, ArrayType):
                levels[prefix] = _Level(schema, keys, {})
                schema = data_type = levels[prefix].element
                keys, prefix = [], f"{prefix}{'.'.join(keys)}."
        if keys:
            raise ValueError(f"{self.record_path} does not end at a list")

        for envelope_key in self.envelope:
            path = (
                self.envelope[envelope_key]
                if isinstance(self.envelope, Mapping)
                else envelope_key
            )
            prefix = max(filter(path.startswith, levels), key=len)
            name = envelope_key.removeprefix(prefix).replace(".", "_")
            if any(name in level.envelope for level in levels.values()):
                raise ValueError(
                    f"two envelope fields are called {name}; give them names"
                )
            levels[prefix].envelope[name] = path.removeprefix(prefix).split(".")
        return list(levels.values())


@dataclass(frozen=True)
class JsonDocuments:
    """Parser for one object or an array of objects, each a record with the given ``schema``."""

    schema: str
    drop_columns: Sequence[str] = ()
    columns: str = EVENT_DECLARATION

    def parse_bodies(self, bodies: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        values = _flatten_declared_values(schema, {}, self.drop_columns, self.columns)
        parsed_df = bodies.withColumn(
            "parsed", parse_json(F.col("body"), ArrayType(schema))
        )
        object_array = F.when(~F.exists("parsed", F.isnull), F.col("parsed"))
        records = _explode_records(
            parsed_df.withColumn("records", object_array), "record"
        )
        return validate_records(
            records.withColumn("raw", F.to_json("record")), values, self.columns
        )


@dataclass(frozen=True)
class _Level:
    """One level of a record path, with the ``keys`` to its array and to each ``envelope`` field."""

    schema: StructType
    keys: Sequence[str]
    envelope: dict[str, Sequence[str]]

    @property
    def element(self) -> StructType:
        return self._nesting[1]

    @property
    def _nesting(self) -> tuple[int, StructType]:
        """The array nesting depth and the innermost element type."""
        depth = 0
        data_type = reduce(lambda acc, key: acc[key].dataType, self.keys, self.schema)
        while isinstance(data_type, ArrayType):
            depth = depth + 1
            data_type = data_type.elementType
        return depth, data_type

    def listed(self, value: Column) -> Column:
        """Return the flattened elements of an object's array."""
        elements = _get_nested_field(value, self.keys)
        for _ in range(1, self._nesting[0]):
            elements = F.flatten(elements)
        return elements

    def descend(self, entries: Column) -> Column:
        """Expand raw JSON objects into their raw array elements; null if any array is missing.

        Elements stay strings because Spark discards a whole array if one has the wrong type. For
        duplicate keys the last value applies, but Spark keeps an earlier value if the last has a
        different type. The array itself is therefore also parsed as a string, which fits any value.
        """
        array_type = reduce(
            lambda acc, _: ArrayType(acc), range(self._nesting[0]), StringType()
        )

        def parse_entry(entry: Column) -> Column:
            value, as_string = (
                F.from_json(
                    entry[_JSON_TEXT_COLUMN],
                    _replace_nested_type(self.schema, self.keys, data_type),
                )
                for data_type in (array_type, StringType())
            )
            has_array = _get_nested_field(as_string, self.keys).startswith("[")
            return F.struct(
                entry.alias("entry"), F.when(has_array, value).alias("value")
            )

        def expand_entry(parsed: Column) -> Column:
            entry, value = parsed["entry"], parsed["value"]
            for name, keys in self.envelope.items():
                entry = entry.withField(f"`{name}`", _get_nested_field(value, keys))
            return F.transform(
                self.listed(value),
                lambda text: entry.withField(_JSON_TEXT_COLUMN, text),
            )

        return F.flatten(F.transform(F.transform(entries, parse_entry), expand_entry))


def _get_nested_field(value: Column, keys: Sequence[str]) -> Column:
    return reduce(getitem, keys, value)


def _replace_nested_type(
    schema: DataType, keys: Sequence[str], new_type: DataType
) -> DataType:
    if not keys:
        return new_type
    new_field = StructField(
        keys[0], _replace_nested_type(schema[keys[0]].dataType, keys[1:], new_type)
    )
    return StructType(
        [new_field if field.name == keys[0] else field for field in schema]
    )


def _flatten_declared_values(
    schema: StructType,
    extra_cols: Mapping[str, Column],
    drop_columns: Sequence[str],
    columns: str,
) -> list[Column]:
    """Return the record's leaf fields and ``extra_cols`` in declared column order.

    ``drop_columns`` may name either a leaf field or an entire top-level struct of the record.
    """
    kept_fields = StructType(
        [field for field in schema if field.name not in drop_columns]
    )
    values = {**flatten(F.col("record"), kept_fields), **extra_cols}
    kept_names = without_columns(
        values, [name for name in drop_columns if name not in schema.names]
    )
    declared_names = parse_column_names(columns)
    if set(kept_names) != set(declared_names):
        raise ValueError(f"{kept_names} are not the declared columns {declared_names}")
    return [values[name] for name in declared_names]


def _explode_records(bodies: DataFrame, output_col: str) -> DataFrame:
    """Explode ``records`` into rows, keeping one row for a response with no records."""
    parse_error = F.when(exceeds_max_depth(F.col("body")), "too_deep").otherwise(
        "unusable_json"
    )
    problem = F.when(is_empty_body(), "empty_body").when(
        F.isnull("records"), parse_error
    )
    return (
        bodies.withColumn("problem", problem)
        .select("*", F.posexplode_outer("records").alias("record_no", output_col))
        .withColumn("record_no", F.col("record_no").cast("bigint"))
    )
