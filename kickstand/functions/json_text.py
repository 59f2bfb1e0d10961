"""Strict JSON parsing with an explicit schema, and struct flattening."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parser allows 1,000 nesting levels, and ``is_well_formed`` adds one.
MAX_DEPTH = 999


def looks_like_json(body: Column) -> Column:
    """Check whether the very first character opens a JSON object or array."""
    return body.startswith("{") | body.startswith("[")


def is_well_formed(body: Column) -> Column:
    """Check whether a string is exactly one JSON value.

    Spark ignores anything after the first value, so the string is wrapped in an array and followed
    by a random sentinel. It is well-formed if and only if the sentinel is the second element.
    """
    sentinel = uuid.uuid4().hex
    wrapped = F.concat(F.lit("["), body, F.lit(f',"{sentinel}"]'))
    return F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(sentinel)


def exceeds_max_depth(body: Column) -> Column:
    """Check whether the nesting depth exceeds the parser's limit."""
    brackets = F.regexp_replace(body, r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++', "")

    def update_depth(depth: Column, bracket: Column) -> Column:
        delta = F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.when(depth > MAX_DEPTH, depth).otherwise(depth + delta)

    return F.aggregate(F.split(brackets, ""), F.lit(0), update_depth) > MAX_DEPTH


def parse_json(body: Column, schema: DataType) -> Column:
    """Parse ``body`` with the schema. Return null unless it is a well-formed object or array."""
    return F.when(
        looks_like_json(body) & is_well_formed(body),
        F.from_json(body, schema, _STRICT_JSON_OPTIONS),
    )


def flatten(
    struct_col: Column, schema: StructType, separator: str = "_"
) -> dict[str, Column]:
    """Flatten a nested struct into leaf columns keyed by joined path. Arrays are not exploded."""
    leaves = {}
    for field in schema.fields:
        if isinstance(field.dataType, StructType):
            nested = flatten(struct_col[field.name], field.dataType, separator)
            leaves.update(
                {
                    f"{field.name}{separator}{path}": leaf
                    for path, leaf in nested.items()
                }
            )
        else:
            leaves[field.name] = struct_col[field.name]
    return leaves
