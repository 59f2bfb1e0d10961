"""String helpers for matching event names and parsing raw text into fields."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null in delimited and fixed-width text (the pandas defaults).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def contains_any(column: str, substrings: Iterable[str]) -> Column:
    """Check whether a column contains any of the substrings. Return false for null."""
    text = F.col(column)
    return text.isNotNull() & any_of(
        text.contains(substring) for substring in substrings
    )


def yes_no(condition: Column) -> Column:
    """Convert a condition to a 'Y' or 'N' flag."""
    return F.when(condition, "Y").otherwise("N")


def null_if_in(text: Column, tokens: Iterable[str]) -> Column:
    """Replace strings that exactly match one of the tokens with null."""
    return F.when(~text.isin(*tokens), text)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def split_delimited(line: Column, separator: str, quote: str = '"') -> Column:
    """Split a delimited line into a variable-length array of unquoted fields.

    A field that starts with a quote may contain the separator, and escapes quotes by doubling them.
    An unterminated quote runs to the end of the line. Lines without quotes use a plain split.
    Spark's CSV reader is not used because it does not report the field count of a malformed line.
    """
    for char in (separator, quote):
        if len(char) != 1 or char.isalnum() or separator == quote:
            raise ValueError(f"{char!r} cannot separate or quote fields")
    sep_re, quote_re = f"\\{separator}", f"\\{quote}"
    content_re = f"(?:[^{quote_re}]++|{quote_re}{quote_re})*+"

    def unquote(field: Column) -> Column:
        content = F.regexp_extract(field, f"\\A{quote_re}({content_re})", 1)
        suffix = F.substr(field, F.length(content) + 3)
        unquoted = F.concat(F.replace(content, F.lit(quote * 2), F.lit(quote)), suffix)
        return F.when(field.startswith(quote), unquoted).otherwise(field)

    field_re = f"{sep_re}((?:{quote_re}{content_re}{quote_re}?)?[^{sep_re}]*+)"
    fields = F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(field_re))
    plain_fields = F.split(line, sep_re)
    return F.when(line.contains(quote), F.transform(fields, unquote)).otherwise(
        plain_fields
    )
