"""Type casts for CSV string columns.

These are stricter than Spark's built-in casts, which accept values such as `1.5d`, `Infinity` and `2001-1`.
The `parse_` functions return null for invalid input; the `strict_` casts also report an error reason.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, trim, when

# Strings treated as null in numeric and date columns.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_int(text: Column) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer."""
    return when(_is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    number = text.try_cast("double")
    return when(
        _is_full_match(text, DECIMAL_PATTERN) & (F.abs(number) < math.inf), number
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return when(_is_full_match(text, ISO_DATE_PATTERN), text.try_cast("date"))


def is_missing(text: Column) -> Column:
    """Return whether `text` is null or one of the `NULL_MARKERS`, ignoring surrounding spaces."""
    return text.isNull() | trim(text).isin(*NULL_MARKERS)


def to_number_or(text: Column, default: float = 0) -> Column:
    """Cast leniently to double, falling back to `default` for null, empty or unparseable input."""
    return coalesce(nullif(text, lit("")).try_cast("double"), lit(float(default)))


def text_flag(text: Column, true_text: str = "True") -> Column:
    """Return true if `text` exactly equals `true_text`, and false otherwise, including for null."""
    return text.eqNullSafe(true_text)


class StrictCast(NamedTuple):
    """A cast that rejects unparseable values, and also missing values if `required` is set.

    Errors are returned as data so the job can quarantine the rows or fail. An error raised inside a
    column expression would be skipped whenever Spark prunes that column.
    """

    parse: Callable[[Column], Column]
    unreadable: str
    required: bool = False

    def value(self, text: Column) -> Column:
        return self.parse(trim(text))

    def fault(self, text: Column, value: Column) -> Column:
        """Return the cast error reason, or null if the cast succeeded or an optional value is missing."""
        reason = when(is_missing(text), "missing" if self.required else None).otherwise(
            self.unreadable
        )
        return when(value.isNull(), reason)


strict_int = StrictCast(parse_int, "not_integer", required=True)
strict_optional_int = StrictCast(parse_int, "not_integer")
strict_number = StrictCast(parse_number, "not_number")
strict_date = StrictCast(parse_date, "not_date")
