"""Free-text date parsing and epoch conversions, all independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_substr,
    timestamp_add,
    timestamp_diff,
    unix_date,
    when,
)

from reelmill.functions import patterns
from reelmill.functions.expressions import constant_array

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY

# 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253_402_300_799


def extract_date_text(
    text: Column, date_patterns: Sequence[str] = patterns.DATE_FORMS
) -> Column:
    """Extract the first date matching any pattern, or null. At the same position, earlier patterns take precedence."""
    return regexp_substr(text, lit(patterns.any_of(*date_patterns)))


def parse_mixed_dates(date_text: Column) -> Column:
    """Parse the output of `extract_date_text` as a date.

    A missing month or day defaults to 1. Returns null for invalid calendar dates and for year 0.
    """
    year = regexp_extract(date_text, "[0-9]{4}", 0)
    month_abbrs = constant_array([month[:3] for month in patterns.MONTHS])
    text_month = greatest(
        array_position(month_abbrs, date_text.substr(1, 3)), lit(1)
    ).cast("string")
    text_day = coalesce(regexp_substr(date_text, lit("[0-9]{2}(?=,)")), lit("1"))
    is_numeric_format = date_text.rlike(patterns.any_of("^[0-9]{4}."))
    month = when(is_numeric_format, date_text.substr(6, 2)).otherwise(text_month)
    day = when(is_numeric_format, date_text.substr(9, 2)).otherwise(text_day)
    dash = lit("-")
    return concat(nullif(year, lit("0000")), dash, month, dash, day).try_cast("date")


def is_valid_epoch(epoch: Column) -> Column:
    """Return whether epoch seconds fall in the years 1970 to 9999. This rejects timestamps sent in milliseconds."""
    return epoch.between(0, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC `timestamp_ntz`, or null outside the years 1970 to 9999."""
    unix_epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", when(is_valid_epoch(epoch), epoch), unix_epoch)


def epoch_to_date(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1970 to 9999."""
    return date_from_unix_date(
        (when(is_valid_epoch(epoch), epoch) / SECONDS_PER_DAY).cast("int")
    )


def timestamp_to_epoch(wall_time: Column) -> Column:
    """Convert a UTC wall-clock timestamp to epoch seconds, rounding down."""
    day = wall_time.cast("date")
    seconds_since_midnight = timestamp_diff(
        "SECOND", day.cast("timestamp_ntz"), wall_time
    )
    return unix_date(day).cast("bigint") * SECONDS_PER_DAY + seconds_since_midnight


def decade_of(date: Column) -> Column:
    year = F.year(date)
    return year - year % 10
