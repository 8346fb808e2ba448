"""Parse film running times from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, struct, when

from reelmill.functions import patterns
from reelmill.functions.casts import to_number_or

_PARTS = ("hours", "minutes_after_hours", "minutes")


def extract_duration_parts(text: Column, pattern: str = patterns.DURATION) -> Column:
    """Extract the first duration as a struct of three strings. Missing parts are empty strings."""
    regex = patterns.any_of(pattern)
    return struct(
        *(
            regexp_extract(text, regex, group).alias(part)
            for group, part in enumerate(_PARTS, 1)
        )
    )


def duration_minutes(parts: Column) -> Column:
    """Convert duration parts to total minutes. A nonzero standalone `minutes` value takes precedence."""
    hours, minutes_after_hours, minutes = (to_number_or(parts[part]) for part in _PARTS)
    return when(minutes != 0, minutes).otherwise(hours * 60 + minutes_after_hours)


def parse_duration(text: Column) -> Column:
    """Parse a free-text duration into minutes. Returns 0 if none is found, and null for null input."""
    return when(text.isNotNull(), duration_minutes(extract_duration_parts(text)))
