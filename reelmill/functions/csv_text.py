"""Parse CSV content stored in a string column, for inputs whose headers vary between files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    try_element_at,
    when,
)

from reelmill.functions.text import empty_to_null, strip_byte_order_mark

# A field is an optional quoted section followed by anything up to a comma or line ending. Possessive
# quantifiers avoid backtracking and stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'


def split_records(content: Column) -> Column:
    """Split file content into records without line endings. Preserves quoted line breaks and skips blank lines."""
    pattern = rf"(?![\r]?(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
    return regexp_extract_all(strip_byte_order_mark(content), lit(pattern), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def strip_quotes(field: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    return when(field.like('"%"'), field.substr(lit(2), length(field) - 2)).otherwise(
        field
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields, quoted or not, become null."""
    unescaped = replace(strip_quotes(field), lit('""'), lit('"'))
    return empty_to_null(when(field.startswith('"'), unescaped).otherwise(field))


def pick_fields(fields: Column, positions: Column) -> Column:
    """Return the field values at the given 1-based positions, with null for positions past the end of the record."""
    return transform(
        positions, lambda position: field_value(try_element_at(fields, position))
    )
