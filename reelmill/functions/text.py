"""Small repairs to scraped and delivered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    left,
    length,
    lit,
    regexp_replace,
    regexp_substr,
    substr,
    when,
)

from reelmill.functions import patterns


def extract_id(link: Column, pattern: str = patterns.TITLE_ID) -> Column:
    """The leftmost id in a link, or null."""
    return regexp_substr(link, lit(pattern))


def flatten_text(cell: Column, sep: str = " ") -> Column:
    """The strings of a cell as one text. An empty cell gives empty text and a null cell null."""
    return array_join(cell, sep)


def strip_citations(text: Column) -> Column:
    """Remove footnote marks such as `[3]`, with the white space after them."""
    return regexp_replace(text, patterns.any_of(patterns.CITATION), "")


def trim_white_space(text: Column) -> Column:
    """Trim any Unicode white space, where `trim` knows only the plain space."""
    return regexp_replace(text, patterns.any_of(r"\A\s+", r"\s+\z"), "")


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def strip_carriage_return(line: Column) -> Column:
    """Remove the one carriage return that a CRLF line keeps after a split at line feeds."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
