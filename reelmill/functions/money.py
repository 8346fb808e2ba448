"""Parse dollar amounts from free text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, regexp_substr, when

from reelmill.functions import patterns
from reelmill.functions.expressions import let
from reelmill.functions.text import strip_citations


def collapse_money_range(text: Column) -> Column:
    """Keep the upper end of a range: `$10–12 million` becomes `$12 million`."""
    return regexp_replace(text, patterns.any_of(patterns.MONEY_RANGE), r"\$")


def extract_money_text(
    text: Column, forms: Sequence[str] = patterns.MONEY_FORMS
) -> Column:
    """Extract the first dollar amount, such as `$12.5 million` or `$12,500,000`, or null if there is none."""
    return regexp_substr(text, lit(patterns.any_of(*forms, ignore_case=True)))


def money_to_number(amount: Column) -> Column:
    """Convert the output of `extract_money_text` to dollars. Dots are decimal points, so multiple dots yield null."""
    number = regexp_replace(amount, "[^0-9.]", "").try_cast("double")
    multiplier = (
        when(amount.rlike("[mM]"), 1e6).when(amount.rlike("[bB]"), 1e9).otherwise(1.0)
    )
    return number * multiplier


def parse_money(text: Column) -> Column:
    """Parse a dollar amount from free text, or return null."""
    return let(
        extract_money_text(strip_citations(collapse_money_range(text))), money_to_number
    )
