"""Regex patterns for extracting ids, dollar amounts, dates and durations from scraped text."""

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_MONTH = f"(?:{'|'.join(MONTHS)})"

TITLE_ID = r"tt[0-9]{7}"
CITATION = r"\[[0-9]+\]\s*"

# The lower bound of a dollar range, up to and including the dash.
MONEY_RANGE = r"\$.*[-—–](?![a-z])"

# "$12.5 million" and "$12,500,000".
MONEY_FORMS = (
    r"\$\s*[0-9]+\.?[0-9]*\s*[mb]illi?on",
    r"\$\s*[0-9]{1,3}(?:[,.][0-9]{3})+(?!\s[mb]illion)",
)

# "July 14, 1996", "1996-07-14", "July 1996" and "1996".
DATE_FORMS = (
    _MONTH + r"\s[123][0-9],\s[0-9]{4}",
    r"[0-9]{4}.[01][0-9].[123][0-9]",
    _MONTH + r"\s[0-9]{4}",
    r"[0-9]{4}",
)

# Capture groups: hours, minutes after the hours, standalone minutes.
DURATION = r"([0-9]+)\s*ho?u?r?s?\s*([0-9]*)|([0-9]+)\s*m"


def any_of(*patterns: str, ignore_case: bool = False) -> str:
    """Join patterns into a Java regex alternation with Unicode whitespace and LF as the only line terminator."""
    return ("(?Udi)" if ignore_case else "(?Ud)") + "|".join(patterns)
