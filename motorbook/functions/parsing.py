"""Parse dates, timestamps, numbers and booleans from dirty strings. Unparseable values become null.

Spark's pattern parsers signal a mismatch with an exception, which costs far more than a successful parse.
Each pattern is therefore guarded by a regex check, so a value normally reaches only one parser.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from motorbook.functions.common import ColumnOrName, as_column

# Source date formats, in order of precedence: 01/02/2024 is 2 January, 13/02/2024 is 13 February.
DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy", "MM/dd/yyyy", "yyyy/MM/dd", "dd/MM/yyyy")
# DD is the day of the year. The repaired formats parse that field as the day of the month.
INCIDENT_DATE_FORMATS = (
    "yyyy-MM-dd",
    "dd-MM-yyyy",
    "MM-DD-yyyy",
    "MM/dd/yyyy",
    "yyyy/MM/dd",
    "dd/MM/yyyy",
)
REPAIRED_INCIDENT_DATE_FORMATS = tuple(
    pattern.replace("DD", "dd") for pattern in INCIDENT_DATE_FORMATS
)
UPDATE_TIME_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.SSS",
    "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "dd-MM-yyyy HH:mm:ss",
    "MM/dd/yyyy HH:mm:ss",
    "yyyy/MM/dd HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "dd-MM-yyyy HH:mm",
    "MM/dd/yyyy HH:mm",
    "yyyy/MM/dd HH:mm",
    "dd/MM/yyyy HH:mm",
)
READING_TIME_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "dd-MM-yyyy HH:mm:ss",
    "MM/dd/yyyy HH:mm:ss",
    "yyyy/MM/dd HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
)
LENIENT = "lenient"

_FIELD_REGEXES = {
    "yyyy": r"\d{4}",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": r"\d\d",
    "DD": r"\d\d",
    "HH": r"\d\d",
    "mm": r"\d\d",
    "ss": r"\d\d",
    "SSS": r"\d{1,3}",
}
_PATTERN_TOKEN = re.compile(r"'[^']+'|([A-Za-z])\1*|.")
# For these formats, a cast returns the same value as the pattern parser and is several times faster.
_ISO_PATTERN = re.compile(r"yyyy-MM-dd(( |'T')HH:mm(:ss(\.SSS)?)?)?")
# A cast would resolve a time-only string to today's date; results must not depend on when the job runs.
_STARTS_WITH_YEAR = r"\A\s*\d{4}(?:-|\s*\z)"
_NEVER_LENIENT = re.compile("(dd|MM)[-/]|yyyy/")
_DECIMAL = r"\A\s*([+-]?)(?=\.?\d)(\d*)(?:\.\d*)?\s*\z"


def _matches_format(text: Column, pattern: str) -> Column:
    """Check the text against the pattern's field widths and separators. Always true for unsupported patterns."""
    regex_parts = []
    for match in _PATTERN_TOKEN.finditer(pattern):
        token = match.group()
        if token not in _FIELD_REGEXES and (token.isalpha() or token in "[]'"):
            return F.lit(True)
        regex_parts.append(_FIELD_REGEXES.get(token) or re.escape(token.strip("'")))
    return text.rlike(rf"\A{''.join(regex_parts)}\z")


def parse_date_candidates(
    text: ColumnOrName, formats: Sequence[str] = DATE_FORMATS
) -> dict[str, Column]:
    """Return a parsed date column for each format, in order of precedence."""
    text = as_column(text)

    def parse_with_format(pattern: str) -> Column:
        return (
            text.try_cast("date")
            if pattern == "yyyy-MM-dd"
            else F.try_to_date(text, pattern)
        )

    return {
        pattern: F.when(_matches_format(text, pattern), parse_with_format(pattern))
        for pattern in formats
    }


def parse_timestamp_candidates(
    text: ColumnOrName, formats: Sequence[str]
) -> dict[str, Column]:
    """Return a parsed timestamp column for each format, followed by a lenient fallback.

    The fallback accepts year-first strings with variable field widths, missing trailing fields or a time zone.
    """
    text = as_column(text)
    cast_ts = text.try_cast("timestamp")

    def parse_with_format(pattern: str) -> Column:
        return (
            cast_ts
            if _ISO_PATTERN.fullmatch(pattern)
            else F.try_to_timestamp(text, F.lit(pattern))
        )

    strict = {
        pattern: F.when(_matches_format(text, pattern), parse_with_format(pattern))
        for pattern in formats
    }
    return strict | {LENIENT: F.when(text.rlike(_STARTS_WITH_YEAR), cast_ts)}


def parse_date(text: ColumnOrName, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first format that matches the whole string with exact field widths."""
    return F.coalesce(*parse_date_candidates(text, formats).values())


def parse_timestamp(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse a timestamp using the first matching format, falling back to lenient parsing."""
    non_iso_formats = [
        pattern for pattern in formats if not _ISO_PATTERN.fullmatch(pattern)
    ]
    if not all(_NEVER_LENIENT.match(pattern) for pattern in non_iso_formats):
        return F.coalesce(*parse_timestamp_candidates(text, formats).values())
    # Try lenient parsing first: it covers the ISO formats, and so most values, and overlaps with no other format.
    *strict, lenient = parse_timestamp_candidates(text, non_iso_formats).values()
    return F.coalesce(lenient, *strict)


def parse_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a double. Values with currency signs, commas or units become null."""
    return as_column(text).try_cast("double")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a decimal string as a 32-bit integer, truncating the fraction: 700.5 becomes 700, 7e2 becomes null."""
    return F.regexp_replace(text, _DECIMAL, r"$1\0$2").try_cast("int")


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse t, true, y, yes and 1 as true, and f, false, n, no and 0 as false, ignoring case and padding."""
    return as_column(text).try_cast("boolean")
