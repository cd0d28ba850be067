"""Parsing expressions for text landed by data vendors.

All of these are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a headed price file uses for "no value". A date or number field holding one of
# these (after trimming white space) is treated as missing rather than as unparseable.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The characters with the Unicode White_Space property, stripped from both ends of text fields.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0 "
    "           "
    "    　"
)

# Java regular expressions.
# An optional sign, digits with an optional decimal point and fraction (or a bare fraction),
# and an optional exponent. Thousands separators, several points and words do not match.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A calendar date, optionally followed by a time of day.
BAR_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

_MICROS_PER_DAY = 86_400_000_000


_WHITESPACE_CHARS = tuple(UNICODE_WHITESPACE)


def strip_whitespace(col: Column) -> Column:
    """Remove all leading and trailing Unicode white space; NULL stays NULL.

    Most fields have no padding, so the trim itself only runs when an end character is white
    space; checking two characters is much cheaper than trimming every value.
    """
    padded = F.substring(col, 1, 1).isin(*_WHITESPACE_CHARS) | F.substring(col, -1, 1).isin(
        *_WHITESPACE_CHARS
    )
    return F.when(padded, F.btrim(col, F.lit(UNICODE_WHITESPACE))).otherwise(col)


def is_missing_trimmed(trimmed: Column) -> Column:
    """``is_missing`` for text that is already trimmed."""
    return trimmed.isNull() | trimmed.isin(*MISSING_TOKENS)


def is_missing(col: Column) -> Column:
    """True when a text field is NULL or, trimmed, one of ``MISSING_TOKENS``. Never NULL."""
    return is_missing_trimmed(strip_whitespace(col))


def parse_decimal_trimmed(trimmed: Column) -> Column:
    """``parse_decimal_text`` for text that is already trimmed."""
    return F.when(trimmed.rlike(DECIMAL_TEXT_PATTERN), trimmed.cast("double"))


def parse_decimal_text(col: Column) -> Column:
    """Decimal text as a double, or NULL when the trimmed text is not a plain decimal number."""
    return parse_decimal_trimmed(strip_whitespace(col))


def parse_bar_timestamp_trimmed(trimmed: Column) -> Column:
    """``parse_bar_timestamp`` for text that is already trimmed."""
    # The pattern admits only the two layouts; the cast then rejects impossible days and times.
    return F.when(trimmed.rlike(BAR_DATE_PATTERN), trimmed.try_cast("timestamp_ntz"))


def parse_bar_timestamp(col: Column) -> Column:
    """'YYYY-MM-DD' with an optional ' HH:MM:SS' as TIMESTAMP_NTZ; NULL unless it names a real instant."""
    return parse_bar_timestamp_trimmed(strip_whitespace(col))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(float(_MICROS_PER_DAY))).cast("int"))
