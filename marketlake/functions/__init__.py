"""Column expressions shared by the operators."""

from marketlake.functions.numeric import finite_or_null, safe_divide, share_of_total
from marketlake.functions.text import (
    MISSING_TOKENS,
    is_missing,
    parse_bar_timestamp,
    parse_decimal_text,
    strip_whitespace,
    utc_date,
)

__all__ = [
    "MISSING_TOKENS",
    "finite_or_null",
    "is_missing",
    "parse_bar_timestamp",
    "parse_decimal_text",
    "safe_divide",
    "share_of_total",
    "strip_whitespace",
    "utc_date",
]
