"""OHLCV consistency rules. A bar is valid when it breaks none of them.

The rules are evaluated once into an array of broken-rule names, so the kept rows and the reject
report come from the same expression and always partition the cleaned bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def is_valid_bar(open_: Column, high: Column, low: Column, close: Column, volume: Column) -> Column:
    """True when a bar passes every rule; a NULL in any compared value fails it. Never NULL."""
    checks = (
        (high >= low) & (high >= open_) & (high >= close) & (low <= open_) & (low <= close)
        & (open_ > 0) & (high > 0) & (low > 0) & (close > 0) & (volume >= 0)
    )
    return F.coalesce(checks, F.lit(False))


def broken_rules(open_: Column, high: Column, low: Column, close: Column, volume: Column) -> Column:
    """Sorted names of the rules a bar breaks; empty for a valid bar.

    A comparison with a NULL operand is not reported under its own name: a NULL open, high or low
    is reported as 'missing_value' instead (as is a NULL close or volume). The candidates are
    listed in alphabetical order, so the result is sorted without a sort step.
    """
    prices = [open_, high, low, close]
    non_positive = F.greatest(*[F.coalesce(p <= 0, F.lit(False)) for p in prices])
    rules = [
        F.when(high < close, F.lit("high_below_close")),
        F.when(high < low, F.lit("high_below_low")),
        F.when(high < open_, F.lit("high_below_open")),
        F.when(low > close, F.lit("low_above_close")),
        F.when(low > open_, F.lit("low_above_open")),
        F.when(F.greatest(*[p.isNull() for p in prices], volume.isNull()), F.lit("missing_value")),
        F.when(volume < 0, F.lit("negative_volume")),
        F.when(non_positive, F.lit("non_positive_price")),
    ]
    return F.split(F.concat_ws(",", *rules), ",")


def _bar_cols() -> list[Column]:
    return [F.col(c) for c in ("open", "high", "low", "close", "volume")]


def validate_ohlcv(clean: DataFrame) -> DataFrame:
    """Cleaned bars that break no rule; columns and values unchanged, repeats kept."""
    return clean.filter(is_valid_bar(*_bar_cols()))


def invalid_bar_report(clean: DataFrame) -> DataFrame:
    """Cleaned bars that break at least one rule, with the sorted rule names."""
    return clean.filter(~is_valid_bar(*_bar_cols())).select(
        "source_file", "line_no", "ticker", "date", broken_rules(*_bar_cols()).alias("reasons")
    )

