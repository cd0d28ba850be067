"""Cleaning landed bars: tidy tickers, parse dates and numbers, set aside what cannot be parsed.

Every landed row falls in exactly one of three groups:

* no close: the close is missing, so the row carries no price and is dropped;
* quarantined: some date or number field holds text that does not parse;
* clean: everything else, typed.

Values are parsed once; a row is quarantined where a field that holds text has no value then. Everything runs in the scan stage
with no shuffle, and a bad field never aborts a run.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import strip_whitespace
from marketlake.functions.text import (
    BAR_DATE_PATTERN,
    DECIMAL_TEXT_PATTERN,
    is_missing_trimmed,
    parse_bar_timestamp_trimmed,
    parse_decimal_trimmed,
)

PARSED_FIELDS = ["date", "open", "high", "low", "close", "volume"]


def trimmed_fields(feed: DataFrame) -> DataFrame:
    """Landed rows with the ticker tidied (trimmed, upper-cased) and the six fields trimmed, once."""
    return computed_once(
        feed.select(
            "source_file",
            "line_no",
            "received_at",
            F.upper(strip_whitespace(F.col("ticker"))).alias("ticker"),
            *[strip_whitespace(F.col(c)).alias(c) for c in PARSED_FIELDS],
        )
    )


def close_missing_raw(field: str = "close") -> Column:
    """The untrimmed close is NULL or, trimmed, a missing-value token. Never NULL."""
    return is_missing_trimmed(strip_whitespace(F.col(field)))


def close_missing(field: str = "close") -> Column:
    """The (trimmed) close is NULL or a missing-value token. Never NULL."""
    return is_missing_trimmed(F.col(field))


def field_unparseable(field: str) -> Column:
    """The trimmed field holds text, other than a missing-value token, that does not parse."""
    t = F.col(field)
    if field == "date":
        parses = t.rlike(BAR_DATE_PATTERN) & t.try_cast("timestamp_ntz").isNotNull()
    else:
        parses = t.rlike(DECIMAL_TEXT_PATTERN)
    return ~is_missing_trimmed(t) & ~F.coalesce(parses, F.lit(False))


def any_unparseable() -> Column:
    return F.greatest(*[field_unparseable(c) for c in PARSED_FIELDS])


def absent_fields() -> Column:
    """How many of a trimmed row's date and prices are missing."""
    return reduce(add, [is_missing_trimmed(F.col(c)).cast("int") for c in PARSED_FIELDS if c != "volume"])


def any_unparsed(absent: str) -> Column:
    """``any_unparseable`` for a row that is typed already, without parsing it again.

    ``absent`` names its ``absent_fields``; where more values are NULL, some text didn't parse.
    """
    return reduce(add, [F.col(c).isNull().cast("int") for c in PARSED_FIELDS]) > F.col(absent)


def typed_bars(trimmed: DataFrame, keep: tuple[str, ...] = (), price_texts: bool = False) -> DataFrame:
    """Typed projection of trimmed rows: timestamp date, double values, plus the ``keep`` columns.

    With ``price_texts`` the prices come as text too, for loads that store exact decimals. Missing-value tokens and unparseable text become NULL; a missing volume becomes 0.
    """
    typed = trimmed.select(
        "source_file",
        "line_no",
        "received_at",
        "ticker",
        parse_bar_timestamp_trimmed(F.col("date")).alias("date"),
        *[parse_decimal_trimmed(F.col(c)).alias(c) for c in schemas.PRICE_COLUMNS],
        F.when(is_missing_trimmed(F.col("volume")), F.lit(0.0))
        .otherwise(parse_decimal_trimmed(F.col("volume")))
        .alias("volume"),
        *[F.col(c).alias(text) for c, text in schemas.PRICE_TEXTS.items() if price_texts],
        *keep,
    )
    return computed_once(typed)


def computed_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-element generator so that later filters read the computed columns.

    Without it, the optimizer pushes every later row filter (validation, ticker matching) below
    this projection and re-evaluates the parse expressions inside the filter, several times per
    value. A filter cannot move below a generator whose output it references, so each value is
    parsed exactly once. The generator stays inside whole-stage code generation.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def clean_prices(feed: DataFrame, price_texts: bool = False) -> DataFrame:
    """Normalised bars: one row per landed row that has a close and parses fully."""
    priced = trimmed_fields(feed).filter(~close_missing()).withColumn("_absent", absent_fields())
    return typed_bars(priced, keep=("_absent",), price_texts=price_texts).filter(~any_unparsed("_absent")).drop("_absent")


def quarantined_rows(feed: DataFrame) -> DataFrame:
    """Landed rows with a close but with unparseable text, and which fields were bad."""
    names = F.concat_ws(",", *[F.when(field_unparseable(c), F.lit(c)) for c in PARSED_FIELDS])
    return trimmed_fields(feed).filter(~close_missing() & any_unparseable()).select(
        "source_file", "line_no", F.split(names, ",").alias("bad_columns")
    )


def market_timezone(feed: DataFrame, zone: str = "Africa/Johannesburg") -> DataFrame:
    """Arrival instants with their wall-clock time in a market's time zone (as TIMESTAMP_NTZ)."""
    # Casting an instant to TIMESTAMP_NTZ gives its wall clock in the session zone; converting
    # from the session zone to the market zone makes the result independent of that setting.
    session_wall_clock = F.col("received_at").cast("timestamp_ntz")
    local = F.convert_timezone(F.current_timezone(), F.lit(zone), session_wall_clock)
    return feed.select("source_file", "line_no", "received_at", local.alias("received_local"))


def split_default(bars: DataFrame, ratio_column: str = "split_ratio") -> DataFrame:
    """Make the stock-split ratio explicit: a missing (or NaN) ratio means no split, i.e. 1.0.

    Bars that carry no ratio column at all get one filled with 1.0. Prices are not adjusted.
    """
    if ratio_column in bars.columns:
        ratio = F.coalesce(F.nanvl(F.col(ratio_column).cast("double"), F.lit(None).cast("double")),
                           F.lit(1.0))
    else:
        ratio = F.lit(1.0)
    return bars.withColumn(ratio_column, ratio)
