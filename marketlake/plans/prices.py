"""Jobs over the landed price feed: scanning, cleaning, validation, returns and outliers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import cleaning, returns, validation
from marketlake.sources import Tables
from marketlake.sources import tables as sources

RECENT_FROM_DATE = _dt.date(2026, 7, 1)


def valid_bars(tables: Tables) -> DataFrame:
    return validation.validate_ohlcv(cleaning.clean_prices(tables.price_feed()))


def raw_bar_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars as delivered, read with a fixed all-text schema."""
    return sources.raw_bar_scan(Tables(spark, tables_dir).price_feed())


def ticker_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticker-to-asset dimension used to resolve incoming bars."""
    return sources.ticker_lookup(Tables(spark, tables_dir).assets())


def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, normalised bars; rows without a close or with unparseable text are left out."""
    return cleaning.clean_prices(Tables(spark, tables_dir).price_feed())


def quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows set aside because a date or number does not parse, with the bad fields."""
    return cleaning.quarantined_rows(Tables(spark, tables_dir).price_feed())


def market_timezone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival times of landed rows on the Johannesburg wall clock."""
    return cleaning.market_timezone(Tables(spark, tables_dir).price_feed())


def split_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned bars with an explicit split ratio, 1.0 where none was delivered."""
    return cleaning.split_default(cleaning.clean_prices(Tables(spark, tables_dir).price_feed()))


def validate_ohlcv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned bars that pass every OHLCV consistency rule."""
    return valid_bars(Tables(spark, tables_dir))


def invalid_bar_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned bars that fail validation, with the rules they break."""
    return validation.invalid_bar_report(cleaning.clean_prices(Tables(spark, tables_dir).price_feed()))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-to-close return of each validated bar within its ticker series."""
    return returns.daily_returns(valid_bars(Tables(spark, tables_dir)))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated bars with their return and a rolling 20-row z-score outlier flag."""
    return returns.price_outliers(valid_bars(Tables(spark, tables_dir)))


def abnormal_price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bars flagged as abnormal moves, for review."""
    return returns.abnormal_price_moves(returns.price_outliers(valid_bars(Tables(spark, tables_dir))))


def recent_outlier_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier flags for bars dated from 2026-07-01, computed with their full earlier history."""
    return returns.price_outliers(valid_bars(Tables(spark, tables_dir)), from_date=RECENT_FROM_DATE)
