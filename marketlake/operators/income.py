"""Dividend income: the trailing year of payments and its comparison with unrealised gains."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import safe_divide

TRAILING_DAYS = 365


def trailing_dividends(dividends: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Payments with as_of - 365 days < payment_date <= as_of.

    ``as_of`` defaults to the latest payment date over the whole table, computed once as a scalar
    subquery (one value, evaluated before the filter runs).
    """
    end = F.lit(as_of) if as_of is not None else dividends.select(F.max("payment_date")).scalar()
    # The plain column is compared, so that the filter reaches the scan.
    return dividends.filter((F.col("payment_date") > F.date_sub(end, TRAILING_DAYS)) & (F.col("payment_date") <= end))


def sector_dividends_vs_gains(trailing: DataFrame, gains: DataFrame, assets: DataFrame) -> DataFrame:
    """Per sector: trailing dividends summed as given, total unrealised gain, and their ratio.

    Rows with no sector are left out on both sides; a side with no rows counts 0; the ratio is
    NULL when the gain total is 0.
    """
    sectors = assets.select("asset_id", "sector")
    income = (
        trailing.join(sectors, "asset_id", "inner")
        .filter(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(F.sum(F.col("dividend_amount").cast("double")).alias("annual_dividends"))
    )
    gain = (
        gains.join(sectors, "asset_id", "inner")
        .filter(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(F.coalesce(F.sum("unrealized_gain_loss"), F.lit(0.0)).alias("total_unrealized_gain_loss"))
    )
    both = income.join(gain, "sector", "full")
    dividends = F.coalesce(F.col("annual_dividends"), F.lit(0.0))
    total = F.coalesce(F.col("total_unrealized_gain_loss"), F.lit(0.0))
    return both.select(
        "sector", dividends.alias("annual_dividends"), total.alias("total_unrealized_gain_loss"),
        safe_divide(dividends, total).alias("dividend_to_gain_ratio"),
    )
