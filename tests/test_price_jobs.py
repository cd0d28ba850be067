"""Price-feed jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from marketlake.plans import prices, prices_sql
from tests.helpers import assert_same_rows

JOBS = [
    "raw_bar_scan",
    "ticker_lookup",
    "clean_prices",
    "quarantined_rows",
    "validate_ohlcv",
    "invalid_bar_report",
    "daily_returns",
    "price_outliers",
    "abnormal_price_moves",
    "recent_outlier_refresh",
    "market_timezone",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(prices, name)(spark, sf001)
    assert_same_rows(df, sf001, getattr(prices_sql, name.upper() + "_SQL"))
