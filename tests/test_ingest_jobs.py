"""Ingest and data-quality jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from marketlake.plans import ingest, ingest_sql
from tests.helpers import assert_same_rows

JOBS = [
    "resolve_asset_ids",
    "unmapped_tickers",
    "load_projection",
    "price_batch_ingest",
    "upsert_prices",
    "price_store_as_of",
    "source_quality_report",
    "run_summary",
    "duplicate_bar_conflicts",
    "late_bar_arrivals",
    "approx_daily_ticker_coverage",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(ingest, name)(spark, sf001)
    assert_same_rows(df, sf001, getattr(ingest_sql, name.upper() + "_SQL"))
