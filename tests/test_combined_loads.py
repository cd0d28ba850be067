"""Loads over several sources and backfills: reference SQL and hand-computed cases."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from marketlake import schemas
from marketlake.operators import store
from marketlake.plans import loads, loads_sql
from marketlake.plans.ingest import run_price_load
from tests.helpers import assert_same_rows

JOBS = [n[: -len("_SQL")].lower() for n in dir(loads_sql) if n.endswith("_SQL")]
MONDAY, TUESDAY = (dt.datetime(2024, 3, d, 18, tzinfo=dt.timezone.utc) for d in (4, 5))
WEDNESDAY = TUESDAY + dt.timedelta(days=1)


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(loads, name)(spark, sf001), sf001, getattr(loads_sql, name.upper() + "_SQL"))


def _feed(spark, *bars):
    rows = [(f"f{i}.csv", 2, received, ticker, "2024-03-04", *[close] * 4, "9") for i, (received, ticker, close) in enumerate(bars)]
    return spark.createDataFrame(rows, schemas.PRICE_FEED)


def _response(spark, fetched, close):
    body = f'{{"meta":{{}},"bars":[{{"t":"2024-03-04","o":{close},"h":{close},"l":{close},"c":{close},"v":3}}]}}'
    day = dt.date(2024, 3, 4)
    return spark.createDataFrame([(1, " qq", day, day, fetched, 200, body)], schemas.API_RESPONSES)


def _closes(spark, path):
    return [(r["asset_id"], float(r["close"])) for r in store.read_store(spark, path).orderBy("asset_id").collect()]


def test_the_last_arrival_wins_whichever_source_it_has(spark):
    """Made-up bars of one day, from files and the provider in turn."""
    work = tempfile.mkdtemp(prefix="sources-")
    assets = spark.createDataFrame([(3, "QQ")], "asset_id long, ticker string")
    path, reports = f"{work}/prices", f"{work}/reports"
    run_price_load(spark, _feed(spark, (MONDAY, "qq", "10")), assets, path, reports)
    loads.load_provider_responses(spark, _response(spark, TUESDAY, 11), assets, path, reports)
    assert _closes(spark, path) == [(3, 11.0)]
    run_price_load(spark, _feed(spark, (TUESDAY, "qq", "12")), assets, path, reports)  # at the same instant
    assert _closes(spark, path) == [(3, 12.0)]
    loads.load_provider_responses(spark, _response(spark, MONDAY, 13), assets, path, reports)
    assert _closes(spark, path) == [(3, 12.0)]


def test_backfill_reads_kept_bars_and_adds_nothing_twice(spark):
    work = tempfile.mkdtemp(prefix="backfill-")
    assets = spark.createDataFrame([(3, "QQ", "Cash", None, MONDAY)], schemas.ASSETS)
    feed = _feed(spark, (MONDAY, "qq", "10"), (MONDAY, "new", "20"), (WEDNESDAY, "new", "21"), (MONDAY, " ", "5"), (MONDAY, None, "6"))
    run_price_load(spark, feed, assets, f"{work}/prices", f"{work}/reports")
    skipped = spark.read.parquet(f"{work}/reports/skipped_bars")
    added = loads.backfill_new_assets(spark, skipped, assets, f"{work}/prices", f"{work}/assets-1")
    # The blank ticker takes number 4 but names no asset.
    assert [(r["asset_id"], float(r["close"])) for r in added.collect()] == [(5, 21.0)]
    extended = spark.read.parquet(f"{work}/assets-1")
    assert sorted((r["asset_id"], r["ticker"]) for r in extended.collect()) == [(3, "QQ"), (5, "NEW")]
    again = loads.backfill_new_assets(spark, skipped, extended, f"{work}/prices", f"{work}/assets-2")
    assert again.count() == 0 and _closes(spark, f"{work}/prices") == [(3, 10.0), (5, 21.0)]
