"""The batch load entry point: reports, strict mode and single-file reads."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile

import pytest

from marketlake import schemas
from marketlake.plans import portfolio, prices
from marketlake.plans.ingest import RejectedRowsError, load_price_files, run_price_load

T0 = dt.datetime(2024, 1, 2, 18, 0, tzinfo=dt.timezone.utc)


def _feed(spark, rows):
    full = [(f"inbox/1/f{i}.csv", i + 2, T0, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, schemas.PRICE_FEED)


def _assets(spark):
    return spark.createDataFrame([(1, "AAA", "Equities", None, T0)], schemas.ASSETS)


def test_load_writes_store_and_summary_and_strict_mode_refuses_rejects(spark):
    good = ("aaa", "2024-01-02", "1", "2", "0.5", "1.5", "100")
    # Made-up rows: one unparseable close and one unknown ticker.
    rows = [good, ("aaa", "2024-01-03", "1", "2", "0.5", "x", "1"), ("zzz", "2024-01-02", "1", "2", "0.5", "1.5", "1")]
    work = tempfile.mkdtemp(prefix="load-")
    stored = run_price_load(spark, _feed(spark, rows), _assets(spark), f"{work}/prices", f"{work}/reports")
    assert [tuple(r) for r in stored.select("asset_id", "volume").collect()] == [(1, 100)]
    summary = spark.read.parquet(f"{work}/reports/run_summary").collect()[0]
    assert (summary["extracted"], summary["quarantined"], summary["unmapped_tickers"], summary["status"]) == (
        3, 1, 1, "succeeded")

    strict_work = tempfile.mkdtemp(prefix="strict-")
    with pytest.raises(RejectedRowsError):
        run_price_load(spark, _feed(spark, rows), _assets(spark), f"{strict_work}/prices",
                       f"{strict_work}/reports", strict=True)
    assert not os.path.exists(f"{strict_work}/prices")
    failed = spark.read.parquet(f"{strict_work}/reports/run_summary").collect()[0]
    assert failed["status"] == "failed" and failed["extracted"] == 3


def _load(spark, work, rows, received=T0):
    feed = spark.createDataFrame([(f"inbox/4/g{i}.csv", i + 2, received, *r) for i, r in enumerate(rows)], schemas.PRICE_FEED)
    stored = run_price_load(spark, feed, _assets(spark), f"{work}/prices", f"{work}/reports")
    return sorted((str(r["price_date"]), float(r["close"])) for r in stored.collect())


def test_loads_add_to_the_history_and_can_be_repeated(spark):
    work = tempfile.mkdtemp(prefix="days-")
    monday, tuesday = ("aaa", "2024-03-04", "7", "9", "6", "8.25", "40"), ("aaa", "2024-03-05", "8", "9", "7", "8.75", "41")
    assert _load(spark, work, [monday]) == [("2024-03-04", 8.25)]
    both = [("2024-03-04", 8.25), ("2024-03-05", 8.75)]
    later = T0 + dt.timedelta(days=1)
    assert _load(spark, work, [tuesday], later) == both
    assert _load(spark, work, [tuesday], later) == both


def test_empty_feed_gives_an_empty_store_and_zero_counts(spark):
    work = tempfile.mkdtemp(prefix="nothing-")
    assert _load(spark, work, []) == []
    summary = spark.read.parquet(f"{work}/reports/run_summary").first()
    assert summary["status"] == "succeeded"
    assert [summary[c] for c in ("extracted", "invalid", "unmapped_tickers", "upserted", "outliers_flagged")] == [0] * 5


def test_numbers_too_large_for_the_store_are_rejected(spark):
    work = tempfile.mkdtemp(prefix="large-")
    rows = [("aaa", "2024-03-04", "7", "9", "6", "8", "1e30"), ("aaa", "2024-03-05", "2e13", "2e13", "2e13", "2e13", "1"),
            ("aaa", "2024-03-06", "7", "9", "6", "8", "5")]
    assert _load(spark, work, rows) == [("2024-03-06", 8.0)]
    assert spark.read.parquet(f"{work}/reports/rejects").filter("bucket = 'oversized'").count() == 2
    assert spark.read.parquet(f"{work}/reports/run_summary").first()["invalid"] == 0


def test_files_load_into_the_store_in_one_call(spark):
    root = tempfile.mkdtemp(prefix="landed files ")
    # Made-up files: a doubled quote, an extra column, a path with a space, an empty file.
    texts = {"a 1.csv": 'ticker,date,open,high,low,close,volume\n"q""x,y",2024-03-04,1,1,1,1,1\nAAA,2024-03-04,7,9,6,8,40\n',
             "b.csv": "volume,note,close,low,high,open,date,ticker\n41,ok,8.5,7,9,8,2024-03-05,AAA\n", "empty.csv": ""}
    for name, text in texts.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as handle:
            handle.write(text)
    sources = [os.path.join(root, name) for name in [*texts, "gone.csv"]]
    stored = load_price_files(spark, sources, _assets(spark), f"{root}/out/prices", f"{root}/out/reports")
    assert sorted((str(r["price_date"]), float(r["close"]), r["volume"]) for r in stored.collect()) == [
        ("2024-03-04", 8.0, 40), ("2024-03-05", 8.5, 41)]
    failures = spark.read.parquet(f"{root}/out/reports/source_failures").collect()
    assert sorted(r["path"].rsplit("/", 1)[-1] for r in failures) == ["empty.csv", "gone.csv"]
    assert spark.read.parquet(f"{root}/out/reports/unmapped_tickers").first()["ticker"] == 'Q"X,Y'


def test_files_loaded_before_are_not_opened_again(spark):
    root = tempfile.mkdtemp(prefix="deliveries-")
    folder, header = f"{root}/in", "ticker,date,open,high,low,close,volume\n"
    os.makedirs(folder)

    def deliver(name, text):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write(text)

    def load():
        stored = load_price_files(spark, [folder, f"{root}/gone.csv"], _assets(spark), f"{root}/prices", f"{root}/reports",
                                  loaded_files=f"{root}/loaded")
        runs = spark.read.parquet(f"{root}/reports/run_summary").orderBy("finished_at").collect()
        return {str(r["price_date"]): float(r["close"]) for r in stored.collect()}, runs[-1]["extracted"], runs[-1]["source_failures"]

    # Made-up files; the first has a name that looks like a pattern, the last lacks a header at first.
    deliver("a[1] {x}.csv", header + "AAA,2024-03-04,7,9,6,8,40\n")
    deliver("c.csv", "AAA,2024-03-06,7,9,6,8,40\n")
    assert load() == ({"2024-03-04": 8.0}, 1, 2)
    deliver("b.csv", header + "AAA,2024-03-05,7,9,6,8.5,40\nAAA,2024-03-04,7,9,6,7,40\n")
    deliver("c.csv", header + "AAA,2024-03-06,7,9,6,8,40\n")
    days = {"2024-03-04": 7.0, "2024-03-05": 8.5, "2024-03-06": 8.0}
    assert load() == (days, 3, 1)
    assert load() == (days, 0, 1)
    # A file that can't be opened any more does no harm once loaded; one delivered anew is read again.
    deliver("b.csv", header + "AAA,2024-03-05,7,9,6,8.75,40\n")
    assert load() == (days | {"2024-03-05": 8.75}, 1, 1)


def test_analytics_read_an_existing_store_and_no_feed(spark):
    work = tempfile.mkdtemp(prefix="store-")
    _load(spark, work, [("aaa", "2024-03-04", "7", "9", "6", "8.25", "40"), ("aaa", "2024-03-05", "7", "9", "6", "8.5", "40")])
    # The tables folder holds no feed at all.
    latest = portfolio.latest_close(spark, f"{work}/tables", price_store=f"{work}/prices")
    assert [float(r["close"]) if "close" in latest.columns else float(r[-1]) for r in latest.collect()] == [8.5]


def test_readers_scan_only_needed_columns(spark, sf0001):
    plan = prices.market_timezone(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "close" not in plan.split("ReadSchema")[1]


def test_recent_rows_do_not_depend_on_the_machines_time_zone(sf0001):
    script = ("import sys, datetime as dt; from marketlake.session import build_session; from marketlake.plans import prices;"
              "s = build_session('local[2]', shuffle_partitions=2); s.sparkContext.setLogLevel('OFF');"
              "print('ROWS', prices.recent_outlier_refresh(s, sys.argv[1]).count())")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    counts = set()
    for zone in ("UTC", "America/New_York"):
        env = os.environ | {"TZ": zone, "PYTHONPATH": root}
        said = subprocess.run([sys.executable, "-c", script, sf0001], env=env, capture_output=True, text=True, check=True)
        counts.add(said.stdout.split("ROWS")[1].split()[0])
    assert len(counts) == 1 and counts != {"0"}


def test_prices_are_stored_exactly(spark):
    work = tempfile.mkdtemp(prefix="exact-")
    # Made-up prices with more digits than a double holds.
    row = ("aaa", "2024-03-04", "98765432109.123457", "98765432109.123459", " 98765432109.123451", "98765432109.123458", "1")
    feed = _feed(spark, [row])
    stored = run_price_load(spark, feed, _assets(spark), f"{work}/prices", f"{work}/reports").first()
    assert [str(stored[c]) for c in ("open", "high", "low", "close")] == [
        "98765432109.123457", "98765432109.123459", "98765432109.123451", "98765432109.123458"]
