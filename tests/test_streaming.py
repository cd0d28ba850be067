"""Streaming jobs: files landing in several runs end in the same store and alerts as one-shot jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from marketlake.plans import ingest, prices
from marketlake.sources import Tables
from marketlake.streaming import alerts, incremental
from tests.helpers import spark_rows


def _land_in_parts(source_dir: str, parts: int) -> tuple[str, list[str]]:
    """Split the feed into arrival-ordered files (made up for the test from the real feed rows)."""
    table = pq.read_table(os.path.join(source_dir, "price_feed.parquet")).sort_by("received_at")
    staging = tempfile.mkdtemp(prefix="landing-parts-")
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(staging, f"part_{i:02d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return staging, names


def _publish(names: list[str], landing: str) -> None:
    for name in names:
        os.link(name, os.path.join(landing, os.path.basename(name)))


def test_incremental_load_across_restarts_matches_batch_load(spark, sf0001):
    _, names = _land_in_parts(sf0001, 4)
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="work-")
    assets = Tables(spark, sf0001).assets()
    for chunk in (names[:2], names[2:]):
        _publish(chunk, landing)
        query = incremental.start_incremental_load(
            spark, landing, assets, f"{work}/prices", f"{work}/checkpoint", f"{work}/reports",
            max_files_per_trigger=1,
        )
        query.awaitTermination()
    got = spark_rows(incremental.stored_table(spark, f"{work}/prices"))
    expected = spark_rows(ingest.stored_prices(Tables(spark, sf0001)))
    assert got == expected
    assert spark.read.parquet(f"{work}/reports/rejects").count() > 0


def test_outlier_alerts_across_restarts_match_full_history(spark, sf0001):
    _, names = _land_in_parts(sf0001, 3)
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="work-")
    for chunk in (names[:1], names[1:]):
        _publish(chunk, landing)
        query = alerts.start_outlier_alerts(
            spark, landing, f"{work}/state", f"{work}/checkpoint", max_files_per_trigger=1, buckets=4
        )
        query.awaitTermination()
    got = spark_rows(alerts.standing_alerts(spark, f"{work}/state"))
    expected = spark_rows(prices.abnormal_price_moves(spark, sf0001))
    assert got == expected and len(expected) > 0


def test_late_bar_rereads_only_its_own_ticker_and_months(spark):
    """Made-up tickers: one has 30 bars a month, one few; a late bar needs the 20 rows before it."""
    counts = spark.createDataFrame(
        [("BUSY", m, 30) for m in (202401, 202402, 202403, 202404)] + [("RARE", 202401, 3), ("RARE", 202403, 2)],
        "ticker string, bar_month int, n long")
    late = spark.sql("""
        SELECT * FROM VALUES ('BUSY', TIMESTAMP_NTZ'2024-03-05'), ('BUSY', TIMESTAMP_NTZ'2024-04-02'),
          ('RARE', TIMESTAMP_NTZ'2024-04-01'), ('NEW', TIMESTAMP_NTZ'2024-04-01'), ('BUSY', NULL),
          (NULL, NULL) AS t(ticker, date)""")
    found = {r.series: (r.since and r.since.month, r.read_from)
             for r in alerts.series_to_refresh(counts, late).collect()}
    assert found == {"BUSY": (3, 202402), "RARE": (4, 202401), "NEW": (4, 202404), None: (None, alerts.UNDATED)}


def test_delivered_files_load_once_over_several_starts(spark):
    """Made-up deliveries: columns in any order, a correction landing before what it corrects, a bad header."""
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="work-")
    assets = spark.createDataFrame([(4, "XYZ")], "asset_id long, ticker string")

    def deliver(path: str, text: str) -> None:
        os.makedirs(os.path.dirname(f"{landing}/{path}"), exist_ok=True)
        with open(f"{landing}/{path}", "w", encoding="utf-8") as handle:
            handle.write(text)

    def start() -> list[tuple]:
        incremental.start_delivery_load(
            spark, landing, assets, f"{work}/prices", f"{work}/checkpoint", f"{work}/reports",
            dated_by=r"(\d{4})(\d{2})(\d{2})\.csv$", max_files_per_trigger=1).awaitTermination()
        rows = incremental.stored_table(spark, f"{work}/prices").collect()
        return sorted((r["price_date"].isoformat(), float(r["close"]), r["volume"]) for r in rows)

    header = "ticker,date,open,high,low,close,volume\n"
    deliver("9/fix_20240307.csv", "volume,close,low,high,open,date,ticker\n70,6.5,6,7,6,2024-03-05,xyz\n")
    deliver("1/bad_20240307.csv", "ticker,date,price\nXYZ,2024-03-05,1\n")
    assert start() == [("2024-03-05", 6.5, 70)]
    deliver("1/day_20240305.csv", f"{header}XYZ,2024-03-05,5,8,5,5.5,60\nXYZ,2024-03-04,5,8,5,5.25,50\n")
    assert start() == [("2024-03-04", 5.25, 50), ("2024-03-05", 6.5, 70)]
    # Loaded files are not opened again: what they hold now changes nothing.
    deliver("1/day_20240305.csv", "no longer a price file")
    assert start() == [("2024-03-04", 5.25, 50), ("2024-03-05", 6.5, 70)]
    failures = spark.read.parquet(f"{work}/reports/source_failures").collect()
    assert [r["path"].rsplit("/", 1)[-1] for r in failures] == ["bad_20240307.csv"]
