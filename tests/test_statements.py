"""Restated quarter ends, tax statements and risk contributions on hand-computed cases."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from marketlake.operators import statements

NO_SPLITS = "split_id long, asset_id long, effective_date date, ratio double"


def changes(spark, *rows):
    return spark.createDataFrame([(n, *row) for n, row in enumerate(rows)],
                                 "change_id long, portfolio_id long, asset_id long, effective_date date, quantity double")


def prices(spark, *rows):
    return spark.createDataFrame(rows, "asset_id long, price_date date, adjusted_close double")


def test_gains_against_average_cost(spark):
    days = [date(2023, 12, d) for d in range(1, 10)]
    found = statements.realized_gains(
        changes(spark,
                (1, 5, days[0], 10.0), (1, 5, days[1], 20.0), (1, 5, days[1], 20.0), (1, 5, days[2], 15.0),  # 5 sold above 25
                (1, 5, days[3], -5.0), (1, 5, days[4], 0.0),  # sold short from 50 on, bought back at 44
                (2, 6, days[0], 3.0), (2, 6, days[5], 1.0),  # bought before the first price
                (3, 7, days[0], 3.0), (3, 7, days[5], 1.0)),  # never priced
        prices(spark, *[(5, d, p) for d, p in zip(days, (20.0, 30.0, 40.0, 50.0, 44.0))], (6, days[3], 7.0), (6, days[5], 9.0)))
    assert sorted((r["portfolio_id"], r["date"], r["gain"]) for r in found.collect()) == [
        (1, days[2], 75.0), (1, days[3], 15 * 25.0), (1, days[4], 30.0), (2, days[5], 4.0)]


def test_statement_counts_dividends_on_positions_held(spark):
    splits = spark.createDataFrame([(1, 5, date(2024, 6, 1), 2.0)], NO_SPLITS)
    paid = spark.createDataFrame(
        [(5, date(2024, 1, 9), 9.0), (5, date(2024, 1, 10), 1.0), (5, date(2024, 7, 1), 1.0), (5, date(2025, 1, 1), 1.0), (5, date(2026, 1, 1), 1.0)],
        "asset_id long, payment_date date, dividend_amount double")
    moves = changes(spark, (1, 5, date(2024, 1, 10), 8.0), (1, 5, date(2025, 1, 1), -4.0), (1, 5, date(2025, 5, 1), 0.0))
    rows = statements.annual_tax_statement(moves, prices(spark, (5, date(2024, 1, 1), 3.0)), paid, splits).collect()
    # The first payment came before the split: half per new unit. The short position pays in 2025.
    assert sorted(map(tuple, rows)) == [(1, 2024, 0, 0.0, 12.0), (1, 2025, 2, 0.0, -4.0)]


def test_only_late_corrections_restate_a_quarter(spark):
    """Made-up arrivals: one correction within five days of the quarter's end, one two weeks later."""
    bars = spark.createDataFrame(
        [(5, date(2024, 3, 28), 20.0, "2024-03-28", "a", 2), (5, date(2024, 3, 28), 21.0, "2024-04-14", "b", 2),
         (6, date(2024, 3, 28), 20.0, "2024-03-28", "a", 3), (6, date(2024, 3, 28), 25.0, "2024-04-05", "b", 3),
         (5, date(2024, 5, 2), 30.0, "2024-05-02", "c", 2)],
        "asset_id long, price_date date, close double, src_received_at string, src_file string, src_line_no long",
    ).withColumn("src_received_at", F.to_timestamp("src_received_at"))
    held = changes(spark, (1, 5, date(2024, 1, 2), 10.0), (2, 6, date(2024, 1, 2), 10.0), (3, 5, date(2024, 4, 1), 10.0))
    found = statements.quarter_end_restatements(held, bars, spark.createDataFrame([], NO_SPLITS))
    assert [tuple(r) for r in found.collect()] == [(1, 2024, 1, 200.0, 210.0)]
