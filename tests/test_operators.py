"""Operator cases on small hand-built inputs, including odd rows (NULLs, repeats, padding)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import cleaning, holdings, income, integrity, performance, quality, returns, validation
from marketlake.operators.series import over_bar_series, series_window

T0 = dt.datetime(2024, 1, 2, 18, 0, tzinfo=dt.timezone.utc)


def feed(spark, rows):
    """Landed rows: (ticker, date, open, high, low, close, volume) as text; metadata is generated."""
    full = [(f"inbox/1/f{i}.csv", i + 2, T0 + dt.timedelta(minutes=i), *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, schemas.PRICE_FEED)


def test_cleaning_tidies_tickers_and_defaults_volume(spark):
    rows = [
        ("kite", "2024-01-02", "1", "2", "0.5", "1.5", "100"),
        (" \tmoss\t ", "2024-01-02", "1", "2", "0.5", "1.5", None),
        ("gull", "2024-01-02", "1", "2", "0.5", "N/A", "5"),
        ("NA", "2024-01-02 10:30:00", "1", "2", "0.5", "1.5", "12345.0"),
        ("iris", " ", "1", "2", "0.5", "1.5", "NaN"),
    ]
    out = {r["ticker"]: r for r in cleaning.clean_prices(feed(spark, rows)).collect()}
    assert set(out) == {"KITE", "MOSS", "NA", "IRIS"}
    assert out["MOSS"]["volume"] == 0.0 and out["IRIS"]["volume"] == 0.0
    assert out["NA"]["date"] == dt.datetime(2024, 1, 2, 10, 30) and out["NA"]["volume"] == 12345.0
    assert out["IRIS"]["date"] is None


def test_quarantine_names_bad_columns_in_order(spark):
    rows = [
        ("a", "2024-02-30", "1.2.3", "2", "0.5", "1.5", "100"),
        ("b", "2024-01-02", "1", "12,5", "0.5", "#VALUE!", "n.a."),
        ("c", "date", "open", "high", "low", "close", "volume"),
        ("d", "2024-01-02", "abc", "2", "0.5", "", "1"),
    ]
    got = sorted((r["line_no"], r["bad_columns"]) for r in cleaning.quarantined_rows(feed(spark, rows)).collect())
    assert got == [
        (2, ["date", "open"]),
        (3, ["high", "close", "volume"]),
        (4, ["date", "open", "high", "low", "close", "volume"]),
    ]


def test_clean_quarantine_and_no_close_partition_the_feed(spark):
    rows = [("x", "2024-01-02", "1", "2", "0.5", c, "1") for c in ("1.5", "", "oops", None, "NaN", "2")]
    f = feed(spark, rows)
    assert cleaning.clean_prices(f).count() + cleaning.quarantined_rows(f).count() == 2 + 1


@pytest.mark.parametrize(
    "bar,valid,reasons",
    [
        ((7.25, 8, 6.5, 7.75, 340), True, []),
        ((6.5, 6.5, 6.5, 6.5, 0), True, []),  # one trade, or none
        ((7.25, 6, 6.5, 7.75, 340), False, ["high_below_close", "high_below_low", "high_below_open"]),
        ((7.25, 7.5, 6.5, 7.75, 340), False, ["high_below_close"]),
        ((6, 8, 6.5, 7.75, 340), False, ["low_above_open"]),
        ((7.25, 8, -6.5, 7.75, 340), False, ["non_positive_price"]),
        ((7.25, 8, 0, 7.75, -1), False, ["negative_volume", "non_positive_price"]),
        ((7.25, None, 6.5, 7.75, 340), False, ["missing_value"]),
    ],
)
def test_validation_rules(spark, bar, valid, reasons):
    o, h, l_, c, v = bar
    df = spark.createDataFrame(
        [("f", 1, T0, "X", dt.datetime(2024, 1, 2), *[None if x is None else float(x) for x in bar])],
        schemas.CLEAN_BARS,
    )
    assert validation.validate_ohlcv(df).count() == (1 if valid else 0)
    report = validation.invalid_bar_report(df).collect()
    assert (report[0]["reasons"] if report else []) == reasons


def closes(spark, series, file_prefix="f"):
    """Valid bars from {ticker: [close, ...]} on consecutive days."""
    rows = []
    for ticker, values in series.items():
        for i, c in enumerate(values):
            day = dt.datetime(2024, 1, 1) + dt.timedelta(days=i)
            rows.append((f"{file_prefix}{i}", i, T0, ticker, day, c, c, c, c, 1.0))
    return spark.createDataFrame(rows, schemas.CLEAN_BARS)


def test_daily_returns_per_ticker(spark):
    out = returns.daily_returns(closes(spark, {"A": [40.0, 50.0, 44.0, 0.0, 3.0], "B": [8.0, 7.0]}))
    got = [(r["ticker"], r["daily_return"]) for r in out.orderBy("ticker", "date").collect()]
    # A first bar has no return, nor has one after a close of 0.
    assert got == [("A", None), ("A", pytest.approx(0.25)), ("A", pytest.approx(-0.12)), ("A", -1.0), ("A", None),
                   ("B", None), ("B", pytest.approx(-0.125))]


@pytest.mark.parametrize(
    "values,flagged_last",
    [
        ([32.0, 32.5] * 11 + [51.0], True),
        ([32.0, 32.5] * 11 + [20.0], True),  # a fall counts like a rise
        ([7.0] * 30, False),  # no spread to measure by
        ([32.0, 32.5, 32.0, 90.0], False),  # too few returns
        ([60.0 + (i * i) % 7 / 10 for i in range(40)], False),
    ],
)
def test_outlier_cases(spark, values, flagged_last):
    out = returns.price_outliers(closes(spark, {"A": values})).orderBy("date").collect()
    assert out[-1]["is_outlier"] is flagged_last
    assert all(r["is_outlier"] is not None for r in out)


def _jump_series(position: int) -> list[float]:
    """A series alternating 100/101 whose return number ``position`` is a jump."""
    values = [100.0]
    for i in range(1, 30):
        values.append(values[-1] * (1.01 if i % 2 else 1 / 1.01))
    values[position] = values[position - 1] * 1.5
    return values[: position + 1]


def test_no_flag_before_the_eleventh_return(spark):
    early = returns.price_outliers(closes(spark, {"A": _jump_series(10)})).orderBy("date").collect()
    late = returns.price_outliers(closes(spark, {"A": _jump_series(11)})).orderBy("date").collect()
    assert early[-1]["is_outlier"] is False
    assert late[-1]["is_outlier"] is True


def test_chunked_windows_equal_plain_windows(spark):
    series = {t: [100.0 + ((i * 7919 + k) % 37) for i in range(60)] for k, t in enumerate(["A", "B", None])}
    # Late re-deliveries of A's first days, from other files, interleave with the original rows.
    bars = closes(spark, series).unionByName(closes(spark, {"A": [150.0] * 3}, file_prefix="g"))
    plain_w = Window.partitionBy("ticker").orderBy(F.col("date").asc_nulls_last(), "received_at", "source_file", "line_no")
    plain = bars.withColumn("n", F.count(F.lit(1)).over(plain_w.rowsBetween(-19, 0))).withColumn(
        "s", F.sum("close").over(plain_w.rowsBetween(-19, 0)))

    def compute(rows):
        w = series_window().rowsBetween(-19, 0)
        return rows.withColumn("n", F.count(F.lit(1)).over(w)).withColumn("s", F.sum("close").over(w))

    for chunk in (1, 7, 20, 1000):
        chunked = over_bar_series(bars, compute, lookback=19, chunk_rows=chunk)
        key = ["ticker", "date", "source_file", "line_no", "n", "s"]
        assert sorted(map(tuple, chunked.select(*key).collect()), key=str) == sorted(
            map(tuple, plain.select(*key).collect()), key=str
        )


def test_unrealized_gain_loss_cases(spark):
    hold = spark.createDataFrame(
        [(1, 1, 10.0, 100.0), (1, 2, 5.0, 200.0), (1, 3, 10.0, 0.0), (1, 4, 3.0, 10.0)],
        "portfolio_id long, asset_id long, quantity double, cost_basis double",
    )
    latest = spark.createDataFrame([(1, 150.0), (2, 150.0), (3, 50.0)], "asset_id long, close double")
    got = {r["asset_id"]: r for r in holdings.unrealized_gain_loss(hold, latest).collect()}
    assert (got[1]["unrealized_gain_loss"], got[1]["unrealized_gain_loss_pct"]) == (500.0, 0.5)
    assert (got[2]["unrealized_gain_loss"], got[2]["unrealized_gain_loss_pct"]) == (-250.0, -0.25)
    assert (got[3]["unrealized_gain_loss"], got[3]["unrealized_gain_loss_pct"]) == (500.0, None)
    assert (got[4]["current_price"], got[4]["unrealized_gain_loss"]) == (None, None)


def test_sector_exposure_shares(spark):
    values = spark.createDataFrame(
        [(1, 1, 6000.0), (1, 2, 4000.0), (2, 1, 500.0), (2, 3, 500.0), (3, 1, 100.0), (3, 2, -100.0)],
        "portfolio_id long, asset_id long, market_value double",
    )
    assets = spark.createDataFrame([(1, "Energy"), (2, "Technology"), (3, None)], "asset_id long, sector string") \
        .withColumn("asset_class", F.lit("Equities"))
    got = {(r[0], r[1]): r[2] for r in holdings.sector_exposure(values, assets).collect()}
    assert got[(1, "Energy")] == pytest.approx(60) and got[(1, "Technology")] == pytest.approx(40)
    assert got[(2, "Unclassified")] == pytest.approx(50)
    assert got[(3, "Energy")] == 0.0 and got[(3, "Technology")] == 0.0


def test_allocation_drift_example(spark):
    alloc = spark.createDataFrame(
        [(1, "Equities", 700.0, 70.0), (1, "Cash", 300.0, 30.0)],
        "portfolio_id long, asset_class string, market_value double, actual_pct double",
    )
    targets = spark.createDataFrame(
        [(1, "Equities", 60.0), (1, "Fixed Income", 40.0), (1, "Fixed Income", 35.0)],
        "portfolio_id long, asset_class string, target_pct double",
    )
    got = {r["asset_class"]: r["drift_pct"] for r in holdings.allocation_drift(alloc, targets).collect()}
    assert got == {"Equities": pytest.approx(10), "Cash": pytest.approx(30), "Fixed Income": pytest.approx(-40)}


def test_trailing_window_is_open_at_the_start(spark):
    div = spark.createDataFrame(
        [(1, 1, 1.0, dt.date(2025, 8, 1)), (2, 1, 1.0, dt.date(2025, 8, 2)), (3, 1, 1.0, dt.date(2026, 8, 1))],
        "dividend_id long, asset_id long, dividend_amount double, payment_date date",
    )
    got = sorted(r["dividend_id"] for r in income.trailing_dividends(div).collect())
    assert got == [2, 3]


def test_valuation_gap_policies(spark):
    stored = spark.createDataFrame(
        [(1, dt.date(2024, 1, d), c) for d, c in ((1, 10.0), (2, 11.0), (3, 12.0))]
        + [(2, dt.date(2024, 1, 1), 20.0), (2, dt.date(2024, 1, 3), 22.0)],
        "asset_id long, price_date date, close double",
    )
    hold = spark.createDataFrame([(1, 1, 10.0), (1, 2, 5.0)], "portfolio_id long, asset_id long, quantity double")
    filled = performance.price_forward_fill(stored)
    carry = [r["portfolio_value"] for r in performance.portfolio_valuation(hold, filled).orderBy("date").collect()]
    exclude = [r["portfolio_value"] for r in
               performance.portfolio_valuation(hold, filled, carry_gaps=False).orderBy("date").collect()]
    assert carry == [200.0, 210.0, 230.0] and exclude == [200.0, 110.0, 230.0]


def test_drawdown_example(spark):
    val = spark.createDataFrame(
        [(1, dt.date(2024, 1, d), v) for d, v in ((1, 100.0), (2, 120.0), (3, 90.0), (4, 130.0))],
        "portfolio_id long, date date, portfolio_value double",
    )
    out = performance.daily_drawdown(val).orderBy("date").collect()
    assert [r["running_peak"] for r in out] == [100.0, 120.0, 120.0, 130.0]
    assert [r["drawdown_pct"] for r in out] == [0.0, 0.0, pytest.approx(-0.25), 0.0]
    worst = performance.max_drawdown(performance.daily_drawdown(val)).collect()[0]
    assert worst["trough_date"] == dt.date(2024, 1, 3) and worst["peak_value"] == 120.0


def test_compounding_and_ranking(spark):
    daily = spark.createDataFrame(
        [(1, dt.date(2024, 1, 2), None), (1, dt.date(2024, 1, 3), 0.1), (1, dt.date(2024, 1, 4), -0.1)],
        "manager_id long, date date, daily_return double",
    )
    q = performance.compound_by_quarter(daily, "manager_id").collect()[0]
    assert q["quarterly_return"] == pytest.approx(-0.01)
    quarterly = spark.createDataFrame(
        [(1, 2024, 1, 0.2), (2, 2024, 1, 0.2), (3, 2024, 1, 0.1), (4, 2024, 1, None)],
        "manager_id long, year int, quarter int, quarterly_return double",
    )
    ranks = {r["manager_id"]: r["rank"] for r in performance.manager_rank(quarterly).collect()}
    assert ranks == {1: 1, 2: 1, 3: 3, 4: None}


def test_salted_join_equals_plain_join(spark):
    from marketlake.operators.skew import salted_join

    # Asset 1 is held by many portfolios, as a benchmark would be.
    many = spark.createDataFrame([(p, 1 if p % 4 else 2, float(p)) for p in range(40)],
                                 "portfolio_id long, asset_id long, quantity double")
    other = spark.createDataFrame([(a, d) for a in (1, 2, 3) for d in range(5)], "asset_id long, day int")
    plain = sorted(map(tuple, many.join(other, "asset_id").select("portfolio_id", "asset_id", "day").collect()))
    salted = sorted(map(tuple, salted_join(many, other, "asset_id", ["portfolio_id"], rows_per_salt=3)
                        .select("portfolio_id", "asset_id", "day").collect()))
    assert salted == plain


def test_a_ticker_with_most_rows_is_classified_by_several_tasks(spark):
    bar = ("2024-01-02", "1", "2", "0.5", "1.5", "100")
    landed = feed(spark, [(f"T{i}" if i % 4 == 0 else "KITE", *bar) for i in range(4000)]).repartition(8)
    assets = spark.createDataFrame([(1, "KITE"), (2, "T0"), (3, "T0")], "asset_id long, ticker string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = quality.classify_rows(landed, assets)
        found = {(r["ticker"], r["bucket"], tuple(sorted(r["_asset_ids"] or []))) for r in rows.collect()}
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {f for f in found if f[1] == "loadable"} == {("KITE", "loadable", (1,)), ("T0", "loadable", (2, 3))}
    assert {f[1:] for f in found if f[0] not in ("KITE", "T0")} == {("unmapped", ())}


def test_sums_per_owner_and_day_are_dealt_by_owner_and_quarter(spark):
    positions = spark.range(60).selectExpr("id % 7 AS portfolio_id", "id % 5 AS asset_id", "double(id) AS quantity")
    filled = spark.range(400).selectExpr("id % 5 AS asset_id", "date_add(date'2024-01-01', int(id / 4)) AS date",
                                         "IF(id % 9 = 0, NULL, double(id)) AS close", "id % 3 = 0 AS is_observed")
    found = performance.portfolio_valuation(positions, filled)
    plain = positions.join(filled, "asset_id").groupBy("portfolio_id", "date").agg(
        F.coalesce(F.sum(F.col("quantity") * F.col("close")), F.lit(0.0)), F.max("is_observed").alias("seen")).filter("seen").drop("seen")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plain.collect()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffles = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(portfolio_id" in line]
    assert any(keys.split(", ")[1].startswith("quarter") for keys in shuffles)
    assert not any(keys.split(", ")[1].startswith("date") for keys in shuffles)


def test_recent_rows_path_equals_full_history(spark):
    series = {t: [100.0 + ((i * 104729 + k) % 53) for i in range(70)] for k, t in enumerate(["A", "B"])}
    bars = closes(spark, series)
    since = dt.date(2024, 2, 15)
    full = returns.price_outliers(bars, chunk_rows=7).filter(F.col("date") >= F.lit(dt.datetime(2024, 2, 15)))
    recent = returns.price_outliers(bars, chunk_rows=7, from_date=since)
    key = ["ticker", "date", "daily_return", "is_outlier"]
    assert sorted(map(tuple, recent.select(*key).collect()), key=str) == sorted(
        map(tuple, full.select(*key).collect()), key=str
    )


def test_new_tickers_are_numbered_in_order_across_partitions(spark):
    assets = spark.createDataFrame([(7, "KNOWN")], "asset_id long, ticker string")
    seen = spark.range(500).selectExpr("concat('T', id % 300) AS ticker").unionByName(assets.select("ticker"))
    found = integrity.assign_keys(seen, assets).filter("is_new").orderBy("ticker").collect()
    assert [r.ticker for r in found] == sorted(f"T{i}" for i in range(300))
    assert [r.asset_id for r in found] == list(range(8, 308))
    assert integrity.assign_keys(seen.limit(0), assets).count() == 1


def test_sector_income_against_gains(spark):
    """Made-up sectors: income and gains, a loss, income only, gains only, no gain at all, and no sector."""
    assets = spark.createDataFrame([(1, "Energy"), (2, "Technology"), (3, "Financials"), (4, "Healthcare"), (5, None), (6, "Entertainment")],
                                   "asset_id long, sector string")
    paid = spark.createDataFrame([(1, 3.0), (1, 4.5), (2, 2.0), (3, 1.0), (5, 99.0), (6, 2.0), (77, 5.0)],
                                 "asset_id long, dividend_amount double")
    gains = spark.createDataFrame([(1, 20.0), (1, 10.0), (2, -8.0), (4, 6.0), (4, None), (5, 50.0), (6, 3.0), (6, -3.0)],
                                  "asset_id long, unrealized_gain_loss double")
    got = {r[0]: tuple(r)[1:] for r in income.sector_dividends_vs_gains(paid, gains, assets).collect()}
    assert got == {"Energy": (7.5, 30.0, 0.25), "Technology": (2.0, -8.0, -0.25), "Financials": (1.0, 0.0, None),
                   "Healthcare": (0.0, 6.0, 0.0), "Entertainment": (2.0, 0.0, None)}


def test_returns_roll_up_from_assets_to_managers(spark):
    """Weights count only where there is a return that day; managers weigh portfolios, or take plain means."""
    day, next_day = dt.date(2024, 5, 6), dt.date(2024, 5, 7)
    asset_returns = spark.createDataFrame([(1, day, 0.04), (2, day, -0.02), (3, day, None), (1, next_day, 0.01)],
                                          "asset_id long, price_date date, daily_return double")
    held = spark.createDataFrame([(1, 1, 30.0), (1, 2, 10.0), (1, 3, 60.0), (2, 2, 5.0)],
                                 "portfolio_id long, asset_id long, weight_pct double")
    portfolios = spark.createDataFrame([(1, 8, 75.0), (2, 8, 25.0)], "portfolio_id long, manager_id long, allocation_pct double")
    own = performance.portfolio_weighted_return(held, asset_returns)
    assert {(r[0], r[1]): r[2] for r in own.collect()} == {
        (1, day): pytest.approx(0.025), (2, day): pytest.approx(-0.02), (1, next_day): pytest.approx(0.01)}
    weighted = {r["date"]: r["daily_return"] for r in performance.manager_daily_returns(own, portfolios).collect()}
    assert weighted == {day: pytest.approx(0.01375), next_day: pytest.approx(0.01)}
    plain = performance.manager_daily_returns_equal_weight(held, asset_returns, portfolios)
    assert {r["date"]: r["daily_return"] for r in plain.collect()} == {day: pytest.approx(-0.005), next_day: pytest.approx(0.01)}


def test_best_managers_keep_ties(spark):
    quarterly = spark.createDataFrame([(m, 2024, 2, r) for m, r in enumerate([0.3, 0.1, 0.3, None, 0.2, 0.1], 1)],
                                      "manager_id long, year int, quarter int, quarterly_return double")
    managers = spark.range(1, 7).selectExpr("id AS manager_id", "concat('Firm ', id) AS firm_name", "'any' AS strategy_type")
    top = performance.top_managers(quarterly, managers, k=4)
    assert sorted((r["rank"], r["firm_name"]) for r in top.collect()) == [
        (1, "Firm 1"), (1, "Firm 3"), (3, "Firm 5"), (4, "Firm 2"), (4, "Firm 6")]
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()
