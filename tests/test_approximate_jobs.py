"""Jobs without exact SQL: approximate quantiles and sketches against brute-force answers."""

from __future__ import annotations

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from marketlake.plans import ingest, portfolio, prices
from marketlake.sources import Tables


def test_return_quantiles_lie_within_one_percent_rank(spark, sf001):
    tables = Tables(spark, sf001)
    returns = portfolio.stored_price_returns(spark, sf001).filter(F.col("daily_return").isNotNull())
    labelled = returns.join(tables.assets().select("asset_id", "asset_class"), "asset_id")
    groups = defaultdict(list)
    for r in labelled.select("asset_class", F.year("price_date").alias("y"), "daily_return").collect():
        groups[(r[0], r[1])].append(r[2])
    result = portfolio.approx_return_quantiles(spark, sf001).collect()
    assert len(result) == 5 * len(groups)
    for row in result:
        values = sorted(groups[(row["asset_class"], row["year"])])
        n = len(values)
        assert row["n"] == n
        lowest = bisect.bisect_left(values, row["return_quantile"]) + 1
        highest = bisect.bisect_right(values, row["return_quantile"])
        assert lowest <= highest, "the quantile must be one of the group's returns"
        target = row["p"] * n
        assert lowest - 0.01 * n <= target + 1 and highest + 0.01 * n >= target - 1


def test_ticker_coverage_estimate_within_five_percent(spark, sf001):
    clean = prices.clean_prices(spark, sf001).filter(F.col("ticker").isNotNull())
    exact = {r[0]: r[1] for r in clean.groupBy(F.to_date("received_at").alias("d"))
             .agg(F.countDistinct("ticker")).collect()}
    for row in ingest.approx_daily_ticker_coverage(spark, sf001).collect():
        assert abs(row["tickers"] - exact[row["received_date"]]) <= 0.05 * exact[row["received_date"]]


def test_split_default_is_one_without_a_ratio(spark, sf0001):
    out = prices.split_default(spark, sf0001)
    assert out.filter(F.col("split_ratio") != 1.0).count() == 0
    assert out.count() == prices.clean_prices(spark, sf0001).count()


def test_split_default_fills_only_missing_ratios(spark):
    from marketlake.operators import cleaning

    bars = spark.createDataFrame([(1, 2.0), (2, None), (3, float("nan"))], "k int, split_ratio double")
    got = {r["k"]: r["split_ratio"] for r in cleaning.split_default(bars).collect()}
    assert got == {1: 2.0, 2: 1.0, 3: 1.0}
