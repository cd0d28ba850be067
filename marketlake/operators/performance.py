"""Valuation, drawdown and return analytics on the stored price table.

Stored prices hold one row per asset and market day, so per-asset and per-portfolio windows are
bounded by the calendar (a few thousand days), not by the data volume. The market calendar is
the set of distinct stored dates; it is numbered once and broadcast, which is safe because it
cannot outgrow the number of days in the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import finite_or_null
from marketlake.operators.skew import join_by_day

QUANTILE_PROBABILITIES = [0.01, 0.05, 0.5, 0.95, 0.99]


def market_calendar(stored: DataFrame) -> DataFrame:
    """Distinct stored dates numbered 0, 1, 2, ... in order (``day_idx``)."""
    dates = stored.select(F.col("price_date").alias("date")).distinct()
    return dates.withColumn("day_idx", F.row_number().over(Window.orderBy("date")) - 1)


def price_forward_fill(stored: DataFrame) -> DataFrame:
    """One row per asset and market day from the asset's first stored date to the last market day.

    close is the asset's close on its latest stored date on or before the day; is_observed marks
    days with a stored row. Built by expanding each stored row over the days until the asset's
    next stored row, so no asset x calendar grid is joined.
    """
    calendar = F.broadcast(market_calendar(stored))
    last_idx = calendar.select(F.max("day_idx")).scalar()
    rows = stored.select("asset_id", F.col("price_date").alias("date"), F.col("close").cast("double").alias("close"))
    indexed = rows.join(calendar, "date", "inner")
    next_idx = F.lead("day_idx").over(Window.partitionBy("asset_id").orderBy("day_idx"))
    spans = indexed.withColumn("_until", F.coalesce(next_idx - 1, last_idx))
    filled = spans.select(
        "asset_id", "close",
        F.explode(F.sequence(F.col("day_idx"), F.col("_until"))).alias("fill_idx"),
        F.col("day_idx").alias("_obs_idx"),
    )
    return filled.join(calendar.withColumnRenamed("day_idx", "fill_idx"), "fill_idx", "inner").select(
        "asset_id", "date", "close", (F.col("fill_idx") == F.col("_obs_idx")).alias("is_observed")
    )


def _position_sizes(holdings: DataFrame) -> DataFrame:
    """Holdings summed per (portfolio, asset): repeated rows add up, NULL quantities add nothing."""
    return holdings.groupBy("portfolio_id", "asset_id").agg(
        F.sum(F.col("quantity").cast("double")).alias("quantity")
    )


def portfolio_valuation(holdings: DataFrame, filled: DataFrame, carry_gaps: bool = True) -> DataFrame:
    """Daily value per portfolio: sum of quantity x close over its holdings (static holdings).

    A (portfolio, day) appears when some holding's asset is observed that day. With
    ``carry_gaps`` an asset's last close counts on days it has no price; otherwise only observed
    closes count. The holdings-to-prices join is salted for widely held assets.
    """
    positions = _position_sizes(holdings)
    joined = join_by_day(positions, filled, "asset_id", "portfolio_id")
    contribution = F.col("quantity") * F.col("close")
    if not carry_gaps:
        contribution = F.when(F.col("is_observed"), contribution)
    return (
        joined.groupBy("portfolio_id", "quarter", "date")
        .agg(F.sum(contribution).alias("_value"), F.max("is_observed").alias("_observed"))
        .filter("_observed")
        .select("portfolio_id", "date", F.coalesce(F.col("_value"), F.lit(0.0)).alias("portfolio_value"))
    )


def daily_drawdown(valuation: DataFrame) -> DataFrame:
    """Running peak of each portfolio's value and the fractional drawdown from it."""
    running = Window.partitionBy("portfolio_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("portfolio_value").over(running)
    with_peak = valuation.withColumn("running_peak", peak)
    return with_peak.withColumn(
        "drawdown_pct",
        finite_or_null(F.try_divide(F.col("portfolio_value") - F.col("running_peak"), F.col("running_peak"))),
    )


def max_drawdown(drawdowns: DataFrame) -> DataFrame:
    """Per portfolio the worst drawdown, the earliest day it occurred, and the peak and value then."""
    worst = F.min(F.struct("drawdown_pct", "date", "running_peak", "portfolio_value"))
    return (
        drawdowns.filter(F.col("drawdown_pct").isNotNull())
        .groupBy("portfolio_id")
        .agg(worst.alias("_w"))
        .select(
            "portfolio_id",
            F.col("_w.drawdown_pct").alias("max_drawdown_pct"),
            F.col("_w.date").alias("trough_date"),
            F.col("_w.running_peak").alias("peak_value"),
            F.col("_w.portfolio_value").alias("trough_value"),
        )
    )


def stored_price_returns(stored: DataFrame) -> DataFrame:
    """close / close of the asset's previous stored date - 1; NULL on the first date or a zero close."""
    w = Window.partitionBy("asset_id").orderBy("price_date")
    close = F.col("close").cast("double")
    return stored.select("asset_id", "price_date", close.alias("close")).withColumn(
        "daily_return", finite_or_null(F.try_divide(F.col("close"), F.lag("close").over(w)) - 1)
    )


def portfolio_weighted_return(holdings: DataFrame, asset_returns: DataFrame) -> DataFrame:
    """sum(weight x return) / sum(weight) per portfolio and day over holdings with a return that day."""
    weights = holdings.groupBy("portfolio_id", "asset_id").agg(
        F.sum(F.col("weight_pct").cast("double")).alias("_w")
    )
    returns = asset_returns.filter(F.col("daily_return").isNotNull()).select(
        "asset_id", F.col("price_date").alias("date"), "daily_return"
    )
    joined = join_by_day(weights, returns, "asset_id", "portfolio_id")
    return joined.groupBy("portfolio_id", "quarter", "date").agg(
        F.try_divide(F.sum(F.col("_w") * F.col("daily_return")), F.sum("_w")).alias("daily_return")
    ).drop("quarter")


def manager_daily_returns(portfolio_returns: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Allocation-weighted mean of a manager's portfolio returns per day."""
    alloc = portfolios.select("portfolio_id", "manager_id", F.col("allocation_pct").cast("double").alias("_a"))
    joined = portfolio_returns.filter(F.col("daily_return").isNotNull()).join(alloc, "portfolio_id", "inner")
    return joined.groupBy("manager_id", "date").agg(
        F.try_divide(F.sum(F.col("_a") * F.col("daily_return")), F.sum("_a")).alias("daily_return")
    )


def manager_daily_returns_equal_weight(holdings: DataFrame, asset_returns: DataFrame,
                                       portfolios: DataFrame) -> DataFrame:
    """Plain mean of holding returns per portfolio and day, then plain mean per manager."""
    counts = holdings.groupBy("portfolio_id", "asset_id").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    returns = asset_returns.filter(F.col("daily_return").isNotNull()).select(
        "asset_id", F.col("price_date").alias("date"), "daily_return"
    )
    joined = join_by_day(counts, returns, "asset_id", "portfolio_id")
    per_portfolio = joined.groupBy("portfolio_id", "quarter", "date").agg(
        (F.sum(F.col("_n") * F.col("daily_return")) / F.sum("_n")).alias("daily_return")
    )
    return (
        per_portfolio.join(portfolios.select("portfolio_id", "manager_id"), "portfolio_id", "inner")
        .groupBy("manager_id", "date")
        .agg(F.avg("daily_return").alias("daily_return"))
    )


def compound_by_quarter(daily: DataFrame, owner: str) -> DataFrame:
    """Product of (1 + daily return) - 1 per owner and calendar quarter; a NULL day counts as 0%."""
    return daily.groupBy(
        owner, F.year("date").alias("year"), F.quarter("date").alias("quarter")
    ).agg((F.product(1 + F.coalesce(F.col("daily_return"), F.lit(0.0))) - 1).alias("quarterly_return"))


def manager_rank(quarterly: DataFrame, decimals: int = 10) -> DataFrame:
    """Rank within each quarter, best first; equal (rounded) returns share the lowest rank.

    A NULL return gets a NULL rank and is not counted. The window holds one quarter's managers.
    """
    rounded = F.round("quarterly_return", decimals)
    w = Window.partitionBy("year", "quarter", F.col("quarterly_return").isNull()).orderBy(rounded.desc())
    return quarterly.withColumn(
        "rank", F.when(F.col("quarterly_return").isNotNull(), F.rank().over(w)).cast("int")
    )


def top_managers(quarterly: DataFrame, managers: DataFrame, k: int = 3, decimals: int = 10) -> DataFrame:
    """The managers ranked k or better in each quarter, ties kept, with firm name and strategy.

    Ranks are those of ``manager_rank``. Managers without a return are left out first, so that Spark keeps
    only the best k of each quarter while it sorts.
    """
    best_first = Window.partitionBy("year", "quarter").orderBy(F.round("quarterly_return", decimals).desc())
    return (
        quarterly.filter(F.col("quarterly_return").isNotNull())
        .withColumn("rank", F.rank().over(best_first))
        .filter(F.col("rank") <= k)
        .join(managers.select("manager_id", "firm_name", "strategy_type"), "manager_id", "inner")
        .select("year", "quarter", "rank", "manager_id", "firm_name", "strategy_type", "quarterly_return")
    )


def price_coverage_gaps(stored: DataFrame) -> DataFrame:
    """Per asset: first and last stored date, stored days, and market days missing in between."""
    calendar = F.broadcast(market_calendar(stored))
    indexed = stored.select("asset_id", F.col("price_date").alias("date")).join(calendar, "date", "inner")
    return indexed.groupBy("asset_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("observed"),
        (F.max("day_idx") - F.min("day_idx") + 1 - F.count(F.lit(1))).cast("long").alias("missing"),
    )


def approx_return_quantiles(asset_returns: DataFrame, assets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1/5/50/95/99% daily-return quantiles per asset class and year.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most 1/accuracy of the
    group size), merged across partitions, so a large class-year never lands on one task.
    """
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBABILITIES])
    grouped = (
        asset_returns.filter(F.col("daily_return").isNotNull())
        .join(assets.select("asset_id", "asset_class"), "asset_id", "inner")
        .groupBy("asset_class", F.year("price_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("daily_return", probs, accuracy).alias("_q"),
        )
    )
    return grouped.select(
        "asset_class", "year", F.explode(F.arrays_zip(probs.alias("p"), F.col("_q").alias("q"))).alias("_pq"), "n"
    ).select("asset_class", "year", F.col("_pq.p").alias("p"), "n", F.col("_pq.q").alias("return_quantile"))
