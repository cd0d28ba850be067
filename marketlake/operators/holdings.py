"""Holdings analytics: current prices, market values, gains, exposures and allocations.

Holdings, assets and the latest-close table are all at most one row per (portfolio, asset) or per
asset, so every join here is between small or medium tables; shares of a total are computed with
a window over already aggregated rows (a bounded number per portfolio).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import safe_divide, share_of_total

UNCLASSIFIED = "Unclassified"


def latest_close(stored: DataFrame) -> DataFrame:
    """Per asset, the close on its latest stored date with a non-NULL close (the current price)."""
    latest = F.max(F.struct("price_date", F.col("close").cast("double").alias("close")))
    return (
        stored.filter(F.col("close").isNotNull())
        .groupBy("asset_id")
        .agg(latest.alias("_l"))
        .select("asset_id", F.col("_l.price_date").alias("price_date"), F.col("_l.close").alias("close"))
    )


def priced_holdings(holdings: DataFrame, latest: DataFrame) -> DataFrame:
    """Each holding row (repeats kept) with quantity and cost as doubles and its current price."""
    prices = latest.select("asset_id", F.col("close").alias("current_price"))
    return holdings.join(prices, "asset_id", "left").select(
        "portfolio_id",
        "asset_id",
        *[c for c in ("weight_pct",) if c in holdings.columns],
        F.col("quantity").cast("double").alias("quantity"),
        F.col("cost_basis").cast("double").alias("cost_basis"),
        "current_price",
    )


def market_value(holdings: DataFrame, latest: DataFrame) -> DataFrame:
    """Each holding valued at its asset's current price; NULL when either factor is NULL."""
    priced = priced_holdings(holdings, latest)
    return priced.select(
        "portfolio_id", "asset_id", "quantity", "current_price",
        (F.col("quantity") * F.col("current_price")).alias("market_value"),
    )


def unrealized_gain_loss(holdings: DataFrame, latest: DataFrame) -> DataFrame:
    """Gain = (price - cost) x quantity; pct = (price - cost) / cost, NULL at zero cost.

    The pct ignores quantity, so it keeps its sign for short positions.
    """
    priced = priced_holdings(holdings, latest)
    move = F.col("current_price") - F.col("cost_basis")
    return priced.select(
        "portfolio_id", "asset_id", "quantity", "cost_basis", "current_price",
        (move * F.col("quantity")).alias("unrealized_gain_loss"),
        safe_divide(move, F.col("cost_basis")).alias("unrealized_gain_loss_pct"),
    )


def unpriced_holdings(holdings: DataFrame, latest: DataFrame) -> DataFrame:
    """Holdings whose asset has no current price, reported apart from gains and values."""
    return holdings.join(latest.select("asset_id"), "asset_id", "left_anti").select(
        "portfolio_id", "asset_id",
        F.col("quantity").cast("double").alias("quantity"),
        F.col("cost_basis").cast("double").alias("cost_basis"),
    )


def attach_asset_attributes(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Adds asset_class and sector by asset_id; an unknown asset gives NULLs. Rows are never dropped."""
    return df.join(assets.select("asset_id", "asset_class", "sector"), "asset_id", "left").select(
        *df.columns, "asset_class", "sector"
    )


def _group_shares(values: DataFrame, owner: str, group: str, group_col) -> DataFrame:
    summed = values.groupBy(owner, group_col.alias(group)).agg(
        F.coalesce(F.sum("market_value"), F.lit(0.0)).alias("market_value")
    )
    return summed.withColumn("_pct", share_of_total(F.col("market_value"), [owner]))


def sector_exposure(values: DataFrame, assets: DataFrame) -> DataFrame:
    """Per portfolio and sector, 100 x sector value / portfolio value (0.0 when the total is 0)."""
    with_sector = attach_asset_attributes(values, assets)
    shares = _group_shares(with_sector, "portfolio_id", "sector",
                           F.coalesce(F.col("sector"), F.lit(UNCLASSIFIED)))
    return shares.select("portfolio_id", "sector", F.col("_pct").alias("sector_pct"))


def asset_allocation(values: DataFrame, assets: DataFrame) -> DataFrame:
    """Per portfolio and asset class: summed market value and its percentage share."""
    with_class = attach_asset_attributes(values, assets)
    shares = _group_shares(with_class, "portfolio_id", "asset_class",
                           F.coalesce(F.col("asset_class"), F.lit(UNCLASSIFIED)))
    return shares.select("portfolio_id", "asset_class", "market_value", F.col("_pct").alias("actual_pct"))


def allocation_drift(allocation: DataFrame, targets: DataFrame) -> DataFrame:
    """Actual minus target percentage per (portfolio, asset class) on either side; a missing side is 0.

    A target sent twice for the same key uses its highest value.
    """
    target = targets.groupBy("portfolio_id", "asset_class").agg(
        F.max(F.col("target_pct").cast("double")).alias("target_pct")
    )
    both = allocation.select("portfolio_id", "asset_class", "actual_pct").join(
        target, ["portfolio_id", "asset_class"], "full"
    )
    actual = F.coalesce(F.col("actual_pct"), F.lit(0.0))
    tgt = F.coalesce(F.col("target_pct"), F.lit(0.0))
    return both.select(
        "portfolio_id", "asset_class", actual.alias("actual_pct"), tgt.alias("target_pct"),
        (actual - tgt).alias("drift_pct"),
    )


def derived_weights(holdings: DataFrame, latest: DataFrame) -> DataFrame:
    """Each holding's weight from its market value, next to the stored weight."""
    priced = priced_holdings(holdings, latest)
    value = F.col("quantity") * F.col("current_price")
    valued = priced.withColumn("market_value", value)
    derived = F.when(F.col("market_value").isNotNull(), share_of_total(F.col("market_value"), ["portfolio_id"]))
    return valued.select(
        "portfolio_id", "asset_id", F.col("weight_pct").cast("double").alias("stored_weight_pct"),
        "market_value", derived.alias("derived_weight_pct"),
    )


def manager_aum(managers: DataFrame, portfolios: DataFrame, values: DataFrame) -> DataFrame:
    """Per manager: number of portfolios, number of holding rows and their summed market value."""
    per_portfolio = values.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("holdings"), F.sum("market_value").alias("market_value")
    )
    per_manager = (
        portfolios.select("portfolio_id", "manager_id")
        .join(per_portfolio, "portfolio_id", "left")
        .groupBy("manager_id")
        .agg(
            F.count(F.lit(1)).alias("portfolios"),
            F.coalesce(F.sum("holdings"), F.lit(0)).cast("long").alias("holdings"),
            F.sum("market_value").alias("market_value"),
        )
    )
    return managers.select("manager_id", "firm_name").join(per_manager, "manager_id", "left").select(
        "manager_id", "firm_name",
        F.coalesce(F.col("portfolios"), F.lit(0)).cast("long").alias("portfolios"),
        F.coalesce(F.col("holdings"), F.lit(0)).cast("long").alias("holdings"),
        F.coalesce(F.col("market_value"), F.lit(0.0)).alias("market_value"),
    )


def manager_sector_exposure(values: DataFrame, portfolios: DataFrame, assets: DataFrame) -> DataFrame:
    """Per manager and sector, 100 x sector value / the manager's total value."""
    owned = values.join(portfolios.select("portfolio_id", "manager_id"), "portfolio_id", "inner")
    with_sector = attach_asset_attributes(owned, assets)
    shares = _group_shares(with_sector, "manager_id", "sector",
                           F.coalesce(F.col("sector"), F.lit(UNCLASSIFIED)))
    return shares.select("manager_id", "sector", F.col("_pct").alias("sector_pct"))
