"""Jobs over holdings, dividends and the stored price table: values, income, allocation, performance.

With ``price_store``, the path of a loaded price store, a job reads that store and no landed feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import holdings as hold
from marketlake.operators import income, performance
from marketlake.plans.ingest import stored_prices
from marketlake.sources import Tables


def _latest(tables: Tables) -> DataFrame:
    return hold.latest_close(stored_prices(tables))


def _values(tables: Tables) -> DataFrame:
    return hold.market_value(tables.holdings(), _latest(tables))


def latest_close(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Most recent stored close per asset: the current price used to value holdings."""
    return _latest(Tables(spark, tables_dir, price_store))


def market_value(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Each holding valued at its asset's current price."""
    return _values(Tables(spark, tables_dir, price_store))


def unrealized_gain_loss(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Unrealised gain or loss of each holding against its average cost."""
    tables = Tables(spark, tables_dir, price_store)
    return hold.unrealized_gain_loss(tables.holdings(), _latest(tables))


def unpriced_holdings(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Holdings that cannot be valued because their asset has no stored price."""
    tables = Tables(spark, tables_dir, price_store)
    return hold.unpriced_holdings(tables.holdings(), _latest(tables))


def attach_asset_attributes(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Holdings with their asset class and sector."""
    tables = Tables(spark, tables_dir, price_store)
    return hold.attach_asset_attributes(tables.holdings(), tables.assets())


def trailing_dividends(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Dividend payments in the year up to the latest payment on record."""
    return income.trailing_dividends(Tables(spark, tables_dir, price_store).dividends())


def sector_dividends_vs_gains(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Per sector, trailing-year dividends against the unrealised gain of current holdings."""
    tables = Tables(spark, tables_dir, price_store)
    gains = hold.unrealized_gain_loss(tables.holdings(), _latest(tables))
    return income.sector_dividends_vs_gains(income.trailing_dividends(tables.dividends()), gains, tables.assets())


def sector_exposure(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Each portfolio's percentage exposure to each sector by market value."""
    tables = Tables(spark, tables_dir, price_store)
    return hold.sector_exposure(_values(tables), tables.assets())


def asset_allocation(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Market value and share of each asset class within each portfolio."""
    tables = Tables(spark, tables_dir, price_store)
    return hold.asset_allocation(_values(tables), tables.assets())


def allocation_drift(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Actual minus target asset-class allocation per portfolio, in percentage points."""
    tables = Tables(spark, tables_dir, price_store)
    return hold.allocation_drift(hold.asset_allocation(_values(tables), tables.assets()), tables.targets())


def derived_weights(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Each holding's weight from market value, next to its stored weight."""
    tables = Tables(spark, tables_dir, price_store)
    return hold.derived_weights(tables.holdings(), _latest(tables))


def manager_aum(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Assets under management per manager."""
    tables = Tables(spark, tables_dir, price_store)
    return hold.manager_aum(tables.managers(), tables.portfolios(), _values(tables))


def manager_sector_exposure(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Each manager's percentage of market value per sector across its portfolios."""
    tables = Tables(spark, tables_dir, price_store)
    return hold.manager_sector_exposure(_values(tables), tables.portfolios(), tables.assets())


def price_forward_fill(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Each asset's last stored close carried across market days without a price."""
    return performance.price_forward_fill(stored_prices(Tables(spark, tables_dir, price_store)))


def _valuation(tables: Tables, carry_gaps: bool = True) -> DataFrame:
    filled = performance.price_forward_fill(stored_prices(tables))
    return performance.portfolio_valuation(tables.holdings(), filled, carry_gaps=carry_gaps)


def portfolio_valuation(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Daily market value of each portfolio, carrying last closes over price gaps."""
    return _valuation(Tables(spark, tables_dir, price_store))


def portfolio_valuation_excluding_gaps(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Daily portfolio value counting only assets priced that day."""
    return _valuation(Tables(spark, tables_dir, price_store), carry_gaps=False)


def daily_drawdown(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Running peak and drawdown of each portfolio's daily value."""
    return performance.daily_drawdown(_valuation(Tables(spark, tables_dir, price_store)))


def max_drawdown(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Worst peak-to-trough decline of each portfolio and when it bottomed."""
    return performance.max_drawdown(performance.daily_drawdown(_valuation(Tables(spark, tables_dir, price_store))))


def _asset_returns(tables: Tables) -> DataFrame:
    return performance.stored_price_returns(stored_prices(tables))


def stored_price_returns(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Daily return of each asset from the stored, deduplicated prices."""
    return _asset_returns(Tables(spark, tables_dir, price_store))


def _portfolio_returns(tables: Tables) -> DataFrame:
    return performance.portfolio_weighted_return(tables.holdings(), _asset_returns(tables))


def portfolio_weighted_return(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Holding-weighted daily return of each portfolio."""
    return _portfolio_returns(Tables(spark, tables_dir, price_store))


def portfolio_quarterly_returns(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Compounded return of each portfolio per calendar quarter."""
    return performance.compound_by_quarter(_portfolio_returns(Tables(spark, tables_dir, price_store)), "portfolio_id")


def _manager_returns(tables: Tables) -> DataFrame:
    return performance.manager_daily_returns(_portfolio_returns(tables), tables.portfolios())


def manager_daily_returns(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Each manager's daily return, portfolio returns weighted by allocation."""
    return _manager_returns(Tables(spark, tables_dir, price_store))


def manager_daily_returns_equal_weight(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Each manager's daily return as a plain mean of its portfolios' plain-mean returns."""
    tables = Tables(spark, tables_dir, price_store)
    return performance.manager_daily_returns_equal_weight(tables.holdings(), _asset_returns(tables), tables.portfolios())


def _quarterly(tables: Tables) -> DataFrame:
    return performance.compound_by_quarter(_manager_returns(tables), "manager_id")


def quarterly_returns(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Compounded manager return per calendar quarter."""
    return _quarterly(Tables(spark, tables_dir, price_store))


def manager_rank(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Managers ranked within each quarter by compounded return."""
    return performance.manager_rank(_quarterly(Tables(spark, tables_dir, price_store)))


def top_managers(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Quarterly leaderboard of the three best managers, ties kept."""
    tables = Tables(spark, tables_dir, price_store)
    return performance.top_managers(_quarterly(tables), tables.managers(), k=3)


def price_coverage_gaps(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Per asset, market days without a stored price between its first and last bar."""
    return performance.price_coverage_gaps(stored_prices(Tables(spark, tables_dir, price_store)))


def approx_return_quantiles(spark: SparkSession, tables_dir: str, price_store: str | None = None) -> DataFrame:
    """Approximate tail and median daily returns per asset class and year."""
    tables = Tables(spark, tables_dir, price_store)
    return performance.approx_return_quantiles(_asset_returns(tables), tables.assets())
