"""Readers for the platform's tables, stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.session import use_utc


class Tables:
    """Lazy access to the tables under one folder (``<folder>/<name>.parquet``).

    ``price_store`` names a price store that a load has written; jobs on stored prices then read it
    instead of deriving the prices from the landed feed.
    """

    def __init__(self, spark: SparkSession, folder: str, price_store: str | None = None):
        use_utc(spark)
        self.price_store = price_store
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def price_feed(self) -> DataFrame:
        """Landed bars with a fixed schema: the seven bar fields stay text, nothing is inferred."""
        return self.spark.read.schema(schemas.PRICE_FEED).parquet(self.path("price_feed"))

    def api_responses(self) -> DataFrame:
        return self.spark.read.schema(schemas.API_RESPONSES).parquet(self.path("api_responses"))

    def assets(self) -> DataFrame:
        return self.spark.read.schema(schemas.ASSETS).parquet(self.path("assets"))

    def managers(self) -> DataFrame:
        return self.read("managers")

    def portfolios(self) -> DataFrame:
        return self.read("portfolios")

    def holdings(self) -> DataFrame:
        return self.read("portfolio_holdings")

    def dividends(self) -> DataFrame:
        return self.read("dividends")

    def targets(self) -> DataFrame:
        return self.read("portfolio_targets")

    def holding_changes(self) -> DataFrame:
        return self.read("holding_changes")

    def splits(self) -> DataFrame:
        return self.read("stock_splits")


def raw_bar_scan(feed: DataFrame) -> DataFrame:
    """Landed bars exactly as delivered: landing metadata plus the seven text fields."""
    return feed.select("source_file", "line_no", "received_at", *schemas.BAR_TEXT_COLUMNS)


def ticker_lookup(assets: DataFrame) -> DataFrame:
    """The ticker-to-asset dimension, tickers exactly as stored (not trimmed or case-folded)."""
    return assets.select(F.col("asset_id").cast("long"), "ticker")
