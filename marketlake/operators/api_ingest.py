"""Loading provider bars into a price store, and reconciling them against file-loaded prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import strip_whitespace
from marketlake.operators import mapping, store, validation


def mapped_api_bars(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Provider bars whose trimmed, upper-cased ticker matches an asset exactly, with asset_id."""
    keyed = bars.withColumn("ticker", F.upper(strip_whitespace(F.col("ticker"))))
    return keyed.join(assets.select("ticker", F.col("asset_id").cast("long")), "ticker", "inner")


def unmapped_api_tickers(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Distinct normalised provider tickers with no exactly matching asset."""
    keyed = bars.select(F.upper(strip_whitespace(F.col("ticker"))).alias("ticker")).distinct()
    return keyed.join(assets.select("ticker").distinct(), "ticker", "left_anti")


def invalid_api_bars(bars: DataFrame) -> DataFrame:
    """Provider bars with a close that fail validation, with the rules they break."""
    checked = [*[F.col(c) for c in schemas.PRICE_COLUMNS], F.coalesce(F.col("volume"), F.lit(0.0))]
    return bars.filter(F.col("close").isNotNull() & ~validation.is_valid_bar(*checked)).select(
        "request_id", "ticker", "date", validation.broken_rules(*checked).alias("reasons"))


def api_store_rows(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Kept provider bars as stored rows with lineage (fetched_at, 'api', request_id).

    A bar is kept when it maps to an asset, has a close and passes validation with a missing
    volume counted as 0. Lineage orders bars by fetched_at, then request_id.
    """
    mapped = mapped_api_bars(bars, assets).withColumn("volume", F.coalesce(F.col("volume"), F.lit(0.0)))
    checks = [F.col(c) for c in ("open", "high", "low", "close", "volume")]
    kept = mapped.filter(F.col("close").isNotNull() & validation.is_valid_bar(*checks) & mapping.is_storable())
    return kept.select(
        "asset_id",
        F.col("date").alias("price_date"),
        *[F.col(c).cast("decimal(18,6)").alias(c) for c in schemas.PRICE_COLUMNS],
        F.round("volume").cast("long").alias("volume"),
        F.col("fetched_at").alias("src_received_at"),
        F.lit("api").alias("src_file"),
        F.col("request_id").alias("src_line_no"),
    )


def api_price_table(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """The price table built from provider bars alone: the last kept bar per asset and day."""
    return store.latest_arrivals(api_store_rows(bars, assets))


def api_feed_reconciliation(bars: DataFrame, assets: DataFrame, stored: DataFrame,
                            tolerance: float = 0.01) -> DataFrame:
    """Distinct provider closes that differ from the stored close of the same asset and day by more than ``tolerance``."""
    api = (
        mapped_api_bars(bars.filter(F.col("close").isNotNull()), assets)
        .select("asset_id", "date", F.col("close").alias("api_close"))
        .distinct()
    )
    stored_close = stored.select(
        "asset_id", F.col("price_date").alias("date"), F.col("close").cast("double").alias("stored_close")
    )
    return api.join(stored_close, ["asset_id", "date"], "inner").filter(
        F.abs(F.col("api_close") - F.col("stored_close")) > tolerance
    )
