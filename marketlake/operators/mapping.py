"""Resolving bar tickers to stored asset ids, and shaping bars for the price store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import schemas


def resolve_asset_ids(bars: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds asset_id by exact ticker match; bars without a match (or a NULL ticker) are dropped.

    The asset dimension is small, so Spark broadcasts it (its size is checked by the planner and
    again at run time by adaptive execution) and the bars are not shuffled.
    """
    joined = bars.join(lookup.select("ticker", F.col("asset_id").cast("long")), "ticker", "inner")
    return joined.select(*bars.columns, "asset_id")


def unmapped_tickers(bars: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct bar tickers with no exactly matching asset; a NULL ticker is listed once."""
    return (
        bars.select("ticker")
        .distinct()
        .join(lookup.select("ticker").distinct(), "ticker", "left_anti")
    )


def is_storable() -> Column:
    """Whether the price store's column types can hold the bar's prices and volume."""
    # decimal(18,6) has twelve digits before the point. Comparing is much faster than casting to see if it works.
    prices = [F.col(c).isNull() | (F.abs(c) < 1e12) for c in schemas.PRICE_COLUMNS]
    volume = F.col("volume").isNull() | F.round("volume").try_cast("long").isNotNull()
    return reduce(lambda a, b: a & b, prices, volume)


def _stored_values(mapped: DataFrame) -> list[Column]:
    # Text gives the exact decimal; a double holds only 15 of its digits.
    exact = {c: text if text in mapped.columns else c for c, text in schemas.PRICE_TEXTS.items()}
    return [
        F.col("asset_id").cast("long"),
        F.to_date("date").alias("price_date"),
        *[F.col(exact[c]).try_cast("decimal(18,6)").alias(c) for c in schemas.PRICE_COLUMNS],
        F.round("volume").try_cast("long").alias("volume"),
    ]


def load_projection(mapped: DataFrame) -> DataFrame:
    """Mapped bars as stored rows: calendar date, decimal(18,6) prices, whole-number volume.

    Bars with a number that the stored types can't hold are left out; ``is_storable`` finds them.

    Prices come from the landed text where the bars carry it. Casting to a decimal rounds half away from
    zero, as does ``round``.
    """
    return mapped.filter(is_storable()).select(*_stored_values(mapped))


def with_lineage(mapped: DataFrame) -> DataFrame:
    """``load_projection`` plus the landed row each stored value came from."""
    return mapped.filter(is_storable()).select(
        *_stored_values(mapped),
        F.col("received_at").alias("src_received_at"),
        F.col("source_file").alias("src_file"),
        F.col("line_no").alias("src_line_no"),
    )
