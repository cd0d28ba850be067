"""Loads that combine sources or complete earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import api_ingest, integrity, mapping, store
from marketlake.plans.ingest import run_price_load
from marketlake.session import new_work_dir
from marketlake.sources import Tables, api


def load_provider_responses(spark: SparkSession, responses: DataFrame, assets: DataFrame, store_path: str,
                            report_dir: str) -> None:
    """Merge provider bars into a store that files feed too; the bar that arrived last wins.

    At the same instant a file's bar wins. Writes ``failed_requests``, ``invalid_provider_bars`` and
    ``unmapped_provider_tickers`` under ``report_dir``.
    """
    api.api_fetch_failures(responses).write.mode("overwrite").parquet(f"{report_dir}/failed_requests")
    bars = api.api_bars(responses)
    api_ingest.invalid_api_bars(bars).write.mode("overwrite").parquet(f"{report_dir}/invalid_provider_bars")
    api_ingest.unmapped_api_tickers(bars, assets).write.mode("overwrite").parquet(f"{report_dir}/unmapped_provider_tickers")
    # No file name sorts before any file name.
    rows = api_ingest.api_store_rows(bars, assets).withColumn("src_file", F.lit(None).cast("string"))
    store.merge_into_store(spark, store_path, rows, later_wins=True)


def all_source_price_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed files and provider responses into one new store; each fills the other's gaps and corrects it."""
    tables = Tables(spark, tables_dir)
    work, assets = new_work_dir(spark, "all-sources"), tables.assets()
    run_price_load(spark, tables.price_feed(), assets, f"{work}/prices", f"{work}/reports")
    load_provider_responses(spark, tables.api_responses(), assets, f"{work}/prices", f"{work}/reports")
    return store.read_store(spark, f"{work}/prices").select(
        *schemas.STORED_PRICE_COLUMNS, F.when(F.col("src_file").isNull(), "provider").otherwise("file").alias("source"))


def backfill_new_assets(spark: SparkSession, skipped_bars: DataFrame, assets: DataFrame, store_path: str,
                        dimension_path: str) -> DataFrame:
    """Give tickers without an asset a new one and load their skipped bars; returns the rows added to the store.

    ``skipped_bars`` are those that loads kept for want of an asset (``skipped_bars`` in their reports), so no feed
    is read again. An empty ticker names no asset. The extended dimension is written to ``dimension_path`` after the
    bars are stored: a run that breaks off can be repeated, and one after it adds nothing.
    """
    extended = integrity.assign_keys(skipped_bars.select("ticker").distinct(), assets)
    extended = extended.filter(~F.col("is_new") | (F.col("ticker") != ""))
    new = extended.filter("is_new")
    rows = store.store_rows(mapping.resolve_asset_ids(skipped_bars, new))
    store.merge_into_store(spark, store_path, rows, later_wins=True)
    integrity.extended_dimension(extended, assets).write.parquet(dimension_path)
    return store.stored_prices(store.read_store(spark, store_path).join(new.select("asset_id"), "asset_id", "left_semi"))


def new_asset_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed, then register the tickers that it skipped and add their history; returns the added rows."""
    tables = Tables(spark, tables_dir)
    work, assets = new_work_dir(spark, "backfill"), tables.assets()
    run_price_load(spark, tables.price_feed(), assets, f"{work}/prices", f"{work}/reports")
    skipped = spark.read.parquet(f"{work}/reports/skipped_bars")
    return backfill_new_assets(spark, skipped, assets, f"{work}/prices", f"{work}/assets")
