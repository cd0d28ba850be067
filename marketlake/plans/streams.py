"""Streaming jobs run to completion over the feed file in a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import new_work_dir
from marketlake.sources import Tables
from marketlake.streaming import alerts, incremental


def landed_feed(tables: Tables) -> tuple[str, str]:
    """(folder, file names) of the feed, which is one Parquet file or a folder of part files."""
    path = tables.path("price_feed")
    first = tables.spark.read.parquet(path).inputFiles()[0]
    if first.rstrip("/").endswith("/price_feed.parquet"):
        return tables.folder, "price_feed.parquet"
    return path, "*.parquet"


def price_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed feed into a new price store and return the stored table once caught up."""
    tables = Tables(spark, tables_dir)
    work = new_work_dir(spark, "incremental-load")
    landing, names = landed_feed(tables)
    query = incremental.start_incremental_load(
        spark, landing, tables.assets(), f"{work}/prices", f"{work}/checkpoint", f"{work}/reports", file_glob=names
    )
    query.awaitTermination()
    return incremental.stored_table(spark, f"{work}/prices")


def streaming_outlier_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed feed through the alert job and return the standing alerts once caught up."""
    tables = Tables(spark, tables_dir)
    work = new_work_dir(spark, "outlier-alerts")
    landing, names = landed_feed(tables)
    query = alerts.start_outlier_alerts(
        spark, landing, f"{work}/state", f"{work}/checkpoint", file_glob=names
    )
    query.awaitTermination()
    return alerts.standing_alerts(spark, f"{work}/state")
