"""Incremental price loading: pick up newly landed files and keep the price store current.

Files are either Parquet feed files or headed CSV files as senders deliver them.

The file stream source records in its checkpoint which files it has processed, so a restart picks
up exactly the files that arrived since. Each micro-batch is cleaned, validated and mapped as in the
batch load and merged into the monthly-partitioned store with later-arrival-wins, using the
lineage kept on every stored row. That merge is idempotent and order-independent, so a batch
replayed after a failure, late files and any batch sizes all end in the same store as a one-shot
load. No watermark is used: a correction landing weeks late must still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake import schemas
from marketlake.operators import store
from marketlake.plans import ingest

DEFAULT_FILES_PER_TRIGGER = 1_000
DELIVERED_FILE = "path string, modificationTime timestamp, length long, content binary"


def feed_stream(spark: SparkSession, landing_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Landed feed files (Parquet, feed schema) as a stream of rows."""
    reader = spark.readStream.schema(schemas.PRICE_FEED).option("pathGlobFilter", file_glob)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)


def _report(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write a batch's report; a repeated batch replaces its own."""
    rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def load_batch(spark: SparkSession, batch: DataFrame, batch_id: int, assets: DataFrame,
               store_path: str, report_dir: str) -> None:
    """Clean, validate and map one micro-batch, report its rejects, and merge it into the store."""
    rows, _ = ingest.stage_rows(spark, batch, assets)
    _report(ingest.rejected_rows(rows), batch_id, f"{report_dir}/rejects")
    ingest.merge_loadable(spark, rows, store_path)


def start_incremental_load(spark: SparkSession, landing_dir: str, assets: DataFrame, store_path: str,
                           checkpoint_dir: str, report_dir: str, file_glob: str = "*.parquet",
                           max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
                           available_now: bool = True) -> StreamingQuery:
    """Start the incremental load; with ``available_now`` it stops once the landed files are loaded."""
    stream = feed_stream(spark, landing_dir, file_glob, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: load_batch(spark, batch, batch_id, assets, store_path, report_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def load_delivered_files(spark: SparkSession, paths: list[str], batch_id: int, assets: DataFrame, store_path: str,
                         report_dir: str, dated_by: str | None = None) -> None:
    """Load newly delivered files, each by its own header, and report those that can't be read."""
    feed, failures = ingest.read_file_feed(spark, paths, dated_by=dated_by)
    _report(failures, batch_id, f"{report_dir}/source_failures")
    load_batch(spark, feed, batch_id, assets, store_path, report_dir)


def start_delivery_load(spark: SparkSession, landing_dir: str, assets: DataFrame, store_path: str, checkpoint_dir: str,
                        report_dir: str, dated_by: str | None = None, file_glob: str = "*",
                        max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
                        available_now: bool = True) -> StreamingQuery:
    """Start loading the headed price files that land anywhere below ``landing_dir``.

    The stream carries file paths only, at most ``max_files_per_trigger`` at a time, and its checkpoint knows
    which were taken: a later start opens no file again that an earlier one has loaded. Files are ordered as in
    ``ingest.read_file_feed``, so the store doesn't depend on when they were picked up. Unreadable files are
    listed once, under ``report_dir``.
    """
    landed = spark.readStream.schema(DELIVERED_FILE).format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=file_glob, maxFilesPerTrigger=max_files_per_trigger).load(landing_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        paths = [row["path"] for row in batch.collect()]
        if paths:
            load_delivered_files(spark, paths, batch_id, assets, store_path, report_dir, dated_by)

    writer = landed.select("path").writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def unmapped_tickers_reported(spark: SparkSession, report_dir: str) -> DataFrame:
    """Distinct unmapped tickers over all batches loaded so far."""
    return spark.read.parquet(f"{report_dir}/rejects").filter(F.col("bucket") == "unmapped").select("ticker").distinct()


def stored_table(spark: SparkSession, store_path: str) -> DataFrame:
    return store.stored_prices(store.read_store(spark, store_path))
