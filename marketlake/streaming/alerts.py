"""Continuously maintained outlier alerts over a stream of landed bars.

A bar's flag depends on the 20 rows before it in its ticker series, and a late bar takes its place
by date, changing the flags of rows after it. The job therefore keeps every validated bar received
so far (the history, partitioned by bar month and micro-batch) and how many each ticker has per month.

For each micro-batch, a ticker's flags are recomputed from its own earliest new bar on. The counts tell
in which month the 20 rows before that bar begin, so only months that hold bars of changed tickers from
there on are read: a late bar of one ticker costs nothing for the others. Undated bars sort last and
are recomputed with every change to their ticker. All other alerts stay as they are. Replaying a batch
rewrites the same partitions and the same alerts, so restarts are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators import cleaning, returns, validation
from marketlake.streaming.incremental import DEFAULT_FILES_PER_TRIGGER, feed_stream

DEFAULT_BUCKETS = 16
UNDATED = 999_999  # the month of bars without a date, after all others
ALERT_COLUMNS = ["source_file", "line_no", "ticker", "date", "close", "daily_return"]


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("ticker")), F.lit(buckets)).cast("int")


def _month(date: str):
    """The date's month as a number such as 202607."""
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(UNDATED))


def series_to_refresh(counts: DataFrame, valid: DataFrame) -> DataFrame:
    """(series, since, read_from) per ticker in ``valid``: its earliest new date, and the month its context begins.

    ``counts`` has the rows per ticker and bar_month received so far. ``since`` is NULL where all new
    bars are undated.
    """
    changed = valid.groupBy(F.col("ticker").alias("series")).agg(F.min("date").alias("since"))
    changed = changed.withColumn("since_month", _month("since"))
    older = counts.join(changed, F.col("ticker").eqNullSafe(F.col("series")) & (F.col("bar_month") < F.col("since_month")))
    months = older.groupBy("ticker", "bar_month").agg(F.sum("n").alias("n"))
    latest_first = Window.partitionBy("ticker").orderBy(F.col("bar_month").desc())
    enough = F.col("rows_since") >= returns.OUTLIER_FRAME_ROWS
    begins = months.withColumn("rows_since", F.sum("n").over(latest_first)).groupBy("ticker").agg(
        F.coalesce(F.max(F.when(enough, F.col("bar_month"))), F.min("bar_month")).alias("begin"))
    return changed.join(begins, F.col("series").eqNullSafe(F.col("ticker")), "left").select(
        "series", "since", F.coalesce("begin", "since_month").alias("read_from"))


def refresh_alerts(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str,
                   buckets: int = DEFAULT_BUCKETS) -> None:
    """Add one micro-batch to the history and recompute the alerts that its bars can change."""
    valid = validation.validate_ohlcv(cleaning.clean_prices(batch)).withColumn("bar_month", _month("date"))
    valid = valid.withColumn("batch_id", F.lit(batch_id)).persist()
    try:
        touched = sorted(r[0] for r in valid.select(_bucket(buckets)).distinct().collect())
        if touched:
            _add_history(valid, state_dir)
            counts = spark.read.parquet(f"{state_dir}/counts")
            _replace_alerts(spark, series_to_refresh(counts, valid), counts, touched, state_dir, buckets)
    finally:
        valid.unpersist()


def _add_history(valid: DataFrame, state_dir: str) -> None:
    (
        valid.repartitionByRange("bar_month", "ticker", "date")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("bar_month", "batch_id").parquet(f"{state_dir}/history")
    )
    (
        valid.groupBy("ticker", "bar_month", "batch_id").agg(F.count("*").alias("n"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(f"{state_dir}/counts")
    )


def _replace_alerts(spark: SparkSession, series: DataFrame, counts: DataFrame, touched: list[int], state_dir: str,
                    buckets: int) -> None:
    series = F.broadcast(series)  # a short row per ticker, so that the history stays where it is read
    in_reach = F.col("ticker").eqNullSafe(F.col("series")) & (F.col("bar_month") >= F.col("read_from"))
    months = [r[0] for r in counts.join(series, in_reach).select("bar_month").distinct().collect()]
    history = spark.read.parquet(f"{state_dir}/history").filter(F.col("bar_month").isin(months))
    context = history.join(series, in_reach).drop("series", "read_from", "bar_month", "batch_id")
    changed = F.col("date").isNull() | (F.col("date") >= F.col("since"))
    flagged = returns.abnormal_price_moves(returns.price_outliers(context).filter(changed))
    if _has_alerts(spark, state_dir):
        standing = standing_alerts(spark, state_dir, with_bucket=True).filter(F.col("series_bucket").isin(touched))
        kept = standing.join(series, F.col("ticker").eqNullSafe(F.col("series")) & changed, "left_anti")
        flagged = flagged.unionByName(kept.drop("series_bucket"))
    alerts = flagged.withColumn("series_bucket", _bucket(buckets)).withColumn("standing", F.lit(True))
    # One placeholder per touched bucket makes the overwrite replace buckets whose alerts all lapsed.
    schema = T.StructType([T.StructField("series_bucket", T.IntegerType())])
    placeholders = spark.createDataFrame([(b,) for b in touched], schema).select(
        *[F.lit(None).cast(t).alias(c) for c, t in
          zip(ALERT_COLUMNS, ["string", "bigint", "string", "timestamp_ntz", "double", "double"])],
        "series_bucket", F.lit(False).alias("standing"),
    )
    (
        alerts.unionByName(placeholders).checkpoint(eager=True)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("series_bucket").parquet(f"{state_dir}/alerts")
    )


def start_outlier_alerts(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                         file_glob: str = "*.parquet", max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
                         available_now: bool = True, buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Start maintaining alerts under ``state_dir``; with ``available_now`` stop when caught up."""
    stream = feed_stream(spark, landing_dir, file_glob, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: refresh_alerts(spark, batch, batch_id, state_dir, buckets)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _has_alerts(spark: SparkSession, state_dir: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state_dir}/alerts")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def standing_alerts(spark: SparkSession, state_dir: str, with_bucket: bool = False) -> DataFrame:
    """The alerts that currently hold; none before the first batch with bars."""
    if not _has_alerts(spark, state_dir):
        kinds = ["string", "bigint", "string", "timestamp_ntz", "double", "double"]
        columns = [f"{c} {t}" for c, t in zip(ALERT_COLUMNS, kinds)] + ["series_bucket int"] * with_bucket
        return spark.createDataFrame([], ", ".join(columns))
    alerts = spark.read.parquet(f"{state_dir}/alerts").filter("standing")
    return alerts.select(*ALERT_COLUMNS, *(["series_bucket"] if with_bucket else []))
