"""Loading landed bars into the stored price table, and the reports a load produces."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import cleaning, mapping, quality, returns, store
from marketlake.plans.prices import valid_bars
from marketlake.session import new_work_dir, shared_dir
from marketlake.sources import Tables
from marketlake.sources.csv_files import LOADED_FILES, new_files, read_price_lines

log = logging.getLogger(__name__)

UTC = _dt.timezone.utc
UPSERT_CUTOFF = _dt.datetime(2025, 1, 1, tzinfo=UTC)
AS_OF_INSTANT = _dt.datetime(2024, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)


SUMMARY_COLUMNS = ["extracted", "after_cleaning", "quarantined", "invalid", "outliers_flagged",
                   "unmapped_tickers", "upserted", "source_failures"]
CLEAN_COLUMNS = schemas.CLEAN_BARS.fieldNames()
LOAD_COLUMNS = [*CLEAN_COLUMNS, *schemas.PRICE_TEXTS.values()]
REJECTED = ["quarantined", "invalid", "unmapped", "oversized"]
VALID = ["unmapped", "undated", "loadable", "oversized"]


class RejectedRowsError(ValueError):
    """A strict load found rejected rows and did not write the store."""


def stage_rows(spark: SparkSession, feed: DataFrame, assets: DataFrame) -> tuple[DataFrame, dict]:
    """Parse and classify landed rows once, into the shared folder; the typed rows and their counts.

    Loadable rows with a number that the store's types can't hold get a bucket of their own, ``oversized``.
    """
    observation = Observation("landed_rows")
    path = f"{new_work_dir(spark, 'landed')}/rows"
    rows = quality.classify_rows(feed, assets).observe(observation, *quality.row_counts())
    oversized = (F.col("bucket") == "loadable") & ~mapping.is_storable()
    rows = rows.withColumn("bucket", F.when(oversized, "oversized").otherwise(F.col("bucket")))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), observation.get


def rejected_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("bucket").isin(*REJECTED)).select(
        "source_file", "line_no", "received_at", "ticker", "date", "bucket")


def merge_loadable(spark: SparkSession, rows: DataFrame, store_path: str) -> None:
    """Merge the loadable ones among classified rows into the store; the last arrival wins."""
    loadable = rows.filter(F.col("bucket") == "loadable").select(*LOAD_COLUMNS, F.explode("_asset_ids").alias("asset_id"))
    store.merge_into_store(spark, store_path, store.store_rows(loadable), later_wins=True)


def run_price_load(spark: SparkSession, feed: DataFrame, assets: DataFrame, store_path: str,
                   report_dir: str, source_failures: int = 0, strict: bool = False) -> DataFrame:
    """The daily batch load: clean, validate, flag outliers, map tickers and upsert into the store.

    Writes, under ``report_dir``: ``rejects`` (quarantined, invalid, unmapped and oversized rows, partitioned
    by bucket), ``skipped_bars`` (whole bars without an asset, which ``backfill_new_assets`` can load later),
    ``unmapped_tickers`` and ``run_summary`` (appended; written also when the load
    fails, with status 'failed' and the counts known by then). Bars are merged into the store at
    ``store_path``, which is created if missing: the last arrival per asset and day wins, earlier
    history stays, and a rerun changes nothing. Returns the stored table.

    With ``strict``, any rejected row stops the load before the store is
    written (the reports and the failed summary are still written).

    The feed is read and parsed once; everything else works on the typed rows.
    """
    counts: dict = {}
    status = "failed"
    try:
        rows, found = stage_rows(spark, feed, assets)
        counts.update(found)
        rejects = rejected_rows(rows)
        rejects.write.mode("overwrite").partitionBy("bucket").parquet(f"{report_dir}/rejects")
        skipped = rows.filter(F.col("bucket") == "unmapped").select(*LOAD_COLUMNS)
        skipped.write.mode("overwrite").parquet(f"{report_dir}/skipped_bars")
        unmapped = spark.read.schema(skipped.schema).parquet(f"{report_dir}/skipped_bars").select("ticker").distinct()
        unmapped.write.mode("overwrite").parquet(f"{report_dir}/unmapped_tickers")
        counts["unmapped_tickers"] = spark.read.schema(unmapped.schema).parquet(f"{report_dir}/unmapped_tickers").count()
        if strict:
            rejected = rejects.count()
            if rejected:
                raise RejectedRowsError(f"{rejected} landed rows were rejected; see {report_dir}/rejects")
        merge_loadable(spark, rows, store_path)
        valid = rows.filter(F.col("bucket").isin(*VALID)).select(*CLEAN_COLUMNS)
        counts["outliers_flagged"] = returns.price_outliers(valid).filter("is_outlier").count()
        status = "succeeded"
    finally:
        try:
            row = [counts.get(c) for c in SUMMARY_COLUMNS[:-1]] + [source_failures]
            summary = spark.createDataFrame([row], ", ".join(f"{c} long" for c in SUMMARY_COLUMNS))
            summary.withColumns({"status": F.lit(status), "finished_at": F.current_timestamp()}).write.mode(
                "append"
            ).parquet(f"{report_dir}/run_summary")
        except Exception:
            log.exception("could not write the run summary")
    return store.stored_prices(store.read_store(spark, store_path))


def read_file_feed(spark: SparkSession, sources: list[str], received_at: str = "1970-01-01 00:00:00",
                   dated_by: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Headed price files as landed rows, and the failed sources.

    Files count as received on the date in their path, where ``dated_by``, a regular expression with a group
    each for year, month and day, finds one, and else at ``received_at``. Among files of one instant the last
    by path wins.
    """
    lines, failures = read_price_lines(spark, sources)
    received = F.lit(received_at).cast("timestamp")
    if dated_by:
        day = F.concat_ws("-", *[F.regexp_extract("file", dated_by, i) for i in (1, 2, 3)])
        received = F.coalesce(day.try_cast("timestamp"), received)
    feed = lines.select(F.col("file").alias("source_file"), "line_no", received.alias("received_at"),
                        *schemas.BAR_TEXT_COLUMNS)
    return feed, failures


def load_price_files(spark: SparkSession, sources: list[str], assets: DataFrame, store_path: str, report_dir: str,
                     received_at: str = "1970-01-01 00:00:00", dated_by: str | None = None,
                     strict: bool = False, loaded_files: str | None = None) -> DataFrame:
    """Load headed price files into the store in one call, and return the stored table.

    ``sources`` are files or folders of files. Sources that can't be read are written to
    ``source_failures`` under ``report_dir`` and counted in the run summary; the others are loaded.
    ``received_at`` and ``dated_by`` order the files, as in ``read_file_feed``.

    ``loaded_files`` is a folder that remembers, from call to call, which files the store has taken. A file listed
    there with the same size and time isn't opened again, so the same folders can be passed every day. Files are
    listed once the store holds them; those that can't be read are tried again next time.
    """
    fresh: list[Row] = []
    if loaded_files:
        known = store.store_exists(spark, loaded_files)
        loaded = spark.read.schema(LOADED_FILES).parquet(loaded_files) if known else spark.createDataFrame([], LOADED_FILES)
        fresh, others = new_files(spark, sources, loaded)
        sources = others + [row["path"] for row in fresh]
    feed, failures = read_file_feed(spark, sources, received_at, dated_by)
    failures.write.mode("overwrite").parquet(f"{report_dir}/source_failures")
    failed = spark.read.schema(failures.schema).parquet(f"{report_dir}/source_failures")
    stored = run_price_load(spark, feed, assets, store_path, report_dir, source_failures=failed.count(), strict=strict)
    if fresh:
        spark.createDataFrame(fresh, LOADED_FILES).join(failed, "path", "left_anti").write.mode("append").parquet(loaded_files)
    return stored


def stored_prices(tables: Tables) -> DataFrame:
    """The store that loading the whole feed produces, materialised once in the shared folder.

    Analytics use the store in several branches of one plan (calendar, prices, returns); Spark
    would otherwise recompute it from the landed feed in each branch. The checkpoint holds one
    row per asset and day, far less than the feed, and cuts the lineage back to the raw files.
    With a price store at hand, that store is read instead, and no landed feed.
    """
    if tables.price_store:
        return store.stored_prices(store.read_store(tables.spark, tables.price_store))
    shared_dir(tables.spark)
    return store.stored_prices(store.price_batch_ingest(tables.price_feed(), tables.assets())).checkpoint(eager=True)


def resolve_asset_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated bars with the asset id of their exactly matching ticker."""
    tables = Tables(spark, tables_dir)
    return mapping.resolve_asset_ids(valid_bars(tables), tables.assets())


def unmapped_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct validated-bar tickers with no asset."""
    tables = Tables(spark, tables_dir)
    return mapping.unmapped_tickers(valid_bars(tables), tables.assets())


def load_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped bars shaped as stored rows, before deduplication."""
    tables = Tables(spark, tables_dir)
    return mapping.load_projection(store.mapped_bars(tables.price_feed(), tables.assets()))


def price_batch_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch load of the whole feed into a new store and return the stored table."""
    tables = Tables(spark, tables_dir)
    work = new_work_dir(spark, "batch-load")
    return run_price_load(spark, tables.price_feed(), tables.assets(), f"{work}/prices", f"{work}/reports")


def upsert_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the bars received before 2025, then upsert the later ones into the stored table in place."""
    tables = Tables(spark, tables_dir)
    feed, assets = tables.price_feed(), tables.assets()
    path = f"{new_work_dir(spark, 'upsert')}/prices"
    earlier = store.price_batch_ingest(feed.filter(F.col("received_at") < UPSERT_CUTOFF), assets, by_part=True)
    store.write_store(earlier, path, dealt=True)
    batch = store.store_rows(store.mapped_bars(feed.filter(F.col("received_at") >= UPSERT_CUTOFF), assets))
    store.merge_into_store(spark, path, batch, later_wins=False)
    return store.stored_prices(store.read_store(spark, path))


def price_store_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table as it stood once everything received up to the end of 2024 was loaded."""
    tables = Tables(spark, tables_dir)
    known = tables.price_feed().filter(F.col("received_at") <= AS_OF_INSTANT)
    return store.stored_prices(store.price_batch_ingest(known, tables.assets()))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of data-quality counts for a batch load of the whole feed."""
    tables = Tables(spark, tables_dir)
    rows, _ = stage_rows(spark, tables.price_feed(), tables.assets())
    valid = rows.filter(F.col("bucket").isin(*VALID)).select(*CLEAN_COLUMNS)
    return quality.run_summary(rows, returns.price_outliers(valid))


def source_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, where its rows went: dropped, quarantined, rejected, unmapped or loadable."""
    tables = Tables(spark, tables_dir)
    return quality.source_quality_report(quality.classify_rows(tables.price_feed(), tables.assets()))


def duplicate_bar_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker-days delivered more than once with disagreeing closes."""
    return quality.duplicate_bar_conflicts(valid_bars(Tables(spark, tables_dir)))


def late_bar_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated bars that arrived more than five days after their trading date."""
    return quality.late_bar_arrivals(valid_bars(Tables(spark, tables_dir)))


def approx_daily_ticker_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct tickers delivered per arrival day."""
    return quality.approx_daily_ticker_coverage(cleaning.clean_prices(Tables(spark, tables_dir).price_feed()))
