"""Data-quality reporting over landed bars: what happened to every row, per file and per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import utc_date
from marketlake.operators import cleaning, validation

BUCKETS = ["no_close", "quarantined", "invalid", "unmapped", "undated", "loadable"]


def classify_rows(feed: DataFrame, assets: DataFrame) -> DataFrame:
    """Every landed row with its typed values and the first bucket that applies to it.

    Buckets, in order: no_close (no close, dropped), quarantined (unparseable text), invalid
    (fails validation), unmapped (NULL ticker or no asset with that exact ticker), undated (no
    date), loadable. ``_asset_ids`` are the assets with the row's ticker, ``_matches`` their number (a
    load sends one record per match). One scan and one join with the asset tickers: a broadcast where
    they are few, else a shuffle.
    """
    trimmed = cleaning.trimmed_fields(feed).withColumns(
        {"_no_close": cleaning.close_missing(), "_absent": cleaning.absent_fields()}
    )
    typed = cleaning.typed_bars(trimmed, keep=("_no_close", "_absent"), price_texts=True)
    typed = typed.withColumn("_bad", cleaning.any_unparsed("_absent")).drop("_absent")
    bars = [F.col(c) for c in ("open", "high", "low", "close", "volume")]
    by_ticker = assets.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_matches"), F.collect_list(F.col("asset_id").cast("long")).alias("_asset_ids"))
    # A ticker may have a tenth of all rows. Spark splits its join over tasks, but not where one side comes
    # straight from a grouping by the same key; dealing out the groups first makes it possible.
    matches = by_ticker.hint("rebalance")
    with_valid = typed.withColumn("_valid", validation.is_valid_bar(*bars)).join(matches, "ticker", "left")
    bucket = (
        F.when(F.col("_no_close"), F.lit("no_close"))
        .when(F.col("_bad"), F.lit("quarantined"))
        .when(~F.col("_valid"), F.lit("invalid"))
        .when(F.col("_matches").isNull(), F.lit("unmapped"))
        .when(F.col("date").isNull(), F.lit("undated"))
        .otherwise(F.lit("loadable"))
    )
    return with_valid.withColumn("bucket", bucket)


def source_quality_report(classified: DataFrame) -> DataFrame:
    """Per landed file: rows, the count in each bucket, and when the file first arrived."""
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col("bucket") == b).alias(b) for b in BUCKETS],
        F.min("received_at").alias("first_received_at"),
    )


def row_counts() -> list:
    """Counts over classified rows that need no distinct values, usable with ``DataFrame.observe``."""
    return [
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(~F.col("_no_close") & ~F.col("_bad")).alias("after_cleaning"),
        F.count_if(F.col("bucket") == "quarantined").alias("quarantined"),
        F.count_if(F.col("bucket") == "invalid").alias("invalid"),
        F.coalesce(
            F.sum(F.when(F.col("bucket").isin("undated", "loadable", "oversized") & F.col("date").isNotNull(),
                         F.col("_matches"))),
            F.lit(0),
        ).cast("long").alias("upserted"),
    ]


def run_counts(classified: DataFrame) -> DataFrame:
    """One row of counts for a load over the classified rows (all but the outlier count)."""
    unmapped_valid = F.col("_valid") & ~F.col("_no_close") & ~F.col("_bad") & F.col("_matches").isNull()
    return classified.agg(
        *row_counts(),
        (
            F.countDistinct(F.when(unmapped_valid, F.col("ticker")))
            + F.coalesce(F.max(F.when(unmapped_valid & F.col("ticker").isNull(), 1).otherwise(0)), F.lit(0))
        ).cast("long").alias("unmapped_tickers"),
    )


def run_summary(classified: DataFrame, outliers: DataFrame, source_failures: int = 0) -> DataFrame:
    """The run's data-quality counts as one row."""
    flagged = outliers.agg(F.count_if("is_outlier").alias("outliers_flagged"))
    counts = run_counts(classified)
    one = F.lit(1)
    return counts.withColumn("_one", one).join(flagged.withColumn("_one", one), "_one").select(
        "extracted", "after_cleaning", "quarantined", "invalid", "outliers_flagged",
        "unmapped_tickers", "upserted", F.lit(source_failures).cast("long").alias("source_failures"),
    )


def duplicate_bar_conflicts(valid: DataFrame) -> DataFrame:
    """Ticker-days delivered more than once whose closes disagree.

    Partial aggregation runs before the shuffle, so a ticker-day delivered many times is
    reduced on the map side.
    """
    return (
        valid.filter(F.col("ticker").isNotNull() & F.col("date").isNotNull())
        .groupBy("ticker", F.to_date("date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.countDistinct("close").alias("distinct_closes"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.countDistinct("source_file").alias("sources"),
        )
        .filter((F.col("deliveries") > 1) & (F.col("distinct_closes") > 1))
    )


def late_bar_arrivals(valid: DataFrame, min_days_late: int = 5) -> DataFrame:
    """Validated bars that landed more than ``min_days_late`` days after their trading date."""
    days_late = F.datediff(utc_date(F.col("received_at")), F.to_date("date"))
    return (
        valid.filter(F.col("date").isNotNull())
        .withColumn("days_late", days_late.cast("int"))
        .filter(F.col("days_late") > min_days_late)
        .select("source_file", "line_no", "ticker", F.to_date("date").alias("date"), "received_at", "days_late")
    )


def approx_daily_ticker_coverage(clean: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per UTC arrival day: exact row count and an approximate distinct-ticker count (HyperLogLog++).

    With a 1% standard error the estimate stays within 5% on every day with overwhelming
    probability, and the sketch keeps memory per group constant however many rows arrive.
    """
    return (
        clean.filter(F.col("ticker").isNotNull())
        .groupBy(utc_date(F.col("received_at")).alias("received_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("ticker", rsd=relative_error).alias("tickers"),
        )
    )
