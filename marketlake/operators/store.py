"""The stored price table: one row per (asset_id, price_date), last arrival wins.

The merge is a pure DataFrame function. Writing it is separate: the store is Parquet partitioned
by month (``price_month`` = yyyymm) and range of asset ids (``asset_range``), files sorted by (asset_id,
price_date). A merge rewrites only the parts a batch touches, using dynamic partition overwrite, so
correcting one asset leaves the rest of its month alone. Each stored row keeps the landed row it came
from (lineage), so an incremental load can apply a bar only when it arrived later than the stored one.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import cleaning, mapping, validation

KEY = ["asset_id", "price_date"]
PARTS = ["price_month", "asset_range"]
# About 200,000 rows a part in a month of trading days. Stores already written depend on it.
ASSETS_PER_RANGE = 10_000
_VALUES = ["open", "high", "low", "close", "volume"]


def mapped_bars(feed: DataFrame, assets: DataFrame) -> DataFrame:
    """Validated bars with their asset id (the rows a load sends to the store)."""
    valid = validation.validate_ohlcv(cleaning.clean_prices(feed, price_texts=True))
    return mapping.resolve_asset_ids(valid, assets)


def store_rows(mapped: DataFrame) -> DataFrame:
    """Dated, mapped bars shaped as stored rows with lineage, before deduplication."""
    return mapping.with_lineage(mapped.filter(F.col("date").isNotNull()))


def latest_arrivals(rows: DataFrame, by_part: bool = False, first: tuple[str, ...] = ()) -> DataFrame:
    """Collapse stored rows with lineage to one per key: the latest arrival wins, NULLs included.

    With ``by_part`` the rows are dealt by their part of the store and keep its columns. A part is then in one task,
    sorted by key, so that it can be written without another shuffle. Columns named by ``first`` count before arrival.
    """
    packed = F.struct(*first, *schemas.LINEAGE_COLUMNS, *_VALUES)
    dealt, keys = (with_parts(rows).repartition(*PARTS), [*PARTS, *KEY]) if by_part else (rows, KEY)
    return dealt.groupBy(*keys).agg(F.max(packed).alias("_last")).select(
        *keys, *[F.col(f"_last.{c}").alias(c) for c in _VALUES + schemas.LINEAGE_COLUMNS]
    )


def price_batch_ingest(feed: DataFrame, assets: DataFrame, by_part: bool = False) -> DataFrame:
    """The stored price table after loading ``feed`` into an empty store (with lineage columns)."""
    return latest_arrivals(store_rows(mapped_bars(feed, assets)), by_part)


def stored_prices(store: DataFrame) -> DataFrame:
    """The reader's view of the store: its seven public columns."""
    return store.select(*schemas.STORED_PRICE_COLUMNS)


def merge_later_wins(target: DataFrame, batch: DataFrame, by_part: bool = False) -> DataFrame:
    """Merge stored rows with lineage: per key the row that arrived latest wins, whichever side.

    Merging a batch twice, or merging batches in any order, gives the same table.
    """
    cols = schemas.STORED_PRICE_COLUMNS + schemas.LINEAGE_COLUMNS
    return latest_arrivals(target.select(*cols).unionByName(batch.select(*cols)), by_part)


def merge_batch_wins(target: DataFrame, batch: DataFrame, by_part: bool = False) -> DataFrame:
    """Upsert: the batch's last version of a key replaces the target row, NULLs included.

    Target keys absent from the batch stay as they were; new keys are added. Idempotent.
    """
    cols = schemas.STORED_PRICE_COLUMNS + schemas.LINEAGE_COLUMNS
    kept, new = (rows.select(*cols, F.lit(wins).alias("_wins")) for rows, wins in ((target, False), (batch, True)))
    return latest_arrivals(kept.unionByName(new), by_part, first=("_wins",))


# ---------------------------------------------------------------- writing the store


def with_parts(store: DataFrame) -> DataFrame:
    """Stored rows with the month and asset range that name their part of the store."""
    return store.withColumns({
        "price_month": (F.year("price_date") * 100 + F.month("price_date")).cast("int"),
        "asset_range": F.floor(F.col("asset_id") / ASSETS_PER_RANGE).cast("int"),
    })


def write_store(store: DataFrame, path: str, parts_only: bool = False, dealt: bool = False) -> None:
    """Write stored rows partitioned by month and asset range; with ``parts_only`` replace just the parts present.

    A part, which is bounded in size, is written by one task as one file, sorted by (asset_id, price_date).
    Rows that are ``dealt`` by part already, as ``latest_arrivals`` can do, are not shuffled again.
    """
    out = store if dealt else with_parts(store).repartition(*PARTS)
    writer = (
        out.select(*schemas.PRICE_STORE.fieldNames())
        .sortWithinPartitions(*PARTS, *KEY)
        .write.mode("overwrite")
        .partitionBy(*PARTS)
    )
    if parts_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with lineage (and its partition columns); empty where nothing was stored yet."""
    if not store_exists(spark, path):
        return spark.createDataFrame([], schemas.PRICE_STORE)
    return spark.read.schema(schemas.PRICE_STORE).parquet(path)


def store_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def merge_into_store(spark: SparkSession, path: str, batch: DataFrame, later_wins: bool) -> int:
    """Merge a batch of stored rows (with lineage) into the store at ``path``, in place.

    Only the parts the batch touches are read and rewritten. Rows are shuffled once, by part, and go from there
    to the files. Spark puts the new files in place when all of them are written, so the old ones can be read until
    then, also by a task that has to run again. Returns the number of parts written.
    """
    parts = [tuple(r) for r in with_parts(batch).select(*PARTS).distinct().collect()]
    if parts and store_exists(spark, path):
        merge = merge_later_wins if later_wins else merge_batch_wins
        target = read_store(spark, path).filter(_in_parts(parts))
        write_store(merge(target, batch, by_part=True), path, parts_only=True, dealt=True)
    elif parts:
        write_store(latest_arrivals(batch, by_part=True), path, dealt=True)
    return len(parts)


def _in_parts(parts: list[tuple[int, int]]) -> Column:
    """Whether a stored row lies in one of the parts, on partition columns alone, so that no other part is read."""
    ranges: dict[int, list[int]] = {}
    for month, assets in sorted(parts):
        ranges.setdefault(month, []).append(assets)
    months: dict[tuple[int, ...], list[int]] = {}
    for month, assets in ranges.items():
        months.setdefault(tuple(assets), []).append(month)
    return reduce(or_, [F.col("price_month").isin(m) & F.col("asset_range").isin(*a) for a, m in months.items()])
