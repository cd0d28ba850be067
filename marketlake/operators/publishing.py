"""Tables that are replaced together or not at all.

Every load writes a new version of all tables next to the earlier ones. A version counts once its marker
file exists, which is created last, in one step; readers take the newest version that has one. A load that
fails before leaves what readers see as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """(number, published) of every version below ``root``."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = new_path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted((int(name[1:]), fs.exists(new_path(f"{root}/{name}/{MARKER}"))) for name in names if name[1:].isdigit())


def published_path(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest published version, or None before the first."""
    published = [number for number, done in _versions(spark, root) if done]
    return f"{root}/v{published[-1]}" if published else None


def publish_tables(tables: dict[str, DataFrame], root: str, check: Callable[[dict[str, DataFrame]], None]) -> str:
    """Write the tables as a new version, run ``check`` on what was written, then publish it; its folder.

    A version is one ``<name>.parquet`` per table. ``check`` raises to refuse it. One writer at a time.
    """
    spark = next(iter(tables.values())).sparkSession
    path = f"{root}/v{max((number for number, _ in _versions(spark, root)), default=0) + 1}"
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/{name}.parquet")
    check({name: spark.read.parquet(f"{path}/{name}.parquet") for name in tables})
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{MARKER}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
    return path
