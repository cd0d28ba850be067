"""Connected components of a graph given as links, by alternating star operations.

Each pass hooks a node's neighbours to its smallest neighbour; long chains shrink by a factor per
pass. Every pass is written to the shared folder, so lost executors cost one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Hook neighbours to the smallest node around: the smaller ones and the node itself, or the larger ones."""
    if small:
        around = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    else:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    lowest = around.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("low"))
    moved = around.join(lowest, "node")
    if small:
        hooked = moved.select(F.col("near").alias("a"), F.col("low").alias("b")).union(
            lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    else:
        hooked = moved.filter("near > node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    return hooked.filter("a <> b").distinct()


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """(node, component) of every node that has a link; ``component`` is the smallest node reachable.

    ``links`` has two long columns; direction, repeats and links to oneself don't matter.
    """
    spark = links.sparkSession
    first, second = links.columns
    current = links.select(F.col(first).alias("a"), F.col(second).alias("b")).filter("a <> b").distinct()
    state, step = None, 0
    while True:
        current.write.parquet(f"{work_dir}/links-{step}")
        current = spark.read.schema("a long, b long").parquet(f"{work_dir}/links-{step}")
        marks = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if step and tuple(marks) == state:
            break
        state, step = tuple(marks), step + 1
        current = _star(_star(current, small=False), small=True)
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
