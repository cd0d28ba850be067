"""Exact top-k search by inner product with ball trees and branch and bound.

Every shard of the vectors gets a ball tree. No vector in a ball can score more against a query than
the query's product with the centre plus its length times the radius. A search opens balls in order
of that bound and stops at the first that can't reach the query's current k-th score. Queries first
search the shard they are sent to; the k-th scores found there are shared with all other shards,
which then prune from the start.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.batches import single_rows

LEAF = 64
SHARD_VECTORS = 16_384
QUERY_BLOCK = 4_096
QUANTUM = 256
NO_FLOOR = -(1 << 63)
# Beyond this length products may leave the range of exact integers in 64-bit floats.
EXACT = float(1 << 53)


class BallTree:
    """A ball tree over integer vectors; ties in score go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        self.integers = vectors[order]
        self.exact = bool(np.square(self.vectors).sum(axis=1).max(initial=0) < EXACT)
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: list[tuple[int, int] | None] = []
        self.members: list[np.ndarray | None] = []
        if len(ids):
            self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> None:
        stack = [(rows, None)]
        while stack:
            rows, parent = stack.pop()
            points = self.vectors[rows]
            centre = points.mean(axis=0)
            distance = np.sqrt(np.square(points - centre).sum(axis=1))
            at = len(self.radii)
            self.centres.append(centre)
            self.radii.append(float(distance.max()))
            self.children.append(None)
            self.members.append(None)
            if parent is not None:
                left = self.children[parent]
                self.children[parent] = (at,) if left is None else (*left, at)
            if len(rows) <= LEAF or self.radii[at] == 0:
                self.members[at] = np.sort(rows)
                continue
            far = points[distance.argmax()]
            other = points[np.square(points - far).sum(axis=1).argmax()]
            side = points @ (other - far)
            split = np.argsort(side, kind="stable")
            half = len(rows) // 2
            stack += [(rows[split[:half]], at), (rows[split[half:]], at)]

    def search(self, query_id: int, query: np.ndarray, k: int, floor: int | None) -> list[tuple[int, int]]:
        """The best k (score, id) that reach ``floor``, the query's own id left out."""
        if not self.radii:
            return []
        q = query.astype(np.float64)
        length = float(np.sqrt(q @ q))
        margin = 1e-9 * length * (1 + abs(self.radii[0]) + float(np.abs(self.centres[0]).sum()))
        bound = lambda node: float(self.centres[node] @ q) + length * self.radii[node] + margin
        open_nodes = [(-bound(0), 0)]
        best: list[tuple[int, int]] = []  # a heap of (score, -id), the worst first
        exact = self.exact and length * length < EXACT
        while open_nodes:
            top, node = heapq.heappop(open_nodes)
            limit = best[0][0] if len(best) == k else floor
            if limit is not None and -top < limit:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(open_nodes, (-bound(child), child))
                continue
            rows = self.members[node]
            rows = rows[self.ids[rows] != query_id]
            scores = (self.vectors[rows] @ q).astype(np.int64) if exact else self.integers[rows] @ query
            # Rows are in id order, so a stable sort leaves ties to the smaller id.
            for row in np.argsort(-scores, kind="stable")[:k]:
                found = (int(scores[row]), -int(self.ids[rows[row]]))
                if floor is not None and found[0] < floor:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return [(score, -row) for score, row in sorted(best, reverse=True)]


def quantised(vectors: DataFrame, id_column: str, vector_column: str, quantum: int) -> DataFrame:
    """(id, vector) with each component turned into floor(quantum * x); unusable vectors are left out."""
    value = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    # With null or non-finite components the check is null or false.
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.filter(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & usable).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(value, lambda x: F.floor(x * quantum).cast("long")).alias("vector"))


def _matrix(vectors: list[list[int]], width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in enumerate(vectors):
        out[row, :len(v)] = v
    return out


def top_k(vectors: DataFrame, queries: DataFrame, work_dir: str, k: int = 5, quantum: int = QUANTUM,
          id_column: str = "vec_id", vector_column: str = "embedding",
          shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """(query_id, rank, id, score): each query's k best rows by integer inner product, ties to the smaller id.

    A query's own id is no candidate. Null vectors and those with null or non-finite components take
    no part; shorter vectors are filled up with zeros. Fewer candidates than k give fewer rows.
    Repeated rows each are candidates; a repeated query id asks once, with its smallest vector. Scores beyond 64 bits wrap around. ``work_dir`` is a new folder
    that all executors share.
    """
    spark = vectors.sparkSession
    quantised(vectors, id_column, vector_column, quantum).write.parquet(f"{work_dir}/vectors")
    rows = spark.read.schema("id long, vector array<long>").parquet(f"{work_dir}/vectors")
    n = rows.count()
    shards = max(1, -(-n // shard_vectors))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    asked = quantised(queries, id_column, vector_column, quantum).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(max(1, -(-n // (50 * QUERY_BLOCK))))).cast("int")

    rows.groupBy(shard.alias("shard")).agg(
        F.collect_list("id").alias("ids"), F.collect_list("vector").alias("vectors")).write.parquet(f"{work_dir}/shards")
    trees = spark.read.parquet(f"{work_dir}/shards")

    def searched(targets: DataFrame) -> DataFrame:
        """Search the shard of each (shard, block, id, vector, floor)."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in single_rows(batches):
                width = max(map(len, row["vectors"] + row["query_vectors"]), default=0)
                tree = BallTree(np.array(row["ids"], np.int64), _matrix(row["vectors"], width))
                found = [(q, r, s) for q, v, floor in zip(row["query_ids"], _matrix(row["query_vectors"], width), row["floors"])
                         for s, r in tree.search(q, v, k, None if floor == NO_FLOOR else floor)]
                columns = list(zip(*found)) or [[], [], []]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

        groups = targets.groupBy("shard", "block").agg(
            F.collect_list("id").alias("query_ids"), F.collect_list("vector").alias("query_vectors"),
            F.collect_list("floor").alias("floors"))
        return trees.join(groups, "shard").mapInArrow(run, "query_id long, id long, score long")

    home = asked.withColumns({"block": blocks, "shard": shard, "floor": F.lit(NO_FLOOR)})
    searched(home).write.parquet(f"{work_dir}/home")
    first = spark.read.schema("query_id long, id long, score long").parquet(f"{work_dir}/home")
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    everywhere = asked.join(floors, F.col("id") == F.col("query_id"), "left").select(
        "id", "vector", blocks.alias("block"), shard.alias("home"), F.coalesce("kth", F.lit(NO_FLOOR)).alias("floor"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")).filter("shard <> home")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    found = first.union(searched(everywhere)).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return found.select("query_id", "rank", F.col("id").alias(id_column), "score")
