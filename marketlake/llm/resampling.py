"""Drawing the documents that look most like a target text collection, by importance resampling.

Words and word pairs are hashed into buckets. A bucket's gain is the logarithm of how much more often
it occurs in the target than in the corpus, held in one array; a document's weight is the mean gain of
its features. With Gumbel noise added, the highest scores are a random draw in which a document's odds
follow its weight.

The last score to be drawn is found by quickselect on the cluster: random rows serve as pivots, one pass
counts how many keys lie below and at each of them, and only the keys between two pivots go on to the
next pass. Then the drawn rows alone are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.batches import text_slices

BUCKETS = 10_000
PIVOTS = 24
MIN_WORDS = 20
# Bytes of words: digits, letters in lower case, and all of other alphabets. Others become spaces.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                   for b in range(256))


def text_buckets(text: bytes | None) -> np.ndarray:
    """The bucket of every word and every pair of neighbouring words, repeats included."""
    words = (text or b"").translate(WORD_BYTES).split()
    single = list(map(crc32, words))
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))
    return np.array([*single, *pairs], np.int64) % BUCKETS


def bucket_counts(rows: DataFrame) -> np.ndarray:
    """Features per bucket over all rows' ``text`` (binary)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in text_slices(batches, "text"):
            found = [text_buckets(t) for t in batch.column("text").to_pylist()]
            total += np.bincount(np.concatenate(found), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    found = rows.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in found.collect():  # at most BUCKETS rows
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's smoothed share of the target over that of the corpus, floored."""
    in_corpus, in_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(rows: DataFrame, gains: np.ndarray) -> DataFrame:
    """(id, n_words, n_features, weight) of every row with ``id`` and ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [text_buckets(t) for t in batch.column("text").to_pylist()]
            sizes = np.array([len(f) for f in found], np.int64)
            totals = np.array([gains[f].sum() for f in found], np.int64)
            yield pa.record_batch([batch.column("id"), pa.array((sizes + 1) // 2), pa.array(sizes),
                                   pa.array(totals // np.maximum(sizes, 1))], ["id", "n_words", "n_features", "weight"])

    return rows.mapInArrow(run, "id long, n_words long, n_features long, weight long")


def kth_smallest(rows: DataFrame, key: Column, k: int) -> Column | None:
    """The ``k``-th smallest value, from 1, of a struct of longs that is never null, as a literal; None for k = 0."""
    left, above = rows.select(key.alias("key")), F.lit(True)
    step = 0
    while k > 0:
        step += 1
        inside = left.filter(above)
        drawn = inside.orderBy(F.xxhash64("key", F.lit(step)), "key").limit(PIVOTS).distinct().orderBy("key").collect()
        pivots = [F.struct(*[F.lit(v).cast("long").alias(name) for name, v in row["key"].asDict().items()]) for row in drawn]
        counts = inside.agg(*[F.count_if(F.col("key") < p) for p in pivots],
                            *[F.count_if(F.col("key") == p) for p in pivots]).first()
        below, equal = counts[:len(pivots)], counts[len(pivots):]
        at = next((i for i in range(len(pivots)) if below[i] + equal[i] >= k), len(pivots))
        if at < len(pivots) and below[at] < k:
            return pivots[at]
        if at < len(pivots):
            above = above & (F.col("key") < pivots[at])
        if at:
            above = above & (F.col("key") > pivots[at - 1])
            k -= below[at - 1] + equal[at - 1]
    return None


def resample(docs: DataFrame, target: DataFrame, work_dir: str, percent: int = 25, seed: int = 7,
             min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words`` words: (id, n_features, weight, score, rank).

    All documents are returned; ``rank`` runs from 1 for the highest score and is null where not drawn. Equal
    scores rank by id, rows without an id first; repeated rows count and are drawn one by one. Null texts have
    no features and weight 0. Both tables need ``text_column``; other columns are ignored. ``work_dir`` is a new
    folder that all executors share.
    """
    spark = docs.sparkSession
    text = F.col(text_column).cast("string").cast("binary").alias("text")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text)
    gains = bucket_gains(bucket_counts(rows), bucket_counts(target.select(text)))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8),
                   16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))
    weigh(rows, gains).withColumns({"score": F.col("weight") + gumbel, "row_no": F.monotonically_increasing_id()}).write.parquet(
        f"{work_dir}/scores")
    scores = spark.read.parquet(f"{work_dir}/scores")
    key = F.struct((-F.col("score")).alias("score"), F.col("id"), F.col("row_no"))
    able = F.col("n_words") >= min_words
    last = kth_smallest(scores.filter(able), key, scores.filter(able).count() * percent // 100)
    drawn = able & (key <= last) if last is not None else F.lit(False)

    # Numbers rise within a sorted partition, and its count gives the next partition its first rank.
    in_order = [F.desc("score"), "id", "row_no"]
    scores.filter(drawn).repartitionByRange(*in_order).sortWithinPartitions(*in_order).withColumn(
        "place", F.monotonically_increasing_id()).write.parquet(f"{work_dir}/drawn")
    placed = spark.read.schema("id long, n_features long, weight long, score long, place long").parquet(f"{work_dir}/drawn")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = F.col("place") - F.shiftleft("part", 33)
    ranked = placed.join(F.broadcast(firsts), "part").withColumn("rank", F.col("earlier") + within + 1)
    columns = [F.col("id").alias(id_column), "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(
        scores.filter(~drawn).withColumn("rank", F.lit(None).cast("long")).select(*columns))
