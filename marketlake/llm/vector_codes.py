"""Product quantisation: vectors as short codes, with exact integer distances.

A vector is scaled to integers and cut into parts; each part is replaced by the index of the nearest
entry of its position's codebook. Codebooks are learned by a few rounds of assigning all parts and
averaging those of each entry.

The nearest entry is found without comparing whole parts: parts and entries go through an integer
Walsh-Hadamard transform, which multiplies every squared distance by the part's padded length and
gathers most of it in the first coefficients. Squared differences are summed coefficient by
coefficient, from few sign changes to many, and an entry is out as soon as its sum exceeds the whole
distance of a good first guess. All arithmetic is on integers, so ties are real ties.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.skew import salted_join

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
BATCH_VECTORS = 2048
# Scaled components up to this size keep all sums of a part of up to 64 components within 64 bits.
LARGEST = 1 << 23


def walsh_hadamard(values: np.ndarray) -> np.ndarray:
    """Transform along the last axis, zero-padded to a power of two; coefficients by rising number of sign changes."""
    width = values.shape[-1]
    size = 1 << max(0, width - 1).bit_length()
    out = np.zeros((*values.shape[:-1], size), np.int64)
    out[..., :width] = values
    changes, half = np.zeros(1, np.int64), 1
    while half < size:
        pairs = out.reshape(*out.shape[:-1], -1, 2, half)
        first, second = pairs[..., 0, :], pairs[..., 1, :]
        out = np.stack([first + second, first - second], -2).reshape(out.shape)
        # Row r of the doubled transform repeats row r, row r + half its negative, which adds a change
        # where the row ends as it began, and else takes one away.
        ends_flipped = changes % 2
        changes = np.concatenate([2 * changes + ends_flipped, 2 * changes + 1 - ends_flipped])
        half *= 2
    return out[..., np.argsort(changes)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lowest among ties, and the squared distance."""
    x, e = walsh_hadamard(parts), walsh_hadamard(entries)
    sums = (x[:, :1] - e[:, 0]) ** 2
    guess = sums.argmin(1)
    bound = ((x - e[guess]) ** 2).sum(1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for k in range(1, x.shape[1]):
        sums += (x[row, k] - e[entry, k]) ** 2
        left = sums <= bound[row]
        row, entry, sums = row[left], entry[left], sums[left]
    # At least the guess is left in every row; rows and their entries are in ascending order.
    starts = np.searchsorted(row, np.arange(len(x)))
    best = np.minimum.reduceat(sums, starts) if len(x) else sums
    hits = np.flatnonzero(sums == best[row])
    first = hits[np.searchsorted(row[hits], np.arange(len(x)))]
    return entry[first], best // x.shape[1]


def _scaled(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The batch's vectors as integers, cut into parts; shorter vectors are padded with zeros."""
    column = batch.column("vector")
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if np.abs(values).max(initial=0) > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // SCALE} of zero")
    out = np.zeros((batch.num_rows, PARTS * width), np.int64)
    out[np.arange(PARTS * width) < lengths[:, None]] = values.astype(np.int64)
    return out.reshape(-1, PARTS, width)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_VECTORS):
            yield batch.slice(start, BATCH_VECTORS)


def _improve(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts nearest to them."""
    entries, width = codebooks.shape[1:]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row per task and used entry: partial sums, not vectors, are shuffled.
        totals, counts = np.zeros((PARTS * entries, width), np.int64), np.zeros(PARTS * entries, np.int64)
        for batch in _slices(batches):
            parts = _scaled(batch, width)
            for p in range(PARTS):
                index, _ = nearest_entries(parts[:, p], codebooks[p])
                np.add.at(totals, p * entries + index, parts[:, p])
                counts += np.bincount(p * entries + index, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used]), pa.array(list(totals[used]), pa.list_(pa.int64()))],
                              ["entry", "n", "total"])

    found = vectors.select("vector").mapInArrow(sums, "entry long, n long, total array<long>")
    merged = found.groupBy("entry").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(width)])
    better = codebooks.reshape(-1, width).copy()
    for entry, n, *total in merged.collect():  # at most PARTS * ENTRIES rows
        better[entry] = [t // n for t in total]
    return better.reshape(codebooks.shape)


def encode_vectors(vectors: DataFrame, work_dir: str, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """Codes of all vectors: (id, code, error, label_error, codebooks_sha256).

    ``code`` has two hex digits per part, ``error`` is the squared distance between the scaled vector and
    its code's entries, and ``label_error`` the sum of ``error`` over all rows of the same label, null labels
    together. Codebooks begin as the parts of the vectors with the smallest ids (ties by the vector; fewer
    where there are fewer). Null vectors and those with a null or non-finite component are left out, repeated
    rows all stay. Vectors shorter than the longest count as padded with zeros. ``work_dir`` is a new folder
    that all executors share.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    kept = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"),
                          F.col(label_column).cast("string").alias("label")).filter(
        F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    width = -(-max(kept.agg(F.max(F.size("vector"))).first()[0] or 0, PARTS) // PARTS)
    first = kept.orderBy(F.asc_nulls_last("id"), "vector").limit(ENTRIES).select("vector").toArrow().combine_chunks()
    codebooks = np.zeros((PARTS, 1, width), np.int64)
    if first.num_rows:
        codebooks = _scaled(first.to_batches()[0], width).transpose(1, 0, 2)
    for _ in range(ROUNDS):
        codebooks = _improve(kept, codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode() if first.num_rows else b"").hexdigest()

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            parts = _scaled(batch, width)
            found = [nearest_entries(parts[:, p], codebooks[p]) for p in range(PARTS)]
            index = np.stack([i for i, _ in found], 1).astype(np.uint8).tobytes().hex()
            error = np.sum([d for _, d in found], 0)
            yield pa.record_batch(
                [batch.column("id"), batch.column("label"), pa.array(error, pa.int64()),
                 pa.array([index[i:i + 2 * PARTS] for i in range(0, len(index), 2 * PARTS)], pa.string())],
                ["id", "label", "error", "code"])

    kept.mapInArrow(codes, "id long, label string, error long, code string").write.parquet(f"{work_dir}/codes")
    coded = spark.read.parquet(f"{work_dir}/codes").withColumn("label", F.struct("label"))
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return salted_join(coded, totals, "label", ["id", "code"], rows_per_salt=100_000).select(
        F.col("id").alias(id_column), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
