"""Near-duplicate detection: SimHash fingerprints joined by fuzzy hashing with the Golay code.

Two 64-bit fingerprints at up to three differing bits differ in at most one bit in one of their
halves. A half is 23 bits, which the perfect binary Golay code covers, and nine more. Every 23-bit
word lies within three bits of exactly one codeword, so two words at one bit from each other always
share a codeword within four bits. One side of the join therefore carries its nearest codeword and
the other all codewords within four bits (one or six), each with the nine other bits. If the one
differing bit is among those nine, the 23 bits are equal and serve as the key themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import text_slices, texts
from marketlake.llm.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the [23, 12, 7] Golay code.
GOLAY_GENERATOR = 0b101011100011


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles, repeats included: a bit is set if it is in over half the hashes.

    Words are runs of anything but ASCII white space, A-Z in lower case. A shorter text is one
    shingle, a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1:].tolist() or [len(joined)]
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(first, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial; 0 for codewords."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_GENERATOR << (bit - 11)), rest)
    return rest


@cache
def error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the error up to three bits long, and the five errors of four bits (or none: -1)."""
    def of_weight(n: int) -> np.ndarray:
        return np.array([sum(1 << i for i in c) for c in combinations(range(23), n)], np.int64)

    nearest = np.zeros(2048, np.int64)
    for n in (1, 2, 3):
        errors = of_weight(n)
        nearest[syndromes(errors)] = errors
    further = np.full((2048, 5), -1, np.int64)
    errors = of_weight(4)
    of = syndromes(errors)
    order = np.argsort(of, kind="stable")
    errors, of = errors[order], of[order]
    further[of, np.arange(len(of)) - np.searchsorted(of, of)] = errors
    return nearest, further


def codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (12 bits) of the nearest codeword, and of those at four bits (five columns, -1: none)."""
    nearest, further = error_patterns()
    of = syndromes(words)
    others = further[of]
    return (words ^ nearest[of]) >> 11, np.where(others < 0, -1, (words[:, None] ^ others) >> 11)


def join_keys(fingerprints: np.ndarray, probe: bool) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs of unsigned 64-bit fingerprints for one side of the join."""
    rows, keys = [], []
    at = np.arange(len(fingerprints))
    for half in (0, 1):
        bits = (fingerprints >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        word, rest = bits & 0x7FFFFF, bits >> 23
        near, others = codeword_indices(word)
        found = [(at, word << 2 | half << 1 | 1), (at, near << 11 | rest << 2 | half << 1)]
        if not probe:
            row, column = np.nonzero(others >= 0)
            found.append((row, others[row, column] << 11 | rest[row] << 2 | half << 1))
        for r, k in found:
            rows.append(r)
            keys.append(k)
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """(id, simhash) of every row; ``simhash`` holds the 64 bits as a signed long. Null texts read as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = np.array([fingerprint(t, shingle_words) for t in texts(batch, "text")], np.uint64)
            yield pa.record_batch([batch.column("id"), pa.array(found.view(np.int64))], ["id", "simhash"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, simhash long").withColumnRenamed("id", id_column)


def link_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (node, other) between distinct fingerprints at up to ``max_distance`` (at most 3) bits.

    Takes (node, simhash) with each simhash once.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("the code finds all pairs at up to 3 differing bits")

    def keyed(probe: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, keys = join_keys(batch.column("simhash").to_numpy().view(np.uint64), probe)
                taken = batch.take(pa.array(rows))
                yield pa.record_batch([pa.array(keys), taken.column("node"), taken.column("simhash")],
                                      ["key", "node", "simhash"])

        return fingerprints.select("node", "simhash").mapInArrow(run, "key long, node long, simhash long")

    left, right = keyed(True).alias("l"), keyed(False).alias("r")
    close = F.bit_count(F.col("l.simhash").bitwiseXOR(F.col("r.simhash"))) <= max_distance
    pairs = left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.simhash") < F.col("r.simhash")) & close)
    return pairs.select(F.col("l.node").alias("node"), F.col("r.node").alias("other")).distinct()


def near_duplicates(docs: DataFrame, work_dir: str, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(id, simhash, component_id): documents linked, directly or through others, by close fingerprints.

    ``component_id`` is the smallest id reachable. Rows without an id are left out; repeated rows
    each give a row. Equal fingerprints are joined as one node, so copies never form pairs.
    ``work_dir`` is a new folder that all executors share.
    """
    spark = docs.sparkSession
    rows = docs.filter(F.col(id_column).isNotNull())
    fingerprint_documents(rows, shingle_words, id_column, text_column).withColumnRenamed(id_column, "id").write.parquet(
        f"{work_dir}/fingerprints")
    found = spark.read.schema("id long, simhash long").parquet(f"{work_dir}/fingerprints")
    nodes = found.groupBy("simhash").agg(F.min("id").alias("node"))
    components = connected_components(link_fingerprints(nodes, max_distance), f"{work_dir}/components")
    classes = nodes.join(components, "node", "left").select(
        "simhash", F.coalesce("component", "node").alias("component_id"))
    return found.join(classes, "simhash").select(F.col("id").alias(id_column), "simhash", "component_id")
