"""Language-model scoring with a weighted backoff automaton.

Smoothed n-grams are the arcs and states of an automaton: from the state of the last words, a word
either has an arc with its log probability, or the state's failure arc leads, at a price, to the
state of one word less. A text is scored in one pass from left to right that carries the state.

The automaton of a large corpus fits no machine. Texts are therefore laid out in chunks of bounded
size; each chunk asks for the counts of just the n-grams that occur in it, builds the part of the
automaton that its texts can reach, and scores them. Counts are asked for and summed in buckets by
n-gram hash, so every task holds a bounded share of the corpus's n-grams.

Smoothing: p(w | h) = (c(hw) + s * p(w | h')) / (c(h) + s), where h' is h without its first word and
s = 1 + ``SMOOTHING`` * c(h), so that frequent words in front of anything don't drown the shorter
n-grams. The shortest have p(w) = (c(w) + 1) / (N + V + 1).
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import single_rows, text_slices, texts

ORDER = 2
SMOOTHING = 1.0
CHUNK_CHARS = 4 << 20
BUCKET_NGRAMS = 1_000_000
END = b"\n"  # no word holds white space

CHUNK_SCHEMA = ("chunk long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, "
                "tokens binary, words binary, n_ngrams long")


def in_fold(doc_id, folds: int, fold: int) -> bool:
    """Whether the crc32 of the id as text leaves the remainder ``fold``; never for a null id."""
    return doc_id is not None and crc32(str(doc_id).encode()) % folds == fold


def words_of(text: str) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def pack_counts(counts: np.ndarray) -> bytes:
    """A byte per count; those of 255 and more follow in 64 bits each."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype(np.int64).tobytes()


def unpack_counts(packed: bytes, n: int) -> np.ndarray:
    counts = np.frombuffer(packed, np.uint8, n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(packed[n:], np.int64)
    return counts


class Ngrams:
    """The n-grams of a chunk's token sequence, as nodes: each has a prefix, a last word and a suffix.

    Nodes of one order are numbered by their (prefix, word) pair; ``node[i]`` is the n-gram that ends
    at token ``i``, or -1 where a text begins. ``keys`` are 64-bit hashes that mean the same n-gram
    in every chunk.
    """

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray, hashes: np.ndarray, order: int):
        begins = np.cumsum(lengths) - lengths
        size = len(hashes)
        self.levels = [(np.full(size, -1), np.arange(size), np.full(size, -1), hashes, tokens.astype(np.int64))]
        position = np.arange(len(tokens)) - np.repeat(begins, lengths)
        for n in range(1, order):
            _, _, _, keys, node = self.levels[-1]
            at = np.flatnonzero(position >= n)
            _, first, inverse = np.unique(node[at - 1] * size + tokens[at], return_index=True, return_inverse=True)
            prefix, word, suffix = node[at[first] - 1], tokens[at[first]].astype(np.int64), node[at[first]]
            found = np.full(len(tokens), -1)
            found[at] = inverse
            with np.errstate(over="ignore"):
                mixed = (keys[prefix] ^ keys[prefix] >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashes[word]
                mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            self.levels.append((prefix, word, suffix, mixed ^ mixed >> np.uint64(32), found))

    def keys(self) -> np.ndarray:
        return np.concatenate([level[3] for level in self.levels])

    def counts(self, use: np.ndarray) -> np.ndarray:
        """Occurrences of each n-gram among the tokens where ``use`` is set."""
        return np.concatenate([np.bincount(node[use & (node >= 0)], minlength=len(keys))
                               for *_, keys, node in self.levels])


class BackoffAutomaton:
    """States, arcs and failure arcs for the n-grams of one chunk, from their corpus counts."""

    def __init__(self, ngrams: Ngrams, counts: np.ndarray, total: int, distinct: int, smoothing: float):
        self.words = size = len(ngrams.levels[0][3])
        self.known = counts[:size] > 0
        self.unknown = math.log10(1 / (total + distinct + 1))
        # State 0 has read nothing; node i of the n-grams is state i + 1.
        self.arcs: dict[int, int] = {}
        weights, follow, failure, price = [], [], [0], [0.0]
        offset, lower_offset, probability, count = 0, 0, None, None
        for n, (prefix, word, suffix, keys, _) in enumerate(ngrams.levels):
            c = counts[offset:offset + len(keys)].astype(float)
            if n == 0:
                p = (c + 1) / (total + distinct + 1)
                state = np.zeros(len(keys), np.int64)
                back = np.zeros(len(keys), np.int64)
            else:
                shorter = 1 + smoothing * count[prefix]
                p = (c + shorter * probability[suffix]) / (count[prefix] + shorter)
                state, back = prefix + lower_offset + 1, suffix + lower_offset + 1
            seen = np.flatnonzero(c > 0)
            self.arcs.update(zip((state[seen] * size + word[seen]).tolist(), (seen + offset).tolist()))
            weights.append(np.log10(p))
            last = n == len(ngrams.levels) - 1
            follow.append(back if last else np.arange(len(keys)) + offset + 1)
            if not last:
                failure += back.tolist()
                price += np.log10((1 + smoothing * c) / (c + 1 + smoothing * c)).tolist()
            offset, lower_offset, probability, count = offset + len(keys), offset, p, c
        # Plain arrays take a quarter of a list's memory.
        self.weights, self.follow = array("d", np.concatenate(weights).tobytes()), array("q", np.concatenate(follow).tobytes())
        self.failure, self.price = array("q", failure), array("d", price)

    def score(self, tokens: list[int]) -> float:
        """Log10 probability of a text's tokens."""
        arcs, weights, follow, failure, price, size = (
            self.arcs.get, self.weights, self.follow, self.failure, self.price, self.words)
        state, total = 0, 0.0
        for word in tokens:
            arc = arcs(state * size + word)
            while arc is None and state:
                total += price[state]
                state = failure[state]
                arc = arcs(state * size + word)
            if arc is None:
                total += self.unknown
            else:
                total += weights[arc]
                state = follow[arc]
        return total


def _write_chunks(docs: DataFrame, path: str, folds: int, held_out_fold: int, order: int, chunk_chars: int) -> None:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0
        ids, held, lengths, parts, size = [], [], [], [], 0
        vocabulary: dict[bytes, int] = {}

        def chunk() -> pa.RecordBatch:
            tokens = np.concatenate(parts)
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in vocabulary], np.uint64)
            row = [[task << 32 | made], [ids], [held], [lengths], [tokens.tobytes()], [hashes.tobytes()], [len(tokens) * order]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(),
                     pa.binary(), pa.int64()]
            return pa.record_batch([pa.array(v, k) for v, k in zip(row, kinds)],
                                   ["chunk", "doc_ids", "held_out", "lengths", "tokens", "words", "n_ngrams"])

        for batch in text_slices(batches, "text", chunk_chars // 4):
            for doc_id, text in zip(batch.column("id").to_pylist(), texts(batch, "text")):
                words = [*words_of(text), END]
                parts.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words], np.int32))
                ids.append(doc_id)
                held.append(in_fold(doc_id, folds, held_out_fold))
                lengths.append(len(words))
                size += len(text) + 1
                if size >= chunk_chars:
                    yield chunk()
                    made, size, vocabulary = made + 1, 0, {}
                    ids, held, lengths, parts = [], [], [], []
        if ids:
            yield chunk()

    docs.mapInArrow(run, CHUNK_SCHEMA).write.parquet(path)


def _read_ngrams(row: dict, order: int) -> tuple[Ngrams, np.ndarray, np.ndarray]:
    tokens, lengths = np.frombuffer(row["tokens"], np.int32), np.array(row["lengths"], np.int64)
    return Ngrams(tokens, lengths, np.frombuffer(row["words"], np.uint64), order), tokens, lengths


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys by bucket, and where each bucket starts in it."""
    bucket = (keys >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1).astype(np.uint64))


def score_documents(docs: DataFrame, work_dir: str, folds: int = 7, held_out_fold: int = 2, order: int = ORDER,
                    smoothing: float = SMOOTHING, chunk_chars: int = CHUNK_CHARS, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Train on all rows outside the held-out fold and score every whole text.

    Returns (id, held_out, n_tokens, n_known, train_tokens, base_score, score), one row per row.
    Scores are log10 probabilities; ``base_score`` uses single-word counts alone. A text's end is a
    token, so null and empty texts have one. A null id is never held out. With no training rows every
    token is unknown. ``work_dir`` is a new folder that all executors share.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    _write_chunks(rows, f"{work_dir}/chunks", folds, held_out_fold, order, chunk_chars)
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(f"{work_dir}/chunks")
    asked = chunks.agg(F.sum("n_ngrams")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-asked // BUCKET_NGRAMS))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            ngrams, _, lengths = _read_ngrams(row, order)
            keys = ngrams.keys()
            counts = ngrams.counts(np.repeat(~np.array(row["held_out"], bool), lengths)).astype(np.int64)
            single = np.arange(len(keys)) < len(ngrams.levels[0][3])
            at, starts = _by_bucket(keys, buckets)
            parts = [at[a:b] for a, b in zip(starts, starts[1:])]
            used = [b for b, p in enumerate(parts) if len(p)]
            yield pa.record_batch(
                [pa.array(np.full(len(used), row["chunk"])), pa.array(used, pa.int32()),
                 pa.array([keys[parts[b]].tobytes() for b in used], pa.binary()),
                 pa.array([pack_counts(counts[parts[b]]) for b in used], pa.binary()),
                 pa.array([np.packbits(single[parts[b]]).tobytes() for b in used], pa.binary())],
                ["chunk", "bucket", "keys", "counts", "single"])

    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([np.frombuffer(k, np.uint64) for k in frame["keys"]])
        sizes = [len(k) // 8 for k in frame["keys"]]
        counts = np.concatenate([unpack_counts(c, n) for c, n in zip(frame["counts"], sizes)])
        single = np.concatenate([np.unpackbits(np.frombuffer(s, np.uint8), count=n)
                                 for s, n in zip(frame["single"], sizes)]).astype(bool)
        _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        sums = np.bincount(inverse, weights=counts).astype(np.int64)  # exact below 2**53
        known_words = sums[single[first]]
        ends = np.cumsum(sizes)
        replies = sums[inverse]
        return pd.DataFrame({
            "chunk": frame["chunk"], "bucket": frame["bucket"],
            "counts": [pack_counts(replies[e - n:e]) for e, n in zip(ends, sizes)],
            # The bucket's share of the corpus totals, on one of its rows.
            "tokens": [int(known_words.sum())] + [0] * (len(frame) - 1),
            "distinct": [int((known_words > 0).sum())] + [0] * (len(frame) - 1)})

    chunks.mapInArrow(ask, "chunk long, bucket int, keys binary, counts binary, single binary").groupBy(
        "bucket").applyInPandas(answer, "chunk long, bucket int, counts binary, tokens long, distinct long").write.parquet(
        f"{work_dir}/counts")
    replies = spark.read.parquet(f"{work_dir}/counts")
    total, distinct = (v or 0 for v in replies.agg(F.sum("tokens"), F.sum("distinct")).first())

    def score_chunk(row: dict) -> pa.RecordBatch:
        ngrams, tokens, lengths = _read_ngrams(row, order)
        keys = ngrams.keys()
        at, starts = _by_bucket(keys, buckets)
        counts = np.zeros(len(keys), np.int64)
        for reply in row["replies"]:
            part = at[starts[reply["bucket"]]:starts[reply["bucket"] + 1]]
            counts[part] = unpack_counts(reply["counts"], len(part))
        automaton = BackoffAutomaton(ngrams, counts, total, distinct, smoothing)
        del ngrams, keys, at
        base = np.log10((counts[:automaton.words] + 1.0) / (total + distinct + 1))
        ends = np.cumsum(lengths)
        spans = [tokens[e - n:e] for e, n in zip(ends, lengths)]
        return pa.record_batch(
            [pa.array(row["doc_ids"], pa.int64()), pa.array(row["held_out"], pa.bool_()), pa.array(lengths),
             pa.array([int(automaton.known[s].sum()) for s in spans], pa.int64()),
             pa.array(np.full(len(spans), total, np.int64)),
             pa.array([float(base[s].sum()) for s in spans]),
             pa.array([automaton.score(s.tolist()) for s in spans])],
            ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An automaton is released before the next chunk's is built.
        yield from map(score_chunk, single_rows(batches))

    gathered = replies.groupBy(F.col("chunk").alias("to")).agg(F.collect_list(F.struct("bucket", "counts")).alias("replies"))
    ready = chunks.join(gathered, F.col("chunk") == F.col("to")).drop("to")
    return ready.mapInArrow(score, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                   "base_score double, score double").withColumnRenamed("id", id_column)
