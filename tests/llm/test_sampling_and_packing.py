"""Resampling, packing and vector codes as their jobs run them, against direct computation."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest

from marketlake.llm import jobs, packing, resampling, vector_codes

TEXTS = [None, "", "  ...  ", "Naïve Ünïcode_snake 42x", "the cat sat on the mat " * 5000, "É" * 70_000]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Small tables with repeated rows, null values, and other columns whose names the jobs use too."""
    rng = random.Random(5)
    words = ["the", "Cat", "dog.", "runs,", "é", "42", "mat", "on-top"]
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    rows += [(100 + i, " ".join(rng.choices(words, k=rng.choice([3, 19, 20, 21, 60, 400])))) for i in range(300)]
    rows += [(700, "the cat " * 15)] * 9
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(*r, -1, "x") for r in rows], "doc_id long, text string, score long, place string").repartition(
        5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, "Cat on the mat"), (2, None), (3, "dog dog")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    vectors = [(i, [rng.choice([-0.5, 0.25, 1.0, rng.uniform(-1, 1)]) for _ in range(40)], rng.choice([1, 2, None]))
               for i in range(400)]
    vectors += [vectors[7], vectors[70], (900, None, 1), (901, [None] * 40, 1), (902, [float("nan")] * 40, 1),
                (903, [float("-inf")] * 40, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int").repartition(3).write.parquet(
        f"{folder}/embeddings.parquet")
    return folder, rows, vectors


def features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_target_sample_equals_direct_computation(spark, tables):
    folder, rows, _ = tables
    corpus, target = np.zeros(10_000, int), np.zeros(10_000, int)
    for _, text in rows:
        np.add.at(corpus, features(text)[1], 1)
    for text in ("Cat on the mat", "dog dog"):
        np.add.at(target, features(text)[1], 1)
    gain = [math.floor(1000 * math.log((t + 1) * (corpus.sum() + 10_000) / ((s + 1) * (target.sum() + 10_000))))
            for s, t in zip(corpus, target)]
    expected, able = [], []
    for doc_id, text in rows:
        words, found = features(text)
        weight = sum(gain[f] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append((doc_id, len(found), weight, score))
        if len(words) >= 20:
            able.append((-score, doc_id))
    found = [tuple(r) for r in jobs.target_sample(spark, folder).collect()]
    assert sorted(r[:4] for r in found) == sorted(expected)
    drawn = sorted((r[4], -r[3], r[0]) for r in found if r[4] is not None)
    assert drawn == [(i + 1, *row) for i, row in enumerate(sorted(able)[:25 * len(able) // 100])]


@pytest.mark.parametrize("k", [0, 1, 30, 999, 1000])
def test_kth_smallest_key(spark, k):
    from pyspark.sql import functions as F

    rows = spark.range(1000).select((F.col("id") % 7).alias("a"), F.when(F.col("id") % 5 > 0, F.col("id")).alias("b"), "id")
    ordered = sorted((r["a"], r["b"] is not None, r["b"] or 0, r["id"]) for r in rows.collect())
    last = resampling.kth_smallest(rows, F.struct("a", "b", "id"), k)
    assert (last is None) == (k == 0)
    if k:
        found = rows.filter(F.struct("a", "b", "id") == last).collect()
        assert [(r["a"], r["id"]) for r in found] == [(ordered[k - 1][0], ordered[k - 1][3])]


def test_packed_sequences_hold_every_token_once(spark, tables):
    library = pytest.importorskip("tokenizers")
    folder, rows, _ = tables
    tokenizer = library.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            expected.append((doc_id, piece, start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    found = jobs.packed_sequences(spark, folder).collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
    sequences = {}
    for row in found:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= sum(e[3] for e in expected) / 4096 + 2


def test_fullest_sequence_closes_first():
    packer = packing.BestFit(10, max_open=2)
    assert [packer.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # the second closes, with 3 free
    assert [packer.place(n) for n in (3, 2, 1, 1)] == [(0, 6), (2, 8), (0, 9), (3, 0)]


def test_vector_codes_equal_direct_computation(spark, tables):
    folder, _, vectors = tables
    kept = sorted((v for v in vectors if v[1] and None not in v[1] and np.isfinite(v[1]).all()), key=lambda v: v[:2])
    scaled = np.zeros((len(kept), 48), int)
    scaled[:, :40] = np.floor(256 * np.array([v[1] for v in kept]))
    parts = scaled.reshape(-1, 16, 3)
    books = parts[:64].copy()

    def assign():
        distances = ((parts[:, None] - books) ** 2).sum(3)
        return distances.argmin(1), distances.min(1).sum(1)

    for _ in range(2):
        index, _ = assign()
        for p in range(16):
            for e in np.unique(index[:, p]):
                books[e, p] = parts[index[:, p] == e, p].sum(0) // (index[:, p] == e).sum()
    index, errors = assign()
    by_label = {}
    for (_, _, label), error in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + int(error)
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel())).encode()).hexdigest()
    expected = [(v[0], "".join(f"{i:02x}" for i in row), int(e), by_label[v[2]], digest)
                for v, row, e in zip(kept, index, errors)]
    assert sorted(map(tuple, jobs.compressed_vectors(spark, folder).collect())) == sorted(expected)


def test_transform_orders_by_sign_changes():
    rows = vector_codes.walsh_hadamard(np.eye(16, dtype=int)).T
    assert [int((r[1:] != r[:-1]).sum()) for r in rows] == list(range(16))
    assert (rows @ rows.T == 16 * np.eye(16)).all()


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string"), ("benchmark", "text string"),
                         ("embeddings", "vec_id long, embedding array<double>, label int")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.target_sample, jobs.packed_sequences, jobs.compressed_vectors):
        assert job(spark, str(tmp_path)).collect() == []
