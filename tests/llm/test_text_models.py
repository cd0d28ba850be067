"""Language model, toxicity, SimHash and MinHash on small made-up corpora."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
import xxhash
from pyspark.sql import functions as F

from marketlake.llm import graph, language_model, minhash, mixing, simhash, toxicity

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("na", "se", "vo", "ri", "du", "pa")]


def sentence(rng, n=12):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def frame(spark, texts, extra="score"):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra} string")


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_equals_direct_computation(spark, tmp_path, order):
    rng = random.Random(5)
    texts = [None, "", "Same words same", *[" ".join(sentence(rng) for _ in range(3)) for _ in range(25)], "never seen"]
    found = {r["doc_id"]: r for r in language_model.score_documents(
        frame(spark, texts), str(tmp_path), order=order, chunk_chars=400).collect()}
    tokens = {i: [*(t or "").lower().split(), "\n"] for i, t in enumerate(texts)}
    held = {i for i in tokens if language_model.in_fold(i, 7, 2)}
    counts = Counter(tuple(w[k:k + n]) for i, w in tokens.items() if i not in held
                     for n in range(1, order + 1) for k in range(len(w) - n + 1))
    total, distinct = (f(c for g, c in counts.items() if len(g) == 1) for f in (sum, lambda x: len(list(x))))

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] + 1) / (total + distinct + 1)
        c = counts[gram[:-1]]
        return (counts[gram] + (1 + c) * probability(gram[1:])) / (2 * c + 1)

    for i, words in tokens.items():
        row = found[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (i in held, len(words), total)
        assert row["n_known"] == sum(counts[(w,)] > 0 for w in words)
        want = sum(math.log10(probability(tuple(words[max(0, k - order + 1):k + 1]))) for k in range(len(words)))
        assert row["score"] == pytest.approx(want, rel=1e-9)
        assert row["base_score"] == pytest.approx(sum(math.log10(probability((w,))) for w in words), rel=1e-9)


def test_toxicity_learns_sentences_from_document_labels(spark):
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(400):
        lines = [sentence(rng) for _ in range(6)]
        if i % 5 == 0:
            lines[rng.randrange(6)] = sentence(rng, 5)[:-1] + " you grubwort " + sentence(rng, 4)
        texts.append("\n".join(lines))
        labels.append((i, int(i % 5 == 0)))
    texts += [None, ""]
    docs = frame(spark, texts)
    model = toxicity.train(docs, spark.createDataFrame([*labels, (7, None)], "doc_id long, toxic int"))
    rows = {r["doc_id"]: r for r in toxicity.score_documents(docs, model).collect()}
    assert len(rows) == 402
    for i in range(400):
        assert (rows[i]["score"] >= 0.7) == (i % 5 == 0)
        assert all("grubwort" in texts[i][s["start"]:s["end"]] for s in rows[i]["toxic_sentences"])
        assert bool(rows[i]["toxic_sentences"]) == (i % 5 == 0)
    assert rows[400]["score"] == rows[401]["score"] < 0.5
    assert toxicity.keep_clean(docs, model).columns == docs.columns
    assert toxicity.keep_clean(docs, model).count() == 322
    assert toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int")).weights == {}


def test_toxicity_training_passes_over_huge_texts(spark):
    rng = random.Random(4)
    texts = [sentence(rng) + (" you grubwort." if i % 4 == 0 else "") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    first = labels.filter(~toxicity.in_fold(F.col("doc_id"), 3, 1)).orderBy(F.xxhash64("doc_id")).first()["doc_id"]
    texts[first] = "word " * 5_000_000
    model = toxicity.train(frame(spark, texts), labels)
    assert "grubwort" in model.weights
    assert toxicity.train(frame(spark, texts), labels, max_chars=20_000).weights == model.weights


def test_golay_keys_meet_for_every_single_bit_change():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 64, 300, dtype=np.uint64)
    for distance in (0, 1, 2, 3):
        for _ in range(20):
            flips = np.array([sum(1 << int(b) for b in rng.choice(64, distance, replace=False)) for _ in words], np.uint64)
            left = set(zip(*map(np.ndarray.tolist, simhash.join_keys(words, True))))
            right = set(zip(*map(np.ndarray.tolist, simhash.join_keys(words ^ flips, False))))
            assert {r for r, _ in left & right} == set(range(300))


def test_near_duplicates_equal_brute_force(spark, tmp_path):
    rng = random.Random(2)
    base = [" ".join(sentence(rng) for _ in range(20)) for _ in range(12)]
    texts = [None, "", "one", "ONE", "two words", *base, *base, *(b.replace(" ", "\t", 3) for b in base),
             *(b + " " + WORDS[k] for k, b in enumerate(base))]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(frame(spark, texts, "simhash"), str(tmp_path)).collect()}

    def expected(text):
        words = (text or "").lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [expected(t) for t in texts]
    assert [rows[i]["simhash"] % (1 << 64) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [rows[i]["component_id"] for i in range(len(texts))] == group


def test_components_of_chains_and_stars(spark, tmp_path):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, k) for k in range(8, 30)] + [(30, 29), (30, 30), (200, 201), (201, 200)]
    found = dict(graph.connected_components(spark.createDataFrame(links, "x long, y long"), str(tmp_path)).collect())
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 31)}, 200: 200, 201: 200}
    assert graph.connected_components(spark.createDataFrame([], "x long, y long"), str(tmp_path / "none")).count() == 0


def test_minhash_estimates_similarity(spark, tmp_path):
    rng = random.Random(4)
    texts = ["", None, "Just three words", "just  three WORDS", *(" ".join(sentence(rng) for _ in range(n)) for n in (1, 5, 40, 40, 90))]
    rows = {r["doc_id"]: r for r in minhash.compare_edits(frame(spark, texts, "fingerprint"), str(tmp_path)).collect()}
    texts = [t or "" for t in texts]

    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())

    for i, text in enumerate(texts):
        following = texts[i - 1]  # by descending id; the last one comes after the first
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        assert (rows[i]["n_chars"], rows[i]["edited_text"]) == (len(text), edited)
        for name, other in (("near_edited", edited), ("near_next", following)):
            a, b = shingles(text), shingles(other)
            assert rows[i][name] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=0.15)
    assert rows[2]["fingerprint"] == rows[3]["fingerprint"]


def test_mixture_stays_within_a_block_of_its_weights(spark):
    parts, blocks = {"a": 5, "b": 3, "c": 2}, {"a": 41, "b": 90, "c": 3}
    schedule = mixing.Schedule(parts, blocks)
    order = sorted((schedule.slot(s, i), s) for s, n in blocks.items() for i in range(n))
    assert [slot for slot, _ in order] == list(range(134))
    placed, ideal, left = Counter(), dict.fromkeys(parts, 0.0), dict(blocks)
    for _, source in order:
        share = 1.0
        while share > 1e-9:  # the ideal mixture, in which a source that runs out leaves its share
            active = {s: parts[s] for s in parts if ideal[s] < blocks[s] - 1e-9}
            if not active:
                break
            step = min([share, *((blocks[s] - ideal[s]) * sum(active.values()) / p for s, p in active.items())])
            for s, p in active.items():
                ideal[s] += step * p / sum(active.values())
            share -= step
        placed[source] += 1
        assert all(abs(placed[s] - ideal[s]) < 1 for s in parts)
    rows = [(i, None if i % 7 == 0 else f"s{i % 3}", "word " * (i % 50)) for i in range(600)] + [(5, "s2", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("mix_slot", F.lit("clash"))
    mixed = mixing.mix_sources(docs, {"s0": 2, "s1": 1}, block_chars=500)
    assert mixed.count() == 602 and mixed.columns[:3] == ["doc_id", "source", "text"]
    assert mixed.groupBy("mix_slot").agg(F.countDistinct(F.coalesce("source", F.lit("-"))).alias("n")).filter("n > 1").count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_every_document_has_its_place_in_the_mixture(spark):
    # Repeated and missing ids, missing texts, and columns named like those that the operator works with.
    rows = [(None if i % 5 == 0 else i % 200, f"s{i % 3}", None if i % 11 == 0 else "ab " * (i * 7 % 40) + str(i), i, -i)
            for i in range(1, 700)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, _size long, c0 long")
    parts = {"s0": 3, "s1": 2, "s2": 1}
    found = mixing.mix_sources(docs, parts, block_chars=300).collect()
    assert sorted(tuple(r)[3:5] for r in found) == sorted(r[3:] for r in rows)

    def order(row):
        key = row["text"] if row["doc_id"] is None else str(row["doc_id"])
        number = 42 if key is None else xxhash.xxh64_intdigest(key.encode(), seed=42)
        return number - (1 << 64) if number >= 1 << 63 else number

    sizes = {s: sum(len(r["text"] or "") + 1 for r in found if r["source"] == s) for s in parts}
    schedule = mixing.Schedule(parts, {s: -(-n // 300) for s, n in sizes.items()})
    for source in parts:
        at, last = 0, None
        for row in sorted((r for r in found if r["source"] == source), key=lambda r: r["mix_offset"]):
            assert (row["mix_offset"], row["mix_slot"]) == (at, schedule.slot(source, at // 300))
            assert last is None or last <= order(row)
            at, last = at + len(row["text"] or "") + 1, order(row)


def test_rows_with_the_same_id_are_fingerprinted_once_each(spark, tmp_path):
    rows = [(1, "one " * 9), (1, "uno " * 30), (2, "two " * 12), (2, "dos " * 3), (2, "dos " * 3), (3, "three " * 10), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r["doc_id"], r["edited_text"]) for r in minhash.compare_edits(docs, str(tmp_path)).collect())
    following = {3: "dos " * 3, 2: "one " * 9, 1: "three " * 10}
    assert found == Counter((i, t[:len(t) - len(t) // 3] + following[i][:len(t) // 3]) for i, t in rows if i)
