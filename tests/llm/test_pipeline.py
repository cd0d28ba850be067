"""The stages from documents to tokens."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from marketlake.llm import mixing


def test_one_row_stays_of_each_group_of_copies(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in ("stone", "river", "cloud"))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(1, a), (2, b), (None, c)} and kept.count() == 3


def test_tokens_keep_their_place_in_the_mixture(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = [(i, "abc"[i % 7 % 3], "word " * (200 + 4_000 * (i % 5))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    expected = [r["doc_id"] for r in mixing.mix_sources(docs).orderBy("mix_slot", "mix_offset").collect()]
    mixed, encoded = f"{tmp_path}/mixed", f"{tmp_path}/encoded"
    corpus_pipeline.mix_to_weights(spark, docs, "").repartition(5).write.parquet(mixed)
    corpus_pipeline.encode(spark, spark.read.parquet(mixed), "").write.parquet(encoded)
    found = spark.read.parquet(encoded)
    assert len(found.inputFiles()) > 1
    assert [r["doc_id"] for r in found.orderBy("mix_slot", "mix_offset").collect()] == expected
    assert found.select("mix_slot", "mix_offset").distinct().count() == len(rows)
