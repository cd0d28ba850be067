"""BPE and token files against the tokenizers library."""

from __future__ import annotations

import functools
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm import bpe, simple8b, token_files

TEXTS = [None, "", "Hello  world, it's\n\n 42 days ", "naïve Ünïcode 　 <|endoftext|> end", "a" * 900 + " tail",
         "same", "same", " \t\x1c mixed \r\n  spaces", "日本語 text"]


@functools.cache
def tokenizer(name):
    library = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    found = library.Tokenizer.from_file(path)
    found.no_padding()
    found.no_truncation()
    return path, found


LETTERS = ["a", "B", "é", "É", "İ", "i\u0307", "\u0958", "\u0915", "\u093e", "ß", "Σ", "ς", "'s", "'", ".", ",", "!", "-", "_",
           "<|endoftext|>", "<|", "5", "٣", "½", "T\u0308", "\u1100", "\u1161", "日", "\u0301", "\x1c", "\x00", "\x85", "\u3000",
           "\t", "\n", "  ", "😀", "BELEDİYESİ."]


@given(st.lists(st.lists(st.sampled_from(LETTERS), max_size=12).map("".join), min_size=1, max_size=5))
@settings(max_examples=300, deadline=None)
def test_remembered_words_have_the_library_s_ids(values):
    path, library = tokenizer("word_bpe_49k.json")
    with open(path, "rb") as file:
        ids, lengths = token_files.load_encoder(file.read()).encode(values, end_id=7)
    expected = [[*e.ids, 7] for e in library.encode_batch(values, add_special_tokens=False)]
    assert lengths.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string")


def test_bpe_equals_the_library_and_round_trips(spark, docs):
    path, library = tokenizer("byte_bpe_50k.json")
    rows = bpe.decode_texts(bpe.encode_texts(docs, path), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row["decoded_text"] == text
    assert sorted(bpe.encode_texts(docs, path, decode=True).collect()) == sorted(rows)
    assert bpe.encode_texts(docs.limit(0), path).count() == 0


def test_long_words_merge_like_short_ones(monkeypatch):
    path, _ = tokenizer("byte_bpe_50k.json")
    with open(path, "rb") as f:
        encoder = bpe.BpeTokenizer(f.read())
    word = b"thethingaaaabbbannanaanthem" * 12
    by_heap = encoder.merge(word)
    monkeypatch.setattr(bpe, "LONG_WORD", 10_000)
    assert encoder.merge(word) == by_heap


def test_token_files_read_back_in_order(spark, docs, tmp_path):
    path, library = tokenizer("word_bpe_49k.json")
    token_files.write_token_table(docs.orderBy(F.desc("doc_id")), path, str(tmp_path / "t"), end_id=2)
    start = 0
    for row in token_files.read_token_table(spark, str(tmp_path / "t")).orderBy("doc_id").collect():
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(row["token_ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_table(docs.limit(0), path, str(tmp_path / "none"), end_id=2)
    assert token_files.read_token_table(spark, str(tmp_path / "none")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=300), st.integers(1, 40))
def test_simple8b_round_trip(values, repeats):
    array = np.array(values * repeats, np.uint64)
    packed, offsets, raw = simple8b.pack(array)
    assert (simple8b.unpack(packed, offsets, raw, len(array)) == array).all()
    middle = len(array) // 2
    assert (simple8b.unpack(packed, offsets, raw, len(array) - middle, middle) == array[middle:]).all()
