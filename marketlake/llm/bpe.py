"""Byte-level BPE encoding and decoding with a published vocabulary file.

A word is split into parts; one array holds the parts and another the merge rank at each boundary
between them. The smallest rank is looked up by scanning the array, its boundary is deleted and the
two neighbouring ranks are refreshed. Scanning beats any tree for the short arrays that words
give; a word of more than ``LONG_WORD`` bytes is merged with a heap instead, with the same result.
"""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import text_slices, texts

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_WORD = 200
CACHE_ENTRIES = 200_000
NO_RANK = 1 << 60
ID_BITS = 24


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for code points from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class BpeTokenizer:
    """Encodes texts to token ids and back, for a byte-level BPE file in the tokenizers format."""

    def __init__(self, definition: bytes):
        parsed = json.loads(definition)
        ids = parsed["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        # A pair of adjacent ids, packed into one integer, has the rank of its merge.
        self.ranks = {ids[a] << ID_BITS | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        alphabet = byte_alphabet()
        self.byte_ids = [ids[c] for c in alphabet]
        byte_of = {c: b for b, c in enumerate(alphabet)}
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.token_bytes = {i: bytes(byte_of[c] for c in t) for t, i in ids.items()}
        self.token_bytes |= {i: t.encode() for t, i in special.items()}
        self.special = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.words = regex.compile(WORD_PATTERN)
        self.space_run = regex.compile(r" \s")
        self.chunks = regex.compile(r"\s*\S+|\s+")
        self.cache: dict[str, bytes] = {}
        self.word_cache: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """The ids of a word's parts after all merges, lowest rank first and leftmost among equals."""
        parts = [self.byte_ids[b] for b in word]
        if len(parts) > LONG_WORD:
            return self._merge_long(parts)
        rank = self.ranks.get
        ranks = [rank(a << ID_BITS | b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != NO_RANK:
            i = ranks.index(best)
            parts[i] = part = self.merged[best]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << ID_BITS | part, NO_RANK)
            if i < len(ranks):
                ranks[i] = rank(part << ID_BITS | parts[i + 1], NO_RANK)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges from a heap of (rank, position); merged-away parts are -1."""
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))

        def rank_at(i: int) -> int:
            return self.ranks.get(parts[i] << ID_BITS | parts[after[i]], NO_RANK) if i >= 0 and after[i] < size else NO_RANK

        heap = [(r, i) for i in range(size) if (r := rank_at(i)) != NO_RANK]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if parts[i] < 0 or rank_at(i) != r:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = self.merged[r], -1, after[gone]
            if after[i] < size:
                before[after[i]] = i
            for j in (before[i], i):
                if (new := rank_at(j)) != NO_RANK:
                    heapq.heappush(heap, (new, j))
        return [p for p in parts if p >= 0]

    def _encode_plain(self, text: str) -> bytes:
        get, remember = self.word_cache.get, self._remember_word
        return b"".join([get(word) or remember(word) for word in self.words.findall(text)])

    def _remember_word(self, word: str) -> bytes:
        if len(self.word_cache) >= CACHE_ENTRIES:
            self.word_cache.clear()
        packed = array("I", self.merge(word.encode())).tobytes()
        if len(word) <= LONG_WORD:
            self.word_cache[word] = packed
        return packed

    def _remember(self, chunk: str) -> bytes:
        if len(self.cache) >= CACHE_ENTRIES:
            self.cache.clear()
        packed = self._encode_plain(chunk)
        if len(chunk) <= LONG_WORD:
            self.cache[chunk] = packed
        return packed

    def _encode_segment(self, text: str) -> bytes:
        # No word reaches over white space and none but its first space belongs to a word, so a
        # text can be encoded, and remembered, in pieces that start where a white-space run does.
        if self.space_run.search(text):
            chunks = self.chunks.findall(text)
        else:
            first, *rest = text.split(" ")
            chunks = [first, *[" " + word for word in rest]]
        get, remember = self.cache.get, self._remember
        return b"".join([get(c) or remember(c) for c in chunks])

    def encode(self, text: str) -> bytes:
        """Token ids as packed little-endian unsigned 32-bit integers. Special tokens are recognised."""
        if self.splitter is None or not self.splitter.search(text):
            return self._encode_segment(text)
        pieces = self.splitter.split(text)
        return b"".join(self.special.get(p) or self._encode_segment(p) for p in pieces)

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that form no UTF-8 become replacement characters."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_loaded: dict[bytes, BpeTokenizer] = {}


def load_tokenizer(definition: bytes) -> BpeTokenizer:
    """One tokenizer, with its word cache, per Python worker."""
    if definition not in _loaded:
        _loaded[definition] = BpeTokenizer(definition)
    return _loaded[definition]


def share_file(docs: DataFrame, path: str):
    """The tokenizer file's bytes, read where the job starts and sent to every executor."""
    with open(path, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                 decode: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Encode whole texts: (id, token_ids), ids packed as little-endian unsigned 32-bit integers.

    One row comes out per row that goes in, repeated rows and null ids included. Null and empty
    texts have no tokens. Of the other columns, those in ``keep`` follow. Characters newer than the
    Unicode tables of the ``regex`` package count as symbols, not letters, when words are split.
    With ``decode``, the ids are decoded again in the same pass and ``decoded_text`` is added.
    """
    definition = share_file(docs, tokenizer_file)
    names = ["id", "token_ids"] + ["decoded_text"] * decode + [*keep]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        for batch in text_slices(batches, "text"):
            packed = [tokenizer.encode(t) for t in texts(batch, "text")]
            columns = [batch.column("id"), pa.array(packed, pa.binary())]
            if decode:
                columns.append(pa.array([tokenizer.decode(p) for p in packed], pa.string()))
            yield pa.record_batch(columns + [batch.column(c) for c in keep], names)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), *keep)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, token_ids binary" + ", decoded_text string" * decode
    schema += "".join(f", `{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def decode_texts(encoded: DataFrame, tokenizer_file: str, ids_column: str = "token_ids",
                 text_column: str = "decoded_text") -> DataFrame:
    """Add the text that the packed token ids stand for; null ids give the empty text."""
    definition = share_file(encoded, tokenizer_file)

    @F.pandas_udf("string")
    def decode(packed):
        tokenizer = load_tokenizer(definition.value)
        return packed.map(lambda ids: tokenizer.decode(ids or b""))

    return encoded.withColumn(text_column, decode(F.col(ids_column)))
