"""Token-id files: a corpus tokenised, packed with Simple-8b and laid out in document order.

A token table is a Parquet dataset with a row per block. A block holds whole documents in
ascending id order: their ids and lengths, the packed token ids, and the word offset of every
frame. Spark commits the files, so a lost executor or a repeated task leaves no half-written block.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm import simple8b
from marketlake.llm.batches import single_rows, text_slices, texts
from marketlake.llm.bpe import share_file

BLOCK_BYTES = 2 << 20  # of text; a longer document is a block of its own
CACHE_ENTRIES = 800_000
CLOSING_MARKS = ".,;:!?"
# White space other than the space itself, ASCII first. Python adds four control characters, the library doesn't.
SPACES = "\t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# The first 256 characters by kind: letters, digits and the space "a", all others ".".
CHARACTER_KINDS = bytes(ord("a") if chr(c).isalnum() or c == 0x20 else ord(".") for c in range(256))
# Byte-level vocabularies write a byte as its Latin-1 character where that is visible, else as one from 256 on.
HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(HIDDEN_BYTES) if byte != 0x20}
LAST_KNOWN = "\uffff"  # Python knows letters beyond it that the library takes for marks
MARKS = re.compile(r"(?:[^\w ]|_)+")
NEIGHBOURING_MARKS = re.compile(r"(?:[^\w ]|_){2}|[\U00010000-\U0010ffff]")
BLOCK_SCHEMA = ("shard int, first_token long, doc_ids array<long>, lengths array<long>, "
                "frame_offsets array<long>, escapes array<decimal(20,0)>, words binary")


class CachedEncoder:
    """The tokenizers library's encoder with a memory of the words it has met.

    Valid for lower-casing tokenizers whose tokens hold either letters or marks and no white space:
    each run of other characters is then encoded on its own, and equal runs give equal ids. New words
    are normalised together, and those of letters alone are encoded in one call: the last token of
    each carries the vocabulary's end-of-word suffix, which tells where the next word begins.
    """

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        plain = json.loads(definition) | {"normalizer": None, "added_tokens": []}
        self.letters = Tokenizer.from_str(json.dumps(plain))
        self.letters.pre_tokenizer = WhitespaceSplit()
        suffix, vocabulary = plain["model"]["end_of_word_suffix"], plain["model"]["vocab"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.cache: dict[str, bytes] = {"": b""}

    def _library(self, values: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(values, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _learn_letters(self, words: list[str]) -> None:
        text = " ".join(words)
        if not text.isascii():
            text = text.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = np.array(self.letters.encode(text, add_special_tokens=False).ids, "<u4")
        ends, data = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist(), ids.tobytes()
        self.cache.update(zip(words, [data[a:b] for a, b in zip([0, *ends], ends)], strict=True))

    def _learn(self, new: set[str]) -> None:
        """Remember words. A closing mark after a letter, as normalised, is a token of its own."""
        cache, letters = self.cache, {w for w in new if w.isascii() and w.isalpha() and w.islower()}
        new = list(new - letters)
        normalised = self.tokenizer.normalizer.normalize_str(" ".join(new)).split(" ") if new else []
        marked, other = [], [m for m in CLOSING_MARKS if m not in cache]
        for word, core in zip(new, normalised, strict=True):
            mark = ""
            if core[-1] in CLOSING_MARKS:
                core, mark = core[:-1], core[-1]
            if core.isalpha() and max(core) <= LAST_KNOWN:
                marked.append((word, core, mark))
                if core not in cache:
                    letters.add(core)
            else:
                other.append(word)
        cache.update(zip(other, self._library(other)))
        ascii_words = [w for w in letters if w.isascii()]
        for words in (ascii_words, list(letters.difference(ascii_words))):
            if words:
                self._learn_letters(words)
        for word, core, mark in marked:
            cache[word] = cache[core] + cache[mark]

    @staticmethod
    def _spaced(text: str) -> str:
        """The text with one space between words.

        It is lower-cased here where that equals the library's normal form. Marks then become words of
        their own, neighbouring ones together, so that fewer different words are left.
        """
        for space in SPACES[:5] if text.isascii() else SPACES:
            text = text.replace(space, " ")
        try:
            kinds = text.encode("latin-1").translate(CHARACTER_KINDS)
            lower, single = text.lower(), b".." not in kinds
        except UnicodeEncodeError:
            # Python alone writes a capital sigma in two ways.
            lower = text.lower() if "\u03a3" not in text and is_normalized("NFC", text) else None
            if lower is None or not is_normalized("NFC", lower):
                return text
            single = not NEIGHBOURING_MARKS.search(lower)
        if single:
            for mark in CLOSING_MARKS:
                lower = lower.replace(mark, f" {mark} ")
            return lower
        # 's and the like are tokens, and so may be <|...|>.
        if "'" in lower or "<|" in lower or max(lower) > LAST_KNOWN:
            return text
        return MARKS.sub(r" \g<0> ", lower)

    def encode(self, values: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, each with ``end_id`` at its end, and how many each has."""
        split = pc.split_pattern(pa.array([self._spaced(v) for v in values], pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.cache) > CACHE_ENTRIES:
            self.cache = {"": b""}
        known = list(map(self.cache.get, words))
        if None in known:
            self._learn({w for w, ids in zip(words, known) if ids is None})
            known = [self.cache[w] if ids is None else ids for w, ids in zip(words, known)]
        # Arrow lays out every word's ids in the order of the texts.
        found = pa.array(known, pa.binary()).take(coded.indices)
        ends = np.frombuffer(found.buffers()[1] or bytes(4), np.int32)[:len(found) + 1] // 4
        tokens = np.frombuffer(found.buffers()[2] or b"", "<u4")[:ends[-1]]
        text_ends = ends[split.offsets.to_numpy()]
        return np.insert(tokens, text_ends[1:], end_id), np.diff(text_ends).astype(np.int64) + 1


_encoders: dict[bytes, CachedEncoder] = {}


def load_encoder(definition: bytes) -> CachedEncoder:
    """One encoder, with its memory, per Python worker."""
    if definition not in _encoders:
        _encoders[definition] = CachedEncoder(definition)
    return _encoders[definition]


def write_token_table(docs: DataFrame, tokenizer_file: str, path: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenise whole texts, append ``end_id`` to each and write them in ascending id order.

    Rows without an id come first; rows with equal ids are all kept, next to each other. Null and
    empty texts hold the end id alone. Other columns are ignored. ``path`` must not exist yet.
    """
    definition = share_file(docs, tokenizer_file)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(definition.value)
        shard, written = TaskContext.get().partitionId(), 0
        schema = pa.schema([("shard", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("lengths", pa.list_(pa.int64())), ("frame_offsets", pa.list_(pa.int64())),
                            ("escapes", pa.list_(pa.decimal128(20, 0))), ("words", pa.binary())])
        for batch in text_slices(batches, "text", BLOCK_BYTES):
            tokens, lengths = encoder.encode(texts(batch, "text"), end_id)
            words, offsets, raw = simple8b.pack(tokens)
            row = [[shard], [written], [batch.column("id").to_pylist()], [lengths], [offsets], [raw], [words]]
            yield pa.record_batch([pa.array(v, f.type) for v, f in zip(row, schema)], schema=schema)
            written += len(tokens)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_table(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Read a token table back: (id, start, n_tokens, token_ids) per document.

    ``start`` counts the tokens of all documents before it; ``token_ids`` are packed little-endian
    unsigned 32-bit integers, the end id included.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per shard: the running total needs no more than the shards' sizes.
    sizes = blocks.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            lengths = np.array(row["lengths"], np.int64)
            raw = [int(v) for v in row["escapes"]]
            values = simple8b.unpack(row["words"], row["frame_offsets"], raw, int(lengths.sum()))
            ends = np.cumsum(lengths)
            data = values.astype("<u4").tobytes()
            tokens = [data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
            start = ends - lengths + row["first_token"] + row["shard_start"]
            yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(lengths),
                                   pa.array(tokens, pa.binary())], ["id", "start", "n_tokens", "token_ids"])

    found = blocks.join(F.broadcast(starts), "shard").mapInArrow(
        documents, "id long, start long, n_tokens long, token_ids binary")
    return found.withColumnRenamed("id", id_column)
