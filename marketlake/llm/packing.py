"""Packing documents into training sequences of a fixed length with as little padding as possible.

Documents are tokenised once and cut where they are longer than a sequence. Packing then only needs
each piece's length: pieces are dealt out over tasks, and every task fills sequences online by best
fit, taking the longest pieces of a batch first. It keeps a bounded number of sequences open. A bitset holds a bit for every amount of free space
that an open one has, so the tightest fit is its lowest set bit from the piece's length on. With too
many open, the fullest is closed.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import text_slices, texts
from marketlake.llm.bpe import share_file
from marketlake.llm.token_files import load_encoder

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 4096
# Pieces per packing task, at least and at most. Each task leaves a few sequences part-filled, a vanishing
# share of so many.
PIECES_PER_TASK = (20_000, 2_000_000)
PIECES_SCHEMA = "id long, piece int, start long, length long, ids_crc32 long"


class BestFit:
    """Sequences being filled; ``place`` puts a piece into the one that it fills best."""

    def __init__(self, size: int, max_open: int):
        self.size, self.max_open = size, max_open
        self.by_space: dict[int, list[int]] = {}  # open sequences by free space
        self.spaces = 0  # bit n is set while an open sequence has n tokens of free space
        self.open = self.started = 0

    def _take(self, space: int) -> int:
        sequences = self.by_space[space]
        sequence = sequences.pop()
        if not sequences:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) of a piece of 1 to ``size`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.started
            self.started += 1
        left = space - length
        if left:
            if self.open == self.max_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space.setdefault(left, []).append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.size - space


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = SEQUENCE_TOKENS,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's pieces: (id, piece, start, length, ids_crc32), ``end_id`` ending each document.

    Only documents of more than ``size`` tokens have several pieces; all but their last are full.
    """
    definition = share_file(docs, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(definition.value)
        for batch in text_slices(batches, "text", 2 << 20):
            tokens, lengths = encoder.encode(texts(batch, "text"), end_id)
            data, end, rows = memoryview(tokens.tobytes()), 0, []
            for doc_id, length in zip(batch.column("id").to_pylist(), lengths.tolist()):
                begin, end = end, end + length
                for piece, start in enumerate(range(0, length, size)):
                    stop = min(start + size, length)
                    crc = crc32(data[4 * (begin + start):4 * (begin + stop)])
                    rows.append((doc_id, piece, start, stop - start, crc))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(v, k) for v, k in zip(zip(*rows), kinds)],
                                  ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, PIECES_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer_file: str, work_dir: str, end_id: int, size: int = SEQUENCE_TOKENS,
                   max_open: int = OPEN_SEQUENCES, pieces_per_task: tuple[int, int] = PIECES_PER_TASK,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every piece of every document: (id, piece, start, length, ids_crc32, sequence_id, offset).

    A sequence's pieces lie in it without gaps from offset 0 on. Null and empty texts are a document of the
    end id alone; repeated rows and rows without an id are packed like any other. Other columns are
    ignored. ``work_dir`` is a new folder that all executors share.
    """
    spark = docs.sparkSession
    # Written, so that texts are tokenised once and a repeated task deals out the same pieces.
    cut_documents(docs, tokenizer_file, end_id, size, id_column, text_column).write.parquet(f"{work_dir}/pieces")
    pieces = spark.read.schema(PIECES_SCHEMA).parquet(f"{work_dir}/pieces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = BestFit(size, max_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            batch = batch.sort_by([("length", "descending")])
            placed = np.array([packer.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.record_batch([*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1])],
                                  [*batch.schema.names, "sequence_id", "offset"])

    count, (least, most) = pieces.count(), pieces_per_task
    tasks = min(-(-count // least), max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // most)))
    packed = pieces.repartition(max(1, tasks)).mapInArrow(run, f"{PIECES_SCHEMA}, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_column)
