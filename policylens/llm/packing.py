"""Packing of documents into training sequences of a fixed length.

A document's token ids are cut into pieces only if they are longer than a sequence.  The
pieces are then placed by the sum-of-squares rule: count the open sequences of every
residual gap, and put a piece where the sum of the squared counts becomes smallest.  That
keeps gaps of all sizes at hand, so that nearly every sequence ends up full.

The rule needs only the pieces' lengths.  Pieces are dealt out to shards of a bounded size
by the hash of their row, and every shard is packed by itself; a shard leaves about one
sequence that isn't full, whatever its number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from policylens.config import scratch_path
from policylens.llm.text import blocks, scramble, with_id
from policylens.llm.tokens import encoder

#: Pieces packed together by one task, about 20 seconds of work.
SHARD_PIECES = 1 << 20
#: Share of the shortest pieces that are placed last, to fill what the others leave.
FILLERS = 0.3

PIECE = "row long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int, id_col: str = "doc_id", text_col: str = "text",
                 digest_only: bool = False) -> DataFrame:
    """Token ids of every text, ended by ``end_id``, in pieces of at most ``length`` ids.

    Only the first piece of a longer document may be shorter than ``length``.  Columns: the
    id, ``row`` (a number of its own for every piece), ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers) and, unless ``digest_only``, ``ids``.  Null and empty texts are one
    piece that holds the end id.  The pieces are stored once, so every reader sees the same
    row numbers.
    """
    spark = docs.sparkSession
    names = ["id", "row", "piece", "start", "length", "ids_crc32"] + ["ids"] * (not digest_only)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, row = encoder(tokenizer), TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, lengths = coder.encode(block)
                ids, lengths = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4"), lengths + 1
                n = -(-lengths // length)
                text = np.repeat(np.arange(len(n)), n)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
                ends = lengths[text] - (n[text] - 1 - piece) * length
                starts = np.maximum(ends - length, 0)
                before = (np.cumsum(lengths) - lengths)[text]
                raw = memoryview(ids).cast("B")
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip((before + starts).tolist(), (before + ends).tolist(), strict=True)]
                columns = [batch.column(0).take(pa.array(text + block.first)), pa.array(row + np.arange(len(text))),
                           pa.array(piece.astype(np.int32)), pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())]
                if not digest_only:
                    bounds = np.append(before + starts, len(ids)).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.astype(np.int32))))
                row += len(text)
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    path = scratch_path(spark, "token-pieces")
    rows.mapInArrow(run, with_id(docs, id_col, PIECE + ", ids array<int>" * (not digest_only))).write.parquet(path)
    return spark.read.parquet(path).withColumnRenamed("id", id_col)


class _Sequences:
    """Open and closed sequences of one shard, packed by the sum-of-squares rule."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.open = np.zeros(capacity + 1, np.int64)
        self.with_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.members: list[list[int]] = []

    def place(self, pieces: np.ndarray) -> None:
        capacity, counts = self.capacity, self.open
        for piece, size in zip(pieces.tolist(), self.lengths[pieces].tolist(), strict=True):
            gap, change = capacity, 2 * counts[capacity - size] + 1 if size < capacity else 0
            before = counts[size:capacity]
            if len(before):
                # A sequence moves from its gap to the one that the piece leaves; a full one isn't counted.
                gains = np.where(before > 0, before - counts[:capacity - size], -capacity * len(self.lengths))
                best = int(gains.argmax())
                if before[best] and 2 - 2 * gains[best] <= change:
                    gap, change = size + best, 2 - 2 * gains[best]
                if before[0] and 1 - 2 * before[0] <= change:
                    gap = size
            if gap == capacity:
                sequence = len(self.members)
                self.members.append([])
            else:
                sequence = self.with_gap[gap].pop()
                counts[gap] -= 1
            self.members[sequence].append(piece)
            if gap > size:
                counts[gap - size] += 1
                self.with_gap[gap - size].append(sequence)

    def reopen(self) -> np.ndarray:
        """Empty all sequences that have a gap, and return their pieces."""
        loose = [piece for sequences in self.with_gap for s in sequences for piece in self.members[s]]
        for sequences in self.with_gap:
            for s in sequences:
                self.members[s] = []
            sequences.clear()
        self.open[:] = 0
        return np.array(loose, np.int64)

    def used(self) -> list[list[int]]:
        return [m for m in self.members if m]


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece; ``lengths`` are from 1 to ``capacity``.

    The shortest pieces come last.  Then the sequences that still have gaps are emptied and
    their pieces are placed again, longest first, as long as that saves a sequence.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    packed = _Sequences(lengths, capacity)
    if len(lengths):
        filler = lengths <= np.quantile(lengths, FILLERS)
        small = np.flatnonzero(filler)
        packed.place(np.flatnonzero(~filler))
        packed.place(small[np.argsort(-lengths[small], kind="stable")])
    best = packed.used()
    while True:
        loose = packed.reopen()
        packed.place(loose[np.argsort(-lengths[loose], kind="stable")])
        now = packed.used()
        if len(now) >= len(best):
            break
        best = now
    for k, pieces in enumerate(best):
        sequence[pieces] = k
        offset[pieces] = np.cumsum(lengths[pieces]) - lengths[pieces]
    return sequence, offset


def pack_pieces(pieces: DataFrame, length: int, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the piece's place in its sequence) to stored
    pieces with the columns ``row`` and ``length``."""
    shards = max(1, -(-pieces.count() // shard_pieces))
    columns = pieces.columns
    schema = StructType([*pieces.schema.fields, *StructType.fromDDL("sequence_id long, offset long").fields])

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        order = np.argsort(scramble(table.column("row").to_numpy().astype(np.uint64)))
        table = table.take(pa.array(order))
        sequence, offset = pack(table.column("length").to_numpy(), length)
        return table.select(columns).append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 40))).append_column("offset", pa.array(offset))

    return pieces.withColumn("_shard", F.pmod(F.xxhash64("row"), F.lit(shards))).groupBy("_shard").applyInArrow(run, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves, from placed pieces with their ``ids``: ``sequence_id``,
    ``ids`` and ``starts`` (where each piece begins).  One sequence is gathered at a time,
    which its length bounds."""
    parts = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("starts"))
