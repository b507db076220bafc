"""Token ids of a corpus in a compact binary form.

A table of chunks holds whole documents in ascending order of their ids.  A chunk's token
ids are cut into blocks of a fixed size; each block is transposed into planes (all lowest
bytes, then all second bytes, or the same bit by bit), where neighbours are alike, and
every plane is compressed with zstandard.  Beside the planes, a chunk holds its index:
the documents with their lengths, and the chunk's place in the corpus.  Chunks are rows
of a Parquet table, so they are written, found and read by any number of tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policylens.llm.text import blocks
from policylens.llm.tokens import encoder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 19


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Compressed planes of one block, lowest first; planes of zeros at the top are left
    out."""
    raw = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        raw = np.packbits(np.unpackbits(raw, axis=1, bitorder="little"), axis=0)
    used = np.flatnonzero(raw.any(0))
    pack = zstandard.ZstdCompressor(level=1)
    return [pack.compress(np.ascontiguousarray(raw[:, k]).tobytes()) for k in range(used[-1] + 1 if len(used) else 0)]


def from_planes(planes: list[bytes], n: int, bits: bool = False) -> np.ndarray:
    """The ``n`` ids of a block."""
    unpack = zstandard.ZstdDecompressor()
    got = [np.frombuffer(unpack.decompress(p), np.uint8) for p in planes]
    raw = np.zeros((n, 4), np.uint8)
    if bits:
        wide = np.zeros((n, 32), np.uint8)
        for k, plane in enumerate(got):
            wide[:, k] = np.unpackbits(plane, count=n)
        raw = np.packbits(wide, axis=1, bitorder="little")
    else:
        for k, plane in enumerate(got):
            raw[:, k] = plane
    return np.ascontiguousarray(raw).view("<u4").ravel().astype(np.uint32)


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                    bits: bool = False) -> None:
    """Encode every text, append ``end_id`` and write the chunks to ``path``.

    Documents are dealt out by ranges of their ids (long integers); null ids come first,
    and rows with the same id stand next to each other.  Null texts are encoded as empty
    ones, which leaves the end id.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange(shards, "id").sortWithinPartitions("id")
            .select(F.spark_partition_id().alias("part"), "id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, first = encoder(tokenizer), 0
        held, docs_held, lengths_held = [], [], []

        def chunk(part: int) -> pa.RecordBatch:
            ids = np.concatenate(held)
            planes = [to_planes(ids[k:k + BLOCK_IDS], bits) for k in range(0, len(ids), BLOCK_IDS)]
            row = {"part": [part], "first": [first], "n_ids": [len(ids)], "docs": [[d for x in docs_held for d in x]],
                   "lengths": [np.concatenate(lengths_held).tolist()], "planes": [planes]}
            return pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("docs", pa.list_(pa.int64())),
                                                              ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.list_(pa.binary())))]))

        part = None
        for batch in batches:
            if batch.num_rows:
                part = batch.column("part")[0].as_py()
            for block in blocks(batch.column("text")):
                ids, lengths = coder.encode(block)
                held.append(np.insert(ids, np.cumsum(lengths), end_id))
                lengths_held.append(lengths + 1)
                docs_held.append(batch.column("id").slice(block.first, len(lengths)).to_pylist())
                if sum(map(len, held)) >= CHUNK_IDS:
                    yield chunk(part)
                    first += sum(map(len, held))
                    held, docs_held, lengths_held = [], [], []
        if held:
            yield chunk(part)

    schema = "part int, first long, n_ids long, docs array<long>, lengths array<long>, planes array<array<binary>>"
    rows.mapInArrow(run, schema).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str, digest_only: bool = False, bits: bool = False) -> DataFrame:
    """The documents of a table of chunks: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers) and, unless ``digest_only``, ``ids``."""
    chunks = spark.read.parquet(path)
    # One total for each task that wrote, so this stays small.
    ended, starts = 0, {}
    for part, n in sorted(chunks.groupBy("part").agg(F.sum("n_ids")).collect()):
        starts[part], ended = ended, ended + n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = row["n_ids"]
                sizes = [min(BLOCK_IDS, n - k) for k in range(0, n, BLOCK_IDS)]
                ids = np.concatenate([from_planes(planes, size, bits) for planes, size in zip(row["planes"], sizes, strict=True)])
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                own = [ids[a:b] for a, b in zip(begins, ends, strict=True)]
                columns = [pa.array(row["docs"], pa.int64()), pa.array(begins + row["first"] + starts[row["part"]]), pa.array(row["lengths"], pa.int64()),
                           pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in own], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if not digest_only:
                    columns, names = [*columns, pa.array([x.tolist() for x in own], pa.list_(pa.int64()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return chunks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * (not digest_only))
