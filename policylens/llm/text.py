"""Vectorised word handling shared by the text operators.

Arrow hands a task its texts as one run of UTF-8 bytes with offsets.  The helpers
below find the words of many texts at once and give each a 64-bit hash, so that no
Python code runs per word.  A word's hash depends on its bytes only: it is a
polynomial in them, read from running sums, then scrambled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

U = np.uint64
BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 250

_bytes = np.arange(256)
#: Bytes of words that end at ASCII white space only.
SPACED = ~((_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D)))
#: Bytes of words made of ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = (((_bytes >= 0x30) & (_bytes <= 0x39)) | ((_bytes >= 0x41) & (_bytes <= 0x5A))
                | ((_bytes >= 0x61) & (_bytes <= 0x7A)) | (_bytes >= 0x80))
#: Lower-cases A-Z and leaves every other byte as it is.
FOLD = np.where((_bytes >= 0x41) & (_bytes <= 0x5A), _bytes + 32, _bytes).astype(np.uint8)

_powers = np.ones(1, U)
_inverse_powers = np.ones(1, U)


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


_byte_codes = scramble(np.arange(1, 257, dtype=U) * U(BASE))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        for inverse in (False, True):
            steps = np.full(size, pow(BASE, -1, 1 << 64) if inverse else BASE, U)
            steps[0] = 1
            if inverse:
                _inverse_powers = np.multiply.accumulate(steps)
            else:
                _powers = np.multiply.accumulate(steps)
    return _powers, _inverse_powers


@dataclass
class Block:
    """Consecutive texts of a batch: rows ``first`` to ``first + len(offsets) - 2``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of a bounded size; a longer text is a block
    of its own.  Null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, what = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(what, np.uint8) if what is not None and what.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1
        hi = min(max(hi, lo + 1), lo + BLOCK_TEXTS, len(column))
        yield Block(lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


@dataclass
class Words:
    """Words of a block: hashes, byte spans, and the first word of every text
    (with one more entry for the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def spans(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of marked bytes; a run never crosses texts."""
    n = len(member)
    opens = np.zeros(n + 1, bool)
    opens[offsets] = True
    starts = member & opens[:-1]
    starts[1:] |= member[1:] & ~member[:-1]
    ends = member & opens[1:]
    ends[:-1] |= member[:-1] & ~member[1:]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def prefix_polynomials(codes: np.ndarray) -> np.ndarray:
    """What ``hashes`` needs to read the hash of any stretch of ``codes``."""
    powers, _ = _powers_up_to(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, U)
    np.cumsum(codes * powers[:len(codes)], out=sums[1:])
    return sums


def running_sums(data: np.ndarray) -> np.ndarray:
    """Prefix polynomials of bytes."""
    return prefix_polynomials(_byte_codes[data])


def hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return scramble((sums[ends] - sums[starts]) * _powers_up_to(len(sums))[1][starts])


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span."""
    return hashes(running_sums(data), starts, ends)


def words(block: Block, letters: np.ndarray = SPACED, fold: bool = True) -> Words:
    """All words of a block: runs of the bytes that ``letters`` marks."""
    if len(block.data) == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, U), none, none, np.zeros(len(block.offsets), np.int64))
    starts, ends = spans(letters[block.data], block.offsets)
    data = FOLD[block.data] if fold else block.data
    return Words(hash_spans(data, starts, ends), starts, ends, np.searchsorted(starts, block.offsets))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every run of ``size`` words; a text with fewer words, but
    not none, gives one run of all of them."""
    h, n = found.hashes, len(found.hashes)
    salts = scramble(np.arange(1, size + 1, dtype=U) * U(BASE))
    texts = np.repeat(np.arange(len(found.first) - 1), found.counts)
    full = max(0, n - size + 1)
    runs = np.zeros(full, U)
    for j in range(size):
        runs += h[j:j + full] * salts[j]
    inside = np.arange(full) + size <= found.first[1:][texts[:full]]
    runs, of = scramble(runs[inside]), texts[:full][inside]
    short = np.flatnonzero((found.counts > 0) & (found.counts < size))
    if len(short):
        more = [np.sum(h[a:b] * salts[:b - a], dtype=U) for a, b in zip(found.first[short], found.first[short + 1], strict=True)]
        runs, of = np.concatenate([runs, scramble(np.array(more, U))]), np.concatenate([of, short])
    return runs, of


def with_id(docs: DataFrame, id_col: str, schema: str) -> StructType:
    """A schema of the id, under the name ``id``, and the columns of ``schema``."""
    return StructType([StructField("id", docs.schema[id_col].dataType), *StructType.fromDDL(schema).fields])


def per_text(docs: DataFrame, id_col: str, text_col: str, schema: str, prepare: Callable) -> DataFrame:
    """One output row per row of ``docs``: the id and the columns of ``schema``.

    ``prepare()`` runs once per task and returns a function from a ``Block`` to the
    columns' values for the block's texts.  The id can be a struct of a row's columns, so
    that rows can be filtered by what is found without a join.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            done = [work(block) for block in blocks(batch.column(1))]
            if done:
                columns = [pa.concat_arrays([pa.array(part[k]) for part in done]) for k in range(len(names))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *names])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, with_id(docs, id_col, schema)).withColumnRenamed("id", id_col)


def totals(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's stretch; ``first`` has the stretches' bounds."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
