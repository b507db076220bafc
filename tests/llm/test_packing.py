"""Packing of token ids into sequences: an exact round trip, and few sequences."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from policylens.llm.packing import pack, pack_pieces, packed_sequences, token_pieces
from policylens.llm.tokens import tokenizer_file


@pytest.mark.parametrize("n", [0, 1, 2, 700, 6000])
def test_lengths_are_packed_without_overlap_into_few_sequences(n):
    lengths = np.random.default_rng(n).lognormal(4.5, 1.1, n).astype(np.int64).clip(1, 512)
    sequence, offset = pack(lengths, 512)
    order = np.lexsort((offset, sequence))
    ends = (offset + lengths)[order]
    new = np.diff(sequence[order], prepend=-1) > 0
    assert (offset[order][new] == 0).all() and (offset[order][~new] == ends[:-1][~new[1:]]).all() and (ends <= 512).all()
    assert len(set(sequence)) <= 1.01 * -(-lengths.sum() // 512) + 1


def test_sequences_give_back_every_document(spark):
    # Made-up texts, among them missing, empty, repeated and very long ones.
    texts = [None, "", "a", "a", " ", "Größe <|endoftext|> 東京", "word " * 3000, *(f"text {k} " * (k % 40) for k in range(300))]
    docs = spark.createDataFrame([(k // 2 if k else None, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, piece string").repartition(5)
    pieces = token_pieces(docs, tokenizer_file(), 0, 64)
    placed = pack_pieces(pieces, 64, shard_pieces=200).cache()
    rows = placed.collect()
    sequences = {r.sequence_id: r.ids for r in packed_sequences(placed).collect()}
    assert {r.row for r in rows} == {r.row for r in pieces.collect()} and len({r.row for r in rows}) == len(rows)
    assert sum(map(len, sequences.values())) == sum(r.length for r in rows) and max(map(len, sequences.values())) <= 64
    found = []
    for r in sorted(rows, key=lambda r: r.row):
        ids = sequences[r.sequence_id][r.offset:r.offset + r.length]
        assert ids == r.ids and zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        if r.piece == 0:
            found.append((r.doc_id, []))
        assert r.start == len(found[-1][1]) and (r.piece == 0 or r.length == 64)
        found[-1][1].extend(ids)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want = [(k // 2 if k else None, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for k, t in enumerate(texts)]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_nothing_to_pack(spark):
    pieces = token_pieces(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file(), 0, 64, digest_only=True)
    assert pack_pieces(pieces, 64).where(F.col("sequence_id").isNotNull()).count() == 0
