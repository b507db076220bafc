"""Phrases whose words stand together more often than chance would have it.

Every run of up to three words gets a Rabin-Karp fingerprint, read from prefix polynomials
over the words' hashes.  Tasks count the fingerprints of some ten megabytes of text at a
time and pass on each one's count with a pointer to one occurrence; the counts are then
added up shard by shard.  Only fingerprints that are frequent in the whole corpus are
turned back into text, by their pointers, and only those phrases are scored.  At last the
reported phrases are compared with the text wherever their fingerprints occur: if two
phrases share one, all is counted afresh with other fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policylens.config import scratch_path
from policylens.llm.text import FOLD, Block, blocks, hash_spans, hashes, prefix_polynomials, scramble, spans

LONGEST = 3
#: Fingerprints counted together in a task, and text whose fingerprints make up one shard.
CHUNK_GRAMS = 3_000_000
SHARD_BYTES = 16 << 20
#: Ranges of fingerprints in a shard that are added up one after another, so that a task holds only one.
RANGES = 8
#: Phrases checked against the text in one pass.
CHECKED_PHRASES = 200_000

_ends_piece = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_in_word = ~(_ends_piece | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8)))
#: Arrays of a shard's part: differences of sorted fingerprints, document, place, bytes, count.
FIELDS = ("<u8", "<u4", "<u4", "<u4", "<u4")


class Fingerprints:
    """All runs of up to ``LONGEST`` words of a block: ``prints``, and the ``text``, first
    byte (``starts``) and end (``ends``) of each.  ``seed`` picks one of 256 sets of
    fingerprints; only their first ``bits`` bits are used."""

    def __init__(self, block: Block, languages: np.ndarray, seed: int, bits: int):
        self.data = FOLD[block.data]
        first, last = spans(_in_word[block.data], block.offsets)
        words = hash_spans(self.data ^ np.uint8(seed), first, last)
        text = np.searchsorted(block.offsets, first, "right") - 1
        piece = np.cumsum(_ends_piece[block.data])[first] if len(first) else first
        self.n_words = np.bincount(text, minlength=len(block.offsets) - 1)
        sums = prefix_polynomials(words)
        prints, starts, ends, texts = [], [], [], []
        for n in range(1, LONGEST + 1):
            runs = max(0, len(first) - n + 1)
            # Texts and pieces only ever go up, so equal ends mean that all between is equal.
            at = np.flatnonzero((text[:runs] == text[n - 1:]) & (piece[:runs] == piece[n - 1:]))
            prints.append(hashes(sums, at, at + n))
            starts.append(first[at])
            ends.append(last[at + n - 1])
            texts.append(text[at])
        self.text, self.starts, self.ends = np.concatenate(texts), np.concatenate(starts), np.concatenate(ends)
        self.prints = cut(scramble(np.concatenate(prints) ^ languages[self.text]), bits)


def cut(prints: np.ndarray, bits: int) -> np.ndarray:
    return prints >> np.uint64(64 - bits) << np.uint64(64 - bits)


def squeeze(arrays: list[np.ndarray]) -> bytes:
    """Arrays of one length as compressed byte planes."""
    planes = [np.ascontiguousarray(a.astype(t).view(np.uint8).reshape(len(a), np.dtype(t).itemsize).T).tobytes() for a, t in zip(arrays, FIELDS, strict=True)]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def unsqueeze(packed: bytes, n: int) -> list[np.ndarray]:
    raw, arrays = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8), []
    for kind in FIELDS:
        size = n * np.dtype(kind).itemsize
        arrays.append(np.ascontiguousarray(raw[:size].reshape(-1, n).T).view(kind).ravel())
        raw = raw[size:]
    return arrays


def joined(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Every column in one piece; its parts are let go as soon as that is done."""
    whole = []
    for column in columns:
        whole.append(np.concatenate(column))
        column.clear()
    return whole


def shard_parts(keys: np.ndarray, grams: list[np.ndarray], shards: int) -> pa.RecordBatch:
    """Counts of one chunk, cut into the shards' parts; ``grams`` is emptied on the way."""
    # What np.unique does, without its copies.
    first = np.argsort(grams[0])
    prints = grams[0][first]
    new = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
    n = np.diff(new, append=len(prints))
    prints, first = prints[new], first[new]
    many = np.flatnonzero(grams[4] != 1)
    np.add.at(n, np.searchsorted(prints, grams[0][many]), grams[4][many] - 1)
    doc, start, size = (g[first] for g in grams[1:4])
    grams.clear()
    bounds = np.searchsorted(prints, ((np.arange(shards * RANGES + 1) << 32) // (shards * RANGES)).astype(np.uint64)[:-1] << np.uint64(32))
    bounds = np.append(bounds, len(prints))
    rows = []
    for shard in range(shards):
        edges = bounds[shard * RANGES:(shard + 1) * RANGES + 1]
        if edges[0] < edges[-1]:
            own, place = np.unique(doc[edges[0]:edges[-1]], return_inverse=True)
            packed = [squeeze([np.diff(prints[a:b], prepend=np.uint64(0)), place[a - edges[0]:b - edges[0]], start[a:b], size[a:b], n[a:b]])
                      for a, b in zip(edges, edges[1:], strict=False)]
            rows.append((shard, np.diff(edges).tolist(), keys[own].tobytes(), packed))
    types = [pa.int32(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["shard", "n", "keys", "counts"])


def add_up_range(table: pa.Table, k: int, min_count: int) -> pa.Table:
    columns = [[np.zeros(0, t)] for t in (np.uint64, np.int64, np.uint32, np.uint32, np.uint32)]
    for sizes, keys, counts in zip(*(table.column(c) for c in ("n", "keys", "counts")), strict=True):
        if entries := sizes[k].as_py():
            steps, place, *rest = unsqueeze(counts[k].as_buffer(), entries)
            own = np.frombuffer(keys.as_buffer(), np.int64)
            for column, values in zip(columns, [np.cumsum(steps, dtype=np.uint64), own[place], *rest], strict=True):
                column.append(values)
    prints, key, start, size, n = joined(columns)
    order = np.argsort(prints, kind="stable")
    prints = prints[order]
    first = np.flatnonzero(np.concatenate([[len(prints) > 0], prints[1:] != prints[:-1]])[:len(prints)])
    total = np.add.reduceat(n[order], first, dtype=np.int64) if len(first) else np.zeros(0, np.int64)
    kept = total >= min_count
    at = order[first[kept]]
    return pa.table({"key": key[at], "start": start[at].astype(np.int32), "size": size[at].astype(np.int32), "a": total[kept]})


def add_up(table: pa.Table, min_count: int) -> pa.Table:
    """The frequent fingerprints of a shard, each with one occurrence."""
    return pa.concat_tables([add_up_range(table, k, min_count) for k in range(RANGES)])


def _keyed(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """Texts with their language and a key that copies of a text share."""
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.select(F.xxhash64("lang", "text").alias("key"), F.xxhash64("lang").alias("language"), "lang", "text")


def frequent_phrases(docs: DataFrame, min_count: int, lang_col: str = "lang", text_col: str = "text", seed: int = 0, bits: int = 64) -> DataFrame:
    """``lang``, ``phrase`` and ``a`` (occurrences) of all runs of up to three words that
    occur at least ``min_count`` times; the empty phrase counts the words of the language."""
    texts = _keyed(docs, lang_col, text_col)
    shards = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, keys, grams, texts_held = [[] for _ in FIELDS], [], 0, 0
        for batch in batches:
            key, language = (batch.column(k).to_numpy() for k in (0, 1))
            for block in blocks(batch.column(2)):
                rows = slice(block.first, block.first + len(block.offsets) - 1)
                languages = language[rows].view(np.uint64)
                found = Fingerprints(block, languages, seed, bits)
                # The empty phrase: one entry for every text, which counts its words.
                used = np.flatnonzero(found.n_words)
                nothing = np.zeros(len(used), np.int64)
                new = [np.concatenate([found.prints, cut(scramble(languages[used]), bits)]),
                       *(np.concatenate(pair).astype(np.uint32) for pair in (
                           (found.text + texts_held, used + texts_held), (found.starts - block.offsets[found.text], nothing),
                           (found.ends - found.starts, nothing), (np.ones(len(found.prints), np.uint32), found.n_words[used])))]
                for column, values in zip(held, new, strict=True):
                    column.append(values)
                keys.append(key[rows])
                grams, texts_held = grams + len(new[0]), texts_held + len(languages)
                if grams >= CHUNK_GRAMS:
                    yield shard_parts(np.concatenate(keys), joined(held), shards)
                    keys, grams, texts_held = [], 0, 0
        if grams:
            yield shard_parts(np.concatenate(keys), joined(held), shards)

    counted = texts.select("key", "language", "text").mapInArrow(count_grams, "shard int, n array<int>, keys binary, counts array<binary>")
    found = counted.groupBy("shard").applyInArrow(lambda table: add_up(table, min_count), "key long, start int, size int, a long")
    by_text = found.groupBy("key").agg(F.collect_list(F.struct("start", "size", "a")).alias("found"))
    # Copies of a text are merged before they are sent anywhere.
    once = texts.groupBy("key").agg(F.first(F.struct("lang", "text")).alias("doc"))
    occurrences = by_text.join(once, "key").select(F.col("doc.lang").alias("lang"), F.encode("doc.text", "utf-8").alias("text"), "found")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

    def phrase(at):
        words = F.decode(F.substring("text", at["start"] + 1, at["size"]), "utf-8")
        return F.struct(F.translate(F.regexp_replace(words, "[ \t]+", " "), upper, lower).alias("phrase"), at["a"].alias("a"))

    return occurrences.select("lang", F.inline(F.transform("found", phrase)))


def scored(phrases: DataFrame, top: int, min_count: int, inside_percent: int) -> DataFrame:
    """The ``top`` collocations of every language among the frequent phrases."""
    def words(phrase):
        return F.split(phrase, " ")

    totals = phrases.where("phrase = ''").select("lang", F.col("a").alias("n"))
    sized = phrases.where("phrase <> ''").select("lang", "phrase", "a", F.size(words(F.col("phrase"))).alias("size"))
    candidates = sized.where((F.col("size") > 1) & (F.col("a") >= min_count))
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", F.array_join(F.slice(words(F.col("phrase")), F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(words(F.col("phrase")), F.col("k") + 1, F.col("size")), " ").alias("tail"))
    heads = sized.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = sized.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    # Integers of up to 38 digits, so that no product overflows.
    score = F.expr("1000000bd * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    best = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r", "head", "tail")).alias("cut"))
    # All shorter phrases that lie within a candidate, with its count.
    inner = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1),"
                   " i -> array_join(slice(split(phrase, ' '), i, n), ' '))))")
    longer = candidates.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(
        F.max("longer").alias("longer"))
    free = best.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = free.select("*", place.alias("rank")).where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "cut.head", "cut.tail")


def shared_fingerprints(docs: DataFrame, phrases: list[tuple[str, str, int]], lang_col: str, text_col: str, seed: int, bits: int) -> int:
    """How often a fingerprint of one of the ``phrases`` (language, its hash, text) stands for other text."""
    texts = _keyed(docs, lang_col, text_col)
    words = [phrase.encode() for _, phrase, _ in phrases]
    ends = np.cumsum([0] + [len(w) for w in words])
    known = Fingerprints(Block(0, np.frombuffer(b"".join(words), np.uint8), ends), np.array([h for *_, h in phrases], np.int64).view(np.uint64), seed, bits)
    whole = (known.starts == ends[known.text]) & (known.ends == ends[known.text + 1])
    order = np.argsort(known.prints[whole])
    prints, of = known.prints[whole][order], known.text[whole][order]
    letters = known.data
    shared = docs.sparkSession.sparkContext.broadcast((prints, of, ends, letters, words))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, of, ends, letters, words = shared.value
        others = 0
        for batch in batches:
            languages = batch.column(0).to_numpy().view(np.uint64)
            for block in blocks(batch.column(1)):
                found = Fingerprints(block, languages[block.first:block.first + len(block.offsets) - 1], seed, bits)
                at = np.minimum(np.searchsorted(prints, found.prints), len(prints) - 1)
                hit = np.flatnonzero(prints[at] == found.prints)
                start, phrase = found.starts[hit], of[at[hit]]
                size = found.ends[hit] - start
                same = size == np.diff(ends)[phrase]
                # All bytes of the occurrences that are as long as their phrase, side by side.
                run = size[same]
                step = np.arange(run.sum()) - np.repeat(np.cumsum(run) - run, run)
                differs = found.data[np.repeat(start[same], run) + step] != letters[np.repeat(ends[phrase[same]], run) + step]
                same[np.flatnonzero(same)[np.repeat(np.arange(len(run)), run)[differs]]] = False
                for k in np.flatnonzero(~same):  # other white space between the words, or other words
                    others += b" ".join(found.data[start[k]:start[k] + size[k]].tobytes().replace(b"\t", b" ").split(b" ")).split() != words[phrase[k]].split()
        yield pa.RecordBatch.from_arrays([pa.array([others])], ["others"])

    return texts.select("language", "text").mapInArrow(compare, "others long").agg(F.sum("others")).first()[0] or 0


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 10, inside_percent: int = 50, lang_col: str = "lang", text_col: str = "text",
                 bits: int = 64) -> DataFrame:
    """The strongest phrases of two and three words of every language.

    Texts are lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; a phrase lies between
    two cuts.  ``a`` counts it, ``l`` and ``r`` count its two parts, ``n`` all words of the
    language, and ``score`` is 1,000,000 a² / (l r), rounded down, for the cut into two
    parts that gives least.  Phrases below ``min_count`` are left out, and so are those with at
    least ``inside_percent`` of their occurrences within one longer phrase.  ``rank`` follows the
    score, then ``a``, then the phrase.

    A null language is ``und``; null and empty texts have no words; repeated rows count
    each time; without frequent phrases there are no rows.
    """
    spark = docs.sparkSession
    for seed in count():
        path = scratch_path(spark, "frequent-phrases")
        frequent_phrases(docs, min_count, lang_col, text_col, seed, bits).write.parquet(path)
        out = scratch_path(spark, "collocations")
        scored(spark.read.parquet(path), top, min_count, inside_percent).write.parquet(out)
        found = spark.read.parquet(out)
        reported = found.select("lang", F.explode(F.array("phrase", "head", "tail")).alias("phrase")).distinct().select("lang", "phrase", F.xxhash64("lang"))
        portion, clean = [], True
        for row in reported.toLocalIterator():
            portion.append(tuple(row))
            if len(portion) == CHECKED_PHRASES:
                clean, portion = clean and not shared_fingerprints(docs, portion, lang_col, text_col, seed, bits), []
        if clean and not (portion and shared_fingerprints(docs, portion, lang_col, text_col, seed, bits)):
            return found.drop("head", "tail")
