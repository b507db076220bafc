"""Verbatim matches between a corpus and benchmark texts, found with suffix arrays.

Every shard of the corpus (a block of texts within a task) gets a suffix array over its
words: the positions from which a benchmark text could continue, sorted by the words
that follow.  All suffixes of the benchmark are binary-searched in it, one word deeper at
a time; the depth reached is the longest verbatim match, and the range left holds its
locations.  The corpus is read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policylens.llm.text import ALPHANUMERIC, U, Block, Words, blocks, totals, with_id, words

WINDOW_WORDS = 13
PERCENT_HIT = 5
#: Benchmark text searched for in one pass over a block; more text takes more passes.
PASS_BYTES = 8 << 20
LONGEST = (("longest", "long"), ("longest_item", "string"), ("longest_start", "long"), ("longest_item_start", "long"))


@dataclass
class Suffixes:
    """Benchmark windows: the vocabulary, each distinct window's words (numbered from 1,
    with 0 after its end), its length, and the items that hold it.  ``places`` lists where:
    item (by its number in ``ids``) and first word, window by window from ``first_place``."""

    vocabulary: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]
    pairs: np.ndarray
    singles: np.ndarray
    ids: list[str]
    places: np.ndarray
    first_place: np.ndarray

    @staticmethod
    def of(ids: list[str], texts: list[str], size: int) -> Suffixes:
        held: dict[tuple, list[tuple[int, int]]] = {}
        for block in blocks(pa.array(texts, pa.string())):
            found = words(block, ALPHANUMERIC)
            for k, (a, b) in enumerate(zip(found.first, found.first[1:], strict=False)):
                own = found.hashes[a:b].tolist()
                for i in range(max(1, len(own) - size + 1) if own else 0):
                    held.setdefault(tuple(own[i:i + size]), []).append((block.first + k, i))
        lengths = np.array([len(w) for w in held], np.int64)
        vocabulary = np.unique(np.array([h for w in held for h in w], U))
        rows = np.zeros((len(held), size), np.int64)
        for k, w in enumerate(held):
            rows[k, :len(w)] = np.searchsorted(vocabulary, np.array(w, U)) + 1
        two = lengths > 1
        places = np.array([p for own in held.values() for p in own], np.int64).reshape(-1, 2)
        return Suffixes(vocabulary, rows, lengths, [sorted({ids[k] for k, _ in own}) for own in held.values()],
                        np.unique(rows[two, 0] << 32 | rows[two, 1]) if size > 1 else rows[:0, 0], np.unique(rows[~two, 0]),
                        ids, places, np.cumsum([0] + [len(own) for own in held.values()]))


def _inside(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def search(found: Words, wanted: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matches of whole windows in a block: window, first word, and length."""
    none = np.zeros(0, np.int64)
    n, size = len(found.hashes), wanted.rows.shape[1]
    if not n or not len(wanted.lengths):
        return none, none, none
    # A first look at 16 bits of each hash spares most words the binary search.
    known = np.zeros(1 << 16, bool)
    known[(wanted.vocabulary >> U(48)).astype(np.int64)] = True
    maybe = np.flatnonzero(known[(found.hashes >> U(48)).astype(np.int64)])
    at = np.minimum(np.searchsorted(wanted.vocabulary, found.hashes[maybe]), len(wanted.vocabulary) - 1)
    numbers = np.zeros(n + size, np.int64)
    numbers[maybe] = np.where(wanted.vocabulary[at] == found.hashes[maybe], at + 1, 0)
    ends = np.repeat(found.first[1:], found.counts)
    follows = np.where(np.arange(n) + 1 < ends, numbers[1:n + 1], 0)
    starts = np.flatnonzero((numbers[:n] > 0) & (_inside(numbers[:n] << 32 | follows, wanted.pairs) | _inside(numbers[:n], wanted.singles)))
    if not len(starts):
        return none, none, none
    steps = np.arange(size)
    table = np.where(starts[:, None] + steps < ends[starts][:, None], numbers[starts[:, None] + steps], 0)
    order = np.lexsort(table.T[::-1])
    suffixes, table = starts[order], table[order]

    # Narrow every window's range of suffixes by one word at a time.
    groups = np.zeros(len(suffixes), np.int64)
    low, high = np.zeros(len(wanted.lengths), np.int64), np.full(len(wanted.lengths), len(suffixes))
    live = np.arange(len(wanted.lengths))
    for depth in range(size):
        going = live[wanted.lengths[live] > depth]
        keys = groups << 32 | table[:, depth]
        key = groups[low[going]] << 32 | wanted.rows[going, depth]
        low[going], high[going] = np.searchsorted(keys, key), np.searchsorted(keys, key, "right")
        live = live[high[live] > low[live]]
        if not len(live):
            return none, none, none
        groups = np.cumsum(np.diff(keys, prepend=keys[0]) != 0)
    counts = high[live] - low[live]
    window = np.repeat(live, counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[window]
    return window, suffixes[place], wanted.lengths[window]


def longest_matches(window: np.ndarray, start: np.ndarray, text: np.ndarray, wanted: Suffixes) -> dict[int, tuple[int, str, int, int]]:
    """The longest verbatim match of every text that has one: its words, the item, and its
    first word in the block and in the item.

    Windows make up one match where each begins a word after the last, in the text as in the
    item.  Of equally long matches the first in the text counts, then the smallest item id."""
    n = np.diff(wanted.first_place)[window]
    at = np.repeat(wanted.first_place[window] - np.cumsum(n) + n, n) + np.arange(n.sum())
    item, place = wanted.places[at].T
    text, start, size = np.repeat(text, n), np.repeat(start, n), np.repeat(wanted.lengths[window], n)
    order = np.lexsort((start, start - place, item, text))
    text, start, size, item, place = text[order], start[order], size[order], item[order], place[order]
    goes_on = (np.diff(text) == 0) & (np.diff(item) == 0) & (np.diff(start) == 1) & (np.diff(place) == 1)
    first = np.flatnonzero(np.concatenate([[True], ~goes_on]))
    last = np.append(first[1:], len(text)) - 1
    found: dict[int, tuple[int, str, int, int]] = {}
    for k, words_, i, s, p in zip(text[first].tolist(), (start[last] + size[last] - start[first]).tolist(), item[first].tolist(),
                                  start[first].tolist(), place[first].tolist(), strict=True):
        if k not in found or (-words_, s, wanted.ids[i], p) < (-found[k][0], found[k][2], *found[k][1::2]):
            found[k] = (words_, wanted.ids[i], s, p)
    return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                      window_words: int = WINDOW_WORDS, percent: int = PERCENT_HIT, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Per row of ``docs``: ``n_words``, ``n_hit`` (words inside an occurrence of a
    benchmark window), ``longest`` (words of the longest verbatim match), ``longest_item``, ``longest_start``
    and ``longest_item_start`` (its item, and its first word in the text and in the item,
    from 0; null without a match), ``items``
    (sorted ids, as text, of the items with an occurring window) and ``contaminated``
    (hit words make up ``percent`` of the text).

    A window is ``window_words`` words in a row, or all words of a shorter item.  Words
    are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.  Null
    and empty texts have no words, items without words match nothing, and a null item id
    counts as the text "null".

    The benchmark is broadcast in portions of ``pass_bytes``; a larger one takes as many
    passes over the rows, each adding to the hits of the one before.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(None).cast("binary").alias("hit"), F.array().cast("array<string>").alias("items"),
                       *[F.lit(None).cast(kind).alias(name) for name, kind in LONGEST])
    item = benchmark.where("text is not null").select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("id"), "text")

    def one_pass(rows: DataFrame, portion: list) -> DataFrame:
        shared = rows.sparkSession.sparkContext.broadcast(Suffixes.of([r.id for r in portion], [r.text for r in portion], window_words))

        def of_block(block: Block, hits: list, items: list, *longest: list):
            found, n = words(block, ALPHANUMERIC), len(block.offsets) - 1
            window, start, length = search(found, shared.value)
            marks = np.zeros(len(found.hashes) + 1, np.int64)
            np.add.at(marks, start, 1)
            np.add.at(marks, start + length, -1)
            hit = np.cumsum(marks)[:-1] > 0
            texts = np.searchsorted(found.first, start, "right") - 1
            for k, w in np.unique(np.column_stack([texts, window]), axis=0):
                items[k] = [*items[k], *shared.value.items[w]]
            for k in range(n):
                if hits[k] is not None:
                    a, b = found.first[k], found.first[k + 1]
                    hit[a:b] |= np.unpackbits(np.frombuffer(hits[k], np.uint8), count=b - a).astype(bool)
            n_hit = totals(hit, found.first)
            for k in np.flatnonzero(n_hit):
                hits[k] = np.packbits(hit[found.first[k]:found.first[k + 1]]).tobytes()
            best = list(zip(*longest, strict=True))
            if len(start):
                for k, (length, item, s, p) in longest_matches(window, start, texts, shared.value).items():
                    now, before = (length, item, s - int(found.first[k]), p), best[k]
                    if not before[0] or (-now[0], now[2], now[1], now[3]) < (-before[0], before[2], before[1], before[3]):
                        best[k] = now
            return found.counts, n_hit, hits, [sorted(set(x)) for x in items], *([b[c] for b in best] for c in range(4))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                done = []
                for block in blocks(batch.column("text")):
                    n = len(block.offsets) - 1
                    carried = ["hit", "items", *(name for name, _ in LONGEST)]
                    done.append(of_block(block, *(batch.column(name).slice(block.first, n).to_pylist() for name in carried)))
                if done:
                    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.string()), pa.int64(), pa.string(), pa.int64(), pa.int64())
                    columns = [pa.concat_arrays([pa.array(part[k], kind) for part in done]) for k, kind in enumerate(kinds)]
                    text = [batch.column("text")] if more else []
                    yield pa.RecordBatch.from_arrays([batch.column("id"), *text, *columns], ["id", *["text"] * more, "n_words", "n_hit", "hit", "items", *(name for name, _ in LONGEST)])

        return rows.mapInArrow(run, with_id(rows, "id", f"{'text string, ' * more}n_words long, n_hit long, hit binary, items array<string>, " + ", ".join(map(" ".join, LONGEST))))

    portion, held, more = [], 0, True
    for row in item.toLocalIterator():
        if held + len(row.text) > pass_bytes and portion:
            rows, portion, held = one_pass(rows, portion), [], 0
        portion.append(row)
        held += len(row.text)
    more = False
    rows = one_pass(rows, portion)
    return rows.select(F.col("id").alias(id_col), "n_words", "n_hit", F.coalesce("longest", F.lit(0)).alias("longest"), *[name for name, _ in LONGEST[1:]], "items",
                       ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))).alias("contaminated"))
