"""Sampled subword segmentations of texts, without replacement.

The pieces of a SentencePiece vocabulary span a lattice over each text.  Segmentations are
drawn by Gumbel top-k: every segmentation's log-probability is perturbed by Gumbel noise,
and the k largest are a sample without replacement.  They are found by A* search from the
top down.  The largest perturbed value of a set of segmentations depends on the set's total
probability only, so the search keeps sets with their largest values, opens the best one,
draws its best segmentation, and splits the rest by the first word that differs.

Pieces start at spaces, so a text's lattice is a chain of words.  Sums over a word's lattice
are computed once for each distinct word of a block; the draws of all texts of a block are
made together.  All randomness is a hash of the row's key, so results don't depend on how
rows are dealt out.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policylens.llm.text import BASE, U, Block, blocks, hash_spans, hashes, running_sums, scramble, totals, with_id

BYTE_SCORE = -12.0
#: Single characters are not merged from anything and so have no rank of their own.
CHARACTER_SCORE = -7.0
#: What remains of a word's segmentations below this probability counts as nothing.
NEGLIGIBLE = 1e-4


def piece_model(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """Pieces by the hash of their bytes, with spaces for their space marks."""

    def __init__(self, path: str, temperature: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = np.full(256, -1, np.int64)
        pieces, ids, scores = [], [], []
        for k in range(size):
            name = model.id_to_piece(k)
            if model.is_byte(k):
                self.bytes[int(name[3:5], 16)] = k
            elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
                raw = name.replace("▁", " ").encode()
                if b" " not in raw[1:]:
                    pieces.append(raw)
                    ids.append(k)
                    scores.append(model.get_score(k))
        #: Scores of a merge list are ranks from 0 down; by Zipf's law their logarithm stands for a log-probability.
        scores = np.array(scores)
        if scores.min() < -1000:
            scores = np.where([len(p.decode()) == 1 for p in pieces], CHARACTER_SCORE, -np.log(2.0 - scores))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        lengths = np.array([len(p) for p in pieces])
        ends = np.cumsum(lengths)
        starts = ends - lengths
        found = hash_spans(data, starts, ends)
        order = np.argsort(found)
        self.hashes, self.ids, self.scores = found[order], np.array(ids)[order], scores[order] / temperature
        self.longest = int(lengths.max())
        self.buckets = np.searchsorted(self.hashes, np.arange(1 << 20, dtype=U) << U(44))
        self.deepest = int(np.diff(self.buckets, append=len(self.hashes)).max())
        self.begins = np.zeros(1 << 22, bool)
        for n in range(1, self.longest + 1):
            long = lengths >= n
            self.begins[(hash_spans(data, starts[long], starts[long] + n) >> U(42)).astype(np.int64)] = True


    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Place of every hash among the pieces, or of the next larger one."""
        at, last = self.buckets[(wanted >> U(44)).astype(np.int64)], len(self.hashes) - 1
        for _ in range(self.deepest):
            at = at + (self.hashes[np.minimum(at, last)] < wanted)
        return np.minimum(at, last)


@dataclass
class Lattice:
    """Edges of distinct words, sorted by their end, with the chance of each to be the last
    edge of a path to that end."""

    ids: np.ndarray
    starts: np.ndarray
    chances: np.ndarray
    running: np.ndarray
    first: np.ndarray

    @staticmethod
    def over(data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> Lattice:
        """``bounds`` has the words' starts and the end of the last one."""
        n, sums = len(data), running_sums(data)
        stop = np.repeat(bounds[1:], np.diff(bounds))
        alive = np.flatnonzero((data & 0xC0) != 0x80)
        found = []
        for length in range(1, vocabulary.longest + 1):
            alive = alive[alive + length <= stop[alive]]
            h = hashes(sums, alive, alive + length)
            going = vocabulary.begins[(h >> U(42)).astype(np.int64)]
            alive, h = alive[going], h[going]
            if not len(alive):
                break
            at = vocabulary.find(h)
            hit = vocabulary.hashes[at] == h
            found.append((alive[hit], alive[hit] + length, vocabulary.ids[at[hit]], vocabulary.scores[at[hit]]))
        # Characters without a piece of their own are spelt out in bytes.
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        sizes = np.diff(heads, append=n)
        whole, width = np.zeros(n, bool), np.zeros(n, np.int64)
        width[heads] = sizes
        for starts, ends, _, _ in found:
            whole[starts] |= ends - starts == width[starts]
        spelt = np.flatnonzero(np.repeat(~whole[heads], sizes)) + (heads[0] if len(heads) else 0)
        found.append((spelt, spelt + 1, vocabulary.bytes[data[spelt]], np.full(len(spelt), BYTE_SCORE)))
        starts, ends, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
        word = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        depth = ends - bounds[word[starts]]

        # Sum over all paths to each position, for the words' first bytes, second bytes, ...
        # A path sum at a word's start is 0 and is kept apart from the end of the word before.
        order = np.lexsort((ends, depth))
        sums_to = np.full(n + 1, -np.inf)
        steps = np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 2))
        totals_in = np.zeros(len(ends))
        for a, b in zip(steps, steps[1:], strict=False):
            if a == b:
                continue
            own = order[a:b]
            value = np.where(starts[own] == bounds[word[starts[own]]], 0.0, sums_to[starts[own]]) + scores[own]
            to = ends[own]
            cuts = np.flatnonzero(np.diff(to, prepend=-1))
            together = np.logaddexp.reduceat(value, cuts)
            totals_in[own] = value - np.repeat(together, np.diff(cuts, append=len(to)))
            sums_to[to[cuts]] = together
        order = np.argsort(ends, kind="stable")
        chances = np.where(np.isfinite(totals_in[order]), totals_in[order], -np.inf)
        running = np.concatenate([[0.0], np.cumsum(np.exp(chances))])
        return Lattice(ids[order], starts[order], chances, running, np.searchsorted(ends[order], np.arange(n + 2)))


def uniform(keys: np.ndarray, *counters: np.ndarray | int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on the keys and counters only."""
    for c in counters:
        keys = scramble(keys * U(BASE) + np.asarray(c).astype(U) + U(1))
    return (keys >> U(11)).astype(np.float64) * 2.0 ** -53 + 2.0 ** -54


def draw_paths(lattice: Lattice, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """One path for every given word: number of pieces, all pieces in order, log-probability
    and a signature that differs between paths."""
    n = len(starts)
    at, log_prob, signature, sizes = ends.copy(), np.zeros(n), np.zeros(n, U), np.zeros(n, np.int64)
    live, taken = np.arange(n), []
    while len(live):
        low, high = lattice.first[at[live]], lattice.first[at[live] + 1]
        mark = uniform(keys[live], at[live] - starts[live])
        wanted = lattice.running[low] + mark * (lattice.running[high] - lattice.running[low])
        edge, high = low, high - 1
        for _ in range(int((high - low).max()).bit_length()):
            middle = (edge + high) >> 1
            beyond = lattice.running[middle + 1] <= wanted
            edge, high = np.where(beyond, np.minimum(middle + 1, high), edge), np.where(beyond, high, middle)
        taken.append((live, sizes[live], lattice.ids[edge]))
        log_prob[live] += lattice.chances[edge]
        signature[live] = scramble(signature[live] * U(BASE) + (at[live] - lattice.starts[edge]).astype(U))
        sizes[live] += 1
        at[live] = lattice.starts[edge]
        live = live[at[live] > starts[live]]
    done = np.cumsum(sizes)
    pieces = np.zeros(done[-1] if n else 0, np.int32)
    for which, step, ids in taken:
        pieces[done[which] - 1 - step] = ids
    return sizes, pieces, log_prob, signature


def _best(values: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """Place of the largest value of each text, -1 where none is above minus infinity."""
    order = np.lexsort((values, of))
    last = np.flatnonzero(np.diff(of[order], append=-1))
    out = np.full(n, -1)
    good = np.isfinite(values[order[last]])
    out[of[order[last[good]]]] = order[last[good]]
    return out


def log_inclusion(log_prob: np.ndarray, left_out: np.ndarray) -> np.ndarray:
    """Logarithm of the chance that a segmentation's perturbed value is above the largest one
    left out; 0 where nothing was left out.  The chance itself is too small for a number in
    texts of some hundred words."""
    above = np.where(np.isfinite(left_out), log_prob - np.where(np.isfinite(left_out), left_out, 0), np.inf)
    # For small chances, 1 - exp(-exp(x)) is exp(x).
    return np.where(above < -30, above, np.log(-np.expm1(-np.exp(np.clip(above, -30, 50)))))


def sample_block(block: Block, keys: np.ndarray, k: int, vocabulary: Vocabulary) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text at most ``k`` different segmentations as (pieces, log-probability,
    logarithm of the chance of inclusion), likeliest after perturbation first."""
    n = len(block.offsets) - 1
    sizes = np.diff(block.offsets)
    filled = np.flatnonzero(sizes)
    out: list[list] = [[] for _ in range(n)]
    if not len(filled):
        return out
    data = np.insert(block.data, block.offsets[:-1][filled], 0x20)
    offsets = block.offsets + np.concatenate([[0], np.cumsum(sizes > 0)])
    # No piece crosses a space or holds a line break.
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = (data == 0x20) | (data == 0x0A)
    cut[1:] |= data == 0x0A
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    _, first, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    lengths = (ends - starts)[first]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    lattice = Lattice.over(data[np.repeat(starts[first] - bounds[:-1], lengths) + np.arange(bounds[-1])], bounds, vocabulary)
    low, high = bounds[which], bounds[which + 1]
    begin = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(n), np.diff(begin))
    place = np.arange(len(text)) - begin[text]

    # A set of segmentations: the words of sample ``source`` before ``word``, at that word none
    # of the paths in ``barred``, and anything after it.
    sets = {"text": np.zeros(0, np.int64), "word": np.zeros(0, np.int64), "source": np.zeros(0, np.int64), "used": np.zeros(0),
            "value": np.zeros(0), "barred": np.zeros((0, k), U)}
    value = np.where(sizes > 0, -np.log(-np.log(uniform(keys, 0, 0))), -np.inf)
    opened = np.full(n, -1)
    every, pool, pooled, samples = np.arange(len(text)), [], 0, []
    for turn in range(k):
        fresh, again = np.isfinite(value), opened >= 0
        differs, source = begin[:-1].copy(), np.zeros(n, np.int64)
        differs[again], source[again] = sets["word"][opened[again]], sets["source"][opened[again]]
        # Words from the differing one on are drawn anew, those before it are copied.
        new = np.flatnonzero(fresh[text] & (every >= differs[text]))
        seeds = scramble(keys[text[new]] + scramble(place[new].astype(U) + U(BASE)) + U(turn + 1))
        counts, pieces, log_probs, signatures = draw_paths(lattice, low[new], high[new], seeds)
        sample = {"count": np.zeros(len(text), np.int64), "at": np.zeros(len(text), np.int64), "log_prob": np.zeros(len(text)), "signature": np.zeros(len(text), U)}
        for name, drawn in (("count", counts), ("at", pooled + np.cumsum(counts) - counts), ("log_prob", log_probs), ("signature", signatures)):
            sample[name][new] = drawn
        pool.append(pieces)
        pooled += len(pieces)
        # The differing word must not take a barred path: draw ever more at once until one is free.
        waiting, copies, drawn_before = np.flatnonzero(again), 1, 0
        while True:
            waiting = waiting[(sample["signature"][differs[waiting]][:, None] == sets["barred"][opened[waiting]]).any(1)]
            if not len(waiting):
                break
            copies = min(4 * copies, max(4, (1 << 16) // len(waiting)))
            of = np.repeat(waiting, copies)
            seeds = scramble(keys[of] + scramble(drawn_before + np.tile(np.arange(copies, dtype=U), len(waiting)) + U(turn * 0x5851F42D)))
            drawn_before += copies
            counts, pieces, log_probs, signatures = draw_paths(lattice, low[differs[of]], high[differs[of]], seeds)
            free = np.flatnonzero((signatures[:, None] != sets["barred"][opened[of]]).all(1))
            free = free[np.unique(of[free], return_index=True)[1]]
            for name, drawn in (("count", counts), ("at", pooled + np.cumsum(counts) - counts), ("log_prob", log_probs), ("signature", signatures)):
                sample[name][differs[of[free]]] = drawn[free]
            if len(free):
                pool.append(pieces)
                pooled += len(pieces)
        copied = np.flatnonzero(fresh[text] & (every < differs[text]))
        for s in range(turn):
            mine = copied[source[text[copied]] == s]
            for name in sample:
                sample[name][mine] = samples[s][name][mine]
        samples.append(sample)
        sample["fresh"] = fresh

        # What is left of the opened set, and the sets that follow the new sample for longer.
        after = np.flatnonzero(fresh[text] & (every >= differs[text]))
        before = np.concatenate([[0.0], np.cumsum(sample["log_prob"])])
        before = before[after] - before[begin[text[after]]]
        # Beyond this the sets' chances are lost in the rounding of the others.
        near = before > -40
        after, before = after[near], before[near]
        used, barred = np.exp(sample["log_prob"][after]), np.zeros((len(after), k), U)
        barred[:, 0] = sample["signature"][after]
        rest = np.flatnonzero(again[text[after]] & (after == differs[text[after]]))
        old = opened[text[after[rest]]]
        used[rest] += sets["used"][old]
        barred[rest, 1:] = sets["barred"][old][:, :-1]
        sets["value"][old] = -np.inf
        with np.errstate(divide="ignore"):
            mass = before + np.log(np.where(used < 1 - NEGLIGIBLE, 1 - used, 0))
        noise = mass - np.log(-np.log(uniform(keys[text[after]], turn + 1, place[after])))
        largest = np.where(np.isfinite(mass), -np.logaddexp(-value[text[after]], -noise), -np.inf)
        more = {"text": text[after], "word": after, "source": np.full(len(after), turn), "used": used, "value": largest, "barred": barred}
        sets = {name: np.concatenate([sets[name], more[name]]) for name in sets}
        opened = _best(sets["value"], sets["text"], n)
        value = np.where(opened >= 0, sets["value"][opened], -np.inf)

    # ``value`` now is the largest perturbed value of what was left out.
    pieces = np.concatenate(pool)
    for sample in samples:
        counts = sample["count"] * sample.pop("fresh")[text]
        done = np.concatenate([[0], np.cumsum(counts)])
        ids = pieces[np.repeat(sample["at"] - done[:-1], counts) + np.arange(done[-1])]
        log_prob = totals(sample["log_prob"], begin)
        included = log_inclusion(log_prob, value)
        cuts = done[begin]
        for t in np.flatnonzero(cuts[1:] > cuts[:-1]):
            out[t].append((ids[cuts[t]:cuts[t + 1]], float(log_prob[t]), float(included[t])))
    return out


def spelled_pieces(path: str) -> dict[int, bytes]:
    """The bytes that every piece of a vocabulary stands for; marks such as the end of a text have none."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {k: model.id_to_piece(k) for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k))}
    return {k: bytes([int(name[3:5], 16)]) if model.is_byte(k) else name.replace("▁", " ").encode() for k, name in pieces.items()}


def decode_segmentations(rows: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Per row of ``rows``: the id and the text that its piece ids in ``ids_col`` spell.

    Segmentations of ``sample_segmentations`` give back their texts exactly.  No ids give an
    empty text and null gives null.  Null ids, ids beyond the vocabulary and ids of marks
    spell nothing; bytes that are no text become U+FFFD.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = spelled_pieces(model)
        for batch in batches:
            texts = [None if ids.as_py() is None else b"".join(spelled.get(i, b"") for i in ids.values.to_pylist()).removeprefix(b" ").decode(errors="replace")
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    found = rows.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids")).mapInArrow(run, with_id(rows, id_col, "text string"))
    return found.select(F.col("id").alias(id_col), F.col("text").alias(text_col))


def sample_segmentations(docs: DataFrame, model: str, k: int = 2, seed: int = 0, temperature: float = 2.0,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id and ``samples``, at most ``k`` different segmentations of
    the text as structs of ``ids``, ``log_prob`` and ``log_inclusion`` (logarithm of the
    chance to be among the sampled, given the value of the best one left out).

    ``temperature`` above 1 makes rare segmentations likelier.  Short texts can have fewer
    than ``k`` segmentations; null and empty texts have none.  Rows with the same id and text
    get the same samples.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model, temperature)
        item = pa.struct([("ids", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("log_inclusion", pa.float64())])
        for batch in batches:
            keys = np.array(batch.column("key")).view(U)
            for block in blocks(batch.column("text"), 1 << 19):
                n = len(block.offsets) - 1
                found = sample_block(block, keys[block.first:block.first + n], k, vocabulary)
                flat = [x for own in found for x in own]
                ids = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(x[0]) for x in flat])]).astype(np.int32),
                                               pa.array(np.concatenate([np.zeros(0, np.int32), *(x[0] for x in flat)]).astype(np.int32)))
                samples = pa.StructArray.from_arrays([ids, pa.array([x[1] for x in flat], pa.float64()), pa.array([x[2] for x in flat], pa.float64())], fields=list(item))
                ends = np.concatenate([[0], np.cumsum([len(own) for own in found])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(block.first, n), pa.ListArray.from_arrays(ends, samples)], ["id", "samples"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"))
    return rows.mapInArrow(run, with_id(docs, id_col, "samples array<struct<ids: array<int>, log_prob: double, log_inclusion: double>>")).withColumnRenamed("id", id_col)
