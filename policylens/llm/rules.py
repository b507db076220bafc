"""Quality rules: fixed limits on a text's shape, then gradient-boosted trees over its
statistics.

The trees are grown on binned statistics for logistic loss and flattened into arrays, so
that scoring many texts is a few array lookups per level.  Chosen statistics are
monotonic: more symbols, repeated words or repeated lines never raise a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policylens.llm.labelled import labelled_texts
from policylens.llm.quality import text_statistics
from policylens.llm.statistics import COUNTS, FEATURES, counts, feature_rows
from policylens.llm.text import Block, per_text

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 12_000
#: -1: the score never rises with the statistic.
DIRECTIONS = {"symbol_share": -1, "repeat_share": -1, "dup_line_share": -1, "exclaim_share": -1, "bar_share": -1, "same_next_share": -1}


@dataclass
class FlatTrees:
    """Trees of one depth as arrays by tree and node; node i has children 2i+1, 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def margins(self, rows: np.ndarray) -> np.ndarray:
        out = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            out += value[node]
        return out

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows), -30, 30)))


def grow_trees(rows: np.ndarray, labels: np.ndarray, directions: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
               bins: int = 48, l2: float = 5.0, least_rows: int = 15) -> FlatTrees:
    """Boost trees on the given rows.  A split on a monotonic statistic must order its
    sides' values, and their middle bounds everything below them.  Without rows of both
    labels every score is the share of label 1 (0.5 without rows)."""
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    base, nodes = float(np.log(share / (1 - share))), 2 ** (depth + 1) - 1
    if not len(labels) or labels.min() == labels.max():
        none = np.zeros((0, nodes))
        return FlatTrees(none.astype(np.int64), none, none, base, depth)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T, strict=True)])
    cells = binned + np.arange(rows.shape[1]) * bins
    margin, made = np.full(len(rows), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = labels - p, p * (1 - p)
        feature, threshold, value = np.zeros(nodes, np.int64), np.full(nodes, np.inf), np.zeros(nodes)
        open_ = [(0, np.arange(len(rows)), -np.inf, np.inf)]
        while open_:
            node, own, low, high = open_.pop()
            fit = float(np.clip(gradient[own].sum() / (weight[own].sum() + l2), low, high))
            best = None
            if node < nodes // 2 and len(own) >= 2 * least_rows:
                sums = [np.bincount(cells[own].ravel(), np.repeat(x[own], rows.shape[1]), rows.shape[1] * bins).reshape(-1, bins).cumsum(1)
                        for x in (gradient, weight, np.ones(len(rows)))]
                (gl, wl, nl), (gr, wr, nr) = sums, [x[:, -1:] - x for x in sums]
                left, right = (np.clip(g / (w + l2), low, high) for g, w in ((gl, wl), (gr, wr)))
                gain = sum(2 * g * v - (w + l2) * v * v for g, w, v in ((gl, wl, left), (gr, wr, right)))
                allowed = (nl >= least_rows) & (nr >= least_rows) & (directions[:, None] * (right - left) >= 0)
                gain = np.where(allowed, gain, -np.inf)
                at = np.unravel_index(np.argmax(gain), gain.shape)
                if gain[at] > 2 * gradient[own].sum() * fit - (weight[own].sum() + l2) * fit * fit + 1e-3:
                    best = at
            if best is None:
                # All rows go left from here on, so the value stands at the leftmost leaf.
                while node < nodes // 2:
                    node = 2 * node + 1
                value[node] = rate * fit
                margin[own] += rate * fit
                continue
            f, cut = int(best[0]), int(best[1])
            feature[node], threshold[node] = f, edges[f][cut]
            middle = (left[best] + right[best]) / 2
            goes = binned[own, f] > cut
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[int(directions[f])]
            open_ += [(2 * node + 1, own[~goes], *bounds[0]), (2 * node + 2, own[goes], *bounds[1])]
        made.append((feature, threshold, value))
    return FlatTrees(*(np.array(x) for x in zip(*made, strict=True)), base, depth)


def quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Per document the five counts of ``COUNTS``, ``base_failed``, the trees' ``score``
    and ``kept``.

    A text fails the base rules with fewer than 50 words, or if over half of its words
    repeat in three-word windows; it is kept if it passes them and the trees, learnt
    from at most ``max_rows`` rows of ``labels.quality``, score it 0.5 or more.  Null and
    empty texts have no words and fail.
    """
    samples = labelled_texts(docs, labels, "quality", F.lit(True), max_rows)
    # Bounded by max_rows, with a few numbers a row.
    got = text_statistics(samples.withColumn("id", F.struct("id", "label"))).select("id.label", "features").collect()
    rows, known = np.array([r.features for r in got]).reshape(-1, len(FEATURES)), np.array([r.label for r in got])
    trees = grow_trees(rows, known, np.array([DIRECTIONS.get(name, 0) for name in FEATURES]))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def prepare():
        def work(block: Block):
            found = counts(block)
            n = found["n_words"]
            failed = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * n)
            score = shared.value.scores(feature_rows(found))
            return [*(found[name].astype(np.int64) for name in COUNTS), failed, ~failed & (score >= 0.5), score]

        return work

    return per_text(docs, "doc_id", "text", ", ".join([*(f"{name} long" for name in COUNTS), "base_failed boolean, kept boolean, score double"]), prepare)
