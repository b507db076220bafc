"""Text quality learnt from good examples and unlabelled text.

Only good texts are labelled reliably; the rest of the corpus is a mixture.  The model
minimises the non-negative unbiased risk of positive-unlabelled learning: the loss of
the unlabelled texts as negatives, less the share of it that hidden positives explain,
which is kept from going below zero.  The share comes from an estimated class prior.

The model is additive: every statistic of a text is cut into ranges, and each range has
a weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policylens.llm.labelled import labelled_texts
from policylens.llm.statistics import FEATURES, counts, feature_rows
from policylens.llm.text import Block, per_text

RANGES = 12
MAX_TRAINING_ROWS = 8_000


@dataclass
class AdditiveModel:
    edges: np.ndarray
    weights: np.ndarray
    intercept: float

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """The range that each statistic falls into, numbered over all statistics."""
        width = self.edges.shape[1] + 1
        return np.column_stack([np.searchsorted(self.edges[k], rows[:, k], "right") + k * width for k in range(rows.shape[1])])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[self.cells(rows)].sum(1) + self.intercept, -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
                            rate: float = 0.05, penalty: float = 2e-4) -> AdditiveModel:
    """Minimise prior * R+(positive) + max(0, R-(unlabelled) - prior * R-(positive)) for
    the logistic loss.  Where the second part is negative, a step reduces the overfit
    instead.  Without positives or unlabelled rows, every score is the prior."""
    prior = min(max(prior, 0.01), 0.99)
    width = len(FEATURES)
    start = float(np.log(prior / (1 - prior)))
    if not len(positive) or not len(unlabelled):
        return AdditiveModel(np.zeros((width, 0)), np.zeros(width), start)
    both = np.concatenate([positive, unlabelled])
    cuts = np.quantile(both, np.linspace(0, 1, RANGES + 1)[1:-1], axis=0).T
    tails = np.quantile(both, [0.97, 0.99], axis=0).T
    model = AdditiveModel(np.sort(np.concatenate([cuts, tails], axis=1), axis=1), np.zeros(width * (RANGES + 2)), start)
    p, u = model.cells(positive), model.cells(unlabelled)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    size = len(model.weights)

    def pull(cells: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(cells.ravel(), np.repeat(slopes, cells.shape[1]), size), slopes.sum()) / len(cells)

    state, first, second = np.append(model.weights, start), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        sp, su = (sigmoid(state[cells].sum(1) + state[-1]) for cells in (p, u))
        negative_risk = -np.log(1 - su + 1e-12).mean() + prior * np.log(1 - sp + 1e-12).mean()
        unbiased = pull(u, su) - prior * pull(p, sp)
        slope = prior * pull(p, sp - 1) + unbiased if negative_risk >= 0 else -unbiased
        slope[:-1] += penalty * state[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        state = state - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return AdditiveModel(model.edges, state[:-1], float(state[-1]))


def text_statistics(docs: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """The statistics of every text as an array ``features``, in the order of ``FEATURES``."""
    return per_text(docs, id_col, text_col, "features array<double>", lambda: lambda block: [feature_rows(counts(block)).tolist()])


def quality_scores(docs: DataFrame, labels: DataFrame, usable: Column, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Per document its ``doc_id`` and ``score``, the chance that it is good.

    Trusted positives are usable rows with quality 1, at most ``max_rows``; as many
    of all documents, whatever their labels, stand for web text.  The class prior is the share of good
    rows among all usable labels.  Null and empty texts are scored as texts without
    words.  Only the text is an input of the score.
    """
    known = usable & F.col("quality").isNotNull()
    prior = labels.where(known).agg(F.avg(F.col("quality").cast("double"))).first()[0]
    positive = labelled_texts(docs, labels, "quality", usable & (F.col("quality") == 1), max_rows)
    unlabelled = (docs.select(F.col("doc_id").alias("id")).where("id is not null")
                  .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    unlabelled = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(unlabelled), "id")
    # Both samples are bounded by max_rows, with a few numbers a row.
    rows = [np.array([r.features for r in text_statistics(x).select("features").collect()]).reshape(-1, len(FEATURES)) for x in (positive, unlabelled)]
    shared = docs.sparkSession.sparkContext.broadcast(fit_positive_unlabelled(*rows, 0.5 if prior is None else prior))

    def prepare():
        def work(block: Block):
            return [shared.value.scores(feature_rows(counts(block)))]

        return work

    return per_text(docs, "doc_id", "text", "score double", prepare)
