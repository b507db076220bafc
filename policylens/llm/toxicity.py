"""Toxicity score of texts: logistic regression on hashed words, word pairs and
skip-grams, fitted by FTRL-proximal.

FTRL-proximal gives every coordinate its own learning rate and, through its L1 term,
leaves most weights at exactly zero, so the model is a short list of weights that is
cheap to broadcast.  A text's features are binary: what counts is whether an expression
occurs, not how long the text around it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policylens.llm.labelled import labelled_texts
from policylens.llm.text import ALPHANUMERIC, BASE, U, Block, blocks, per_text, scramble, words

BITS = 20
#: Log-odds of a text when there are no samples to learn from: nothing speaks for toxicity.
UNTAUGHT = -3.0
MAX_TRAINING_ROWS = 12_000


@dataclass
class SparseModel:
    """Weights of the features that kept one, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def text_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Feature and text of every word, pair of neighbours, and pair around a word."""
    found = words(block, ALPHANUMERIC)
    h, n = found.hashes, len(found.hashes)
    texts = np.repeat(np.arange(len(found.first) - 1), found.counts)
    features, of = [h], [texts]
    for gap in (1, 2):
        left, right = h[:max(0, n - gap)], h[gap:]
        inside = texts[:len(left)] == texts[gap:]
        features.append(scramble(left[inside] * U(2 * gap + 1) + right[inside] + U(BASE)))
        of.append(texts[gap:][inside])
    return (np.concatenate(features) >> U(64 - BITS)).astype(np.int64), np.concatenate(of)


class FtrlProximal:
    """FTRL-proximal for logistic loss over binary features."""

    def __init__(self, alpha: float = 3.0, beta: float = 1.0, l1: float = 3.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        l1 = np.where(at == 1 << BITS, 0.0, self.l1)
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, features: np.ndarray, label: int) -> None:
        at = np.append(features, 1 << BITS)
        w = self.weights(at)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        rate = (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += g - rate * w
        self.n[at] += g * g

    def model(self) -> SparseModel:
        w = self.weights(np.arange((1 << BITS) + 1))
        kept = np.flatnonzero(w[:-1])
        return SparseModel(kept, w[kept], float(w[-1]))


def fit(samples: DataFrame, passes: int = 3) -> SparseModel:
    """Fit on ``text`` and ``label`` (0 or 1) of a bounded sample.  One task sees the
    features of all samples, in the order of their ids' hashes; without samples the model
    gives every text the same score, below 0.05."""

    def features(batches):
        for batch in batches:
            rows = []
            for block in blocks(batch.column("text")):
                found, of = text_features(block)
                keys = np.unique((of << BITS) | found)
                cuts = np.searchsorted(keys >> BITS, np.arange(1, len(block.offsets) - 1))
                rows += [(part & ((1 << BITS) - 1)).astype(np.int32).tobytes() for part in np.split(keys, cuts)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("place"), pa.array(rows, pa.binary())], ["label", "place", "features"])

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        learner, labels = FtrlProximal(), table.column("label").to_pylist()
        for _ in range(passes):
            for label, row in zip(labels, table.column("features"), strict=True):
                learner.learn(np.frombuffer(row.as_py(), np.int32).astype(np.int64), label)
        got = learner.model()
        columns = {"features": (got.features.tolist(), pa.list_(pa.int64())), "weights": (got.weights.tolist(), pa.list_(pa.float64())), "intercept": (got.intercept, pa.float64())}
        return pa.table({name: pa.array([value], kind) for name, (value, kind) in columns.items()})

    rows = samples.select("text", "label", F.xxhash64("id").alias("place")).mapInArrow(features, "label int, place long, features binary")
    got = rows.groupBy().applyInArrow(learn, "features array<long>, weights array<double>, intercept double").first()
    return SparseModel(np.array(got[0], np.int64), np.array(got[1]), got[2]) if got else SparseModel(np.zeros(0, np.int64), np.zeros(0), UNTAUGHT)


def score(docs: DataFrame, model: SparseModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id and ``score``, the chance that the text is toxic.
    Null and empty texts get the score of a text without known features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        dense = np.zeros(1 << BITS)
        dense[shared.value.features] = shared.value.weights

        def work(block: Block):
            found, of = text_features(block)
            known = dense[found] != 0
            keys = np.unique((of[known] << BITS) | found[known])
            sums = np.bincount(keys >> BITS, dense[keys & ((1 << BITS) - 1)], len(block.offsets) - 1)
            return [1 / (1 + np.exp(-np.clip(sums + shared.value.intercept, -30, 30)))]

        return work

    return per_text(docs, id_col, text_col, "score double", prepare)


def toxicity_scores(docs: DataFrame, labels: DataFrame, usable: Column, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Score every document by a model of ``labels.toxic``, learnt from at most
    ``max_rows`` of the ``usable`` labels.  Only the text is an input of the score."""
    return score(docs, fit(labelled_texts(docs, labels, "toxic", usable, max_rows)))
