"""Quality classifier: a generalised additive model with pairwise interactions.

The score of a text is the sum of one table entry for each of its statistics
and one for each chosen pair of them, so every score can be read off and
explained.  The tables are learned by cyclic boosting: each round visits the
statistics in turn and adds a small tree of at most three cuts, fitted to what
the model still gets wrong.  Then pairs are chosen by how much a cross-shaped
cut through both would still gain, and boosted in the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caremart.llm.labels import labelled_sample
from caremart.llm.text import map_texts
from caremart.llm.text_stats import text_counts, text_shares

BINS, ROUNDS, PAIRS, PAIR_ROUNDS, RATE, DAMPING = 32, 200, 6, 100, 0.1, 2.0
MAX_TRAINING_ROWS = 20_000


@dataclass
class AdditiveModel:
    """Cut points of each statistic, its table, and the tables of the chosen pairs."""

    base: float
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        bins = [np.searchsorted(c, rows[:, k], "right") for k, c in enumerate(self.cuts)]
        for own, table in zip(bins, self.tables, strict=True):
            total += table[own]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _gain(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    return grad * grad / (hess + DAMPING)


def _cut(grad: np.ndarray, hess: np.ndarray) -> tuple[float, int]:
    """Best place to cut a row of bins in two, and what it gains."""
    if len(grad) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(grad)[:-1], np.cumsum(hess)[:-1]
    gains = _gain(left_g, left_h) + _gain(grad.sum() - left_g, hess.sum() - left_h)
    best = int(gains.argmax())
    return float(gains[best] - _gain(grad.sum(), hess.sum())), best + 1


def _tree(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """Step of each bin under a tree that cuts the bins in two and each part once more."""
    gain, middle = _cut(grad, hess)
    ends = [0, len(grad)]
    if gain > 0:
        ends = [0, middle, len(grad)]
        for low, high in ((0, middle), (middle, len(grad))):
            more, at = _cut(grad[low:high], hess[low:high])
            if more > 0:
                ends.append(low + at)
    out = np.zeros(len(grad))
    ends.sort()
    for low, high in zip(ends[:-1], ends[1:], strict=True):
        out[low:high] = grad[low:high].sum() / (hess[low:high].sum() + DAMPING)
    return out


def _quadrants(grad: np.ndarray, hess: np.ndarray) -> tuple[float, np.ndarray]:
    """Best cross-shaped cut of a grid of bins: its gain and the step of each cell."""
    sums = []
    for x in (grad, hess):
        c = np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
        a = c[1:-1, 1:-1]
        right, below = c[1:-1, -1:] - a, c[-1:, 1:-1] - a
        sums.append(np.stack([a, right, below, c[-1, -1] - a - right - below]))
    gains = _gain(*sums).sum(0)
    if not gains.size:
        return 0.0, np.zeros(grad.shape)
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    steps = sums[0][:, i, j] / (sums[1][:, i, j] + DAMPING)
    out = np.empty(grad.shape)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = steps
    return float(gains[i, j] - _gain(grad.sum(), hess.sum())), out


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables from rows of finite statistics and 0/1 labels.

    Without rows of both labels the model is the constant share of label 1
    (a half without any rows)."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    for column in rows.T:
        model.cuts.append(np.unique(np.quantile(column, np.arange(1, BINS) / BINS)))
        model.tables.append(np.zeros(len(model.cuts[-1]) + 1))
    bins = [np.searchsorted(c, rows[:, k], "right") for k, c in enumerate(model.cuts)]
    total = np.full(len(rows), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for own, table in zip(bins, model.tables, strict=True):
            step = RATE * _tree(*(np.bincount(own, x, len(table)) for x in slopes()))
            table += step
            total += step[own]

    grids = {}
    for a in range(len(bins)):
        for b in range(a + 1, len(bins)):
            grids[a, b] = (len(model.tables[a]), len(model.tables[b]))
    cells = {(a, b): bins[a] * shape[1] + bins[b] for (a, b), shape in grids.items()}

    def grid(pair: tuple[int, int]) -> list[np.ndarray]:
        rows_, columns = grids[pair]
        return [np.bincount(cells[pair], x, rows_ * columns).reshape(rows_, columns) for x in slopes()]

    gains = {pair: _quadrants(*grid(pair))[0] for pair in grids}
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    model.pairs = {pair: np.zeros(grids[pair]) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            step = RATE * _quadrants(*grid(pair))[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, id_column: str = "doc_id") -> AdditiveModel:
    """Learn from labelled documents.  ``labels`` holds (id column, label) of the rows to learn from;
    of more than max_rows labelled documents, those with the smallest hashed ids are used."""
    return fit(*labelled_sample(docs, labels, max_rows, _statistics, id_column))


def score_quality(docs: DataFrame, model: AdditiveModel, keep: list[str] | None = None, text_column: str = "text") -> DataFrame:
    """The columns ``keep`` of every row (all by default) and its score, the probability of label 1.

    Null and empty texts are scored like any other, from statistics that are all
    zero.  Repeated rows are scored alike; an input column named score is replaced.
    """

    def make() -> Callable[[pa.Array], list[pa.Array]]:
        return lambda texts: [pa.array(model.score(_statistics(texts)))]

    return map_texts(docs, make, "score double", keep, text_column)


def _statistics(texts: pa.Array) -> np.ndarray:
    return text_shares(text_counts(texts))
