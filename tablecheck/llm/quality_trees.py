"""A quality classifier: gradient-boosted trees over statistics of each document.

Training sorts every statistic into at most 64 histogram bins once; each tree then
picks its splits from sums per bin.  The trees are kept as flat arrays of one row per
tree, and a batch of documents walks down all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&|<>=+~^_{}[]\\/@"
STOPS = b".?"


def statistics(text: str) -> list[float]:
    """What a document looks like, whatever its language; an empty text gives zeros."""
    raw = text.encode("utf-8", "replace")
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n_bytes, n_words, n_lines = max(len(raw), 1), max(len(words), 1), max(len(lines), 1)
    share = lambda characters: (len(raw) - len(raw.translate(None, characters))) / n_bytes
    triples = set(zip(words, words[1:], words[2:]))
    return [
        np.log1p(len(words)), np.log1p(len(lines)), sum(map(len, words)) / n_words, len(words) / n_lines,
        share(CAPITALS), share(DIGITS), share(SYMBOLS), share(STOPS), share(b"!"), share(b","), share(b"|"),
        len(set(words)) / n_words, len(triples) / max(len(words) - 2, 1), len(set(lines)) / n_lines,
        max(map(len, words), default=0), len(raw) / max(len(text), 1),
    ]


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: node k of a tree has the children 2k + 1 and 2k + 2."""

    start: float
    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray  # trees x inner nodes; values above it go to the right
    value: np.ndarray  # trees x leaves

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        n_trees, inner = self.feature.shape
        tree, node = np.arange(n_trees), np.zeros((len(rows), n_trees), dtype=np.int64)
        for _ in range(int(np.log2(inner + 1))):
            seen = np.take_along_axis(rows, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (seen > self.limit[tree, node])
        return self.start + self.value[tree, node - inner].sum(axis=1)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(rows)))


def train(rows: np.ndarray, labels: np.ndarray, n_trees: int = 80, depth: int = 3, rate: float = 0.1,
          bins: int = 64, least: float = 5.0, damp: float = 1.0) -> Trees:
    """Boost trees on the logistic loss; a leaf holds a hessian sum of ``least`` at least.

    Without rows, or with one kind of label only, the model is a constant.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start, inner = float(np.log(share / (1 - share))), 2**depth - 1
    feature, limit = np.zeros((n_trees, inner), dtype=np.int64), np.full((n_trees, inner), np.inf)
    value = np.zeros((n_trees, inner + 1))
    if not len(labels) or labels.min() == labels.max():
        return Trees(start, feature, limit, value)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
    width = rows.shape[1] * bins
    cell = binned + bins * np.arange(rows.shape[1])
    score = np.full(len(labels), start)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(len(labels), dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = (cell + width * (node - first)[:, None]).ravel()
            g, h = (np.bincount(at, np.repeat(x, rows.shape[1]), count * width).reshape(count, -1, bins).cumsum(axis=2)
                    for x in (slope, bend))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + damp) + (g_all - g) ** 2 / (h_all - h + damp) - g_all**2 / (h_all + damp)
            gain[(h < least) | (h_all - h < least)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in range(count):
                f, b = divmod(int(best[k]), bins)
                if gain[k, f, b] > 1e-9 and b < len(edges[f]):
                    feature[t, first + k], limit[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > limit[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, x, inner + 1) for x in (slope, bend))
        value[t] = rate * g / (h + damp)
        score += value[t, leaf]
    return Trees(start, feature, limit, value)


def train_on_texts(texts: list[str], labels: list[int]) -> Trees:
    rows = np.array([statistics(text) for text in texts], dtype=float).reshape(-1, len(statistics("")))
    return train(rows, np.array(labels, dtype=float))


def score_documents(docs: DataFrame, model: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``quality``, the probability of label 1, for every row.

    A null text scores as an empty one.  Null ids and repeated rows are kept; other
    columns of ``docs`` are left out.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.array([statistics(text or "") for text in batch.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.probability(rows))],
                                                 names=[id_col, "quality"])

    given = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return given.mapInArrow(score, f"`{id_col}` {given.schema[0].dataType.simpleString()}, quality double")
