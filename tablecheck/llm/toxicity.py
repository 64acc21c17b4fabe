"""Toxicity by multiple-instance learning: document labels teach a model of sentences.

A document is toxic if any of its sentences is.  Each sentence gets a probability from
its words, and the document's is the noisy-or of them: 1 - (1 - p1)(1 - p2)...  Only
documents are labelled, yet training that combination finds out which sentences were
to blame, and scoring can point at them.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class SentenceModel:
    """Log odds that a sentence is toxic: ``bias`` plus the weights of its distinct words."""

    bias: float
    weights: dict[str, float]

    def log_odds(self, sentence: str) -> float:
        known = self.weights.keys() & WORD.findall(sentence)
        return self.bias + sum(map(self.weights.__getitem__, sorted(known)))


def softplus(x):
    return np.logaddexp(0.0, x)


def train(texts: list[str], labels: list[int], least_documents: int = 5, rounds: int = 400,
          rate: float = 0.1, shrink: float = 2e-4) -> SentenceModel:
    """Fit by gradient descent (Adam) with an L1 penalty; rare words get no weight.

    ``shrink`` is the penalty on the mean loss.  Without any text, or with one kind of
    label only, the model is a constant.
    """
    toxic = np.array(labels, dtype=float)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    # Words are numbers from the start: lists of strings would take many times the texts' memory.
    ids, seen = {}, Counter()
    words, per_sentence, per_text = array("i"), array("i"), array("i")
    for text in texts:
        first, sentences = len(words), SENTENCE.findall(text.lower()) or [""]
        for sentence in sentences:
            own = sorted({ids.setdefault(w, len(ids)) for w in WORD.findall(sentence)})
            words.extend(own)
            per_sentence.append(len(own))
        seen.update(set(words[first:]))
        per_text.append(len(sentences))
    number = {word: k for k, word in enumerate(sorted(w for w, k in ids.items() if seen[k] >= least_documents))}
    if not number or toxic.min() == toxic.max():
        return SentenceModel(math.log(share / (1 - share)), {})
    doc_of = np.repeat(np.arange(len(texts)), per_text)
    renumbered = np.full(len(ids), -1)
    renumbered[[ids[w] for w in number]] = np.arange(len(number))
    word = renumbered[np.array(words)]
    sentence_of = np.repeat(np.arange(len(per_sentence)), per_sentence)[word >= 0]
    word = word[word >= 0]

    # The last parameter is the bias.
    at = np.zeros(len(number) + 1)
    at[-1] = math.log(share / len(doc_of) * len(texts))
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, rounds + 1):
        z = at[-1] + np.bincount(sentence_of, at[word], len(doc_of))
        clean = np.bincount(doc_of, softplus(z), len(texts))  # -log of the chance that no sentence is toxic
        blame = (1 - toxic) - toxic / np.expm1(np.maximum(clean, 1e-9))
        slope = blame[doc_of] / (1 + np.exp(-z)) / len(texts)
        gradient = np.append(np.bincount(word, slope[sentence_of], len(number)), slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        pace = rate / (np.sqrt(square / (1 - 0.999**step)) + 1e-5)
        at -= pace * mean / (1 - 0.9**step)
        at[:-1] = np.sign(at[:-1]) * np.maximum(np.abs(at[:-1]) - pace[:-1] * shrink, 0)
    return SentenceModel(float(at[-1]), {w: float(at[k]) for w, k in number.items() if at[k]})


def score_text(text: str, model: SentenceModel, flag_from: float = 0.5) -> tuple[float, list[dict]]:
    """The text's toxicity, and the sentences at or above ``flag_from`` with their places."""
    clean, flagged = 0.0, []
    for sentence in SENTENCE.finditer(text):
        z = model.log_odds(sentence[0].lower())
        clean += math.log1p(math.exp(-abs(z))) + max(z, 0.0)
        if z >= math.log(flag_from / (1 - flag_from)):
            flagged.append({"start": sentence.start(), "end": sentence.end(), "score": 1 / (1 + math.exp(-z))})
    if not clean:
        clean = float(softplus(model.bias))
    return -math.expm1(-clean), flagged


def score_toxicity(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``toxicity`` (0 to 1) and ``toxic_sentences`` (start, end, score) for every row.

    A null or text without sentences scores as one sentence without known words.  Null
    ids and repeated rows are kept; other columns of ``docs`` are left out.
    """
    flagged = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score_text(text or "", model) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.float64()), pa.array([x[1] for x in found], flagged)],
                names=[id_col, "toxicity", "toxic_sentences"])

    given = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    kind = given.schema[0].dataType.simpleString()
    return given.mapInArrow(score, f"`{id_col}` {kind}, toxicity double, "
                                   "toxic_sentences array<struct<start: int, end: int, score: double>>")


def toxicity_of(text: Column, model: SentenceModel) -> Column:
    """The toxicity alone, as a column to filter by."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([score_text(value or "", model)[0] for value in texts.to_pylist()], pa.float64())

    return score(text.cast("string"))
