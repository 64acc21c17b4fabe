"""How probable is each text?  A word-count baseline and a self-attention model.

Counts cover every word of every training document.  Most tokens are words that a
bounded sample knows; each task adds those up in a table of fixed size.  All other words
meet their counts in one shuffle by word.  They bring along how probable their spelling
is at each place, as both the baseline and the model need the count.

The model mixes two ways to write a word: as a whole, by its share of the corpus, or
spelt in subwords, each predicted from the ones before it by a small causal
self-attention network (:mod:`tablecheck.llm.attention`).  The network starts from the
sample and then learns from every training document: in each round, tasks fit it to their
own documents, and the mean of their weights, by windows seen, enters the next round.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.llm import attention
from tablecheck.llm.labelled import fold, sample_texts
from tablecheck.llm.packing import BLANK, LONG_BLANK, load_encoder
from tablecheck.llm.simhash import LOWER
from tablecheck.llm.storage import stored

END = b""  # ends each text; no word is empty
SAMPLE_TEXTS = 2000
CLASSES = 512
ROUNDS = 8  # each has its own part of the training documents
MERGERS = 16  # tasks that add up the weights of all others
BATCH = 64  # windows scored at a time
WHOLE = 0.5  # chance that a word is written as a whole


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()


def _hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


class Speller:
    """Texts as subword ids, and ids as a bounded number of classes.

    The most frequent ids have a class of their own.  The others are dealt by frequency
    to classes that occur about equally often; the last class ends a text.
    """

    def __init__(self, tokenizer_json: str):
        self.path, self.encoder = tokenizer_json, load_encoder(tokenizer_json)
        self.opens = np.array([self._bytes(k).startswith(b" ") for k in range(self.encoder.n_vocab)])

    def classify(self, counts: np.ndarray, n_texts: int, classes: int = CLASSES) -> None:
        """Set the classes from the number of times each id occurs."""
        order, alone = np.argsort(-counts, kind="stable"), 3 * classes // 4
        smooth = counts + 0.1
        below = np.cumsum(smooth[order[alone:]])
        self.end, self.class_of = classes - 1, np.arange(len(counts))
        self.class_of[order[:alone]] = np.arange(alone)
        self.class_of[order[alone:]] = alone + np.minimum(below / below[-1] * (classes - 1 - alone), classes - 2 - alone).astype(int)
        self.within = np.log(smooth / np.bincount(self.class_of, smooth, classes)[self.class_of])
        by_class = np.bincount(self.class_of, counts, classes)
        by_class[self.end] = n_texts
        self.prior = np.log((by_class + 1) / (by_class.sum() + classes))

    def classes(self, words: list[bytes]) -> np.ndarray:
        return np.append(self.class_of[self.spell(words)], self.end)

    def _bytes(self, token: int) -> bytes:
        try:
            return self.encoder.decode_single_token_bytes(token)
        except KeyError:
            return b""

    def spell(self, words: list[bytes]) -> np.ndarray:
        text = "".join(" " + word.decode("utf-8", "replace") for word in words)
        if len(text) >= LONG_BLANK and BLANK.search(text):  # more than the encoder can split at once
            parts = [text[at: at + LONG_BLANK] for at in range(0, len(text), LONG_BLANK)]
            return np.array([k for ids in self.encoder.encode_ordinary_batch(parts, num_threads=1) for k in ids], dtype=np.int64)
        return np.array(self.encoder.encode_ordinary(text), dtype=np.int64)

    def starts(self, ids: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids, and where each word begins among them."""
        starts = np.flatnonzero(self.opens[ids])
        if len(starts) != len(words):  # blanks beyond ASCII inside words: spell one by one
            parts = [self.spell([word]) for word in words]
            ids, starts = np.concatenate(parts), np.cumsum([0] + [len(part) for part in parts[:-1]])
        return ids, starts

    def __getstate__(self):
        return {name: value for name, value in vars(self).items() if name != "encoder"}

    def __setstate__(self, state):
        vars(self).update(state, encoder=load_encoder(state["path"]))


@dataclass
class TextModel:
    speller: Speller
    network: attention.Attention

    def spellings(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Log probability of spelling each word of each text, and of its end."""
        spelt = [self.speller.starts(self.speller.spell(words), words) if words else (np.zeros(0, np.int64),) * 2 for words in texts]
        classes = [np.append(self.speller.class_of[ids], self.speller.end) for ids, _ in spelt]
        given, wanted = (np.concatenate(side) for side in zip(*(attention.windows(c, self.speller.end + 1) for c in classes)))
        found = np.concatenate([self.network.score(given[at: at + BATCH], wanted[at: at + BATCH]) for at in range(0, len(given), BATCH)])
        out, at = [], 0
        for (ids, starts), own in zip(spelt, classes):
            steps = found[at: at + len(own)].astype(np.float64)
            at += len(own)
            steps[:-1] += self.speller.within[ids]
            out.append(np.add.reduceat(steps, np.append(starts, len(ids)).astype(np.int64)))
        return out


def _corpus_counts(texts: DataFrame, common: dict[bytes, int], speller: Speller) -> tuple[dict[bytes, int], int, np.ndarray]:
    """How often each common word occurs in the column ``text``, the number of all words and ends, and that of each subword."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, known, subwords = Counter(), Counter(), np.zeros(len(speller.opens), np.int64)

        def spell() -> None:
            words = [word for word in seen if word != END]
            if words:
                ids, starts = speller.starts(speller.spell(words), words)
                times = np.repeat([seen[word] for word in words], np.diff(np.append(starts, len(ids))))
                np.add.at(subwords, ids, times)
            known.update({word: n for word, n in seen.items() if word in common})
            known[None] += sum(seen.values())
            seen.clear()

        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(words_of(text))
                seen[END] += 1
                if len(seen) > 1 << 17:
                    spell()
        spell()
        used = np.flatnonzero(subwords)
        yield pa.RecordBatch.from_arrays([
            pa.array([*map(common.get, known), *[None] * len(used)], pa.int64()), pa.array([*[None] * len(known), *used.tolist()], pa.int64()),
            pa.array([*known.values(), *subwords[used].tolist()], pa.int64())], names=["word", "subword", "n"])

    found = texts.mapInArrow(count, "word long, subword long, n long").groupBy("word", "subword").agg(F.sum("n").alias("n")).collect()
    words, subwords = {row.word: row.n for row in found if row.subword is None}, np.zeros(len(speller.opens), np.int64)
    for row in found:
        if row.subword is not None:
            subwords[row.subword] = row.n
    return {word: words.get(key, 0) for word, key in common.items()}, words.get(None, 0), subwords


def _learn_from_all(texts: DataFrame, speller: Speller, network: attention.Attention) -> attention.Attention:
    """``network`` fitted further to every row of the columns ``row`` and ``text``."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            for seen, weights in zip(*(column.to_pylist() for column in batch.columns)):
                n, total = n + seen, total + np.frombuffer(weights)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tobytes()])], names=["n", "weights"])

    for k in range(ROUNDS):
        def learn(batches: Iterable[pa.RecordBatch], start: np.ndarray = network.weights(), rate: float = 0.01 * (1 - k / ROUNDS)) -> Iterator[pa.RecordBatch]:
            own = network.with_weights(start)
            parts = ([speller.classes(words_of(text)) for text in batch.column(0).slice(at, 256).to_pylist()]
                     for batch in batches for at in range(0, batch.num_rows, 256))
            n = attention.train_further(own, parts, rate)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([(n * own.weights().astype(np.float64)).tobytes()])], names=["n", "weights"])

        kind = "n long, weights binary"
        learnt = texts.where(F.pmod("row", F.lit(ROUNDS)) == k).select("text").mapInArrow(learn, kind)
        sums = learnt.repartition(MERGERS).mapInArrow(add, kind).collect()
        if sums:
            network = network.with_weights(sum(np.frombuffer(row.weights) for row in sums) / sum(row.n for row in sums))
    return network


def _scored_words(rows: DataFrame, model: TextModel, counts: dict[bytes, int], total: int) -> DataFrame:
    """One row per document and one per document and word outside ``counts``, from ``row``, ``id``, ``learn`` and ``text``.

    A document's row has ``word`` equal to ``row``, and sums over the words in ``counts``.
    A word's row has its number ``n`` in the document and the ``spellings`` of all of them.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                texts = [words_of(text) for text in part.column(3).to_pylist()]
                own, rare = [], []
                for row, learn, words, spelt in zip(part.column(0).to_pylist(), part.column(2).to_pylist(), texts, model.spellings(texts)):
                    n = np.array([counts.get(word, -1) for word in (*words, END)])
                    common = n >= 0
                    own.append((len(n), int((n > 0).sum()), float(np.log10(n[common] + 0.1).sum()),
                                float(np.log10(WHOLE * n[common] / max(total, 1) + (1 - WHOLE) * np.exp(spelt[common]) + 1e-300).sum())))
                    others: dict[bytes, list[float]] = {}
                    for k in np.flatnonzero(~common).tolist():
                        others.setdefault(words[k], []).append(spelt[k])
                    rare += [(_hash(word), row, len(found), learn, found) for word, found in others.items()]
                names = ["word", "row", "n", "learn", "spellings", "id", "n_tokens", "known", "weight", "score"]
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.float32()),
                         part.schema.field(1).type, pa.int64(), pa.int64(), pa.float64(), pa.float64()]
                n_own = [pa.array(x, kind) for x, kind in zip(zip(*own), kinds[6:])]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(0), pa.array([0] * len(own)), part.column(2), pa.nulls(len(own), kinds[4]), part.column(1), *n_own],
                    names=names)
                for at in range(0, len(rare), 1 << 16):
                    few = rare[at: at + (1 << 16)]
                    yield pa.RecordBatch.from_arrays([*(pa.array(x, kind) for x, kind in zip(zip(*few), kinds)),
                                                      *(pa.nulls(len(few), kind) for kind in kinds[5:])], names=names)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("row", "id", "learn", "text").mapInArrow(
        score, f"word long, row long, n long, learn boolean, spellings array<float>, id {kind}, "
               "n_tokens long, known long, weight double, score double")


def score_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", folds: int = 10) -> DataFrame:
    """``id_col``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per row.

    Tokens are lower-case words and one end.  Documents of fold 0 are held out; the others
    are learnt from.  ``base_score`` smooths the words' counts, ``score`` is the model's;
    both are log10 probabilities.  A null or empty text is its end alone; rows with a null
    id are learnt from; repeated rows count as often as they occur; other columns are left out.
    """
    held_out = F.coalesce(fold(F.col(id_col), folds) == 0, F.lit(False))
    text = F.col(text_col).cast("string")
    rows = docs.select(F.xxhash64(F.col(id_col), text).alias("row"), (~held_out).alias("learn"), text.alias("text"), F.col(id_col).alias("id"))

    sample = sample_texts(docs, SAMPLE_TEXTS, id_col, text_col, folds)
    seen = Counter(word for text in sample for word in words_of(text))
    common = {word: _hash(word) for word, n in seen.items() if n > 1} | {END: _hash(END)}
    training, speller = rows.where("learn").select("row", "text"), Speller(tokenizer_json)
    counts, n_all, subwords = _corpus_counts(training.select("text"), common, speller)
    speller.classify(subwords, counts[END])
    network = attention.train([speller.classes(words_of(text)) for text in sample], speller.prior)
    model = TextModel(speller, _learn_from_all(training, speller, network))

    same, is_word = Window.partitionBy("word"), F.col("n") > 0
    counted = _scored_words(rows, model, counts, n_all).select(
        "*", F.coalesce(F.sum(F.when(F.col("learn"), F.col("n"))).over(same), F.lit(0)).alias("c"),
        (F.row_number().over(same.orderBy(F.desc("n"))) == 1).alias("first"))
    mixed = F.aggregate("spellings", F.lit(0.0), lambda total, p: total + F.log10(
        WHOLE * F.col("c") / max(n_all, 1) + (1 - WHOLE) * F.exp(p.cast("double")) + 1e-300))
    summed = stored(counted.groupBy("row").agg(
        F.first("id", ignorenulls=True).alias("id"), F.first("learn").alias("learn"), F.sum((~is_word).cast("long")).alias("copies"),
        F.max("n_tokens").alias("n_tokens"), F.sum((is_word & F.col("first") & (F.col("c") > 0)).cast("long")).alias("distinct"),
        F.sum(F.when(~is_word, F.col("known")).when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("known"),
        F.sum(F.when(is_word, F.col("n") * F.log10(F.col("c") + 0.1)).otherwise(F.col("weight"))).alias("weight"),
        F.sum(F.when(is_word, mixed).otherwise(F.col("score"))).alias("score")), "word-scores")
    n_distinct = (summed.agg(F.sum("distinct")).first()[0] or 0) + sum(n > 0 for n in counts.values())
    norm = math.log10(n_all + 0.1 * (n_distinct + 1))
    return summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("id").alias(id_col), (~F.col("learn")).alias("held_out"), "n_tokens", (F.col("known") / F.col("copies")).cast("long").alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"), (F.col("weight") / F.col("copies") - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"))
