"""Removing passages that occur elsewhere, with a suffix array spread over the cluster.

A byte goes if it lies in a string of ``length`` bytes that also starts at any other
place of the corpus.  A suffix array of every byte would be many times the corpus, so
only some suffixes are sorted.  In each string of ``length`` bytes the 50-byte
sequence with the smallest hash is its *anchor*.  Equal strings have the same anchor at
the same place, and neighbouring strings mostly share one, so it is enough to sort one
suffix per anchor, along with the run of string starts that the anchor stands for.

The sorted suffixes are compared by leading tokens, which are 64-bit hashes: first of
the anchor, then of all text its run covers.  Sampled splitters deal them to buckets by
range, with the place in the corpus as last key, so a passage that very many documents
share is spread over several buckets.  Each bucket is sorted by multikey quicksort and
neighbours are compared, across bucket boundaries too:

* both tokens agree: every string of the run is repeated;
* only the anchors agree: the runs differ somewhere.  They are dealt out again with their
  text, and each bucket compares all strings of its runs.  An anchor with too many runs for
  a bucket is split; its strings then go through the first sort, as suffixes of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.llm.storage import stored

PIECE = 1 << 20  # bytes that are hashed at a time
BUCKET_ROWS = 2_000_000  # suffixes sorted by one task, about 64 MB
BUCKET_RUNS = 10_000  # unclear runs compared by one task, with up to 150 strings each: about 150 MB
RUN_BITS = 16
SUFFIX = "first long, second long, row long, run long"
REPEATED, UNCLEAR, EDGE, LOOSE = range(4)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte; the powers of an odd base, and of its inverse, modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    size = PIECE + (1 << RUN_BITS)
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    powers = []
    for factor in (base, pow(base, -1, 2**64)):
        power = np.full(size, factor, dtype=np.uint64)
        power[0] = 1
        powers.append(np.multiply.accumulate(power))
    return values, *powers


class Hashes:
    """Polynomial hashes of any stretch of a piece of text, from one running sum."""

    def __init__(self, piece: np.ndarray):
        values, power, self.inverse = _tables()
        self.sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(values[piece] * power[: len(piece)], out=self.sums[1:])

    def at(self, start, end) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def every(self, size: int) -> np.ndarray:
        """The hash of each stretch of ``size`` bytes."""
        n = len(self.sums) - size
        return (self.sums[size:] - self.sums[:n]) * self.inverse[:n]


def pieces(raw: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """A text in pieces that together hold each string of ``length`` bytes once."""
    for at in range(0, len(raw) - length + 1, PIECE):
        yield at, raw[at: at + PIECE + length - 1]


def anchored_runs(raw: np.ndarray, length: int) -> np.ndarray:
    """Rows of (anchor hash, hash of the covered text, run) as unsigned numbers.

    A run packs its first string start and its number of starts.
    """
    anchor = length // 4
    window, found = length - anchor + 1, [np.zeros((0, 3), dtype=np.uint64)]
    place_bits = np.uint64((1 << 22) - 1)
    for at, piece in pieces(raw, length):
        hashes = Hashes(piece)
        tokens = hashes.every(anchor)
        mixed = (tokens ^ (tokens >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        least = (mixed & ~place_bits) | np.arange(len(mixed), dtype=np.uint64)  # the first of equal ones wins
        span = 1
        while 2 * span <= window:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < window:
            least = np.minimum(least[: len(least) - (window - span)], least[window - span:])
        chosen = least & place_bits
        start = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        end = np.append(start[1:], len(chosen))
        covered = hashes.at(start, end - 1 + length)
        run = ((start + at).astype(np.uint64) << np.uint64(RUN_BITS)) | (end - start).astype(np.uint64)
        found.append(np.stack([tokens[chosen[start].astype(np.int64)], covered, run], axis=1))
    return np.concatenate(found)


def strings_of(raw: np.ndarray, count: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of both halves of each of the ``count`` strings in a run's text."""
    hashes, at, half = Hashes(raw), np.arange(count), length // 2
    return hashes.at(at, at + half), hashes.at(at + half, at + length)


def _records(columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Arrays of equal length as batches of bounded size."""
    rows = len(next(iter(columns.values())))
    for at in range(0, rows, 1 << 17):
        yield pa.RecordBatch.from_pydict({name: pa.array(column[at: at + (1 << 17)]) for name, column in columns.items()})


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _suffixes(texts: DataFrame, length: int) -> DataFrame:
    """The suffixes to sort, from the columns ``row`` and ``text``."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close(rows: list, parts: list) -> Iterator[pa.RecordBatch]:
            first, second, run = np.concatenate(parts).T.astype(np.uint64, order="C").view(np.int64)
            row = np.repeat(np.array(rows, dtype=np.int64), [len(part) for part in parts])
            yield from _records({"first": first, "second": second, "row": row, "run": run})

        rows, parts, held = [], [], 0
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.append(row)
                parts.append(anchored_runs(np.frombuffer(_bytes(text.as_py()), dtype=np.uint8), length))
                held += len(parts[-1])
                if held > 1 << 17:
                    yield from close(rows, parts)
                    rows, parts, held = [], [], 0
        if rows:
            yield from close(rows, parts)

    return texts.mapInArrow(scan, SUFFIX)


def multikey_order(tokens: list[np.ndarray]) -> np.ndarray:
    """Multikey quicksort: only suffixes that tie on the leading tokens look at the next one."""
    order = np.argsort(tokens[0])
    tied = np.ones(len(order), dtype=bool)
    for depth in range(1, len(tokens)):
        same = tokens[depth - 1][order[1:]] == tokens[depth - 1][order[:-1]]
        same &= tied[1:] & tied[:-1] if depth > 1 else True
        tied = np.append(False, same) | np.append(same, False)
        group = np.cumsum(np.append(True, ~same))[tied]
        rows = order[tied]
        order[tied] = rows[np.lexsort((tokens[depth][rows], group))]
    return order


def _either(pairs: np.ndarray) -> np.ndarray:
    """Items that are part of a marked pair of neighbours."""
    return np.append(False, pairs) | np.append(pairs, False)


def _gather(batches: Iterable[pa.RecordBatch], columns: int) -> list[np.ndarray] | None:
    held = [batch for batch in batches if batch.num_rows]
    return [np.concatenate([batch.column(k).to_numpy() for batch in held]) for k in range(columns)] if held else None


def _compared(suffixes: DataFrame, buckets: int) -> DataFrame:
    """``first``, ``row``, ``run`` and ``kind`` of suffixes that share leading tokens with a neighbour."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _gather(batches, 4)
        if not columns:
            return
        order = multikey_order(columns[:2])
        first, second, row, run = (column[order] for column in columns)
        same_first = first[1:] == first[:-1]
        same = same_first & (second[1:] == second[:-1])
        for kind, at in ((REPEATED, np.flatnonzero(_either(same))), (UNCLEAR, np.flatnonzero(_either(same_first & ~same)))):
            yield from _records({
                "first": first[at] if kind == UNCLEAR else np.zeros(len(at), np.int64), "second": np.zeros(len(at), np.int64),
                "row": row[at], "run": run[at], "kind": np.full(len(at), kind, np.int32), "place": np.zeros(len(at), np.int64)})
        ends, bucket = np.array([0, len(first) - 1]), TaskContext.get().partitionId()
        yield from _records({"first": first[ends], "second": second[ends], "row": row[ends], "run": run[ends],
                             "kind": np.full(2, EDGE, np.int32), "place": 2 * bucket + np.arange(2)})

    dealt = suffixes.repartitionByRange(buckets, "first", "second", "row", "run")
    found = stored(dealt.mapInArrow(compare, f"{SUFFIX}, kind int, place long"), "repeated-suffixes")
    # The last suffix of a bucket and the first of the next one are neighbours too.
    order, agrees = Window.orderBy("place"), {}
    for names in (("first",), ("first", "second")):
        agrees[names] = F.lit(False)
        for step in (1, -1):
            same = F.floor(F.lag("place", step).over(order) / 2) != F.floor(F.col("place") / 2)
            for name in names:
                same &= F.lag(name, step).over(order) == F.col(name)
            agrees[names] |= F.coalesce(same, F.lit(False))
    near, same = agrees.values()
    edges = found.where(F.col("kind") == EDGE).select("first", "row", "run", near.alias("near"), same.alias("same"))
    return found.where(F.col("kind") != EDGE).select("first", "row", "run", "kind").unionByName(
        edges.where("near").select("first", "row", "run", F.when(F.col("same"), REPEATED).otherwise(UNCLEAR).alias("kind")))


def _compared_strings(runs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Repeated strings among runs with the columns ``first``, ``row``, ``run``, ``split`` and ``text``.

    ``kind`` is REPEATED for stretches of repeated strings, and LOOSE for the distinct
    strings of anchors that are split over several buckets, with their hashes.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        row, run, split = (np.concatenate([batch.column(name).to_numpy(zero_copy_only=False) for batch in held])
                           for name in ("row", "run", "split"))
        count = run & ((1 << RUN_BITS) - 1)
        texts = (np.frombuffer(text.as_buffer(), dtype=np.uint8) for batch in held for text in batch.column("text"))
        halves = [strings_of(text, n, length) for text, n in zip(texts, count.tolist())]
        front, back = (np.concatenate(side).view(np.int64) for side in zip(*halves))
        source = np.repeat(np.arange(len(run)), count)
        start = (run >> RUN_BITS)[source] + np.arange(len(source)) - (np.cumsum(count) - count)[source]

        order = multikey_order([front, back])
        same = (front[order[1:]] == front[order[:-1]]) & (back[order[1:]] == back[order[:-1]])
        repeated = np.zeros(len(order), dtype=bool)
        repeated[order] = _either(same)
        at = np.flatnonzero(repeated)
        fresh = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(source[at]) != 0))) if len(at) else at
        size, begin = np.diff(np.append(fresh, len(at))), at[fresh]
        nothing = np.zeros(len(begin), np.int64)
        yield from _records({"first": nothing, "second": nothing, "row": row[source[begin]],
                             "run": start[begin] << RUN_BITS | size, "kind": np.full(len(begin), REPEATED, np.int32)})
        single = order[np.append(True, ~same)]
        single = single[split[source[single]]]
        yield from _records({"first": front[single], "second": back[single], "row": row[source[single]],
                             "run": start[single] << RUN_BITS | 1, "kind": np.full(len(single), LOOSE, np.int32)})

    dealt = runs.repartitionByRange(buckets, "first", F.when(F.col("split"), F.col("row")))
    return stored(dealt.mapInArrow(compare, f"{SUFFIX}, kind int"), "repeated-strings")


def _with_text(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Each of the given runs with the bytes that its strings cover."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text, runs in zip(*(column.to_pylist() for column in batch.columns)):
                raw = _bytes(text)
                for run in runs:
                    start, count = run["run"] >> RUN_BITS, run["run"] & ((1 << RUN_BITS) - 1)
                    found.append((run["first"], row, run["run"], run["split"], raw[start: start + count - 1 + length]))
                if len(found) > 1 << 15:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["first", "row", "run", "split", "text"])
                    found = []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], names=["first", "row", "run", "split", "text"])

    by_row = runs.groupBy("row").agg(F.collect_set(F.struct("first", "run", "split")).alias("runs"))
    return texts.join(by_row, "row").select("row", "text", "runs").mapInArrow(cut, "first long, row long, run long, split boolean, text binary")


def _remove(length: int):
    """A column function: a text and its repeated runs to what is left of it."""
    kind = "struct<kept: binary, text: string, n_bytes: long, n_removed: long, n_spans: long>"

    @F.arrow_udf(kind)
    def remove(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, sizes, removed, spans = [], [], [], []
        for text, found in zip(texts, runs):
            raw = _bytes(text.as_py())
            packed = np.sort(found.values.to_numpy()) if found.is_valid else np.zeros(0, np.int64)
            start = packed >> RUN_BITS
            end = np.maximum.accumulate(start + (packed & ((1 << RUN_BITS) - 1)) - 1 + length) if len(packed) else packed
            fresh = np.flatnonzero(np.append(True, start[1:] > end[:-1])) if len(packed) else packed
            begins, ends = start[fresh].tolist(), end[np.append(fresh[1:], len(end)) - 1].tolist() if len(packed) else []
            kept.append(b"".join(raw[a:b] for a, b in zip([0, *ends], [*begins, len(raw)])))
            sizes.append(len(raw))
            removed.append(len(raw) - len(kept[-1]))
            spans.append(len(begins))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string()),
             *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))],
            names=["kept", "text", "n_bytes", "n_removed", "n_spans"])

    return remove


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text",
                   bucket_runs: int = BUCKET_RUNS) -> DataFrame:
    """``docs`` with a column ``deduplicated``: ``kept``, ``text``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept`` is the text's UTF-8 bytes without those covered by a string of ``length``
    bytes that starts elsewhere too, in this text or another; ``text`` is the same as text,
    without characters that a cut went through.  All strings are judged on
    the input, so no copy of a repeated passage stays.  Null and empty texts, and those
    shorter than ``length``, lose nothing; repeated rows are copies of each other; null
    ids are allowed.  A column that is already called ``deduplicated`` is replaced.
    """
    if not 8 <= length < 1 << RUN_BITS:
        raise ValueError("length must be from 8 to 65535 bytes")
    text = F.col(text_col).cast("string")
    row = F.xxhash64(F.col(id_col), text)
    texts = docs.select(row.alias("row"), text.alias("text"))
    n_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = lambda rows, most: max(least, -(-rows // most))

    runs = _compared(_suffixes(texts, length), buckets(3 * n_bytes // length, BUCKET_ROWS))
    unclear = runs.where(F.col("kind") == UNCLEAR)
    large = unclear.groupBy("first").count().where(F.col("count") > bucket_runs).select("first", F.lit(True).alias("large"))
    marked = unclear.join(large, "first", "left").withColumn("split", F.coalesce("large", F.lit(False)))
    strings = _compared_strings(_with_text(texts, marked, length), length, buckets(unclear.count(), bucket_runs))
    loose = strings.where(F.col("kind") == LOOSE)
    shared = _compared(loose.select("first", "second", "row", "run"), buckets(loose.count(), BUCKET_ROWS))

    repeated = (runs.unionByName(shared).select("row", "run", "kind").unionByName(strings.select("row", "run", "kind"))
                .where(F.col("kind") == REPEATED)
                .groupBy("row").agg(F.collect_list("run").alias("runs")))
    joined = docs.select(F.struct("*").alias("doc"), row.alias("row")).join(repeated, "row", "left")
    cleaned = _remove(length)(F.col("doc")[text_col].cast("string"), F.col("runs"))
    return joined.select(*[F.col("doc")[name].alias(name) for name in docs.columns if name != "deduplicated"],
                         cleaned.alias("deduplicated"))
