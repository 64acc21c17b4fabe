"""Near-duplicate documents by SimHash: texts link when few fingerprint bits differ.

A fingerprint's bit is 1 if it is set in more than half the hashes of the text's word
shingles.  Two fingerprints that differ in at most three bits agree fully in at least
two of five blocks of bits, so every link is found among fingerprints that share two
blocks.  Within such a bucket the comparison is bit-sliced: the bits are stored as 64
planes, one operation compares the same bit of 64 pairs, and carry-save counters keep
64 distances at once.  Words of pairs that have all passed the radius are dropped early.

Only distinct fingerprints are compared, a bucket above ``CELL`` rows is compared in
cells by several tasks, and each task reports a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.components import connected_components
from tablecheck.llm.storage import stored

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))  # first bit and width
RADIUS = 3  # what five blocks can find by two equal ones
CELL = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash over ``shingle``-word sequences, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)[: len(words) - width + 1]
    counts, n = np.zeros(64, dtype=np.int64), len(starts)
    for at in range(0, n, 65536):
        spans = zip(starts[at: at + 65536].tolist(), ends[at + width - 1: at + width - 1 + 65536].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed 64-bit number) of every row."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    return given.mapInArrow(score, f"id {given.schema[0].dataType.simpleString()}, fingerprint long")


def _planes(bits: np.ndarray) -> np.ndarray:
    """Lanes of bits (last axis) packed into 64-bit words, with a spare word at the end."""
    lanes = -(-bits.shape[-1] // 64) * 64 + 64
    padded = np.zeros((*bits.shape[:-1], lanes), dtype=np.uint8)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def close_pairs(values: np.ndarray, sizes: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of values in the same group that differ in at most ``radius`` (up to 3) bits.

    Groups lie one after another, largest first, so the pairs at distance ``shift``
    always come from a prefix of the planes.
    """
    planes = _planes(((values[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1)).astype(np.uint8))
    ends = np.repeat(np.cumsum(sizes), sizes)
    place = np.arange(len(values))
    for shift in range(1, int(sizes[0])):
        n = int(sizes[sizes > shift].sum())
        alive = _planes(place[:n] + shift < ends[:n])
        at = np.flatnonzero(alive)
        alive = alive[at]
        ones, twos, past = (np.zeros(len(at), dtype=np.uint64) for _ in range(3))
        skip, turn = at + shift // 64, np.uint64(shift % 64)
        for k, plane in enumerate(planes):
            other = plane[skip] >> turn
            if turn:
                other |= plane[np.minimum(skip + 1, len(plane) - 1)] << (np.uint64(64) - turn)
            differs = plane[at] ^ other
            carry = ones & differs
            ones ^= differs
            past |= twos & carry
            twos ^= carry
            if k % 8 == 7:
                over = past if radius >= 3 else past | (twos if radius < 2 else twos & ones)
                if radius == 0:
                    over = over | ones
                alive &= ~over
                left = np.flatnonzero(alive)
                if not len(left):
                    break
                if 2 * len(left) < len(at):
                    at, skip, alive, ones, twos, past = (x[left] for x in (at, skip, alive, ones, twos, past))
        else:
            word, lane = np.nonzero(np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            left = at[word] * 64 + lane
            yield left, left + shift


def spanning_links(values: np.ndarray, starts: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """For groups of values beginning at ``starts``: each linked value with its component's smallest."""
    sizes = np.diff(np.append(starts, len(values)))
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 1]
    if not len(order):
        return values[:0], values[:0]
    sizes = sizes[order]
    rows = np.repeat(starts[order] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
    held = values[rows]
    root = np.arange(len(held))

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    for left, right in close_pairs(held.view(np.uint64), sizes, radius):
        apart = root[left] != root[right]
        for a, b in zip(left[apart].tolist(), right[apart].tolist()):
            a, b = find(a), find(b)
            if a != b:
                a, b = (a, b) if held[a] <= held[b] else (b, a)
                root[b] = a
    tops = np.array([find(k) for k in range(len(held))], dtype=np.int64) if (root != np.arange(len(held))).any() else root
    linked = tops != np.arange(len(held))
    return held[linked], held[tops[linked]]


def link(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges ``a``, ``b`` that join all fingerprints within ``radius`` bits, directly or by a chain."""
    if not 0 <= radius <= RADIUS:
        raise ValueError(f"the blocks find links of up to {RADIUS} bits")

    def bits(block: int) -> Column:
        first, width = BLOCKS[block]
        return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1))

    keys = [F.shiftleft(bits(a), 13).bitwiseOR(bits(b)) + F.lit(table << 32)
            for table, (a, b) in enumerate(combinations(range(5), 2))]
    keyed = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    full = keyed.groupBy("bucket").count().where(F.col("count") > CELL)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / CELL).cast("int")
    split = (keyed.join(full, "bucket", "left")
             .select("fingerprint", "bucket", parts.alias("parts"), F.pmod(F.xxhash64("fingerprint", "bucket"), parts).alias("own"))
             .select("fingerprint", "bucket", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select("fingerprint", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, cells = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def links(upto: int) -> pa.RecordBatch:
            starts = np.flatnonzero(np.append(True, cells[1:upto] != cells[: upto - 1])) if upto else np.zeros(0, np.int64)
            a, b = spanning_links(values[:upto], starts, radius)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            values = np.append(values, batch.column(0).to_numpy())
            cells = np.append(cells, batch.column(1).to_numpy())
            if len(cells):
                whole = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on in the next batch
                yield links(whole)
                values, cells = values[whole:], cells[whole:]
        yield links(len(cells))

    return split.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = RADIUS) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id that can be reached by links of at most
    ``radius`` differing bits, the row's own included.  Null and empty texts have the
    fingerprint 0 and link like any other; null ids never name a component, unless it has
    no other; repeated rows share a component.  Other columns of ``docs`` are left out.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    stars = connected_components(link(distinct, radius))
    rooted = distinct.join(stars, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.join(names, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
