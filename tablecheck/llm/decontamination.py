"""Finding benchmark passages in a training corpus with suffix arrays.

Each task turns its documents, a few million words at a time, into numbers of the
benchmark's words and sorts the suffixes that can hold a match at all.  Every benchmark
window is then looked up by binary search, which gives all its places at once; matches
that continue each other are joined into the longest verbatim ones.

The benchmark is the query set.  It is handed to the tasks in blocks of bounded size;
a benchmark of several blocks takes one pass over the documents for each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecheck.llm.storage import stored

#: Letters in lower case, ASCII digits and everything beyond ASCII; the rest separates words.
WORDS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
BLOCK_BYTES = 16 << 20
SHARD_WORDS = 1 << 20


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORDS).split()


class WindowIndex:
    """The distinct windows of a block of benchmark items, and where they come from."""

    def __init__(self, items: list[tuple[object, str | None]], window: int):
        words = [split_words(text) for _, text in items]
        self.window = window
        self.ids = [item for item, _ in items]
        self.number = {w: k for k, w in enumerate(sorted({w for item in words for w in item}), 1)}
        found: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        for item, text in enumerate(words):
            coded = [self.number[w] for w in text]
            for at in range(max(1, len(coded) - window + 1) if coded else 0):
                found.setdefault(tuple(coded[at: at + window]), []).append((item, at))
        self.windows = sorted(found)
        self.lengths = np.array([len(w) for w in self.windows], dtype=np.int64)
        self.sources = [np.array(found[w], dtype=np.int64) for w in self.windows]
        # Where a short window ends, any word may follow.
        self.low = self._keys([w + (0,) * (window - len(w)) for w in self.windows])
        self.high = self._keys([w + (0xFFFFFFFF,) * (window - len(w)) for w in self.windows])

    def _keys(self, rows) -> np.ndarray:
        """Rows of word numbers as byte strings that sort alike."""
        return np.array(rows, dtype=">u4").reshape(-1, self.window).view(f"S{4 * self.window}").ravel()

    def search(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, length) of the longest matches in a shard of coded texts."""
        if not self.windows:
            return
        gap = np.zeros(self.window, dtype=np.uint32)
        shard = np.concatenate([part for text in texts for part in (text, gap)])
        starts = np.cumsum([0] + [len(text) + self.window for text in texts])
        stops = np.flatnonzero(shard == 0)
        places = np.flatnonzero(shard)
        known = stops[np.searchsorted(stops, places)] - places  # known words from each place on
        places = places[known >= self.lengths.min()]
        if not len(places):
            return
        suffixes = self._keys(shard[places[:, None] + np.arange(self.window)])
        order = np.argsort(suffixes, kind="stable")
        suffixes, places = suffixes[order], places[order]
        first, last = np.searchsorted(suffixes, self.low), np.searchsorted(suffixes, self.high, side="right")
        parts = []
        for w in np.flatnonzero(last > first):
            at, source = places[first[w]: last[w]], self.sources[w]
            item, offset = np.tile(source, (len(at), 1)).T
            at = np.repeat(at, len(source))
            parts.append(np.stack([item, at - offset, at, np.full(len(at), self.lengths[w])]))
        if not parts:
            return
        item, diagonal, at, length = np.concatenate(parts, axis=1)
        order = np.lexsort((at, diagonal, item))
        item, diagonal, at, length = (x[order] for x in (item, diagonal, at, length))
        fresh = np.append(True, (np.diff(item) != 0) | (np.diff(diagonal) != 0) | (np.diff(at) != 1))
        begin = np.flatnonzero(fresh)
        end = np.append(begin[1:], len(at)) - 1
        text = np.searchsorted(starts, at[begin], side="right") - 1
        yield from zip(text.tolist(), item[begin].tolist(), (at[begin] - starts[text]).tolist(),
                       (at[end] + length[end] - at[begin]).tolist())


def _matcher(items: list[tuple[object, str | None]], window: int, item_type: str):
    """A column function: text to its number of words and its longest matches."""
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    kind = f"struct<n_words: long, matches: array<struct<item: {item_type}, start: int, length: int>>>"
    arrow = to_arrow_type(_parse_datatype_string(kind))
    index = WindowIndex(items, window)

    @F.arrow_udf(kind)
    def match(texts: pa.Array) -> pa.Array:
        out, shard, held = [], [], 0

        def close():
            for text, item, start, length in index.search(shard):
                out[text - len(shard)]["matches"].append({"item": index.ids[item], "start": start, "length": length})

        number = index.number.get
        for text in texts.to_pylist():
            words = split_words(text)
            out.append({"n_words": len(words), "matches": []})
            shard.append(np.array([number(w, 0) for w in words], dtype=np.uint32))
            held += len(words)
            if held >= SHARD_WORDS:
                close()
                shard, held = [], 0
        if shard:
            close()
        return pa.array(out, arrow)

    return match


def _covered(matches: Column) -> Column:
    """Number of words inside any match."""
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("s"), (m["start"] + m["length"]).alias("e"))))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(ordered, zero, lambda a, m: F.struct(
        (a["n"] + F.greatest(F.lit(0), m["e"] - F.greatest(a["end"], m["s"]))).alias("n"),
        F.greatest(a["end"], m["e"]).alias("end")), lambda a: a["n"])


def match_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``benchmark_match``: ``n_words``, ``n_hit`` and ``matches``.

    ``matches`` lists the longest verbatim matches as (item, start, length) in words; each
    holds at least ``window`` consecutive words of the item, or all of a shorter item.
    ``n_hit`` counts the words inside any of them.  Null and empty texts have no words and
    match nothing, on either side; an empty benchmark matches nothing; repeated rows are
    treated alike.  A column of ``docs`` that is already called ``benchmark_match`` is replaced.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    item_type = items.schema["item"].dataType.simpleString()
    text = F.col(text_col).cast("string")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        found = _matcher([tuple(row) for row in rows], window, item_type)(text)
        if block:
            docs = stored(docs, "benchmark-matches")
            docs = docs.withColumn("__block", found).withColumn("benchmark_match", F.struct(
                F.col("__block.n_words").alias("n_words"),
                F.concat("benchmark_match.matches", "__block.matches").alias("matches"))).drop("__block")
        else:
            docs = docs.withColumn("benchmark_match", found)
    return docs.withColumn("benchmark_match", F.struct(
        F.col("benchmark_match.n_words").alias("n_words"), _covered(F.col("benchmark_match.matches")).alias("n_hit"),
        F.col("benchmark_match.matches").alias("matches")))


def contaminated(match: str = "benchmark_match") -> Column:
    """At least a twentieth of the document's words lie in benchmark passages."""
    return (F.col(f"{match}.n_hit") > 0) & (20 * F.col(f"{match}.n_hit") >= F.col(f"{match}.n_words"))
