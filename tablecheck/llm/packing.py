"""Packing tokenised documents into training sequences of a fixed length.

Every document is followed by an end token.  Only documents longer than a sequence
are cut; their first piece takes the remainder, so that all others fill a sequence.

Pieces are placed by the sum-of-squares rule: keep a count of open sequences for each
free length ("gap"), and put a piece where the sum of the squared counts ends up
smallest.  That keeps many different gaps on offer, and later pieces find one they fill
exactly.  Each task packs its own documents, a bounded run at a time and longest piece
first, so nothing is shuffled and no state outgrows a run.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens that a task holds while it packs them: about 130 MB.
RUN_TOKENS = 1 << 25

#: White-space characters in a row that make a text one for the slower encoder.
LONG_BLANK = 10_000
BLANK = re.compile(rf"\s{{{LONG_BLANK}}}")


@lru_cache(maxsize=4)
def load_encoder(tokenizer_json: str):
    """An encoder for a byte-level BPE vocabulary stored as a ``tokenizers`` JSON file.

    Strings of special tokens inside a text are ordinary text.
    """
    import tiktoken

    with open(tokenizer_json, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"] for token in stored.get("added_tokens", ())}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): number
             for token, number in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class TextEncoder:
    """Token ids of texts, as the ``tokenizers`` library gives them.

    The faster encoder takes all texts but two kinds: those that hold an added token, which
    has an id of its own, and those with more white space in a row than its pattern can split.
    """

    def __init__(self, tokenizer_json: str):
        self.path, self.fast = tokenizer_json, load_encoder(tokenizer_json)
        with open(tokenizer_json, encoding="utf-8") as file:
            self.added = [token["content"] for token in json.load(file).get("added_tokens", ())]

    @cached_property
    def exact(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> list[int]:
        if any(token in text for token in self.added) or len(text) >= LONG_BLANK and BLANK.search(text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class GapCounts:
    """Open sequences by gap, and the sum-of-squares choice among them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, dtype=np.int64)

    def place(self, length: int) -> int:
        """The gap to put a piece into; ``capacity`` opens a new sequence."""
        counts, capacity = self.counts, self.capacity
        before, after = counts[length:capacity], counts[: capacity - length]
        # (n - 1)^2 - n^2 for the gap that is used, (m + 1)^2 - m^2 for the one that remains
        change = 2 * (after - before) + 2
        if len(change):
            change[0] -= 2 * after[0] + 1  # a full sequence leaves no gap
        change[before == 0] = np.iinfo(np.int64).max
        best = int(change.argmin()) if len(change) else 0
        opened = 2 * counts[capacity - length] + 1 if length < capacity else 0
        gap = length + best if len(change) and change[best] <= opened else capacity
        if gap < capacity:
            counts[gap] -= 1
        if gap > length:
            counts[gap - length] += 1
        return gap


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for pieces of the given lengths, none above ``capacity``."""
    gaps, open_by_gap = GapCounts(capacity), [[] for _ in range(capacity + 1)]
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        gap = gaps.place(length)
        if gap == capacity:
            number, opened = opened, opened + 1
        else:
            number = open_by_gap[gap].pop()
        sequence[k], offset[k] = number, capacity - gap
        if gap > length:
            open_by_gap[gap - length].append(number)
    return sequence, offset


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, n_tokens, capacity)]


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_token: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``id_col``, ``piece``, ``start``, ``length``, ``sequence_id``, ``offset``, ``token_ids``.

    ``token_ids`` holds the piece's ids as little-endian unsigned 32-bit numbers.  Pieces
    lie in their sequence without gaps, from offset 0.  A null or empty text gives one
    piece with the end token alone; null ids and repeated rows are packed like any other;
    an empty table gives no rows.  Other columns of ``docs`` are left out.
    """
    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        base, runs = TaskContext.get().partitionId() << 40, 0

        def packed(ids: list, tokens: list[np.ndarray], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
            nonlocal runs
            places = [(d, p, start, length) for d, t in enumerate(tokens)
                      for p, (start, length) in enumerate(cut(len(t), capacity))]
            sequence, offset = pack(np.array([x[3] for x in places]), capacity)
            for at in range(0, len(places), 4096):
                part = places[at: at + 4096]
                doc, piece, start, length = (list(x) for x in zip(*part))
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[d] for d in doc], schema.field(0).type), pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                    pa.array(base + runs + sequence[at: at + 4096]), pa.array(offset[at: at + 4096]),
                    pa.array([tokens[d][s: s + n].tobytes() for d, _, s, n in part], pa.binary()),
                ], names=[id_col, "piece", "start", "length", "sequence_id", "offset", "token_ids"])
            runs += int(sequence.max()) + 1

        ids, tokens, held, schema = [], [], 0, None
        for batch in batches:
            schema = batch.schema
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                encoded = encoder.encode(text or "")
                encoded.append(end_token)
                ids.append(key)
                tokens.append(np.array(encoded, dtype="<u4"))
                held += len(encoded)
                if held >= RUN_TOKENS:
                    yield from packed(ids, tokens, schema)
                    ids, tokens, held = [], [], 0
        if ids:
            yield from packed(ids, tokens, schema)

    given = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    kind = given.schema[0].dataType.simpleString()
    return given.mapInArrow(pieces, f"`{id_col}` {kind}, piece int, start long, length long, "
                                    "sequence_id long, offset long, token_ids binary")
