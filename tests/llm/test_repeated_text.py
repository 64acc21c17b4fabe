"""Passage removal against a brute-force count of every string."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tablecheck.llm import repeated_text

LENGTH = 40


def expected(texts: list[str | None]) -> list[tuple[bytes, int]]:
    raws = [(text or "").encode() for text in texts]
    seen = Counter(raw[k: k + LENGTH] for raw in raws for k in range(len(raw) - LENGTH + 1))
    out = []
    for raw in raws:
        gone = np.zeros(len(raw), dtype=bool)
        for k in range(len(raw) - LENGTH + 1):
            if seen[raw[k: k + LENGTH]] > 1:
                gone[k: k + LENGTH] = True
        out.append((bytes(np.frombuffer(raw, np.uint8)[~gone]), int((np.diff(np.append(0, gone.astype(int))) == 1).sum())))
    return out


def made_texts() -> list[str | None]:
    pick = random.Random(5)
    words = ["añb", "cd", "efg", "hi", "jklm", "é", "no"]
    prose = lambda n: " ".join(pick.choice(words) + str(pick.randrange(40)) for _ in range(n))
    shared, long = prose(12), prose(60)
    return [None, "", "short", long, long, long[:150] + "X" + long[151:], prose(30) + shared + prose(9),
            shared + prose(5), prose(7) + shared, "a" * 90, "a" * 41 + "b", prose(50), long[20:140], shared * 3]


@pytest.mark.parametrize("bucket_runs", [repeated_text.BUCKET_RUNS, 2])
def test_matches_brute_force(documents, bucket_runs):
    texts = made_texts()
    rows = repeated_text.remove_repeats(documents(texts), LENGTH, bucket_runs=bucket_runs).orderBy("doc_id").collect()
    assert [(bytes(r.deduplicated.kept), r.deduplicated.n_spans) for r in rows] == expected(texts)
    assert [r.deduplicated.text for r in rows] == [kept.decode("utf-8", "ignore") for kept, _ in expected(texts)]


def test_repeated_rows_are_copies_and_other_columns_stay(spark):
    docs = spark.createDataFrame([(None, "x" * 3 + "abcdefgh" * 9, 1)] * 2 + [(1, "other", 2)], "doc_id long, text string, row int")
    rows = repeated_text.remove_repeats(docs, LENGTH).orderBy("row").collect()
    assert [(r.row, bytes(r.deduplicated.kept)) for r in rows] == [(1, b""), (1, b""), (2, b"other")]


def test_empty_table(documents):
    assert repeated_text.remove_repeats(documents([]), LENGTH).collect() == []


def test_multikey_order_sorts_by_all_tokens():
    pick = np.random.default_rng(1)
    tokens = [pick.integers(0, 4, 500) for _ in range(3)]
    order = repeated_text.multikey_order(tokens)
    rows = list(zip(*(t[order].tolist() for t in tokens)))
    assert rows == sorted(rows)
