"""Exact copies against grouping by the normalised text itself."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from tablecheck.llm import exact_copies

WORDS = [f"w{i % 97}x{i % 13}" for i in range(3000)]
TEXTS = [
    "same text", "same  text", "same\n\ttext", " same text", "", None, " ", "\t", "Same text", "no break",
    " ".join(WORDS), "\n".join(WORDS), " ".join([*WORDS[:-1], "other"]), " ".join(WORDS[:-1]),
    "x" * 20000, "x" * 20000, "x" * 8192 + " " + "x" * 11808, "a " * 5000, "a  " * 5000,
]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    order = lambda doc_id: (doc_id is None, doc_id or 0)
    return sorted((min(ids, key=order), len(ids), hashlib.sha256(text.encode()).hexdigest(), tuple(sorted(ids, key=order)))
                  for text, ids in groups.items())


def found(result):
    order = lambda doc_id: (doc_id is None, doc_id or 0)
    groups = {}
    for row in result.collect():
        groups.setdefault(row.text_sha256, []).append(row)
    for rows in groups.values():
        assert sum(row.kept for row in rows) == 1
        assert [row.doc_id for row in rows if row.kept] == [rows[0].keep_id]
        assert {(row.keep_id, row.group_size) for row in rows} == {(rows[0].keep_id, len(rows))}
    return sorted((rows[0].keep_id, len(rows), digest, tuple(sorted((row.doc_id for row in rows), key=order)))
                  for digest, rows in groups.items())


def test_copies_equal_grouping_by_text(documents):
    assert found(exact_copies.find_copies(documents(TEXTS))) == expected(list(enumerate(TEXTS)))


def test_repeated_and_missing_ids_keep_one_row_a_group(spark):
    rows = [(7, "a b"), (7, "a b"), (None, "a  b"), (3, "c"), (None, "d"), (None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"id": F.lit(1), "recipe": F.lit("x"), "words": F.lit(2)})
    result = exact_copies.find_copies(docs)
    assert result.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    kept = [(row.doc_id, row.keep_id, row.group_size) for row in result.where("kept").collect()]
    assert sorted(kept, key=str) == sorted([(7, 7, 3), (3, 3, 1), (None, None, 2)], key=str)


def test_shared_identifiers_are_drawn_anew(documents):
    """The first identifiers are the chunks' lengths, so different chunks of one length share them."""
    attempts = []

    def weak_at_first(chunk, attempt):
        attempts.append(attempt)
        return F.struct(F.char_length(chunk)) if attempt == 0 else exact_copies.hash_pair(chunk, attempt)

    texts = ["abc", "abd", "abc"]
    assert found(exact_copies.find_copies(documents(texts), identify=weak_at_first)) == expected(list(enumerate(texts)))
    assert max(attempts) == 1


def test_equal_passages_are_cut_alike(documents):
    shifted = ["some words in front of it " + " ".join(WORDS), " ".join(WORDS)]
    first, second = (set(row.chunks) for row in exact_copies.chunked(documents(shifted)).collect())
    assert len(second) > 10 and len(second - first) <= 1


def test_no_documents_give_no_rows(documents):
    assert exact_copies.find_copies(documents([])).collect() == []


def test_only_spark_functions(documents):
    plan = exact_copies.chunked(documents(["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
