"""What single stages of the corpus pipeline keep."""

from __future__ import annotations

import corpus_pipeline
from tablecheck.llm import quality_trees

LONG = " ".join(f"word{i}" for i in range(200))


def test_one_document_of_each_near_duplicate_group_stays(spark):
    rows = [
        (5, LONG), (3, LONG), (9, LONG + " more"),  # one group
        (1, "first text of its own"), (1, "second text, other words"), (1, "second text, other words"),  # one id, two texts
        (None, "text without an id"), (None, "another one without"), (None, LONG),
        (7, None), (6, ""),
    ]
    docs = spark.createDataFrame([(i, text, 0) for i, text in rows], "doc_id long, text string, n_chars int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((row.doc_id, row.text) for row in kept.collect()), key=str) == sorted([
        (3, LONG), (1, "first text of its own"), (1, "second text, other words"), (None, "text without an id"),
        (None, "another one without"), (6, "")], key=str)


def test_quality_without_labelled_rows_is_constant(documents):
    model = quality_trees.train_on_texts([], [])
    scores = {row.quality for row in quality_trees.score_documents(documents(["a", "b c"]), model).collect()}
    assert scores == {0.5}
