"""Clusters against plain integer arithmetic over all pairs of vectors and centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecheck.llm import centroids

SCHEMA = "vec_id long, embedding array<float>"


def clustered(rows, width, k, rounds, scale=1024, seed=3):
    """Id, cluster and squared distance of each usable vector, with Python's whole numbers."""
    usable = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in rows
              if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    near = lambda v, centres: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))
    centres = [v for _, v in sorted(usable, key=lambda row: (hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]))[:k]]
    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, v in usable:
            members[near(v, centres)[1]].append(v)
        centres = [[sum(part) // len(m) for part in zip(*m)] if m else c for m, c in zip(members, centres)]
    return sorted((i, near(v, centres)[1], near(v, centres)[0]) for i, v in usable), centres


@pytest.mark.parametrize("width", [5, 64])
def test_clusters_equal_plain_arithmetic(spark, width):
    draw = random.Random(width)
    rows = [(i, [draw.gauss(i % 3, 1) for _ in range(width)]) for i in range(200)]
    rows += [(i, rows[0][1]) for i in range(200, 300)]  # one vector makes up a third
    rows += [(7, rows[7][1]), (400, None), (401, []), (402, [0.5] * (width - 1)), (403, [None] + [0.5] * (width - 1)),
             (404, [float("nan")] * width), (405, [float("-inf")] * width), (406, [0.0] * width)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4).withColumns({"id": F.lit(1), "codes": F.lit(2)})
    found = centroids.cluster_vectors(frame, width=width, k=4, rounds=3)
    expected, centres = clustered(rows, width, k=4, rounds=3)
    assert sorted(tuple(row) for row in found.members().collect()) == expected
    assert found.centroids.tolist() == centres
    assert sum(found.inertia) == sum(distance for _, _, distance in expected)


def test_fewer_vectors_than_clusters(spark):
    found = centroids.cluster_vectors(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], SCHEMA), width=2)
    assert sorted(tuple(row) for row in found.members().collect()) == [(1, 0, 0), (2, 0, 0)]
    assert found.inertia == [0, 0]


def test_no_vectors(spark):
    found = centroids.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert found.members().collect() == [] and found.inertia == []


def test_too_large_components_are_left_out(spark):
    rows = [(1, [131071.0, -131071.0]), (2, [131072.0, 0.0]), (3, [1e30, 0.0])]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), width=2)
    assert [row.vec_id for row in found.members().collect()] == [1]


def test_dictionary_code_is_lossless():
    block = np.random.default_rng(1).integers(-3, 3, (500, 2))
    entries, code = centroids.distinct_rows(block)
    assert (entries[code] == block).all() and len(entries) == len(np.unique(block, axis=0))
