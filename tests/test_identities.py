"""Entities found by shared identifiers and traits, against a plain union of sets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablecheck.operators.identities import resolve_identities
from tests.brute import smallest_identifiers
from tests.oracle import bag


def resolved(spark, rows):
    df = spark.createDataFrame(rows, "id string, trait string")
    return bag(resolve_identities(df, F.col("id"), F.col("trait"), "person").collect())


@pytest.mark.parametrize("seed", range(2))
def test_random_rows(spark, seed):
    draw = random.Random(seed)
    rows = [(draw.choice([None, *map(str, range(60))]), draw.choice([None, *"abcdefghijklmnopqrstuvwxyz" * 2, *map(str, range(40))])) for _ in range(90)]
    assert resolved(spark, rows) == bag(smallest_identifiers(rows))


def test_long_chain(spark):
    order = random.Random(5).sample(range(100, 160), 60)
    rows = [(str(i), f"t{k + step}") for k, i in enumerate(order) for step in (0, 1)]
    assert {row[2] for row in resolved(spark, rows)} == {"100"}


def test_empty_table(spark):
    assert not resolved(spark, [])
