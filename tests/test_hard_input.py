"""Delimited text, JSON syntax and pairing on input that is easy to get wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablecheck.operators.compare import Comparison
from tablecheck.sources import files

HARD_TEXTS = ['x"y, z', 'ends in a backslash\\', '"', '""', "two\nlines", " spaces ", ",", "", None, '\\"', "a\\,b"]


def test_written_csv_keeps_every_value(spark, scratch):
    rows = spark.createDataFrame(list(enumerate(HARD_TEXTS)), "id int, s string")
    files.write_csv(rows, f"{scratch}/csv")
    back = files.read_csv(spark, f"{scratch}/csv", schema="id int, s string", multi_line=True)
    assert {r.id: r.s for r in back.collect()} == dict(enumerate(HARD_TEXTS))


def test_doubled_quote_is_one_quote(spark, scratch):
    spark.createDataFrame([('s,n\n"x""y, z",3\n"back\\",4\n',)], "value string").coalesce(1).write.text(f"{scratch}/in")
    rows = files.read_csv(spark, f"{scratch}/in", schema="s string, n int").where("n is not null").orderBy("n").collect()
    assert [tuple(r) for r in rows] == [('x"y, z', 3), ("back\\", 4)]


def test_pairing_does_not_depend_on_shuffle_reuse(spark):
    side = lambda shift: spark.range(4000).select((F.col("id") % 3).alias("k"), ((F.col("id") * 7 + shift) % 1000).alias("v"))
    counts = []
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            counts.append(sorted(map(str, Comparison.of(side(0), side(3), ["k"]).counts().collect())))
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
    assert counts[0] == counts[1]
