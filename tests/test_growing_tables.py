"""Figures of a growing table after each batch, kept without reading old batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablecheck.operators.quality import profile_columns
from tablecheck.plans import growth
from tablecheck.plans.growth import check_new_batches
from tests.oracle import bag

SCHEMA = "name string, size int, batch_id int, start_date timestamp"
DAY = dt.datetime(2026, 1, 1)
ROWS = [
    ("a", 1, 30, DAY), ("a", None, 30, DAY), (" ", 2, 30, DAY + dt.timedelta(days=5)),
    ("b", 1, 10, DAY + dt.timedelta(days=1)), ("a", 3, 10, DAY + dt.timedelta(days=1)),
    (None, 3, 20, DAY + dt.timedelta(days=1)), ("A", 4, 20, DAY + dt.timedelta(days=1)),
]
ORDER = [30, 10, 20]


def figures(df):
    return bag(df.select("batch_id", "column_name", "row_count", "null_like_count", "distinct_count").collect())


def expected(spark, batches):
    """The profile of all rows up to and with each batch."""
    rows = []
    for at in range(1, batches + 1):
        so_far = spark.createDataFrame([row for row in ROWS if row[2] in ORDER[:at]], SCHEMA)
        rows += [(ORDER[at - 1], row.column_name, row.row_count, row.null_like_count, row.distinct_count) for row in profile_columns(so_far).collect()]
    return bag(rows)


def test_figures_grow_batch_by_batch_or_all_at_once(spark, scratch):
    table = spark.createDataFrame(ROWS, SCHEMA)
    assert figures(check_new_batches(table, f"{scratch}/r1", f"{scratch}/s1", DAY)) == expected(spark, 3)
    for done in range(1, 4):
        loaded = table.where(F.col("batch_id").isin(*ORDER[:done]))
        for _ in range(2):  # the second run finds nothing new
            assert figures(check_new_batches(loaded, f"{scratch}/r2", f"{scratch}/s2", DAY)) == expected(spark, done)


def test_old_batches_are_not_read_again(spark, scratch):
    table = spark.createDataFrame(ROWS, SCHEMA)
    table.where("batch_id = 30").write.partitionBy("batch_id").parquet(f"{scratch}/t")
    load = lambda: spark.read.schema(SCHEMA).parquet(f"{scratch}/t").select("name", "size", "batch_id", "start_date")
    check_new_batches(load(), f"{scratch}/r", f"{scratch}/s", DAY)
    table.where("batch_id = 10").write.mode("append").partitionBy("batch_id").parquet(f"{scratch}/t")
    unreadable = F.udf(lambda batch, name: name if batch != 30 else 1 / 0, "string")  # fails on any row of the old batch
    guarded = load().withColumn("name", unreadable("batch_id", "name"))
    assert figures(check_new_batches(guarded, f"{scratch}/r", f"{scratch}/s", DAY)) == expected(spark, 2)


def test_run_stopped_before_its_figures_are_stored_is_repeated(spark, scratch, monkeypatch):
    table = spark.createDataFrame(ROWS, SCHEMA)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(growth, "_in_long_form", stop)
        check_new_batches(table, f"{scratch}/r", f"{scratch}/s", DAY)
    assert figures(check_new_batches(table, f"{scratch}/r", f"{scratch}/s", DAY)) == expected(spark, 3)


def test_empty_table(spark, scratch):
    assert check_new_batches(spark.createDataFrame([], SCHEMA), f"{scratch}/r", f"{scratch}/s", DAY).collect() == []
