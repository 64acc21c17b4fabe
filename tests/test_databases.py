"""Database reads in ranges, and writes that can stop at any point, on an embedded database."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from tablecheck.sources import jdbc
from tests.oracle import bag

ROWS = [(None, "a", None), (1, "b", dt.date(2020, 1, 1)), (1, "b", dt.date(2020, 1, 1)), (50, None, dt.date(2021, 5, 6)), (100, "d", dt.date(2022, 1, 1))]
SCHEMA = "k bigint, v string, d date"


@pytest.fixture()
def profile(scratch):
    return jdbc.embedded_derby_profile("test", f"{scratch}/db")


def rows_of(spark, profile, table="T"):
    return bag(jdbc.read_table(spark, profile, table).collect())


@pytest.mark.parametrize("column", ["k", "d"])
def test_query_is_read_in_ranges(spark, profile, column):
    jdbc.write_table(spark.createDataFrame(ROWS, SCHEMA), profile, "T", "overwrite")
    back = jdbc.read_query(spark, profile, 'SELECT "k", "d", "v" FROM T WHERE "k" IS NULL OR "k" < 100;', column, num_partitions=3)
    assert back.rdd.getNumPartitions() == 3
    assert bag(back.select("k", "v", "d").collect()) == bag(ROWS[:4])


def test_empty_query_result(spark, profile):
    jdbc.write_table(spark.createDataFrame(ROWS, SCHEMA), profile, "T", "overwrite")
    assert jdbc.read_query(spark, profile, 'SELECT * FROM T WHERE "k" > 1000', "k").collect() == []


def test_batch_is_appended_once(spark, profile):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert jdbc.append_batch(df, profile, "T", "monday")
    assert not jdbc.append_batch(df, profile, "T", "monday")
    assert jdbc.append_batch(df.limit(1), profile, "T", "tuesday")
    assert rows_of(spark, profile) == bag([*ROWS, tuple(df.first())])


@pytest.mark.parametrize("step", ["stage", "move_staged", "commit"])
def test_stopped_writes_leave_the_old_rows_and_can_run_again(spark, profile, monkeypatch, step):
    old, new = spark.createDataFrame(ROWS, SCHEMA), spark.createDataFrame([(7, "new", None)], SCHEMA)
    jdbc.append_batch(old, profile, "T", "first")
    real = {name: getattr(jdbc, name) for name in ("stage", "move_staged", "execute")}

    def stop(*args):
        if step != "commit":
            real[step](*args)
        elif not args[1].startswith("DROP"):
            return real["execute"](*args)
        raise KeyboardInterrupt

    for write in (lambda: jdbc.append_batch(new, profile, "T", "second"), lambda: jdbc.replace_table(new, profile, "T")):
        before = rows_of(spark, profile)
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(jdbc, "execute" if step == "commit" else step, stop)
            write()
        assert rows_of(spark, profile) == before
        write()
    assert rows_of(spark, profile) == bag([(7, "new", None)])


def test_replacing_a_table_from_itself_is_refused(spark, profile):
    jdbc.append_batch(spark.createDataFrame(ROWS, SCHEMA), profile, "T", "first")
    with pytest.raises(ValueError):
        jdbc.replace_table(jdbc.read_table(spark, profile, "T"), profile, "T")
    assert rows_of(spark, profile) == bag(ROWS)


def test_warehouse_options_reach_reads_and_writes(spark, scratch, monkeypatch):
    """Options of a warehouse, made up for the test, arrive in the reader's relation and in the writer."""
    extra = {"warehouse": "WH_SMALL", "db": "SALES", "schema": "PUBLIC"}
    profile = jdbc.ConnectionProfile("wh", f"jdbc:derby:{scratch}/db;create=true", jdbc.DERBY_DRIVER, "u", "made-up-secret", extra)
    given = []
    real = DataFrameWriter.options
    monkeypatch.setattr(DataFrameWriter, "options", lambda self, **options: given.append(options) or real(self, **options))
    jdbc.write_table(spark.createDataFrame(ROWS, SCHEMA), profile, "T", "overwrite")
    assert extra.items() <= given[0].items()
    for df in (jdbc.read_table(spark, profile, "T", "k"), jdbc.read_query(spark, profile, "SELECT * FROM T"), jdbc.read_query(spark, profile, "SELECT * FROM T", "k")):
        options = df._jdf.queryExecution().analyzed().collectLeaves().head().relation().jdbcOptions().parameters()
        assert {name: options.get(name).get() for name in extra} == extra
        assert "made-up-secret" not in df._jdf.queryExecution().toString()
        assert df.count() == len(ROWS)
