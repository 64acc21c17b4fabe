"""Readers, writers, layers, results and streams, on rows and files built here."""

from __future__ import annotations

import datetime as dt
import gzip
import os
from decimal import Decimal

import pytest

from tablecheck.operators.history import latest_versions
from tablecheck.sources import files, jdbc
from tablecheck.sources.lines import numbered_lines
from tablecheck.streaming.landing import start_landing_to_raw
from tests.oracle import bag


def test_csv_round_trip_keeps_every_value(spark, scratch):
    rows = [(1, None, Decimal("1.50")), (2, "", None), (3, " a\t", Decimal("0.00")), (4, 'q"u,o', Decimal("7.25")), (5, "NULL", None)]
    df = spark.createDataFrame(rows, "id bigint, s string, d decimal(10,2)")
    files.write_csv(df, f"{scratch}/csv")
    back = files.read_csv(spark, f"{scratch}/csv", schema="id bigint, s string, d decimal(10,2)")
    assert bag(back.collect()) == bag(rows)


def test_csv_declared_keeps_partial_rows(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w", encoding="utf-8") as fh:
        fh.write('\ufeffa,b,c\n1,"x,y",3\n2,,\n3,q,notint,extra\n4\n\n')
    back = files.read_csv(spark, f"{scratch}/in", schema="a int, b string, c int")
    assert bag(back.collect()) == bag([(1, "x,y", 3), (2, None, None), (3, "q", None), (4, None, None)])
    inferred = files.read_csv(spark, f"{scratch}/in", infer_schema=True)
    assert inferred.columns == ["a", "b", "c"]


def test_csv_lines_of_white_space_give_rows(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w", encoding="utf-8") as fh:
        fh.write("a,b\n  \nx,1\n\n \t\n")
    back = files.read_csv(spark, f"{scratch}/in", schema="a string, b int", file_col="file")
    assert bag((r.a, r.b, os.path.basename(r.file)) for r in back.collect()) == bag([("  ", None, "a.csv"), ("x", 1, "a.csv"), (" \t", None, "a.csv")])
    typed = files.read_csv(spark, f"{scratch}/in", schema="a int, b int")
    assert bag(typed.collect()) == bag([(None, None), (None, 1), (None, None)])


def test_numbered_lines_across_file_blocks(spark, scratch):
    os.makedirs(f"{scratch}/lines")
    for name, count in (("one.jsonl", 3000), ("two.jsonl", 5)):
        with open(f"{scratch}/lines/{name}", "w") as fh:
            fh.write("\n".join(f'{{"n": {i}}}' for i in range(1, count + 1)) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = numbered_lines(spark, f"{scratch}/lines").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(lines) == 3005
    assert all(r.line == f'{{"n": {r.line_no}}}' for r in lines)


def test_avro_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a", None), (2, "", 2.5)], "id bigint, s string, x double")
    files.write_avro(df, f"{scratch}/avro")
    assert bag(files.read_avro(spark, f"{scratch}/avro").collect()) == bag(df.collect())
    assert files.read_avro(spark, f"{scratch}/avro", "x double, id bigint").columns == ["x", "id"]


def test_refuses_to_overwrite_its_own_input(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/p")
    with pytest.raises(ValueError):
        files.overwrite_parquet(spark.read.parquet(f"{scratch}/p"), f"{scratch}/p")
    assert spark.read.parquet(f"{scratch}/p").count() == 3


def derby(scratch):
    return jdbc.embedded_derby_profile("test", f"{scratch}/db")


def test_jdbc_partitioned_read_keeps_nulls_and_repeats(spark, scratch):
    profile = derby(scratch)
    rows = [(None, "a"), (1, "b"), (1, "b"), (50, "c"), (100, "d")]
    jdbc.write_table(spark.createDataFrame(rows, "k bigint, v string"), profile, "T", mode="overwrite")
    back = jdbc.read_table(spark, profile, "T", partition_column="k", num_partitions=3)
    assert back.rdd.getNumPartitions() == 3
    assert bag(back.collect()) == bag(rows)
    with pytest.raises(ValueError):
        jdbc.write_table(jdbc.read_table(spark, profile, "T"), profile, "T", mode="overwrite")
    assert jdbc.read_table(spark, profile, "T").count() == 5


def test_profile_repr_hides_secret():
    # Made-up credentials for the test.
    profile = jdbc.ConnectionProfile("wh", "jdbc:x://h/db", "x.Driver", user="u", password="s3cret")
    assert "s3cret" not in repr(profile) and "s3cret" not in str(profile)


STAMPED = "k string, v string, batch_id int, start_date timestamp, update_date timestamp"


def stamped_rows():
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    return [("a", "x", 1, t0, t0), ("a", "x", 1, t0, t0), ("b", "y", 1, t0, t0), ("a", "z", 2, t1, t1)]


def test_landing_stream_is_exactly_once_across_restart(spark, scratch):
    landing = f"{scratch}/landing"
    header = "Identifier,Surname,given_name,middle_initial,suffix,Primary_street_number,primary_street_name,city,state,zipcode,Primary_street_number_prev,primary_street_name_prev,city_prev,state_prev,zipcode_prev,Email,Phone,birthmonth"
    days = {"20260101": ["000000001,A,,,,1,St,C,ST,1,,,,,,a@x,1,1", "000000002,B", "   "], "20260102": ['"000000003",C,,,,2,St,C,ST,2,,,,,,c@x,2,13']}
    batches = {dt.date(2026, 1, 1): (11, dt.datetime(2026, 1, 1, 6)), dt.date(2026, 1, 2): (12, dt.datetime(2026, 1, 2, 6))}
    raw, ckpt = f"{scratch}/raw", f"{scratch}/ckpt"
    for day, lines in days.items():
        os.makedirs(f"{landing}/{day}")
        with open(f"{landing}/{day}/c.csv", "w") as fh:
            fh.write("\n".join([header] + lines) + "\n")
        start_landing_to_raw(spark, f"{landing}/*/*.csv", raw, ckpt, batches).awaitTermination()
    start_landing_to_raw(spark, f"{landing}/*/*.csv", raw, ckpt, batches).awaitTermination()
    got = sorted((r.Identifier, r.batch_id) for r in spark.read.parquet(raw).collect())
    assert got == [("   ", 11), ("000000001", 11), ("000000002", 11), ("000000003", 12)]


def test_small_files_share_a_micro_batch(spark, scratch):
    os.makedirs(f"{scratch}/landing/20260419")
    for n in range(5):
        with open(f"{scratch}/landing/20260419/{n}.csv", "w") as fh:
            fh.write(f"Identifier\nid{n}\n")
    batches = {dt.date(2026, 4, 19): (1, dt.datetime(2026, 4, 19, tzinfo=dt.timezone.utc))}
    start_landing_to_raw(spark, f"{scratch}/landing/*/*.csv", f"{scratch}/raw", f"{scratch}/ckpt", batches,
                         max_bytes_per_trigger=1 << 20).awaitTermination()
    assert sorted(r.Identifier for r in spark.read.parquet(f"{scratch}/raw").collect()) == [f"id{n}" for n in range(5)]
    assert [name for name in os.listdir(f"{scratch}/ckpt/commits") if name.isdigit()] == ["0"]
