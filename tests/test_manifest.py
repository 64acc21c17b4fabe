"""Many pairs of datasets checked in one run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablecheck.plans.manifest import run_manifest

NOW = dt.datetime(2026, 1, 1)


def test_failing_lines_do_not_stop_others(spark, scratch):
    people = spark.createDataFrame([(1, "a"), (2, None), (2, "b")], "id int, name string")
    broken = people.withColumn("name", F.udf(lambda name: 1 / 0, "string")("name"))
    datasets = {"people": people, "copy": people.where("id = 1").withColumn("id", F.col("id").cast("long")), "broken": broken}
    lines = [(1, "people", "copy", "ID"), (2, "people", "missing", "id"), (3, "people", "broken", "id"), (4, "people", "people", "id, name"),
             (5, "people", "people", "no_such_column")]
    manifest = spark.createDataFrame(lines, "line int, source string, target string, key string")
    stored = run_manifest(spark, manifest, lambda name: datasets[name], f"{scratch}/results", "r1", NOW)
    found = {(row.line, row.check_name): (row.status, row.failed_count) for row in stored.collect()}
    assert found == {
        (1, "count"): ("FAIL", 2), (1, "only_in_source"): ("FAIL", 2), (1, "only_in_target"): ("PASS", 0), (1, "duplicates"): ("PASS", 0),
        (1, "nulls"): ("PASS", 0), (1, "schema"): ("FAIL", 1), (1, "compare"): ("FAIL", 2),
        (2, "load"): ("ERROR", None), (3, "run"): ("ERROR", None), (5, "run"): ("ERROR", None),
        (4, "count"): ("PASS", 0), (4, "only_in_source"): ("PASS", 0), (4, "only_in_target"): ("PASS", 0), (4, "duplicates"): ("PASS", 0),
        (4, "nulls"): ("FAIL", 1), (4, "schema"): ("PASS", 0), (4, "compare"): ("PASS", 0)}
    assert spark.read.parquet(f"{scratch}/results").where("run_id = 'r1'").count() == len(found)


def test_lines_share_datasets(spark, scratch):
    """Each dataset is loaded and read once, also when lines repeat it or another line can't be loaded."""
    read, loads = spark.sparkContext.accumulator(0), []

    def seen(number):
        read.add(1)
        return number

    def load(name):
        loads.append(name)
        if name == "missing":
            raise FileNotFoundError(name)
        rows = {"people": [(1, "a"), (2, None), (2, "b")], "copy": [(2, "b"), (None, "a")]}[name]
        return spark.createDataFrame(rows, "id int, name string").withColumn("seen", F.udf(seen, "int")("id"))

    lines = [(1, "people", "copy", "id"), (2, "people", "missing", "id"), (3, "people", "copy", "NAME"), (4, "copy", "copy", "id")]
    manifest = spark.createDataFrame(lines, "line int, source string, target string, key string")
    stored = run_manifest(spark, manifest, load, f"{scratch}/results", "r1", NOW)
    found = {(row.line, row.check_name): row.failed_count for row in stored.collect()}
    assert sorted(loads) == ["copy", "missing", "people"] and read.value == 5
    assert [found[line, "compare"] for line in (1, 3, 4)] == [3, 3, 0]
    assert [found[line, "only_in_source"] for line in (1, 3, 4)] == [2, 1, 0]
    assert [found[line, "only_in_target"] for line in (1, 3, 4)] == [1, 0, 0]
    assert found[2, "load"] is None and len(found) == 22


def test_empty_manifest(spark, scratch):
    manifest = spark.createDataFrame([], "line int, source string, target string, key string")
    assert run_manifest(spark, manifest, lambda name: None, f"{scratch}/results", "r1", NOW).collect() == []
