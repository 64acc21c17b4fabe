"""Quality checks, schema comparison and flattening on small tables built here."""

from __future__ import annotations

import datetime as dt
import math

from tablecheck.operators import quality
from tests.test_compare_semantics import SCHEMA, TARGET


def test_null_like_counts_of_fixture(spark):
    df = spark.createDataFrame(TARGET, SCHEMA)
    rows = {r.column_name: r.failed_count for r in quality.null_like_counts(df).collect()}
    assert [rows[c] for c in df.columns] == [0, 1, 2, 2, 3, 2]


def test_repeated_values_of_fixture(spark):
    df = spark.createDataFrame(TARGET, SCHEMA)
    got = {(r.column_name, r.value): r.occurrences for r in quality.repeated_values(df, ["employee_id", "salary", "department"]).collect()}
    assert got == {("salary", None): 3, ("department", "Ops"): 2, ("department", ""): 2}
    counts = {r.column_name: r.failed_count for r in quality.uniqueness_counts(df, ["employee_id", "salary"]).collect()}
    assert counts == {"employee_id": 0, "salary": 1}


def test_null_like_forms(spark):
    like = [None, "", "   ", "null", "None", "NaN", " nan "]
    unlike = [" null ", "\t", "N/A", "0"]
    df = spark.createDataFrame([(v,) for v in like + unlike], "v string")
    flagged = quality.null_like_cells(df, ["v"]).collect()
    assert sorted((r.value or "<null>") for r in flagged) == sorted((v or "<null>") if v is not None else "<null>" for v in like)
    doubles = spark.createDataFrame([(float("nan"),), (None,), (0.0,)], "d double")
    assert quality.null_like_counts(doubles).first().failed_count == 2


def test_null_check_never_raises_on_other_types(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1), True, dt.datetime(2020, 1, 1)), (None, None, None)],
                               "d date, b boolean, t timestamp")
    rows = {r.column_name: r.failed_count for r in quality.null_like_counts(df).collect()}
    assert rows == {"d": 1, "b": 1, "t": 1}


def test_duplicates_are_case_and_space_sensitive(spark):
    df = spark.createDataFrame([("a",), (" a ",), ("A",)], "v string")
    assert quality.duplicate_keys(df, ["v"]).count() == 0
    assert [(r.value, r.occurrences) for r in quality.repeated_values(df, ["v"]).collect()] == [("a", 2)]


def test_key_named_count_is_not_ambiguous(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "count int")
    rows = quality.duplicate_keys(df, ["count"]).collect()
    assert [(r["count"], r["occurrences"]) for r in rows] == [(1, 2)]


def test_dominant_keys(spark):
    df = spark.createDataFrame([("p",)] * 30 + [(str(i),) for i in range(70)] + [(None,)] * 5, "k string")
    rows = {r.k: (r.occurrences, r.share) for r in quality.dominant_keys(df, "k", 0.04).collect()}
    assert set(rows) == {"p", None}
    assert math.isclose(rows["p"][1], 30 / 105)


def test_profile_counts(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (" ", 22), (None, 22)], "s string, n int")
    rows = {r.column_name: tuple(r)[1:] for r in quality.profile_columns(df).collect()}
    assert rows == {"s": (4, 1, 2, 2, 1), "n": (4, 1, 1, 2, 2)}


NESTED = "id bigint, info struct<name string, id string, `a.b` string>, tags array<string>, more array<int>"
