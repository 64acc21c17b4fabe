"""Columns of different types compared by value."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from tablecheck.operators.compare import Comparison


def failing(spark, source, source_type, target, target_type):
    """How many of the paired values differ, one pair for each key."""
    left = spark.createDataFrame(list(enumerate(source)), f"k int, v {source_type}")
    right = spark.createDataFrame(list(enumerate(target)), f"k int, v {target_type}")
    both = [{row.column_name: row.failed_count for row in counts.collect()}["v"] for counts in (
        Comparison.of(left, right, ["k"]).counts(), Comparison.of(right, left, ["k"]).counts())]
    assert both[0] == both[1]
    return both[0]


@pytest.mark.parametrize("dtype, equal, unequal", [
    ("bigint", [("007", 7), ("-7.0", -7), (" 7 ", 7), ("+7", 7), ("7e2", 700), (None, None), ("9007199254740993", 9007199254740993)],
     [("7.5", 7), ("n/a", None), ("", None), (None, 7), ("7", None), ("99999999999999999999", 7), ("9007199254740993", 9007199254740992)]),
    ("decimal(10,2)", [("1.0", Decimal("1.00")), ("43719.200", Decimal("43719.20")), ("1.2e1", Decimal("12.00")), ("-.5", Decimal("-0.50"))],
     [("1.005", Decimal("1.01")), ("1.004", Decimal("1.00")), ("1,5", Decimal("1.50")), ("123456789012", None), ("1.2345e1", Decimal("12.35"))]),
    ("decimal(38,0)", [("1", Decimal(1)), ("1.0", Decimal(1))], [("1.4", Decimal(1))]),
    ("double", [("0.1", 0.1), ("1e3", 1000.0), ("NaN", float("nan"))], [("0,1", 0.1), ("x", float("nan"))]),
    ("date", [("2020-02-03", dt.date(2020, 2, 3)), ("2020-02-03 00:00:00", dt.date(2020, 2, 3))],
     [("2020", dt.date(2020, 1, 1)), ("2020-02-03 10:00:00", dt.date(2020, 2, 3)), ("03.02.2020", dt.date(2020, 2, 3)), ("2020-02-30", None)]),
    ("timestamp", [("2020-02-03 04:05:06", dt.datetime(2020, 2, 3, 4, 5, 6, tzinfo=dt.timezone.utc))],
     [("2020-02-03", dt.datetime(2020, 2, 3, 4, 5, 6, tzinfo=dt.timezone.utc))]),
    ("boolean", [("true", True), ("FALSE", False)], [("maybe", None)]),
])
def test_text_meets_a_typed_column_by_value(spark, dtype, equal, unequal):
    assert failing(spark, *_columns(equal, dtype)) == 0
    assert failing(spark, *_columns(unequal, dtype)) == len(unequal)


def _columns(pairs, dtype):
    return [text for text, _ in pairs], "string", [value for _, value in pairs], dtype


def test_large_integers_against_doubles(spark):
    whole = [2 ** 53 + 1, 2 ** 53, 2 ** 63 - 1, -2 ** 63, 7, 0, None]
    assert failing(spark, whole, "bigint", [2.0 ** 53, 2.0 ** 53, 2.0 ** 63, -2.0 ** 63, 7.0, -0.0, None], "double") == 2
    assert failing(spark, [7, 7, 7], "bigint", [7.5, float("nan"), float("inf")], "double") == 3


def test_decimals_that_no_decimal_holds_together(spark):
    whole = [Decimal(10) ** 37, Decimal(1), Decimal(-1), Decimal(0), None]
    fine = [Decimal(1), Decimal(1), Decimal("-1.5"), Decimal("-0.5"), None]
    assert failing(spark, whole, "decimal(38,0)", fine, "decimal(38,18)") == 3


def test_unreadable_text_sorts_last_when_rows_pair(spark):
    """Key 1 has two rows on each side: value 9 pairs with value 9, and the unreadable text comes after it."""
    source = spark.createDataFrame([(1, "!", "a"), (1, "9", "b")], "k int, v string, w string")
    target = spark.createDataFrame([(1, 9, "c"), (1, 10, "a")], "k int, v int, w string")
    counts = {row.column_name: row.failed_count for row in Comparison.of(source, target, ["k"]).counts().collect()}
    assert counts == {None: 4, "v": 1, "w": 1}


def test_split_numbers_are_shown_whole(spark):
    source = spark.createDataFrame([(1, Decimal(10) ** 37), (2, Decimal(3))], "k int, v decimal(38,0)")
    target = spark.createDataFrame([(1, Decimal("-0.5")), (2, Decimal("12.25"))], "k int, v decimal(38,18)")
    cells = {(row.source_value, row.target_value) for row in Comparison.of(source, target, ["k"]).cells().collect()}
    assert cells == {("1" + "0" * 37, "-0.5"), ("3", "12.25")}


def test_instants_around_a_clock_change_stay_apart(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instants = [dt.datetime(2026, 3, 8, hour, 30, 0, 5, tzinfo=dt.timezone.utc) for hour in (2, 3, 6, 7)]
        source = spark.createDataFrame([(i, x) for i, x in enumerate(instants)], "k int, v timestamp")
        target = spark.createDataFrame([(i, None) for i in range(4)], "k int, v timestamp")
        shown = [row.source_value for row in Comparison.of(source, target, ["k"]).cells().orderBy("k").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert shown == [f"2026-03-08 {hour:02}:30:00.000005" for hour in (2, 3, 6, 7)]
