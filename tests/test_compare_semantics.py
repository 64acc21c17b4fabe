"""Comparison semantics on small tables built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tablecheck.operators.compare import Comparison
from tablecheck.operators.setops import bag_difference
from tests.brute import null_safe_counts, strict_counts

SCHEMA = "employee_id int, first_name string, last_name string, department string, salary decimal(10,2), hire_date date"
VALUES = ["first_name", "last_name", "department", "salary", "hire_date"]

# Invented employee rows; NULL is None, blanks are spaces.
TARGET = [
    (1, "Ada", "Oak", "Ops", None, dt.date(2020, 2, 3)),
    (2, "Bo", "Elm", "Op", None, None),
    (3, "Cy", "NULL", " ", Decimal("510.00"), dt.date(2018, 5, 6)),
    (4, "NULL", "  ", "Ops", Decimal("420.00"), dt.date(2023, 7, 8)),
    (6, "Di", "Fir", "  ", None, None),
]
SOURCE_A = [(1, "Ada", "Oak", "Ops", Decimal("9.00"), dt.date(2020, 2, 3))] + TARGET[1:]
SOURCE_B = SOURCE_A[:4] + [(None, "Di", "Fir", "  ", None, None)]


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def per_column(df) -> tuple[list[int], int]:
    rows = {r["column_name"]: r["failed_count"] for r in df.collect()}
    return [rows[c] for c in VALUES], rows[None]


@pytest.mark.parametrize("source,null_safe,strict,diff", [
    (SOURCE_A, [0, 0, 0, 1, 0], [0, 0, 0, 3, 2], 2),
    (SOURCE_B, [2, 2, 2, 3, 2], [2, 2, 2, 4, 3], 4),
])
def test_fixture_vectors(spark, source, null_safe, strict, diff):
    cmp = Comparison.of(frame(spark, source), frame(spark, TARGET), ["employee_id"], VALUES)
    assert per_column(cmp.counts()) == (null_safe, diff)
    assert per_column(cmp.strict_counts()) == (strict, diff)


def test_table_equals_itself_in_both_modes(spark):
    cmp = Comparison.of(frame(spark, TARGET), frame(spark, TARGET), ["employee_id"], VALUES)
    assert per_column(cmp.counts()) == ([0] * 5, 0)
    assert per_column(cmp.strict_counts()) == ([0] * 5, 0)
    assert cmp.strict_cells().count() == 0
    assert cmp.cells().count() == 0


def test_reordered_columns_compare_equal(spark):
    src = frame(spark, TARGET)
    tgt = frame(spark, TARGET).select("hire_date", "salary", "EMPLOYEE_ID", "department", "last_name", "first_name")
    cmp = Comparison.of(src, tgt, ["employee_id"], VALUES)
    assert per_column(cmp.counts()) == ([0] * 5, 0)


def test_duplicate_keys_in_equal_tables_pass(spark):
    rows = [(1, "a", "x", None, None, None), (1, "b", "y", None, None, None), (1, "b", "y", None, None, None)]
    cmp = Comparison.of(frame(spark, rows), frame(spark, list(reversed(rows))), ["employee_id"], VALUES)
    assert per_column(cmp.counts()) == ([0] * 5, 0)


def test_one_sided_all_null_row_is_reported_with_kind(spark):
    src = frame(spark, [(None, None, None, None, None, None)])
    tgt = frame(spark, [])
    cells = Comparison.of(src, tgt, ["employee_id"], VALUES).cells().collect()
    assert len(cells) == 5 and {c.kind for c in cells} == {"only_in_source"}
    assert all(c.source_value is None and c.target_value is None for c in cells)


def test_text_against_integer_null_is_a_mismatch(spark):
    src = spark.createDataFrame([(1, "x")], "k int, v string")
    tgt = spark.createDataFrame([(1, None)], "k int, v int")
    rows = {r.column_name: r.failed_count for r in Comparison.of(src, tgt, ["k"]).counts().collect()}
    assert rows == {None: 2, "v": 1}


def test_bag_difference_swaps_tags(spark):
    src, tgt = frame(spark, SOURCE_B), frame(spark, TARGET)
    forward = sorted((r.employee_id or -1, r.data_from) for r in bag_difference(src, tgt, src.columns).collect())
    backward = sorted((r.employee_id or -1, {"source": "target", "target": "source"}[r.data_from])
                      for r in bag_difference(tgt, src, src.columns).collect())
    assert forward == backward


def test_hot_key_pairing_across_partitions(spark):
    """One key holds most rows on both sides and is ranked across many partitions."""
    source = [(None, f"n{i:04d}", "x", None, None, None) for i in range(400)] + [(5, "p", "q", None, None, None)]
    target = [(None, f"n{i:04d}", "y" if i % 3 else "x", None, None, None) for i in range(0, 400, 2)] + [(5, "p", "r", None, None, None)]
    cmp = Comparison.of(frame(spark, source), frame(spark, target), ["employee_id"], VALUES)
    want = null_safe_counts([tuple(r) for r in source], [tuple(r) for r in target], 5)
    assert per_column(cmp.counts()) == want


def strict_cells(source, target, keys):
    return sorted(map(tuple, Comparison.of(source, target, keys).strict_cells().collect()), key=repr)


def test_strict_cells_of_null_and_repeated_keys(spark):
    schema = "a int, b string, v string, w int"
    source = frame(spark, [(1, None, "x", 1), (1, "k", "x", 1), (1, "k", "x", 1), (2, "k", None, 5), (3, "k", "s", None)], schema)
    target = frame(spark, [(1, None, "x", 1), (1, "k", "x", 2), (1, "k", "x", 1), (2, "k", None, 5), (4, "k", None, 6)], schema)
    assert strict_cells(source, target, ["a", "b"]) == sorted([
        # A key with a NULL part pairs with nothing, not even with an equal row.
        (1, None, "v", "x", None), (1, None, "v", None, "x"), (1, None, "w", "1", None), (1, None, "w", None, "1"),
        (1, "k", "w", "1", "2"), (1, "k", "w", "1", "2"), (2, "k", "v", None, None),
        (3, "k", "v", "s", None), (3, "k", "w", None, None), (4, "k", "v", None, None), (4, "k", "w", None, "6")], key=repr)


def test_strict_cells_report_negative_zero_as_it_stands(spark):
    schema = "k int, v double, w array<double>, x int"
    source = frame(spark, [(1, -0.0, [-0.0], 1), (2, -0.0, [0.0], 1)], schema)
    target = frame(spark, [(1, 0.0, [0.0], 1), (2, None, [0.0], 1)], schema)
    assert strict_cells(source, target, ["k"]) == [(1, "w", "[-0.0]", "[0.0]"), (2, "v", "-0.0", None)]
    assert strict_cells(source.where("k = 1"), target.where("k = 1"), ["k"]) == []  # equal as bags


keys = st.sampled_from([None, 1, 2, 3])
texts = st.sampled_from([None, "", " a", "a", "A", "b"])
nums = st.sampled_from([None, Decimal("1.00"), Decimal("2.50")])
row = st.tuples(keys, texts, texts, texts, nums, st.sampled_from([None, dt.date(2020, 1, 1)]))


@settings(max_examples=12, deadline=None)
@given(st.lists(row, max_size=12), st.lists(row, max_size=12))
def test_counts_match_brute_force(spark, source, target):
    cmp = Comparison.of(frame(spark, source), frame(spark, target), ["employee_id"], VALUES)
    assert per_column(cmp.counts()) == null_safe_counts(source, target, 5)
    assert per_column(cmp.strict_counts()) == strict_counts(source, target, 5)
    assert cmp.strict_cells().count() == sum(strict_counts(source, target, 5)[0])


def test_one_sided_column_fails_and_shared_columns_still_compare(spark):
    src = spark.createDataFrame([(1, "a", "extra"), (2, "b", "more")], "k int, v string, z string")
    tgt = spark.createDataFrame([(1, "a"), (2, "c")], "k int, v string")
    rows = {r.column_name: (r.failed_count, r.status) for r in Comparison.of(src, tgt, ["k"]).counts().collect()}
    assert rows == {None: (2, "FAIL"), "v": (1, "FAIL"), "z": (2, "FAIL")}
