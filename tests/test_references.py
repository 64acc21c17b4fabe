"""References between tables built here."""

from __future__ import annotations

import pytest

from tablecheck.operators.references import Reference, check_references

REFERENCES = [Reference("sale", "shop_id", "shop", "id"), Reference("sale", "item_id", "item", "id"), Reference("shop", "town_id", "town", "id")]


def test_lost_rows_follow_the_references(spark):
    tables = {
        "town": spark.createDataFrame([(1,), (None,)], "id int"),
        "shop": spark.createDataFrame([(1, 1), (2, 9), (3, None), (4, 9), (4, 1)], "id int, town_id int"),  # shop 4 is there twice, once in a known town
        "item": spark.createDataFrame([(1,)], "id int"),
        "sale": spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 1), (7, 1), (7, 1), (8, None), (None, 1)], "shop_id int, item_id int"),
    }
    found = {row.from_column: tuple(row)[2:] for row in check_references(tables, REFERENCES).collect()}
    assert found == {"sale.shop_id": (8, 1, 3, 2, 6, "FAIL"), "sale.item_id": (8, 1, 0, 0, 1, "PASS"), "shop.town_id": (5, 1, 2, 1, 3, "FAIL")}


def test_empty_tables_pass(spark):
    tables = {name: spark.createDataFrame([], "id int, town_id int, shop_id int, item_id int") for name in ("town", "shop", "item", "sale")}
    assert [tuple(row)[2:] for row in check_references(tables, REFERENCES).collect()] == [(0, 0, 0, 0, 0, "PASS")] * 3


def test_circles_are_refused(spark):
    one = spark.range(1)
    with pytest.raises(ValueError, match="circle"):
        check_references({"a": one, "b": one}, [Reference("a", "id", "b", "id"), Reference("b", "id", "a", "id")])
