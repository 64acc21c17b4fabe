"""Promoted layers and their second copies."""

from __future__ import annotations

import datetime as dt

import pytest

from tablecheck.plans import contact_layers
from tablecheck.plans.contacts import CONTACT_SCHEMA, default_batch, transform_filter
from tablecheck.sources import jdbc


@pytest.fixture()
def tables(spark, scratch):
    schema = f"{CONTACT_SCHEMA}, batch_id int, start_date timestamp, update_date timestamp"
    blank, when = [None] * (len(spark.createDataFrame([], schema).columns) - 4), dt.datetime(2026, 1, 1)
    rows = [(name, *blank, batch, when, when) for name, batch in (("a", 1), ("a", 1), (None, 1), ("b", 2))]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/contact_raw.parquet")
    return scratch


@pytest.fixture()
def copies(monkeypatch):
    """The second sinks that a job writes, where no embedded database can be had."""
    written, choose = [], contact_layers._copy_sink
    monkeypatch.setattr(contact_layers, "_copy_sink", lambda *given: written.append(choose(*given)) or written[-1])
    monkeypatch.delattr(contact_layers, "embedded_derby_profile")
    return written


def test_bronze_is_copied_to_a_given_database(spark, tables):
    profile = jdbc.embedded_derby_profile("layers", f"{tables}/db")
    contact_layers.promote_contacts_bronze(spark, tables, 1, profile=profile)
    assert jdbc.read_table(spark, profile, "CONTACT_BRONZE").count() == 3


def test_promoted_batch_is_reconciled_without_a_database(spark, tables, copies):
    assert {row.failed_count for row in contact_layers.reconcile_promoted_batch(spark, tables, 1).collect()} == {0}


def test_default_batch_of_small_layers(spark):
    rows = spark.createDataFrame([(3, dt.datetime(2026, 1, 1))], "batch_id int, start_date timestamp")
    assert default_batch(rows) == 3 and default_batch(rows.limit(0)) is None
