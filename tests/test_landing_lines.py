"""Quality counts and new identifiers over landing lines built here."""

from __future__ import annotations

import datetime as dt

from tablecheck.streaming.landing import data_lines, line_stream, new_identifiers, quality_counts, repeated_deliveries

FIELDS = 18


def line(first: str, fields: int = FIELDS) -> str:
    return ",".join([first] + ["x"] * (fields - 1))


# Made-up landing lines: a header, quoted identifiers, a short and a long line.
LINES = [
    ("landing/20260101/a.csv", 1, "Identifier,Surname"),
    ("landing/20260101/a.csv", 2, line("000000001")),
    ("landing/20260101/a.csv", 3, line('"000,001"')),
    ("landing/20260101/a.csv", 4, line('"a""b"')),
    ("landing/20260101/a.csv", 5, ""),
    ("landing/20260101/a.csv", 6, line("", 17)),
    ("landing/20260102/b.csv", 1, "Identifier,Surname"),
    ("landing/20260102/b.csv", 2, line("000000000", 19)),
    ("landing/20260102/b.csv", 3, line(" NULL ")),
    ("landing/20260102/b.csv", 4, line("000000001")),
]


def test_data_lines_parse_quoted_first_fields(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    rows = [(r.identifier, r.field_count) for r in data_lines(df).orderBy("landing_day", "identifier").collect()]
    assert sorted(rows, key=str) == sorted([("000000001", 18), ("000,001", 18), ('a"b', 18), ("", 17),
                                            ("000000000", 19), (" NULL ", 18), ("000000001", 18)], key=str)


def test_quality_counts_per_day(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    got = {r.landing_day: tuple(r)[1:] for r in quality_counts(df).collect()}
    assert got == {dt.date(2026, 1, 1): (4, 1, 1, 0), dt.date(2026, 1, 2): (3, 1, 0, 1)}


def test_new_identifiers(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    known = spark.createDataFrame([("000,001",), (None,)], "Identifier string")
    got = {r.Identifier: (r.first_day, r.lines) for r in new_identifiers(df, known).collect()}
    assert got == {"000000001": (dt.date(2026, 1, 1), 2), 'a"b': (dt.date(2026, 1, 1), 1), " NULL ": (dt.date(2026, 1, 2), 1)}


def test_repeated_deliveries_across_restarts_and_late_days(spark, scratch):
    """Files arrive in three waves, an earlier day after a later one; the stream restarts between them."""
    day = lambda d, name, *lines: [(f"landing/2026010{d}/{name}.csv", no, text) for no, text in enumerate(["Identifier,Surname", *lines], 1)]
    waves = [day(2, "a", "7,x", "8,x", ",x", '"9",x'), day(1, "b", "7,x", "7,x", "8,x"), day(2, "c", "7,y", "8,x", ",x", "9,x", "5,z")]
    for wave in waves:
        spark.createDataFrame(wave, "file_name string, line_no int, line string").coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        stream = line_stream(spark, f"{scratch}/lines", max_files_per_trigger=1)
        found = repeated_deliveries(stream, f"{scratch}/out", f"{scratch}/checkpoint")
    first, second = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    assert {tuple(row) for row in found.collect()} == {
        (first, "7", 2, True), (second, "7", 2, False), (second, "8", 2, True), (second, None, 2, True), (second, "9", 2, False)}


def test_a_day_is_forgotten_when_it_is_over(spark, scratch):
    for d in (1, 20, 21, 1):
        lines = [(f"landing/202601{d:02}/{d}.csv", no, text) for no, text in ((1, "Identifier"), (2, "7"))]
        spark.createDataFrame(lines, "file_name string, line_no int, line string").coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        found = repeated_deliveries(line_stream(spark, f"{scratch}/lines"), f"{scratch}/out", f"{scratch}/checkpoint", days_open=7)
    assert found.collect() == []  # the second line of the first day came 20 days late
