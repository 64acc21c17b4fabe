"""Contact addresses checked against the postal reference files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.plans.contacts import raw
from tablecheck.plans.tables import table
from tablecheck.sources.json import parse_json_lines


def postal_reference(lines: DataFrame) -> DataFrame:
    """The distinct (``code``, ``known_state``) pairs of well-formed postal lines.

    Of a code such as ``12345-6789`` only the part before the hyphen counts; lines
    whose code is no integer are left out.
    """
    rows = parse_json_lines(lines, "Zipcode string, State string").rows
    digits = F.split_part("Zipcode", F.lit("-"), F.lit(1))
    code = F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("int"))
    return rows.select(code.alias("code"), F.col("State").alias("known_state")).where("code IS NOT NULL").distinct()


def check_contact_postal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which postal codes of contacts are unknown, or belong to another state?

    Contacts are counted per postal code and state first, so only distinct pairs meet
    the reference.
    """
    pairs = raw(spark, tables_dir).where("zipcode IS NOT NULL").groupBy("zipcode", "state").agg(F.count("*").alias("occurrences"))
    known = postal_reference(table(spark, tables_dir, "postal_json_line"))
    wrong = pairs.join(known, (pairs.zipcode == known.code) & (pairs.state == known.known_state), "left_anti")
    codes = known.select("code").distinct()
    return wrong.join(codes, wrong.zipcode == codes.code, "left").select(
        "zipcode", "state", "occurrences",
        F.when(F.col("code").isNull(), "unknown_code").otherwise("other_state").alias("reason"))


# Reference SQL (DuckDB dialect) over views named like the tables.
WRONG_POSTAL_CODES_SQL = r"""
WITH good AS (SELECT line FROM postal_json_line
              WHERE coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false)),
parts AS (SELECT split_part(line ->> '$.Zipcode', '-', 1) AS digits, line ->> '$.State' AS state FROM good),
known AS (SELECT DISTINCT TRY_CAST(digits AS INTEGER) AS code, state FROM parts WHERE regexp_full_match(digits, '[0-9]+'))
SELECT zipcode, state, count(*)::BIGINT AS occurrences,
       CASE WHEN zipcode IN (SELECT code FROM known WHERE code IS NOT NULL) THEN 'other_state' ELSE 'unknown_code' END AS reason
FROM contact_raw c
WHERE zipcode IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.code = c.zipcode AND k.state = c.state)
GROUP BY zipcode, state
"""
