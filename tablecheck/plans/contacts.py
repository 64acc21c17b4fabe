"""Jobs over the raw contact layer.

``contact_raw`` accumulates contact rows batch after batch, each stamped with
``batch_id``, ``start_date`` and ``update_date``.  The placeholder identifier
``000000000`` stands for many people whose source had no id, so jobs that
reduce to one row per contact leave it out, and every grouping on
``Identifier`` must tolerate it holding a large share of all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.nulls import is_null_like
from tablecheck.operators import history, quality, sketches
from tablecheck.operators.compare import column_pair_status
from tablecheck.operators.identities import resolve_identities
from tablecheck.plans.growth import check_new_batches
from tablecheck.plans.layers import VersionedSink, publish, read_sink
from tablecheck.plans.tables import table
from tablecheck.session import scratch_path

# The 18 contact columns of a landing file, in file order, with their types.
CONTACT_SCHEMA = (
    "Identifier string, Surname string, given_name string, middle_initial string, suffix string, "
    "Primary_street_number string, primary_street_name string, city string, state string, zipcode int, "
    "Primary_street_number_prev string, primary_street_name_prev string, city_prev string, state_prev string, "
    "zipcode_prev int, Email string, Phone bigint, birthmonth int"
)
CONTACT_COLUMNS = [part.strip().split(" ")[0] for part in CONTACT_SCHEMA.split(",")]
STAMP_COLUMNS = ["batch_id", "start_date", "update_date"]
RAW_COLUMNS = CONTACT_COLUMNS + STAMP_COLUMNS

# Identifier used for contacts whose source had no id.
PLACEHOLDER_ID = "000000000"
LATE_AFTER_HOURS = 12
DOMINANT_SHARE = 0.01


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "contact_raw")


def default_batch(contacts: DataFrame) -> int | None:
    """The batch for single-batch jobs that are given none: the fullest one after the initial load.

    A layer that holds only its initial load gives that; one without batches gives None.
    """
    batches = contacts.where("batch_id IS NOT NULL").groupBy("batch_id").agg(F.min("start_date").alias("first_start"), F.count(F.lit(1)).alias("n"))
    is_initial = F.coalesce(F.col("first_start") == F.col("initial"), F.lit(False))
    row = batches.crossJoin(batches.agg(F.min("first_start").alias("initial"))).orderBy(is_initial, F.desc("n"), "batch_id").first()
    return row and row.batch_id


def check_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(Identifier, batch_id) tuples occurring more than once, with their counts."""
    return quality.duplicate_keys(raw(spark, tables_dir), ["Identifier", "batch_id"]).select("Identifier", "batch_id", "occurrences")


def compare_column_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row marked PASS when zipcode and zipcode_prev are non-NULL and equal."""
    df = raw(spark, tables_dir)
    return df.select("Identifier", "batch_id", "zipcode", "zipcode_prev", column_pair_status(df, "zipcode", "zipcode_prev").alias("status"))


def transform_filter(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """The raw rows of one batch, all columns unchanged (pushed down to the scan)."""
    contacts = raw(spark, tables_dir)
    return contacts.where(F.col("batch_id") == F.lit(default_batch(contacts) if batch_id is None else batch_id))


def identifier_as_long(col) -> F.Column:
    """A text key as a 64-bit integer: optional sign and digits, surrounding spaces
    allowed; anything else (or out of range) is NULL, never an error."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))


def transform_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier cast to bigint beside its original text, so it can meet numeric keys."""
    df = raw(spark, tables_dir)
    return df.select(F.col("Identifier").alias("Identifier_text"), identifier_as_long(F.col("Identifier")).alias("Identifier"), "batch_id")


def batch_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows, distinct rows, repeats and load stamps, to spot double appends."""
    return history.batch_audit(raw(spark, tables_dir).select(*RAW_COLUMNS))


def latest_contact_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered version of each identified contact."""
    return history.latest_versions(raw(spark, tables_dir).select(*RAW_COLUMNS), "Identifier", [PLACEHOLDER_ID])


def build_contact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which data of each identified contact was valid from when to when?"""
    return history.version_periods(raw(spark, tables_dir).select(*RAW_COLUMNS), "Identifier", [PLACEHOLDER_ID])


def remove_repeated_loads(spark: SparkSession, tables_dir: str, layer: VersionedSink | None = None) -> DataFrame:
    """The raw layer after its repair: every delivered row once per batch, as first loaded.

    The repaired rows replace those of ``layer``, which is first filled from the raw table
    unless it is given.  Until they are complete, readers see the old ones.
    """
    if layer is None:
        layer = VersionedSink(scratch_path(spark, "raw-layer"))
        publish(raw(spark, tables_dir).select(*RAW_COLUMNS), layer)
    publish(history.without_repeated_loads(read_sink(spark, layer)), layer)
    return read_sink(spark, layer)


def check_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stamped more than 12 hours after their batch's first load."""
    return history.late_rows(raw(spark, tables_dir), LATE_AFTER_HOURS)


def check_stamp_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose update stamp is earlier than their start stamp."""
    return history.stamp_order_violations(raw(spark, tables_dir))


def find_dominant_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers holding at least 1% of all raw rows."""
    return quality.dominant_keys(raw(spark, tables_dir), "Identifier", DOMINANT_SHARE).select("Identifier", "occurrences", "share")


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, null-like values, distinct values and longest text of every raw column."""
    return quality.profile_columns(raw(spark, tables_dir).select(*RAW_COLUMNS))


def person_trait() -> Column:
    """Phone, surname and given name together; NULL unless all are known."""
    names = [F.col("Surname"), F.col("given_name")]
    known = F.col("Phone").isNotNull() & ~is_null_like(names[0], T.StringType()) & ~is_null_like(names[1], T.StringType())
    return F.when(known, F.struct("Phone", *names))


def resolve_contact_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which raw rows belong to the same person?  Each gets the person's smallest identifier."""
    contacts = raw(spark, tables_dir).select(*RAW_COLUMNS)
    return resolve_identities(contacts, F.nullif("Identifier", F.lit(PLACEHOLDER_ID)), person_trait(), "person_identifier")


def check_growing_raw(spark: SparkSession, tables_dir: str, results_path: str | None = None, state_path: str | None = None) -> DataFrame:
    """How good was the raw layer after each batch?  Batches checked before aren't read again."""
    figures = check_new_batches(raw(spark, tables_dir).select(*RAW_COLUMNS), results_path or scratch_path(spark, "growth-results"),
                                state_path or scratch_path(spark, "growth-state"), dt.datetime.now(dt.timezone.utc))
    return figures.select("batch_id", "column_name", "row_count", "null_like_count", "distinct_count", "status")


def approx_distinct_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of every raw column, in one pass."""
    return sketches.approx_distinct(raw(spark, tables_dir).select(*RAW_COLUMNS))


def check_uniqueness_latest_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses shared by several contacts, taking each contact's latest version."""
    latest = latest_contact_version(spark, tables_dir)
    return quality.repeated_values(latest, ["Email"]).select("value", "occurrences")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over views named like the tables.
# ---------------------------------------------------------------------------

DUPLICATE_KEYS_SQL = """
SELECT Identifier, batch_id, count(*)::BIGINT AS occurrences FROM contact_raw
GROUP BY Identifier, batch_id HAVING count(*) > 1
"""

COLUMN_PAIR_SQL = """
SELECT Identifier, batch_id, zipcode, zipcode_prev,
       CASE WHEN zipcode IS NOT NULL AND zipcode_prev IS NOT NULL AND zipcode = zipcode_prev THEN 'PASS' ELSE 'FAIL' END AS status
FROM contact_raw
"""

DEFAULT_BATCH_SQL = """(
  SELECT batch_id FROM (SELECT batch_id, min(start_date) AS first_start, count(*) AS n FROM contact_raw WHERE batch_id IS NOT NULL GROUP BY batch_id)
  ORDER BY coalesce(first_start = min(first_start) OVER (), false), n DESC, batch_id LIMIT 1)"""

BATCH_ROWS_SQL = f"SELECT * FROM contact_raw WHERE batch_id = {DEFAULT_BATCH_SQL}"

IDENTIFIER_AS_LONG_SQL = """
SELECT Identifier AS Identifier_text,
       CASE WHEN regexp_matches(trim(Identifier, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(Identifier, ' ') AS BIGINT) END AS Identifier,
       batch_id
FROM contact_raw
"""

BATCH_AUDIT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM contact_raw GROUP BY ALL)
SELECT batch_id, sum(copies)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows,
       (sum(copies) - count(*))::BIGINT AS repeated_rows, count(DISTINCT start_date)::BIGINT AS load_stamps,
       min(start_date) AS first_start, max(start_date) AS last_start
FROM d GROUP BY batch_id
"""

LATE_ROWS_SQL = """
WITH b AS (SELECT batch_id, min(start_date) AS batch_start FROM contact_raw GROUP BY batch_id)
SELECT r.Identifier, r.batch_id, r.start_date, b.batch_start,
       floor((epoch_us(r.start_date) - epoch_us(b.batch_start)) / 3600000000)::BIGINT AS delay_hours
FROM contact_raw r JOIN b USING (batch_id)
WHERE epoch_us(r.start_date) - epoch_us(b.batch_start) > 12 * 3600000000
"""

STAMP_ORDER_SQL = """
SELECT Identifier, batch_id, start_date, update_date FROM contact_raw WHERE update_date < start_date
"""

DOMINANT_KEYS_SQL = """
WITH c AS (SELECT Identifier, count(*) AS n FROM contact_raw GROUP BY Identifier)
SELECT Identifier, n::BIGINT AS occurrences, n / (SELECT count(*) FROM contact_raw) AS share
FROM c WHERE n >= 0.01 * (SELECT count(*) FROM contact_raw)
"""

LATEST_VERSION_SQL = """
WITH k AS (SELECT * FROM contact_raw WHERE Identifier IS NOT NULL AND Identifier <> '000000000'),
r AS (SELECT *, row_number() OVER (PARTITION BY Identifier ORDER BY update_date DESC NULLS LAST, start_date DESC NULLS LAST,
        batch_id DESC NULLS LAST, CAST(Identifier AS VARCHAR) DESC NULLS LAST, Surname DESC NULLS LAST, given_name DESC NULLS LAST,
        middle_initial DESC NULLS LAST, suffix DESC NULLS LAST, Primary_street_number DESC NULLS LAST,
        primary_street_name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, CAST(zipcode AS VARCHAR) DESC NULLS LAST,
        Primary_street_number_prev DESC NULLS LAST, primary_street_name_prev DESC NULLS LAST, city_prev DESC NULLS LAST,
        state_prev DESC NULLS LAST, CAST(zipcode_prev AS VARCHAR) DESC NULLS LAST, Email DESC NULLS LAST,
        CAST(Phone AS VARCHAR) DESC NULLS LAST, CAST(birthmonth AS VARCHAR) DESC NULLS LAST) AS rn FROM k)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""

SHARED_EMAILS_SQL = LATEST_VERSION_SQL.replace("SELECT * EXCLUDE (rn) FROM r WHERE rn = 1", """
, latest AS (SELECT * EXCLUDE (rn) FROM r WHERE rn = 1)
SELECT trim(Email, ' ') AS value, count(*)::BIGINT AS occurrences FROM latest GROUP BY 1 HAVING count(*) > 1
""")

_CONTENT = ", ".join(CONTACT_COLUMNS[1:])

CONTACT_HISTORY_SQL = LATEST_VERSION_SQL.replace("PARTITION BY Identifier ORDER", "PARTITION BY Identifier, update_date ORDER").replace(
    "SELECT * EXCLUDE (rn) FROM r WHERE rn = 1", f"""
, v AS (SELECT *, lag(ROW({_CONTENT})) OVER (PARTITION BY Identifier ORDER BY update_date NULLS FIRST) AS before FROM r WHERE rn = 1),
c AS (SELECT * FROM v WHERE before IS NULL OR before IS DISTINCT FROM ROW({_CONTENT}))
SELECT Identifier, {_CONTENT}, update_date AS valid_from,
       lead(update_date) OVER (PARTITION BY Identifier ORDER BY update_date NULLS FIRST) AS valid_to, valid_to IS NULL AS is_current
FROM c
""")

WITHOUT_REPEATED_LOADS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, Identifier, {_CONTENT}
                               ORDER BY start_date NULLS LAST, update_date NULLS LAST) AS rn FROM contact_raw)
WHERE rn = 1
"""

_TEXT = "CAST({c} AS VARCHAR)"
_TS_TEXT = ("CASE WHEN microsecond({c}) % 1000000 = 0 THEN strftime({c}, '%Y-%m-%d %H:%M:%S') "
            "ELSE rtrim(strftime({c}, '%Y-%m-%d %H:%M:%S.%f'), '0') END")
_NULL_LIKE = "({c} IS NULL OR trim({c}, ' ') = '' OR upper({c}) IN ('NULL', 'NONE') OR lower(trim({c}, ' ')) = 'nan')"


def _profile_sql() -> str:
    text_columns = {"zipcode", "zipcode_prev", "Phone", "birthmonth", "batch_id", "start_date", "update_date"}
    parts = []
    for c in RAW_COLUMNS:
        if c in ("start_date", "update_date"):
            shown = _TS_TEXT.format(c=c)
        elif c in text_columns:
            shown = _TEXT.format(c=c)
        else:
            shown = c
        null_like = f"{c} IS NULL" if c in text_columns else _NULL_LIKE.format(c=c)
        parts.append(
            f"SELECT '{c}' AS column_name, count(*)::BIGINT AS row_count, count_if({c} IS NULL)::BIGINT AS null_count, "
            f"count_if({null_like})::BIGINT AS null_like_count, count(DISTINCT {c})::BIGINT AS distinct_count, "
            f"max(length({shown}))::INTEGER AS max_length FROM contact_raw")
    return "\nUNION ALL\n".join(parts)


# Profile of every raw column: text forms are plain digits for numbers and
# 'yyyy-MM-dd HH:mm:ss[.fraction]' for stamps.
PROFILE_SQL = _profile_sql()

# The profile of all rows up to and with each batch, by joining each batch with those before it.
GROWTH_SQL = "\nUNION ALL\n".join(f"""
SELECT o.batch_id, '{c}' AS column_name, count(*)::BIGINT AS row_count, count_if({_NULL_LIKE.format(c=f"CAST(r.{c} AS VARCHAR)")})::BIGINT AS null_like_count,
       count(DISTINCT r.{c})::BIGINT AS distinct_count, CASE WHEN null_like_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT batch_id, row_number() OVER (ORDER BY min(start_date), batch_id) AS place FROM contact_raw GROUP BY batch_id) o
JOIN (SELECT batch_id, row_number() OVER (ORDER BY min(start_date), batch_id) AS place FROM contact_raw GROUP BY batch_id) e ON e.place <= o.place
JOIN contact_raw r ON r.batch_id = e.batch_id GROUP BY o.batch_id""" for c in RAW_COLUMNS)

BRONZE_AT_SQL_TEXT = "TIMESTAMPTZ '2026-04-23 06:00:00+00'"

PROMOTED_BRONZE_SQL = f"""
SELECT * EXCLUDE (start_date, update_date), {BRONZE_AT_SQL_TEXT} AS start_date, {BRONZE_AT_SQL_TEXT} AS update_date
FROM contact_raw WHERE batch_id = {DEFAULT_BATCH_SQL}
"""

PROMOTED_SILVER_SQL = PROMOTED_BRONZE_SQL.replace("06:00:00", "07:00:00")

UPSERTED_SILVER_SQL = LATEST_VERSION_SQL.replace(
    "WITH k AS (SELECT * FROM contact_raw WHERE Identifier IS NOT NULL AND Identifier <> '000000000'),",
    f"""WITH firsts AS (SELECT batch_id, min(start_date) AS first_start FROM contact_raw GROUP BY batch_id),
chosen AS (SELECT batch_id FROM firsts WHERE first_start <= (SELECT first_start FROM firsts WHERE batch_id = {DEFAULT_BATCH_SQL})),
k AS (SELECT * FROM contact_raw WHERE Identifier IS NOT NULL AND Identifier <> '000000000'
      AND batch_id IN (SELECT batch_id FROM chosen)),""")

GATE_VERDICTS_SQL = f"""
WITH b AS (SELECT * FROM contact_raw WHERE batch_id = {DEFAULT_BATCH_SQL}),
v AS (
  SELECT 'nulls' AS check_name, count_if({_NULL_LIKE.format(c="Identifier")})::BIGINT AS failed_count FROM b
  UNION ALL
  SELECT 'duplicates', (SELECT count(*) FROM (SELECT * FROM b GROUP BY ALL HAVING count(*) > 1))::BIGINT)
SELECT check_name, failed_count, CASE WHEN failed_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM v
"""

FANOUT_OUTCOMES_SQL = f"""
SELECT sink, (SELECT count(*) FROM contact_raw WHERE batch_id = {DEFAULT_BATCH_SQL})::BIGINT AS rows_written, 'OK' AS status
FROM (VALUES ('files'), ('database')) v(sink)
"""

PROMOTED_BATCH_RECONCILIATION_SQL = """
SELECT check_name, column_name, 'PASS' AS status, 0::BIGINT AS failed_count FROM (VALUES
  ('count', NULL), ('only_in_source', NULL), ('only_in_target', NULL), ('compare', NULL),
  ('compare', 'Surname'), ('compare', 'given_name'), ('compare', 'middle_initial'), ('compare', 'suffix'),
  ('compare', 'Primary_street_number'), ('compare', 'primary_street_name'), ('compare', 'city'), ('compare', 'state'),
  ('compare', 'zipcode'), ('compare', 'Primary_street_number_prev'), ('compare', 'primary_street_name_prev'),
  ('compare', 'city_prev'), ('compare', 'state_prev'), ('compare', 'zipcode_prev'), ('compare', 'Email'),
  ('compare', 'Phone'), ('compare', 'birthmonth'), ('compare', 'batch_id')) v(check_name, column_name)
"""
