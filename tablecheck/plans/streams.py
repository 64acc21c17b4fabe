"""Streaming jobs over the landing lines table.

The lines table is read as a file stream, so the same jobs run unchanged
when lines keep arriving as new Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecheck.plans.tables import table
from tablecheck.session import scratch_path
from tablecheck.streaming.landing import line_stream, new_identifiers, quality_counts, repeated_deliveries, run_to_table


def _lines_glob(tables_dir: str) -> str:
    # A glob, not the file itself: a file stream watches a folder pattern.
    return f"{tables_dir.rstrip('/')}/contact_csv_line[.]parquet"


def stream_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running quality counts per landing day over the stream of landing lines."""
    out = scratch_path(spark, "quality-counts")
    return run_to_table(quality_counts(line_stream(spark, _lines_glob(tables_dir))), out, f"{out}_checkpoint")


def stream_new_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers in the landing line stream that the raw layer has never seen."""
    out = scratch_path(spark, "new-contacts")
    known = table(spark, tables_dir, "contact_raw")
    result = new_identifiers(line_stream(spark, _lines_glob(tables_dir)), known)
    return run_to_table(result, out, f"{out}_checkpoint")


def stream_repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts delivered more than once on a landing day, and whether the deliveries agree."""
    out = scratch_path(spark, "repeated-deliveries")
    return repeated_deliveries(line_stream(spark, _lines_glob(tables_dir)), out, f"{out}_checkpoint")


_DATA_LINES_CTE = """
WITH d AS (
  SELECT strptime(regexp_extract(file_name, '(\\d{8})', 1), '%Y%m%d')::DATE AS landing_day, line,
         regexp_extract(line, '^("[^"]*(?:""[^"]*)*"|[^,]*)', 1) AS raw
  FROM contact_csv_line WHERE line_no <> 1 AND line <> ''),
e AS (
  SELECT landing_day,
         CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND ends_with(raw, '"')
              THEN replace(substr(raw, 2, length(raw) - 2), '""', '"') ELSE raw END AS ident,
         length(regexp_replace(line, '"[^"]*(?:""[^"]*)*"', '', 'g'))
           - length(replace(regexp_replace(line, '"[^"]*(?:""[^"]*)*"', '', 'g'), ',', '')) + 1 AS fields
  FROM d)
"""

LANDING_QUALITY_COUNTS_SQL = _DATA_LINES_CTE + """
SELECT landing_day, count(*)::BIGINT AS data_lines, count_if(fields <> 18)::BIGINT AS malformed_lines,
       count_if(ident IS NULL OR trim(ident, ' ') = '' OR upper(ident) IN ('NULL', 'NONE')
                OR lower(trim(ident, ' ')) = 'nan')::BIGINT AS null_identifier,
       count_if(ident = '000000000')::BIGINT AS placeholder_rows
FROM e GROUP BY landing_day
"""

NEW_IDENTIFIERS_SQL = _DATA_LINES_CTE + """
SELECT ident AS Identifier, min(landing_day) AS first_day, count(*)::BIGINT AS lines
FROM e WHERE ident <> '' AND ident <> '000000000'
  AND ident NOT IN (SELECT Identifier FROM contact_raw WHERE Identifier IS NOT NULL)
GROUP BY ident
"""

REPEATED_DELIVERIES_SQL = _DATA_LINES_CTE + """
SELECT landing_day, nullif(ident, '') AS Identifier, count(*)::BIGINT AS occurrences, count(DISTINCT line) = 1 AS identical
FROM (SELECT d.landing_day, d.line, CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND ends_with(raw, '"')
             THEN replace(substr(raw, 2, length(raw) - 2), '""', '"') ELSE raw END AS ident FROM d)
GROUP BY ALL HAVING count(*) > 1
"""
