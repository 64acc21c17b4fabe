"""Jobs over the stored results of many suites (``suite_result``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecheck.operators.results import status_changes
from tablecheck.plans.tables import table


def results_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which checks began to fail, or to pass again, and in which run?"""
    return status_changes(table(spark, tables_dir, "suite_result"))


# Reference SQL (DuckDB dialect) over a view named like the table.
STATUS_CHANGES_SQL = """
WITH runs AS (SELECT suite, run_id, min(run_ts) AS run_ts FROM suite_result GROUP BY suite, run_id),
checks AS (SELECT suite, run_id, check_name, column_name,
                  CASE WHEN bool_and(coalesce(status = 'PASS', false)) THEN 'PASS' ELSE 'FAIL' END AS status
           FROM suite_result GROUP BY suite, run_id, check_name, column_name),
compared AS (
  SELECT c.suite, c.check_name, c.column_name, c.run_id, r.run_ts, c.status,
         lag(c.run_id) OVER w AS previous_run_id, lag(c.status) OVER w AS previous_status
  FROM checks c JOIN runs r ON c.suite IS NOT DISTINCT FROM r.suite AND c.run_id IS NOT DISTINCT FROM r.run_id
  WINDOW w AS (PARTITION BY c.suite, c.check_name, c.column_name ORDER BY r.run_ts NULLS FIRST, c.run_id NULLS FIRST))
SELECT * FROM compared WHERE status <> previous_status
"""
