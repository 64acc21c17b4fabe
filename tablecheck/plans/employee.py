"""Reconciliation jobs over an expected employee table and its loaded copy.

``employee_source`` is the expected table (the upstream HR system) and
``employee_target`` the warehouse copy.  Key ``employee_id``; the other five
columns are compared.  Every job takes (spark, tables_dir) and returns a lazy
DataFrame.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.operators import quality, reconcile, sketches
from tablecheck.operators.compare import Comparison, sample_cells
from tablecheck.operators.setops import bag_difference
from tablecheck.plans.suite import SuiteSpec, run_suite
from tablecheck.plans.tables import table
from tablecheck.sources.files import overwrite_parquet

KEY = ["employee_id"]
VALUES = ["first_name", "last_name", "department", "salary", "hire_date"]
COLUMNS = KEY + VALUES
UNIQUENESS_COLUMNS = ["employee_id", "salary", "last_name", "department"]
SALARY_QUANTILES = [0.5, 0.9, 0.99]
KEY_SAMPLE_FRACTION = 0.1


def employee_pair(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables_dir, "employee_source"), table(spark, tables_dir, "employee_target")


def comparison(spark: SparkSession, tables_dir: str) -> Comparison:
    source, target = employee_pair(spark, tables_dir)
    return Comparison.of(source, target, KEY, VALUES)


def check_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of both tables; the verdict ignores keys."""
    return reconcile.count_check(*employee_pair(spark, tables_dir))


def check_only_in_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values the source holds more often than the target, once per surplus copy."""
    return reconcile.keys_only_in_source(*employee_pair(spark, tables_dir), KEY)


def check_only_in_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values the target holds more often than the source, once per surplus copy."""
    return reconcile.keys_only_in_target(*employee_pair(spark, tables_dir), KEY)


def check_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-safe cell-failure counts per non-key column, plus the whole-row verdict."""
    return comparison(spark, tables_dir).counts()


def check_compare_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict (key-join) cell-failure counts per non-key column, plus the verdict."""
    return comparison(spark, tables_dir).strict_counts()


def compare_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failing cell of the null-safe comparison, with both values and its kind."""
    return comparison(spark, tables_dir).cells()


def compare_cells_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failing cell of the strict comparison."""
    return comparison(spark, tables_dir).strict_cells()


def compare_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most five failing cells per column, first by key, values and kind."""
    cells = compare_cells(spark, tables_dir)
    ranked = sample_cells(cells, ["employee_id", "source_value", "target_value", "kind"])
    return ranked.select("column_name", "rank", "employee_id", "source_value", "target_value", "kind")


def diff_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symmetric bag difference of whole rows, tagged by side."""
    source, target = employee_pair(spark, tables_dir)
    return bag_difference(source.select(*COLUMNS), target.select(*COLUMNS), COLUMNS)


def detect_rekeyed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows present on one side only that reappear on the other side under another key."""
    return comparison(spark, tables_dir).rekeyed_rows()


def check_count_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of both tables per hire year, to locate a count failure."""
    source, target = employee_pair(spark, tables_dir)
    year = F.year("hire_date").cast("int")
    return reconcile.count_by_group(source, target, year, "hire_year").select("hire_year", "source_count", "target_count", "status")


def check_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values repeated within each checked column of the target, after trimming spaces."""
    target = table(spark, tables_dir, "employee_target")
    return quality.repeated_values(target, UNIQUENESS_COLUMNS).select("column_name", "value", "occurrences")


def check_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-like counts and a verdict for every column of the target."""
    return quality.null_like_counts(table(spark, tables_dir, "employee_target"), COLUMNS)


def null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every null-like non-key cell of the target, with its row key and raw value."""
    target = table(spark, tables_dir, "employee_target")
    return quality.null_like_cells(target, VALUES, KEY).select("employee_id", "column_name", "value")


def transform_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source with first_name upper-cased by full Unicode rules."""
    source = table(spark, tables_dir, "employee_source")
    return source.withColumn("first_name", F.upper("first_name")).select(*COLUMNS)


def trim_names(df: DataFrame) -> DataFrame:
    """Transform hook: remove U+0020 spaces around first and last names."""
    return df.withColumns({"first_name": F.trim("first_name"), "last_name": F.trim("last_name")})


def transform_then_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the trimmed-name source with the target, as the compare check does."""
    source, target = employee_pair(spark, tables_dir)
    return Comparison.of(source.transform(trim_names), target, KEY, VALUES).counts()


def expected_employee(df: DataFrame) -> DataFrame:
    """Transform hook: keep keyed rows, widen the key, upper-case both names."""
    return df.where(F.col("employee_id").isNotNull()).select(
        F.col("employee_id").cast("bigint").alias("employee_id"),
        F.upper("first_name").alias("first_name"),
        F.upper("last_name").alias("last_name"),
        "department", "salary", "hire_date",
    )


def materialize_expected_employee(spark: SparkSession, tables_dir: str, expected_path: str | None = None) -> DataFrame:
    """Store the transformed source as the expected table and read it back."""
    from tablecheck.session import scratch_path

    path = expected_path or scratch_path(spark, "expected_employee")
    source = table(spark, tables_dir, "employee_source")
    overwrite_parquet(source.transform(expected_employee), path)
    return spark.read.parquet(path)


def approx_salary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate salary quantiles per department of the target, in one pass."""
    target = table(spark, tables_dir, "employee_target")
    return sketches.approx_quantiles(target, "department", "salary", SALARY_QUANTILES)


def estimate_mismatch_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column cell-failure counts estimated from a hashed 10% sample of keys."""
    return sketches.sampled_compare_counts(comparison(spark, tables_dir), KEY_SAMPLE_FRACTION)


def fingerprint_compare_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hire year, whether both tables hold the same bag of rows, by fingerprints."""
    source, target = employee_pair(spark, tables_dir)
    return sketches.compare_fingerprints(source.select(*COLUMNS), target.select(*COLUMNS), F.year("hire_date").cast("int"), "hire_year")


def discover_unique_column_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimal sets of up to three columns that identify each distinct source row."""
    source = table(spark, tables_dir, "employee_source").select(*COLUMNS)
    return sketches.minimal_unique_column_sets(source, 3)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, over views
# named like the tables.  Tests run it and compare the results as bags.
# ---------------------------------------------------------------------------

ROW_COUNTS_SQL = """
SELECT s AS source_count, t AS target_count, abs(s - t) AS failed_count,
       CASE WHEN s = t THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT (SELECT count(*) FROM employee_source) AS s, (SELECT count(*) FROM employee_target) AS t)
"""

KEYS_ONLY_IN_SOURCE_SQL = """
SELECT employee_id FROM employee_source EXCEPT ALL SELECT employee_id FROM employee_target
"""

KEYS_ONLY_IN_TARGET_SQL = """
SELECT employee_id FROM employee_target EXCEPT ALL SELECT employee_id FROM employee_source
"""

ROW_DIFFERENCE_SQL = """
SELECT *, 'source' AS data_from FROM (SELECT * FROM employee_source EXCEPT ALL SELECT * FROM employee_target)
UNION ALL
SELECT *, 'target' AS data_from FROM (SELECT * FROM employee_target EXCEPT ALL SELECT * FROM employee_source)
"""

_PAIRED_CELLS_CTE = """
WITH sl AS (SELECT * FROM employee_source EXCEPT ALL SELECT * FROM employee_target),
tl AS (SELECT * FROM employee_target EXCEPT ALL SELECT * FROM employee_source),
sr AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY first_name ASC NULLS FIRST,
        last_name ASC NULLS FIRST, department ASC NULLS FIRST, salary ASC NULLS FIRST, hire_date ASC NULLS FIRST) AS rn FROM sl),
tr AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY first_name ASC NULLS FIRST,
        last_name ASC NULLS FIRST, department ASC NULLS FIRST, salary ASC NULLS FIRST, hire_date ASC NULLS FIRST) AS rn FROM tl),
p AS (SELECT coalesce(sr.employee_id, tr.employee_id) AS employee_id,
             sr.rn IS NOT NULL AS s_here, tr.rn IS NOT NULL AS t_here,
             sr.first_name AS s1, tr.first_name AS t1, sr.last_name AS s2, tr.last_name AS t2,
             sr.department AS s3, tr.department AS t3, CAST(sr.salary AS VARCHAR) AS s4, CAST(tr.salary AS VARCHAR) AS t4,
             CAST(sr.hire_date AS VARCHAR) AS s5, CAST(tr.hire_date AS VARCHAR) AS t5
      FROM sr FULL OUTER JOIN tr ON sr.employee_id IS NOT DISTINCT FROM tr.employee_id AND sr.rn = tr.rn),
cells AS (
  SELECT employee_id, 'first_name' AS column_name, s1 AS source_value, t1 AS target_value, s_here, t_here FROM p
    WHERE NOT (s_here AND t_here) OR s1 IS DISTINCT FROM t1
  UNION ALL SELECT employee_id, 'last_name', s2, t2, s_here, t_here FROM p WHERE NOT (s_here AND t_here) OR s2 IS DISTINCT FROM t2
  UNION ALL SELECT employee_id, 'department', s3, t3, s_here, t_here FROM p WHERE NOT (s_here AND t_here) OR s3 IS DISTINCT FROM t3
  UNION ALL SELECT employee_id, 'salary', s4, t4, s_here, t_here FROM p WHERE NOT (s_here AND t_here) OR s4 IS DISTINCT FROM t4
  UNION ALL SELECT employee_id, 'hire_date', s5, t5, s_here, t_here FROM p WHERE NOT (s_here AND t_here) OR s5 IS DISTINCT FROM t5
),
cols AS (SELECT * FROM (VALUES ('first_name'), ('last_name'), ('department'), ('salary'), ('hire_date')) v(column_name))
"""

CELL_FAILURES_SQL = _PAIRED_CELLS_CTE + """
SELECT employee_id, column_name, source_value, target_value,
       CASE WHEN s_here AND t_here THEN 'changed' WHEN s_here THEN 'only_in_source' ELSE 'only_in_target' END AS kind
FROM cells
"""

CELL_FAILURE_COUNTS_SQL = _PAIRED_CELLS_CTE + """
, per AS (SELECT cols.column_name, (SELECT count(*) FROM cells WHERE cells.column_name = cols.column_name) AS n FROM cols)
SELECT column_name, n::BIGINT AS failed_count, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM per
UNION ALL
SELECT NULL, ((SELECT count(*) FROM sl) + (SELECT count(*) FROM tl))::BIGINT,
       CASE WHEN (SELECT count(*) FROM sl) + (SELECT count(*) FROM tl) = 0 THEN 'PASS' ELSE 'FAIL' END
"""

CELL_FAILURE_SAMPLES_SQL = _PAIRED_CELLS_CTE + """
, k AS (SELECT employee_id, column_name, source_value, target_value,
          CASE WHEN s_here AND t_here THEN 'changed' WHEN s_here THEN 'only_in_source' ELSE 'only_in_target' END AS kind
        FROM cells),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY employee_id ASC NULLS FIRST,
        source_value ASC NULLS FIRST, target_value ASC NULLS FIRST, kind ASC NULLS FIRST) AS rank FROM k)
SELECT column_name, rank::INTEGER AS rank, employee_id, source_value, target_value, kind FROM r WHERE rank <= 5
"""

_STRICT_CTE = """
WITH s AS (SELECT employee_id, column_name, value FROM (
        SELECT employee_id, first_name, last_name, department, CAST(salary AS VARCHAR) AS salary,
               CAST(hire_date AS VARCHAR) AS hire_date FROM employee_source)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN (first_name, last_name, department, salary, hire_date))),
t AS (SELECT employee_id, column_name, value FROM (
        SELECT employee_id, first_name, last_name, department, CAST(salary AS VARCHAR) AS salary,
               CAST(hire_date AS VARCHAR) AS hire_date FROM employee_target)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN (first_name, last_name, department, salary, hire_date))),
diff AS (SELECT count(*) AS n FROM ((SELECT * FROM employee_source EXCEPT ALL SELECT * FROM employee_target)
         UNION ALL (SELECT * FROM employee_target EXCEPT ALL SELECT * FROM employee_source))),
failing AS (
  SELECT s.employee_id, s.column_name, s.value AS source_value, t.value AS target_value
    FROM s JOIN t ON s.employee_id = t.employee_id AND s.column_name = t.column_name
    WHERE NOT (s.value IS NOT NULL AND t.value IS NOT NULL AND s.value = t.value)
  UNION ALL
  SELECT employee_id, column_name, value, NULL FROM s
    WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM employee_target WHERE employee_id IS NOT NULL)
  UNION ALL
  SELECT employee_id, column_name, NULL, value FROM t
    WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM employee_source WHERE employee_id IS NOT NULL)
),
cols AS (SELECT * FROM (VALUES ('first_name'), ('last_name'), ('department'), ('salary'), ('hire_date')) v(column_name))
"""

STRICT_CELL_FAILURES_SQL = _STRICT_CTE + """
SELECT employee_id, column_name, source_value, target_value FROM failing WHERE (SELECT n FROM diff) > 0
"""

STRICT_CELL_FAILURE_COUNTS_SQL = _STRICT_CTE + """
, per AS (SELECT cols.column_name,
            CASE WHEN (SELECT n FROM diff) = 0 THEN 0
                 ELSE (SELECT count(*) FROM failing WHERE failing.column_name = cols.column_name) END AS n FROM cols)
SELECT column_name, n::BIGINT AS failed_count, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM per
UNION ALL
SELECT NULL, n::BIGINT, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM diff
"""

REKEYED_ROWS_SQL = """
WITH sl AS (SELECT * FROM employee_source EXCEPT ALL SELECT * FROM employee_target),
tl AS (SELECT * FROM employee_target EXCEPT ALL SELECT * FROM employee_source)
SELECT sl.employee_id AS source_employee_id, tl.employee_id AS target_employee_id,
       sl.first_name, sl.last_name, sl.department, sl.salary, sl.hire_date
FROM sl JOIN tl
  ON sl.first_name IS NOT DISTINCT FROM tl.first_name AND sl.last_name IS NOT DISTINCT FROM tl.last_name
 AND sl.department IS NOT DISTINCT FROM tl.department AND sl.salary IS NOT DISTINCT FROM tl.salary
 AND sl.hire_date IS NOT DISTINCT FROM tl.hire_date
WHERE sl.employee_id IS DISTINCT FROM tl.employee_id
"""

COUNTS_BY_HIRE_YEAR_SQL = """
WITH s AS (SELECT year(hire_date)::INTEGER AS hire_year, count(*) AS n FROM employee_source GROUP BY 1),
t AS (SELECT year(hire_date)::INTEGER AS hire_year, count(*) AS n FROM employee_target GROUP BY 1)
SELECT coalesce(s.hire_year, t.hire_year) AS hire_year, coalesce(s.n, 0)::BIGINT AS source_count,
       coalesce(t.n, 0)::BIGINT AS target_count,
       CASE WHEN coalesce(s.n, 0) = coalesce(t.n, 0) THEN 'PASS' ELSE 'FAIL' END AS status
FROM s FULL OUTER JOIN t ON s.hire_year IS NOT DISTINCT FROM t.hire_year
"""

REPEATED_VALUES_SQL = """
WITH v AS (
  SELECT 'employee_id' AS column_name, trim(CAST(employee_id AS VARCHAR), ' ') AS value FROM employee_target
  UNION ALL SELECT 'salary', trim(CAST(salary AS VARCHAR), ' ') FROM employee_target
  UNION ALL SELECT 'last_name', trim(last_name, ' ') FROM employee_target
  UNION ALL SELECT 'department', trim(department, ' ') FROM employee_target)
SELECT column_name, value, count(*)::BIGINT AS occurrences FROM v GROUP BY column_name, value HAVING count(*) > 1
"""

_NULL_LIKE_TEXT = "({c} IS NULL OR trim({c}, ' ') = '' OR upper({c}) IN ('NULL', 'NONE') OR lower(trim({c}, ' ')) = 'nan')"

NULL_LIKE_COUNTS_SQL = f"""
WITH c AS (
  SELECT 'employee_id' AS column_name, count_if(employee_id IS NULL)::BIGINT AS failed_count FROM employee_target
  UNION ALL SELECT 'first_name', count_if({_NULL_LIKE_TEXT.format(c="first_name")})::BIGINT FROM employee_target
  UNION ALL SELECT 'last_name', count_if({_NULL_LIKE_TEXT.format(c="last_name")})::BIGINT FROM employee_target
  UNION ALL SELECT 'department', count_if({_NULL_LIKE_TEXT.format(c="department")})::BIGINT FROM employee_target
  UNION ALL SELECT 'salary', count_if(salary IS NULL)::BIGINT FROM employee_target
  UNION ALL SELECT 'hire_date', count_if(hire_date IS NULL)::BIGINT FROM employee_target)
SELECT column_name, failed_count, CASE WHEN failed_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM c
"""

NULL_LIKE_CELLS_SQL = f"""
SELECT employee_id, 'first_name' AS column_name, first_name AS value FROM employee_target WHERE {_NULL_LIKE_TEXT.format(c="first_name")}
UNION ALL SELECT employee_id, 'last_name', last_name FROM employee_target WHERE {_NULL_LIKE_TEXT.format(c="last_name")}
UNION ALL SELECT employee_id, 'department', department FROM employee_target WHERE {_NULL_LIKE_TEXT.format(c="department")}
UNION ALL SELECT employee_id, 'salary', CAST(salary AS VARCHAR) FROM employee_target WHERE salary IS NULL
UNION ALL SELECT employee_id, 'hire_date', CAST(hire_date AS VARCHAR) FROM employee_target WHERE hire_date IS NULL
"""


# ---------------------------------------------------------------------------
# Suites and the results table
# ---------------------------------------------------------------------------

RUN_ID = "run-0001"
RUN_TS = datetime.datetime(2026, 4, 23, 8, 0, 0, tzinfo=datetime.timezone.utc)
SUITE = SuiteSpec(
    name="employee",
    keys=KEY,
    uniqueness_columns=["employee_id", "salary"],
    null_columns=["employee_id", "salary"],
    compare_columns=VALUES,
)


def run_reconciliation_suite(spark: SparkSession, tables_dir: str, run_id: str = RUN_ID, run_ts=RUN_TS,
                             results_path: str | None = None) -> DataFrame:
    """Run every check over the employee pair and store one verdict row per check and column."""
    from tablecheck.session import scratch_path

    source, target = employee_pair(spark, tables_dir)
    stored = run_suite(source, target, SUITE, results_path or scratch_path(spark, "results"), run_id, run_ts)
    return stored.select("run_id", "suite", "check_name", "column_name", "status", "failed_count", "source_count", "target_count")


def write_results(spark: SparkSession, tables_dir: str, run_id: str = RUN_ID, run_ts=RUN_TS,
                  results_path: str | None = None) -> DataFrame:
    """Store the duplicates and nulls checks of the target as a run of the results table."""
    from tablecheck.session import scratch_path

    source, target = employee_pair(spark, tables_dir)
    spec = SuiteSpec(name="employee", keys=KEY, null_columns=["employee_id", "salary"], checks=("duplicates", "nulls"))
    stored = run_suite(source, target, spec, results_path or scratch_path(spark, "results"), run_id, run_ts)
    return stored.select("run_id", "run_ts", "suite", "check_name", "column_name", "status", "failed_count", "sample")

TRIMMED_SOURCE_CELL_FAILURE_COUNTS_SQL = CELL_FAILURE_COUNTS_SQL.replace(
    "employee_source",
    "(SELECT employee_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, "
    "department, salary, hire_date FROM employee_source)",
)
