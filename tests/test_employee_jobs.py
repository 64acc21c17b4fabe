"""Employee reconciliation jobs against their reference SQL, on clean and odd tables."""

from __future__ import annotations

import os

import pytest

from tablecheck.plans import employee as E
from tests.oracle import assert_same_bag, sql_rows

CASES = [
    (E.check_count, E.ROW_COUNTS_SQL),
    (E.check_only_in_source, E.KEYS_ONLY_IN_SOURCE_SQL),
    (E.check_only_in_target, E.KEYS_ONLY_IN_TARGET_SQL),
    (E.diff_rows, E.ROW_DIFFERENCE_SQL),
    (E.check_compare, E.CELL_FAILURE_COUNTS_SQL),
    (E.compare_cells, E.CELL_FAILURES_SQL),
    (E.compare_samples, E.CELL_FAILURE_SAMPLES_SQL),
    (E.check_compare_strict, E.STRICT_CELL_FAILURE_COUNTS_SQL),
    (E.compare_cells_strict, E.STRICT_CELL_FAILURES_SQL),
    (E.detect_rekeyed_rows, E.REKEYED_ROWS_SQL),
    (E.check_count_by_group, E.COUNTS_BY_HIRE_YEAR_SQL),
    (E.check_uniqueness, E.REPEATED_VALUES_SQL),
    (E.check_nulls, E.NULL_LIKE_COUNTS_SQL),
    (E.null_violations, E.NULL_LIKE_CELLS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_bag(job(spark, tables), sql_rows(tables, sql))
