"""Raw contact jobs against their reference SQL, on clean and odd tables."""

from __future__ import annotations

import os

import pytest

from tablecheck.plans import addresses, results, streams
from tablecheck.plans import contacts as C
from tests.oracle import assert_same_bag, sql_rows

CASES = [
    (C.check_duplicates, C.DUPLICATE_KEYS_SQL),
    (C.compare_column_pair, C.COLUMN_PAIR_SQL),
    (C.transform_filter, C.BATCH_ROWS_SQL),
    (C.transform_cast, C.IDENTIFIER_AS_LONG_SQL),
    (C.batch_load_audit, C.BATCH_AUDIT_SQL),
    (C.check_late_rows, C.LATE_ROWS_SQL),
    (C.check_stamp_order, C.STAMP_ORDER_SQL),
    (C.find_dominant_keys, C.DOMINANT_KEYS_SQL),
    (C.latest_contact_version, C.LATEST_VERSION_SQL),
    (C.check_uniqueness_latest_emails, C.SHARED_EMAILS_SQL),
    (C.build_contact_history, C.CONTACT_HISTORY_SQL),
    (C.remove_repeated_loads, C.WITHOUT_REPEATED_LOADS_SQL),
    (C.check_growing_raw, C.GROWTH_SQL),
    (streams.stream_repeated_deliveries, streams.REPEATED_DELIVERIES_SQL),
    (addresses.check_contact_postal_codes, addresses.WRONG_POSTAL_CODES_SQL),
    (results.results_status_changes, results.STATUS_CHANGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same_bag(job(spark, tables), sql_rows(tables, sql))
