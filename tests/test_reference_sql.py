"""Every job that has reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from ledgerline.plans import JOBS
from ledgerline.plans.sql import available, reference_sql
from tests.compare import assert_same_multiset, duck, rows_of, sql_rows


@pytest.mark.parametrize("name", [n for n in available() if n in JOBS])
def test_job_matches_reference_sql(spark, sf001, name):
    got = rows_of(JOBS[name](spark, sf001))
    want = sql_rows(duck(sf001), reference_sql(name))
    assert_same_multiset(got, want)
