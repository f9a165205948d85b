"""The reference-SQL comparison again, on the small tables full of odd rows."""

from __future__ import annotations

import os

import pytest

from ledgerline.plans import JOBS
from ledgerline.plans.sql import available, reference_sql
from tests.compare import assert_same_multiset, duck, rows_of, sql_rows
from tests.conftest import data_root


@pytest.mark.parametrize("name", [n for n in available() if n in JOBS])
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    odd = os.path.join(data_root(), "odd")
    got = rows_of(JOBS[name](spark, odd))
    want = sql_rows(duck(odd), reference_sql(name))
    assert_same_multiset(got, want)
