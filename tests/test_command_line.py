"""Jobs started from the shell, with parameters."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerline.__main__ import job_arguments, main
from ledgerline.plans import JOBS
from ledgerline.sources.tables import SalesTables


def test_report_runs_with_filters(spark, sf0001, scratch):
    out = os.path.join(scratch, "report")
    main(["run", "quotation_follow_up", sf0001, "--set", "from_date=2025-01-01", "--set", "item_group=Cabling", "--set", "warehouse=", "--out", out])
    got = spark.read.parquet(out)
    t = SalesTables(spark, sf0001)
    names = t.quotation.where("transaction_date >= '2025-01-01'").selectExpr("name as parent")
    assert got.count() == t.quotation_item.where("item_group = 'Cabling'").join(names, "parent").count() > 0
    assert {r.item_group for r in got.collect()} == {"Cabling"}


def test_values_take_the_type_of_the_parameter():
    assert job_arguments(JOBS["document_list"], ["docstatus=0", "company=A=B"]) == {"docstatus": 0, "company": "A=B"}
    assert job_arguments(JOBS["quotation_aging"], ["as_of=2026-01-31"]) == {"as_of": dt.date(2026, 1, 31)}
    assert job_arguments(JOBS["document_list"], []) == {}


@pytest.mark.parametrize("setting", ["item_group=Cabling", "company", "as_of=today"])
def test_unknown_parameters_and_bad_values_end_with_a_message(setting, capsys):
    with pytest.raises(SystemExit):
        main(["run", "quotation_aging", "nowhere", "--set", setting])
    assert "error" in capsys.readouterr().err
