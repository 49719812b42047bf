"""Physical plans of the reports: JVM-side expressions and pruned scans."""

from __future__ import annotations

import inspect

import pytest

from ledgerline import jobs

REPORTS = sorted(name for name, fn in vars(jobs).items()
                 if callable(fn) and hasattr(fn, "__wrapped__")
                 and list(inspect.signature(fn, follow_wrapped=False).parameters)[:2] == ["spark", "data_dir"])


def test_reports_found():
    assert len(REPORTS) > 60


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, (name, marker)


def test_fact_scan_is_pruned(spark, sf0001):
    df = jobs.dashboard_payables(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "fin_payables" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line[line.index("ReadSchema"):]
        assert "description" not in schema and "notes" not in schema and "invoice_no" not in schema
        assert "PushedFilters: [" in line and "status" in line
