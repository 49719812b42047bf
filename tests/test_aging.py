from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline import jobs
from ledgerline.plans import aging
from ledgerline.sources.tables import SCHEMAS, books_from_frames
from tests.oracle import assert_same

CASES = [
    (jobs.payables_aging, aging.PAYABLES_AGING_SQL, False),
    (jobs.receivables_aging, aging.RECEIVABLES_AGING_SQL, False),
    (jobs.tour_margin, aging.TOUR_MARGIN_SQL, False),
    (jobs.aging_report, aging.AGING_REPORT_SQL, False),
    (jobs.oldest_outstanding, aging.OLDEST_OUTSTANDING_SQL, True),
    (jobs.margin_by_tour, aging.MARGIN_BY_TOUR_SQL, True),
    (jobs.margin_totals, aging.MARGIN_TOTALS_SQL, False),
    (jobs.outstanding_by_currency, aging.OUTSTANDING_BY_CURRENCY_SQL, False),
    (jobs.client_overdue_exposure, aging.CLIENT_OVERDUE_EXPOSURE_SQL, False),
    (jobs.tour_cost_breakdown, aging.TOUR_COST_BREAKDOWN_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), sql, sf001, ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_same(job(spark, odd_dir), sql, odd_dir, ordered)


def _payables(spark, rows):
    base = dict(invoice_no=None, tour_id=None, kind="booking", category="hotel", description=None,
                currency="PHP", invoice_date=dt.date(2026, 1, 1), notes=None, created_by=None,
                created_at=dt.datetime(2026, 1, 1), updated_at=dt.datetime(2026, 1, 1))
    full = [{**base, **r} for r in rows]
    cols = SCHEMAS["fin_payables"].fieldNames()
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], SCHEMAS["fin_payables"])


def test_bucket_boundaries(spark):
    as_of = dt.date(2026, 7, 1)
    rows = []
    for i, late in enumerate([-5, 0, 1, 30, 31, 60, 61, 90, 91]):
        rows.append(dict(id=f"b{i}", vendor_id="v1", amount=Decimal("10.00"),
                         due_date=as_of - dt.timedelta(days=late), paid_amount=Decimal("0.00"),
                         status="unpaid"))
    rows.append(dict(id="nodue", vendor_id="v1", amount=Decimal("5.00"), due_date=None,
                     paid_amount=Decimal("0.00"), status="unpaid"))
    rows.append(dict(id="paid_nodue", vendor_id="v1", amount=Decimal("5.00"), due_date=None,
                     paid_amount=Decimal("5.00"), status="paid"))
    rows.append(dict(id="void", vendor_id="v1", amount=Decimal("5.00"), due_date=None,
                     paid_amount=Decimal("0.00"), status="void"))
    rows.append(dict(id="unknown_vendor", vendor_id="zz", amount=Decimal("5.00"), due_date=None,
                     paid_amount=Decimal("0.00"), status="unpaid"))
    rows.append(dict(id="overpaid", vendor_id="v1", amount=Decimal("5.00"), due_date=as_of,
                     paid_amount=Decimal("7.50"), status="partial"))
    vendors = spark.createDataFrame(
        [("v1", "Hotel A", "hotel", None, None, 30, True, dt.datetime(2026, 1, 1), None, None, None,
          None, None, None)], SCHEMAS["fin_vendors"])
    tours = spark.createDataFrame([], SCHEMAS["fin_tours"])
    books = books_from_frames(spark, payables=_payables(spark, rows), vendors=vendors, tours=tours)
    got = {r.id: (r.aging_bucket, r.balance)
           for r in aging.payables_aging(books, as_of).collect()}
    assert got["b0"][0] == "current" and got["b1"][0] == "current"
    assert [got[f"b{i}"][0] for i in range(2, 9)] == ["1-30", "1-30", "31-60", "31-60", "61-90",
                                                       "61-90", "90+"]
    assert got["nodue"][0] == "undated"
    assert got["paid_nodue"][0] == "settled"
    assert "void" not in got and "unknown_vendor" not in got
    assert got["overpaid"] == ("current", Decimal("-2.50"))
    report = {(r.side, r.aging_bucket): (r.balance, r.row_count)
              for r in aging.aging_report(
                  books_from_frames(spark, payables=_payables(spark, rows), vendors=vendors,
                                    tours=tours, receivables=spark.createDataFrame([], SCHEMAS["fin_receivables"]),
                                    clients=spark.createDataFrame([], SCHEMAS["fin_clients"])), as_of).collect()}
    assert len(report) == 10
    assert report[("payables", "current")] == (Decimal("17.50"), 3)
    assert report[("receivables", "90+")] == (Decimal("0.00"), 0)


def test_plan_prunes_columns(spark, sf001):
    plan = jobs.aging_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    scans = [line for line in plan.splitlines() if "fin_payables" in line and "ReadSchema" in line]
    assert scans and all("description" not in line for line in scans)
