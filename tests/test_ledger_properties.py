"""Properties of applying payments, checked on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.plans import ledger
from ledgerline.sources.tables import SCHEMAS, read_books

T0 = dt.datetime(2026, 1, 1)
money = st.decimals(min_value=Decimal("-5"), max_value=Decimal("50"), places=2)


def _ledgers(spark, bills):
    pay = spark.createDataFrame(
        [(f"p{i}", None, "v", None, "booking", "hotel", None, amt, "PHP", dt.date(2026, 1, 1), None, paid, status,
          None, None, T0, T0) for i, (amt, paid, status) in enumerate(bills)], SCHEMAS["fin_payables"])
    rec = spark.createDataFrame(
        [(f"r{i}", None, "c", None, None, amt, "PHP", dt.date(2026, 1, 1), None, paid, st_, None, None, T0, T0, None)
         for i, (amt, paid, st_) in enumerate([(Decimal("20.00"), Decimal("0.00"), "open"),
                                                 (Decimal("5.00"), Decimal("5.00"), "written_off")])],
        SCHEMAS["fin_receivables"])
    return pay, rec


def _log(spark, rows):
    return spark.createDataFrame(
        [(f"x{i}", p, r, d, amt, None, None, dt.date(2026, 2, 1), None, T0) for i, (p, r, d, amt) in enumerate(rows)],
        SCHEMAS["fin_payments"])


bill = st.tuples(st.decimals(min_value=Decimal("1"), max_value=Decimal("40"), places=2),
                 st.sampled_from([Decimal("0.00"), Decimal("3.00")]),
                 st.sampled_from(["unpaid", "partial", "paid", "void"]))
payment = st.tuples(st.sampled_from(["p0", "p1", "p2", "zz", None]), st.sampled_from(["r0", "r1", None]),
                    st.sampled_from(["out", "in"]), money)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(bills=st.lists(bill, min_size=3, max_size=3), pays=st.lists(payment, min_size=0, max_size=12),
       cut=st.integers(min_value=0, max_value=12))
def test_split_application_equals_whole(spark, bills, pays, cut):
    pay, rec = _ledgers(spark, bills)
    log = _log(spark, pays)
    whole = {(r.side, r.id): (r.paid, r.status) for r in ledger.apply_payments(pay, rec, log).collect()}
    first = log.filter(f"cast(substr(id, 2) as int) < {cut}")
    second = log.filter(f"cast(substr(id, 2) as int) >= {cut}")
    a1 = ledger.apply_payments(pay, rec, first)
    pay1 = ledger.updated_ledger(pay, a1, "payable", "paid_amount", T0)
    rec1 = ledger.updated_ledger(rec, a1, "receivable", "received_amount", T0)
    split = {(r.side, r.id): (r.paid, r.status) for r in ledger.apply_payments(pay1, rec1, second).collect()}
    assert split == whole


def test_rerun_writes_same_tables(spark, sf0001, tmp_path):
    books = read_books(spark, sf0001)
    a = ledger.run_apply_payments(books, str(tmp_path / "a"), "one")
    b = ledger.run_apply_payments(books, str(tmp_path / "b"), "one")
    for table in ("fin_payables", "fin_receivables", "applied", "quarantine"):
        left = spark.read.parquet(a[table])
        right = spark.read.parquet(b[table])
        assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
    changed = spark.read.parquet(a["fin_payables"]).join(books.payables, ["id", "updated_at"], "left_anti")
    assert changed.count() > 0
