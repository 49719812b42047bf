"""Lists with filters and free-text search, compared with SQL over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import aging, bookings, dashboard, lists, reports, suppliers
from ledgerline.sources.tables import read_books
from tests.oracle import assert_same


def _like(q, cols):
    return " OR ".join(f"contains(lower(coalesce({c}, '')), lower('{q}'))" for c in cols)


@pytest.mark.parametrize("q", ["50%_off", "LINE", "inv-", "zzz-none"])
def test_payables_list_search(spark, sf001, q):
    books = read_books(spark, sf001)
    df = lists.payables_list(books, kind="booking", q=q)
    sql = lists.PAYABLES_LIST_SQL.replace(
        "FROM pa WHERE kind = 'booking'",
        f"FROM pa WHERE kind = 'booking' AND ({_like(q, ['vendor_name', 'invoice_no', 'description', 'tour_code'])})")
    assert_same(df, sql, sf001, ordered=True)


def test_receivables_list_type_and_status(spark, sf001):
    books = read_books(spark, sf001)
    df = lists.receivables_list(books, invoice_type="client", status="open", q="a")
    sql = lists.RECEIVABLES_LIST_SQL.replace(
        "FROM ra ORDER BY",
        "FROM ra WHERE coalesce(invoice_type, 'client') = 'client' AND status = 'open' AND ("
        + _like("a", ["client_name", "invoice_no", "tour_code", "description"]) + ") ORDER BY")
    assert_same(df, sql, sf001, ordered=True)


def test_ops_for_one_category(spark, sf001):
    books = read_books(spark, sf001)
    assert_same(lists.ops_stats(books, category="utilities"),
                lists.OPS_STATS_SQL.replace("WHERE kind = 'operational'",
                                            "WHERE kind = 'operational' AND category = 'utilities'"), sf001)
    assert_same(lists.ops_list(books, category="salary", q="2"),
                lists.OPS_LIST_SQL.replace("WHERE kind = 'operational'",
                                           "WHERE kind = 'operational' AND category = 'salary' AND ("
                                           + _like("2", ["vendor_name", "invoice_no", "description"]) + ")"),
                sf001, ordered=True)


def test_supplier_search_modes(spark, sf001):
    books = read_books(spark, sf001)
    base = dashboard.VENDOR_SUMMARY_SQL
    for mode, cond in (("live", "upcoming_bookings > 0"), ("owed", "outstanding > 0")):
        df = suppliers.supplier_search(books, mode=mode, q="e")
        sql = (f"SELECT * FROM ({base}) WHERE {cond} AND ("
               + _like("e", ["name", "email", "phone", "contact_person", "city", "notes"]) + ")")
        assert_same(df, sql, sf001)


def test_bookings_by_kind_other_category(spark, sf001):
    books = read_books(spark, sf001)
    df = bookings.bookings_by_kind(books, category="airline", status="confirmed", q="1")
    sql = bookings.BOOKINGS_BY_KIND_SQL.replace("v.category = 'hotel'", "v.category = 'airline'").replace(
        "ORDER BY", "WHERE b.status = 'confirmed' AND ("
        + _like("1", ["b.reference", "b.description", "v.name", "b.notes"]) + ") ORDER BY")
    assert_same(df, sql, sf001, ordered=True)


def test_report_date_ranges(spark, sf001):
    books = read_books(spark, sf001)
    start, end = dt.date(2025, 1, 1), dt.date(2025, 6, 30)
    assert_same(reports.report_payables(books, start, end),
                reports.REPORT_PAYABLES_SQL + " WHERE invoice_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'",
                sf001)
    assert_same(reports.report_bookings(books, None, end),
                reports.REPORT_BOOKINGS_SQL + " WHERE b.service_date IS NULL OR b.service_date <= DATE '2025-06-30'",
                sf001)
    assert_same(reports.report_bookings(books, start, None),
                reports.REPORT_BOOKINGS_SQL + " WHERE b.service_date >= DATE '2025-01-01'", sf001)


def test_other_as_of_date(spark, sf001):
    books = read_books(spark, sf001)
    sql = aging.AGING_REPORT_SQL.replace("2026-07-01", "2025-03-15")
    assert_same(aging.aging_report(books, dt.date(2025, 3, 15)), sql, sf001)
