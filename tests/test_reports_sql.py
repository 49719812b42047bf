"""Reports compared row for row with independent SQL over the same tables."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans import bookings, dashboard, lists, payments, suppliers
from tests.oracle import assert_same

CASES = [
    (jobs.vendor_summary, dashboard.VENDOR_SUMMARY_SQL, False),
    (jobs.dashboard_payables, dashboard.DASHBOARD_PAYABLES_SQL, False),
    (jobs.dashboard_receivables, dashboard.DASHBOARD_RECEIVABLES_SQL, False),
    (jobs.dashboard_counts, dashboard.DASHBOARD_COUNTS_SQL, False),
    (jobs.live_bookings_by_category, dashboard.LIVE_BOOKINGS_BY_CATEGORY_SQL, False),
    (jobs.dashboard_figures, dashboard.DASHBOARD_FIGURES_SQL, False),
    (jobs.payables_list, lists.PAYABLES_LIST_SQL, True),
    (jobs.receivables_list, lists.RECEIVABLES_LIST_SQL, True),
    (jobs.payables_list_totals, lists.PAYABLES_LIST_TOTALS_SQL, False),
    (jobs.receivables_list_totals, lists.RECEIVABLES_LIST_TOTALS_SQL, False),
    (jobs.ops_stats, lists.OPS_STATS_SQL, False),
    (jobs.ops_list, lists.OPS_LIST_SQL, True),
    (jobs.payment_schedule_totals, lists.PAYMENT_SCHEDULE_TOTALS_SQL, False),
    (jobs.payment_schedule, lists.PAYMENT_SCHEDULE_SQL, True),
    (jobs.collections_stats, lists.COLLECTIONS_STATS_SQL, False),
    (jobs.collections_open, lists.COLLECTIONS_OPEN_SQL, True),
    (jobs.payments_stats, payments.PAYMENTS_STATS_SQL, False),
    (jobs.payments_list, payments.PAYMENTS_LIST_SQL, True),
    (jobs.payment_ledger_recent, payments.PAYMENT_LEDGER_RECENT_SQL, True),
    (jobs.cash_flow_by_month, payments.CASH_FLOW_BY_MONTH_SQL, False),
    (jobs.vendor_on_time_rate, payments.VENDOR_ON_TIME_RATE_SQL, False),
    (jobs.cash_forecast_by_week, lists.CASH_FORECAST_BY_WEEK_SQL, False),
    (jobs.collections_by_client_month, payments.COLLECTIONS_BY_CLIENT_MONTH_SQL, False),
    (jobs.supplier_stats, suppliers.SUPPLIER_STATS_SQL, False),
    (jobs.supplier_facets, suppliers.SUPPLIER_FACETS_SQL, False),
    (jobs.supplier_live_bookings, suppliers.SUPPLIER_LIVE_BOOKINGS_SQL, False),
    (jobs.supplier_bookings, suppliers.SUPPLIER_BOOKINGS_SQL, False),
    (jobs.supplier_detail, suppliers.SUPPLIER_DETAIL_SQL, False),
    (jobs.rate_contracts, suppliers.RATE_CONTRACTS_SQL, False),
    (jobs.top_vendors_by_spend, suppliers.TOP_VENDORS_BY_SPEND_SQL, True),
    (jobs.po_stats, suppliers.PO_STATS_SQL, False),
    (jobs.po_list, suppliers.PO_LIST_SQL, True),
    (jobs.po_vs_billed, suppliers.PO_VS_BILLED_SQL, False),
    (jobs.duplicate_bill_candidates, suppliers.DUPLICATE_BILL_CANDIDATES_SQL, False),
    (jobs.bookings_by_kind, bookings.BOOKINGS_BY_KIND_SQL, True),
    (jobs.bookings_kind_stats, bookings.BOOKINGS_KIND_STATS_SQL, False),
    (jobs.bookings_overview_stats, bookings.BOOKINGS_OVERVIEW_STATS_SQL, False),
    (jobs.bookings_by_category, bookings.BOOKINGS_BY_CATEGORY_SQL, True),
    (jobs.bookings_all, bookings.BOOKINGS_ALL_SQL, True),
    (jobs.unbilled_bookings, bookings.UNBILLED_BOOKINGS_SQL, False),
    (jobs.bookings_without_valid_rate, bookings.BOOKINGS_WITHOUT_VALID_RATE_SQL, False),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), sql, sf001, ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_same(job(spark, odd_dir), sql, odd_dir, ordered)
