"""The reporting views by name, for users who write SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ledgerline.functions import columns as C
from ledgerline.plans import aging, dashboard
from ledgerline.sources.tables import Books

#: Each view with its report and the column that its total adds up.
VIEWS = {
    "v_payables_aging": (aging.payables_aging, "balance"),
    "v_receivables_aging": (aging.receivables_aging, "balance"),
    "v_tour_margin": (lambda books, as_of: aging.tour_margin(books), "margin"),
    "v_vendor_summary": (lambda books, as_of: dashboard.vendor_summary(books), "outstanding"),
    "v_dashboard_payables": (dashboard.dashboard_payables, "open_balance"),
    "v_dashboard_receivables": (lambda books, as_of: dashboard.dashboard_receivables(books), "open_balance"),
    "v_dashboard_counts": (lambda books, as_of: dashboard.dashboard_counts(books), None),
}


def register_views(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> None:
    """Make every view known to SQL in this session; a second call replaces them."""
    for name, (report, _) in VIEWS.items():
        report(books, as_of).createOrReplaceTempView(name)


def view_totals(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Register the views and return, as SQL gives them, the number of rows and the total of each."""
    register_views(books, as_of)
    return books.spark.sql("\nUNION ALL\n".join(
        f"SELECT '{name}' AS view_name, count(*) AS row_count, "
        + (f"CAST(coalesce(sum({column}), 0) AS DECIMAL(18,2)) AS total" if column else "CAST(NULL AS DECIMAL(18,2)) AS total")
        + f" FROM {name}" for name, (_, column) in VIEWS.items()))


VIEW_TOTALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count, "
    + (f"CAST(coalesce(sum({column}), 0) AS DECIMAL(18,2))" if column else "CAST(NULL AS DECIMAL(18,2))")
    + f" AS total FROM ({sql})"
    for (name, (_, column)), sql in zip(VIEWS.items(), (
        aging.PAYABLES_AGING_SQL, aging.RECEIVABLES_AGING_SQL, aging.TOUR_MARGIN_SQL, dashboard.VENDOR_SUMMARY_SQL,
        dashboard.DASHBOARD_PAYABLES_SQL, dashboard.DASHBOARD_RECEIVABLES_SQL, dashboard.DASHBOARD_COUNTS_SQL), strict=True))
