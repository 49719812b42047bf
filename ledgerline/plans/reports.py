"""Custom date-range reports of bills, invoices and bookings, and their CSV export.

Every report returns all of its rows; a preview is a ``limit`` taken by the
caller, never a cut made before the rows are counted or written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.plans import aging
from ledgerline.sinks.csv_report import with_header, write_csv
from ledgerline.sources.tables import Books

PREVIEW_ROWS = 200


def _in_range(column: str, start: dt.date | None, end: dt.date | None) -> F.Column:
    test = F.lit(True)
    if start is not None:
        test = test & (F.col(column) >= C.as_date(start))
    if end is not None:
        test = test & (F.col(column) <= C.as_date(end))
    return test


def report_payables(books: Books, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Live bills of known suppliers invoiced within the range, with the export columns."""
    p = aging.payables_aging(books, tours=False).filter(_in_range("invoice_date", start, end))
    return p.select("vendor_name", "category", "invoice_no", "invoice_date", "due_date", "amount",
                    "paid_amount", "balance", "status")


def report_receivables(books: Books, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Live invoices of known clients invoiced within the range, with the export columns."""
    r = aging.receivables_aging(books, tours=False).filter(_in_range("invoice_date", start, end))
    return r.select("client_name", "invoice_type", "invoice_no", "invoice_date", "due_date", "amount",
                    "received_amount", "balance", "status")


def report_bookings(books: Books, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Bookings by service date; a missing service date passes an upper bound only.

    Only active suppliers lend their name; others show ''.
    """
    b = books.bookings
    d = F.col("service_date")
    if start is not None:
        b = b.filter(d.isNotNull() & (d >= C.as_date(start)))
    if end is not None:
        b = b.filter(d.isNull() | (d <= C.as_date(end)))
    v = books.vendors.filter(F.col("active")).select(F.col("id").alias("_vid"), F.col("name").alias("_vname"))
    j = b.join(v, b["vendor_id"] == v["_vid"], "left")
    return j.select(F.coalesce(F.col("_vname"), F.lit("")).alias("supplier"), "reference", "description",
                    "service_date", "pax", "status", "currency", "amount")


REPORTS = {"payables": report_payables, "receivables": report_receivables, "bookings": report_bookings}


def custom_report(books: Books, source: str = "payables", start: dt.date | None = None,
                  end: dt.date | None = None) -> DataFrame:
    if source not in REPORTS:
        raise ValueError(f"unknown report source {source!r}")
    return REPORTS[source](books, start, end)


def export_report_lines(books: Books, source: str = "payables", start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """The export file as rows: the bare header line, then one quoted line per report row."""
    return with_header(custom_report(books, source, start, end))


def export_report_csv(books: Books, folder: str, source: str = "payables", start: dt.date | None = None,
                      end: dt.date | None = None) -> str:
    """Write the whole report as ``folder/<source>-report.csv``; returns the file path."""
    return write_csv(custom_report(books, source, start, end), folder, f"{source}-report.csv")


REPORT_PAYABLES_SQL = f"""
WITH pa AS ({aging.PAYABLES_AGING_SQL})
SELECT vendor_name, category, invoice_no, invoice_date, due_date, amount, paid_amount, balance, status FROM pa
"""

REPORT_RECEIVABLES_SQL = f"""
WITH ra AS ({aging.RECEIVABLES_AGING_SQL})
SELECT client_name, invoice_type, invoice_no, invoice_date, due_date, amount, received_amount, balance, status FROM ra
"""

REPORT_BOOKINGS_SQL = """
SELECT coalesce(v.name, '') AS supplier, b.reference, b.description, b.service_date, b.pax, b.status,
       b.currency, b.amount
FROM fin_bookings b LEFT JOIN fin_vendors v ON v.id = b.vendor_id AND v.active
"""


def page(df: DataFrame, start: int, rows: int) -> DataFrame:
    """Rows ``start`` .. ``start + rows - 1`` of an ordered report (a display page)."""
    return df.offset(start).limit(rows)


def preview(df: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first rows of a report for display; the report itself stays whole."""
    return df.limit(rows)


def _csv_value_sql(column: str, kind: str) -> str:
    if kind == "decimal":
        text = f"regexp_replace(regexp_replace(CAST({column} AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"
    elif kind == "date":
        text = f"strftime({column}, '%Y-%m-%d')"
    else:
        text = f"CAST({column} AS VARCHAR)"
    return f"'\"' || replace(coalesce({text}, ''), '\"', '\"\"') || '\"'"


_PAYABLES_EXPORT = [("vendor_name", "text"), ("category", "text"), ("invoice_no", "text"), ("invoice_date", "date"),
                    ("due_date", "date"), ("amount", "decimal"), ("paid_amount", "decimal"),
                    ("balance", "decimal"), ("status", "text")]

EXPORT_REPORT_CSV_SQL = (
    f"SELECT '{','.join(c for c, _ in _PAYABLES_EXPORT)}' AS line\nUNION ALL\n"
    f"SELECT {' || \',\' || '.join(_csv_value_sql(c, k) for c, k in _PAYABLES_EXPORT)}\n"
    f"FROM ({REPORT_PAYABLES_SQL})")
