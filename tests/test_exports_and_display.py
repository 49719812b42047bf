"""CSV export round trip and the text renderings of display rows."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions import codes
from ledgerline.plans import documents, lists, reports, suppliers
from ledgerline.sinks import csv_report
from ledgerline.sinks.csv_report import with_header
from ledgerline.sources.tables import SCHEMAS, books_from_frames, read_books


def _plain(v):
    if v is None:
        return ""
    if isinstance(v, Decimal):
        s = format(v, "f")
        if "." in s:
            s = s.rstrip("0").rstrip(".")
        return s
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def test_export_round_trip(spark, sf001, tmp_path):
    books = read_books(spark, sf001)
    for source in ("payables", "receivables", "bookings"):
        report = reports.custom_report(books, source)
        path = reports.export_report_csv(books, str(tmp_path), source)
        assert path.endswith(f"{source}-report.csv")
        raw = open(path, encoding="utf-8").read()
        assert not raw.endswith("\n")
        header, *lines = raw.split("\n")
        assert header == ",".join(report.columns)
        parsed = list(csv.reader(io.StringIO("\n".join(lines))))
        assert all(line.startswith('"') and line.endswith('"') for line in lines)
        expected = sorted(tuple(_plain(v) for v in r) for r in report.collect())
        assert sorted(tuple(r) for r in parsed) == expected


def test_export_quotes_and_nulls(spark):
    df = spark.createDataFrame([('say "hi"', None, Decimal("1200.00"), dt.date(2026, 8, 4)),
                                ("a,b", "x", Decimal("-3.05"), None)],
                               "a string, b string, c decimal(14,2), d date")
    lines = [r.line for r in with_header(df).collect()]
    assert lines[0] == "a,b,c,d"
    assert '"say ""hi""","","1200","2026-08-04"' in lines
    assert '"a,b","x","-3.05",""' in lines


def test_display_rows_text(spark, sf001):
    books = read_books(spark, sf001)
    rows = lists.ledger_display_rows(books).collect()
    bills = {r.id: r for r in books.payables.collect()}
    for r in rows[:500]:
        b = bills[r.id]
        assert r.amount_text == f"{b.amount:,.2f}"
        assert r.balance_text == f"{b.amount - b.paid_amount:,.2f}"
        due = b.due_date
        assert r.due_text == (f"{due:%b} {due.day}, {due.year}" if due else "—")
        assert r.category_label == codes.PAYABLE_CATEGORY_LABELS.get(b.category, b.category)
        assert r.reference == (b.invoice_no if b.invoice_no else "—")


def test_megabytes_round_half_up(spark):
    d = spark.createDataFrame([("a", 131072), ("b", 0), ("c", None), ("d", 398458), ("e", 1048576 * 3)],
                              "id string, size_bytes long")
    books = books_from_frames(spark, documents=d.select(
        "id", F.lit("t").alias("title"), F.lit("budget").alias("category"), F.lit("internal").alias("sensitivity"),
        F.lit(None).cast("string").alias("period"), "size_bytes",
        F.lit(dt.datetime(2026, 8, 4, 23, 30)).alias("created_at")))
    got = {r.id: r.size_text for r in documents.document_display_rows(books).collect()}
    assert got == {"a": "0.13 MB", "b": "—", "c": "—", "d": "0.38 MB", "e": "3.00 MB"}


def test_supplier_rates_text(spark):
    saves = spark.createDataFrame([
        ("r1", "v1", "Rate", "group_fare", dt.date(2026, 8, 4), None, "EUR", None, None, None, None, None, None,
         dt.datetime(2026, 1, 1)),
        ("r2", "v1", "Rate", "ad_hoc", None, dt.date(2026, 1, 2), "EUR", None, None, None, "internal/x", "x", 5,
         dt.datetime(2026, 1, 1)),
        ("r3", "v1", "Rate", "promo", None, None, "EUR", None, None, None, None, None, None,
         dt.datetime(2026, 1, 1))], SCHEMAS["fin_rate_saves"])
    rows = {r.id: r for r in suppliers.supplier_rates(books_from_frames(spark, rate_saves=saves),
                                                        dt.date(2026, 7, 1)).collect()}
    assert rows["r1"].validity == "Aug 4, 2026 → open" and not rows["r1"].expired
    assert rows["r1"].rate_type_text == "group fare"
    assert rows["r2"].validity == "— → Jan 2, 2026" and rows["r2"].expired and rows["r2"].has_file
    assert rows["r2"].rate_type_text == "ad hoc"
    assert rows["r3"].validity == "—"


def test_a_folder_of_files_holds_the_same_report(spark, sf001, tmp_path, monkeypatch):
    """Stores without writes at an offset get one file per task."""
    report = reports.custom_report(read_books(spark, sf001), "receivables").repartition(5).checkpoint()
    whole = open(csv_report.write_csv(report, str(tmp_path), "a.csv"), encoding="utf-8").read()
    monkeypatch.setattr(csv_report, "_local_path", lambda *args: None)
    folder = csv_report.write_csv(report, str(tmp_path), "b.csv")
    files = sorted(name for name in os.listdir(folder) if name.startswith("part-"))
    parts = [open(os.path.join(folder, name), encoding="utf-8").read() for name in files]
    assert len(parts) > 3 and "".join(parts) == whole + "\n"
    assert not [name for name in os.listdir(tmp_path) if name.endswith(".part")]


def test_empty_report_is_header_only(spark, tmp_path):
    df = spark.createDataFrame([], "a string, b decimal(14,2)")
    path = csv_report.write_csv(df, str(tmp_path), "empty.csv")
    assert open(path, encoding="utf-8").read() == "a,b"
