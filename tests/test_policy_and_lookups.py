"""Row policies for every table, lookup lists, and small formatters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.plans import policy
from ledgerline.sources import lookups
from ledgerline.sources.tables import SCHEMAS, read_books


def _books(spark, sf001):
    books = read_books(spark, sf001)
    # made-up principals for the test
    rows = [("admin1", "Ana", "admin", True), ("mgr1", "Di", "manager", True), ("clerk1", "Cy", "clerk", True),
            ("viewer1", "Vi", "viewer", True), ("off1", "Ben", "manager", False)]
    books.frames["fin_profiles"] = spark.createDataFrame([(*r, dt.datetime(2026, 1, 1)) for r in rows],
                                                         SCHEMAS["fin_profiles"])
    return books


def test_read_policy(spark, sf001):
    books = _books(spark, sf001)
    n = books.payables.count()
    assert policy.read_policy(books, "fin_payables", "viewer1").count() == n
    assert policy.read_policy(books, "fin_payables", "off1").count() == 0
    assert policy.read_policy(books, "fin_profiles", "clerk1").count() == 1
    assert policy.read_policy(books, "fin_profiles", "admin1").count() == 5
    docs = books.documents
    restricted = docs.filter(F.col("sensitivity") == "restricted").count()
    internal = docs.filter(F.col("sensitivity") == "internal").count()
    assert policy.read_policy(books, "fin_documents", "clerk1").count() == internal
    assert policy.read_policy(books, "fin_documents", "mgr1").count() == internal + restricted


@pytest.mark.parametrize("who,table,action,expect", [
    ("clerk1", "fin_payables", "insert", True), ("clerk1", "fin_payables", "delete", False),
    ("mgr1", "fin_payables", "delete", True), ("viewer1", "fin_bookings", "update", False),
    ("admin1", "fin_payments", "update", False), ("clerk1", "fin_payments", "insert", True),
    ("clerk1", "fin_documents", "insert", False), ("mgr1", "fin_documents", "delete", True),
    ("off1", "fin_vendors", "insert", False), ("nobody", "fin_vendors", "insert", False),
])
def test_write_policy_split_is_whole(spark, sf001, who, table, action, expect):
    books = _books(spark, sf001)
    batch = books.purchase_orders.select("id").limit(50)
    allowed, denied = policy.write_policy(books, table, action, who, batch)
    a, d = allowed.count(), denied.count()
    assert a + d == 50 and (a == 50 if expect else d == 50)


def test_lookups(spark, sf001):
    books = _books(spark, sf001)
    names = [r.name for r in lookups.active_vendors(books).collect()]
    assert names == sorted(names)
    tours = [r.start_date for r in lookups.tours_latest_first(books).collect()]
    dated = [d for d in tours if d is not None]
    assert tours[: len(tours) - len(dated)] == [None] * (len(tours) - len(dated))
    assert dated == sorted(dated, reverse=True)
    assert lookups.profile(books, "clerk1").collect()[0].role == "clerk"
    with pytest.raises(LookupError):
        lookups.profile(books, "nobody")
    out = lookups.payments_of_direction(books, "in")
    assert out.filter(F.col("direction") != "in").count() == 0


def test_formatters(spark):
    df = spark.createDataFrame([("DG-1", "Alps", 12.345, "manifest"), ("DG-2", "Sea", None, "budget")],
                               "code string, title string, pct double, category string")
    rows = df.select(C.tour_label("code", "title").alias("t"), C.pct_text("pct").alias("p"),
                     C.sensitivity_of("category").alias("s")).collect()
    assert [r.t for r in rows] == ["DG-1 — Alps", "DG-2 — Sea"]
    assert [r.p for r in rows] == ["12.3%", "—"]
    assert [r.s for r in rows] == ["restricted", "internal"]
    assert C.with_headings(spark.createDataFrame([(1,)], "paid_amount int")).columns == ["paid amount"]
