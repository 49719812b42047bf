"""Single rules on rows built here, where a comparison of whole tables would not show a fault."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.functions import columns as C
from ledgerline.operators.components import linked_components
from ledgerline.plans import bookings, documents, ledger, lists
from ledgerline.sources.tables import SCHEMAS, books_from_frames

T0 = dt.datetime(2026, 1, 1)
DAY = dt.date


def table(spark, name: str, *rows: dict):
    """Rows of a table from the columns that matter; the others are null."""
    schema = SCHEMAS[name]
    loose = type(schema)([type(f)(f.name, f.dataType, True) for f in schema.fields])
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], loose)


def test_percentages_are_rounded_once(spark):
    rows = [(Decimal("12.34"), Decimal("99.92"), 12.3), (Decimal("1234999999.99"), Decimal("10000000000.00"), 12.3),
            (Decimal("0.05"), Decimal("100.00"), 0.1), (Decimal("-0.05"), Decimal("100.00"), -0.1),
            (Decimal("5.00"), Decimal("0.00"), None), (Decimal("0.00"), Decimal("3.00"), 0.0), (None, Decimal("1.00"), None)]
    df = spark.createDataFrame(rows, "num decimal(14,2), den decimal(14,2), want double")
    assert [r.got for r in df.select(C.ratio_pct_1("num", "den").alias("got")).collect()] == [r[2] for r in rows]


def test_a_contract_that_ends_before_it_begins_covers_nothing(spark):
    save = lambda i, a, b: {"id": i, "vendor_id": "v", "valid_from": a, "valid_to": b, "updated_at": T0}
    saves = table(spark, "fin_rate_saves", save("k1", DAY(2026, 1, 1), DAY(2026, 12, 31)),
                  save("k2", DAY(2026, 5, 10), DAY(2026, 5, 1)))
    booked = table(spark, "fin_bookings",
                   {"id": "b1", "vendor_id": "v", "status": "confirmed", "service_date": DAY(2026, 5, 5)},
                   {"id": "b2", "vendor_id": "v", "status": "confirmed", "service_date": DAY(2027, 5, 5)})
    found = bookings.bookings_without_valid_rate(books_from_frames(spark, bookings=booked, rate_saves=saves)).collect()
    assert [(r.id, r.vendor_contracts) for r in found] == [("b2", 2)]


def test_a_category_typed_for_a_later_file_holds_for_the_batch(spark):
    upload = lambda i, typed: {"batch_id": "u", "file_index": i, "file_name": f"notes {i}.txt", "category_input": typed,
                               "uploaded_by": "p", "size_bytes": 10, "uploaded_at": T0}
    books = books_from_frames(spark, uploads=table(spark, "fin_uploads", upload(0, None), upload(1, "budget")),
                              profiles=table(spark, "fin_profiles", {"id": "p", "role": "manager", "active": True}))
    rows, refused = documents.register_documents(books)
    assert [r.category for r in rows.collect()] == ["budget", "budget"] and refused.count() == 0


def test_equal_inserts_get_different_ids(spark):
    fields = ("id", *ledger.VENDOR_FORM_FIELDS, "terms_text", "active_text")
    edit = (None, "New Guide", "guide", *[None] * 6, "5", "true", T0)
    changes = spark.createDataFrame([edit, edit], ", ".join(f"{f} string" for f in fields) + ", edited_at timestamp")
    once, _ = ledger.upsert_vendors(books_from_frames(spark, vendors=table(spark, "fin_vendors")), changes, T0)
    once = once.checkpoint()
    twice, _ = ledger.upsert_vendors(books_from_frames(spark, vendors=once), changes, T0)
    ids = [r.id for r in twice.collect()]
    assert len(ids) == len(set(ids)) == 4


def test_descending_chain_is_one_component(spark):
    n = 300
    order = [0, *range(n - 1, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "a bigint, b bigint")
    assert {tuple(r) for r in linked_components(edges).collect()} == {(i, 0) for i in range(n)}


def test_totals_follow_the_search_text(spark):
    bill = lambda i, amount, text: {"id": i, "vendor_id": "v", "kind": "booking", "category": "hotel", "status": "unpaid",
                                    "amount": Decimal(amount), "paid_amount": Decimal("1.00"), "description": text}
    books = books_from_frames(spark, vendors=table(spark, "fin_vendors", {"id": "v", "name": "Inn", "active": True}),
                              tours=table(spark, "fin_tours"),
                              payables=table(spark, "fin_payables", bill("a", "10.00", "50% deposit"),
                                             bill("b", "20.00", "rest of 500"), bill("c", "0.50", "DEPOSIT 50%")))
    assert [tuple(r) for r in lists.payables_list_totals(books, q="50%").collect()] == [(2, Decimal("8.50"))]
    assert [tuple(r) for r in lists.payables_list_totals(books, q="none").collect()] == [(0, Decimal("0.00"))]
