"""Document registration rules, visibility, and the two learned models."""

from __future__ import annotations

import datetime as dt
import os

import pytest


from ledgerline.plans import documents, models
from ledgerline.sources.tables import SCHEMAS, books_from_frames, read_books
from tests.conftest import data_root
from tests.oracle import duck


def _profiles(spark):
    # made-up principals for the test
    rows = [("admin1", "Ana", "admin", True), ("mgr_off", "Ben", "manager", False),
            ("clerk1", "Cy", "clerk", True), ("mgr1", "Di", "manager", True)]
    return spark.createDataFrame([(*r, dt.datetime(2026, 1, 1)) for r in rows], SCHEMAS["fin_profiles"])


def _uploads(spark):
    t = dt.datetime(2026, 8, 4, 10, 0)
    rows = [
        ("b1", 0, "PAX_hotel list.xlsx", "", 1000, None, None, None, None, None, "mgr1", t),
        ("b1", 1, "Rooms (v2) é.pdf", "application/pdf", 60_000_000, None, None, None, None, None, "mgr1", t),
        ("b1", 2, "budget.xlsx", "x", 10, None, None, None, None, None, "mgr1", t),
        ("b2", 0, "business_plan.docx", "x", 10, "Plan", None, None, None, None, "clerk1", t),
        ("b3", 0, "Hotel Rates.pdf", "x", 10, None, None, None, None, None, "admin1", t),
        ("b4", 0, "notes.txt", "x", 10, "Trip", "airline", None, None, None, "admin1", t),
        ("b4", 1, "more.txt", "x", 10, "Trip", "airline", None, None, None, "admin1", t),
        ("b5", 0, "x.csv", "x", 10, None, None, None, None, None, "mgr_off", t),
    ]
    return spark.createDataFrame(rows, SCHEMAS["fin_uploads"])


def test_register_documents_rules(spark):
    books = books_from_frames(spark, uploads=_uploads(spark), profiles=_profiles(spark))
    rows, refused = documents.register_documents(books)
    got = {(r.batch_id, r.file_index): r for r in rows.collect()}
    why = {(r.batch_id, r.file_index): r.reason for r in refused.collect()}
    assert why == {("b1", 1): "too_large", ("b2", 0): "not_manager", ("b5", 0): "not_manager"}
    b10 = got[("b1", 0)]
    assert b10.category == "manifest" and b10.sensitivity == "restricted"
    assert got[("b1", 2)].category == "manifest"  # the first file's guess applies to the batch
    assert b10.title == "3 files — PAX_hotel list.xlsx"
    assert b10.mime_type is None
    assert b10.storage_path.startswith("restricted/") and b10.storage_path.endswith("_PAX_hotel_list.xlsx")
    assert got[("b3", 0)].title == "Hotel Rates" and got[("b3", 0)].category == "hotel_rates"
    assert got[("b4", 0)].category == "airline" and got[("b4", 1)].title == "Trip — more.txt"
    paths = [r.storage_path for r in got.values()]
    ids = [r.id for r in got.values()]
    assert len(set(paths)) == len(paths) and len(set(ids)) == len(ids)
    again = {(r.batch_id, r.file_index): r.id for r in documents.register_documents(books)[0].collect()}
    assert again == {k: v.id for k, v in got.items()}


def test_policy_split_is_whole(spark, sf001):
    books = read_books(spark, sf001)
    split = documents.policy_write_uploads(books)
    allowed = split.filter("allowed").count()
    denied = split.filter("NOT allowed").count()
    assert allowed + denied == books.uploads.count() == split.count()


def test_document_list_for_each_role(spark):
    docs = spark.createDataFrame(
        [("d1", "A", "budget", "internal", None, None, None, "internal/a", "a", None, None, None, dt.datetime(2026, 1, 1)),
         ("d2", "B", "manifest", "restricted", None, None, None, "restricted/b", "b", None, None, None, dt.datetime(2026, 1, 2)),
         ("d3", "C", "other", "secret", None, None, None, "secret/c", "c", None, None, None, dt.datetime(2026, 1, 3))],
        SCHEMAS["fin_documents"])
    books = books_from_frames(spark, documents=docs, profiles=_profiles(spark))
    seen = {p: [r.id for r in documents.document_list(books, p).collect()]
            for p in ("admin1", "mgr_off", "clerk1", "mgr1", "nobody")}
    assert seen == {"admin1": ["d2", "d1"], "mgr_off": [], "clerk1": ["d1"], "mgr1": ["d2", "d1"], "nobody": []}
    kept, removed = documents.delete_documents(books, "clerk1", ["d1"])
    assert kept.count() == 3 and removed.count() == 0
    kept, removed = documents.delete_documents(books, "mgr1", ["d1", "zz"])
    assert sorted(r.id for r in kept.collect()) == ["d2", "d3"]
    assert [r.storage_path for r in removed.collect()] == ["internal/a"]


def test_document_model_holdout_accuracy(spark, sf001):
    books = read_books(spark, sf001)
    model = models.train_document_model(books)
    acc = models.document_holdout_accuracy(books, model).collect()[0]
    assert acc.documents > 0 and acc.accuracy >= 0.8
    pred = models.document_category_model(books, model)
    rows = pred.collect()
    assert len(rows) == books.uploads.count()
    assert all(0.0 <= r.confidence <= 1.0 for r in rows)
    assert {r.predicted for r in rows} <= set(models.codes.DOCUMENT_CATEGORIES)
    again = {(r.batch_id, r.file_index): r.predicted for r in models.document_category_model(books, model).collect()}
    assert again == {(r.batch_id, r.file_index): r.predicted for r in rows}


def test_late_payment_risk_scores(spark, sf001):
    books = read_books(spark, sf001)
    scores, quality = models.late_payment_risk_model(books)
    rows = scores.collect()
    assert rows and all(0.0 <= r.late_probability <= 1.0 for r in rows)
    assert {r.risk_band for r in rows} <= {"low", "medium", "high"}
    assert all((r.late_probability, r.risk_band) == (1.0, "high") for r in rows if r.overdue)
    assert 0.0 <= quality.collect()[0].holdout_auc <= 1.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_reports_within_bounds(spark, folder):
    from ledgerline.plans import payments

    sf001 = os.path.join(data_root(), folder)
    books = read_books(spark, sf001)
    got = {(r.month, r.flow): r for r in payments.approx_payees_per_month(books).collect()}
    _, exact = duck(payments.EXACT_PAYEES_PER_MONTH_SQL, sf001)
    assert len(got) == len(exact)
    for month, flow, n, parties in exact:
        g = got[(month, flow)]
        assert g.payments == n
        assert abs(g.parties - parties) <= 0.05 * parties
    _, delays = duck(payments.EXACT_DELAYS_SQL, sf001)
    by_cat = {}
    for cat, d in delays:
        by_cat.setdefault(cat, []).append(d)
    q = {r.category: r for r in payments.payment_delay_quantiles(books).collect()}
    assert set(q) == set(by_cat)
    import math
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert q[cat].payments == n
        for quantile, got_v in ((0.5, q[cat].p50_days), (0.9, q[cat].p90_days)):
            target = math.ceil(quantile * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got_v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_batch_file_lists(spark):
    books = books_from_frames(spark, uploads=_uploads(spark))
    got = {r.batch_id: (r.files_text, r.files) for r in documents.batch_file_lists(books).collect()}
    assert got["b1"] == ("PAX_hotel list.xlsx (0.00 MB), Rooms (v2) é.pdf (57.22 MB), budget.xlsx (0.00 MB)", 3)
    assert got["b4"][1] == 2
