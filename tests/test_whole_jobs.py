"""Jobs that change or publish tables: what they leave behind, and what a second run does."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import anomalies, close, documents, history, ledger, merges, pages, payment_run, payments, policy, store, views
from ledgerline.sinks import releases
from ledgerline.sources.tables import FEED_SCHEMAS, SCHEMAS, books_from_frames, read_books

T0 = dt.datetime(2026, 1, 1)


def table(spark, name: str, *rows: dict):
    """Rows of a table from the columns that matter; the others are null."""
    fields = (SCHEMAS | FEED_SCHEMAS)[name].fields
    text = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], text)


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_stopped_close_leaves_the_old_tables_and_a_rerun_gives_the_same(spark, sf0001, tmp_path, monkeypatch):
    books, root = read_books(spark, sf0001), str(tmp_path)
    close.daily_close(books, root, "first").collect()
    number, parts = releases.released(spark, root)
    assert number == 0 and {p.table for p in parts} >= {"fin_payables", "fin_receivables", "payables_aging", "receivables_aging",
                                                        "tour_margin", "quarantine"}

    def stop(*args):
        raise RuntimeError("power cut")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(close.aging, "tour_margin", stop)
        close.daily_close(books, root, "second")
    assert releases.released(spark, root) == (number, parts)
    close.daily_close(books, root, "third").collect()
    later, new = releases.released(spark, root)
    assert later == 1
    paths = {p.table: p.path for p in new}
    for part in parts:
        assert part.path != paths[part.table] and same(spark.read.parquet(part.path), spark.read.parquet(paths[part.table]))


def test_views_can_be_registered_again_with_another_date(spark, sf0001):
    books = read_books(spark, sf0001)
    totals = []
    for day in (dt.date(2026, 7, 1), dt.date(2024, 2, 1)):
        views.register_views(books, day)
        totals.append(spark.sql("SELECT count(*) FROM v_payables_aging WHERE aging_bucket = '90+'").first()[0])
    assert totals[0] > totals[1] == 0


def test_the_past_does_not_depend_on_the_day_asked(spark, sf0001):
    books = read_books(spark, sf0001)
    whole = history.aging_history(books)
    for day, last in ((dt.date(2025, 5, 31), dt.date(2025, 5, 31)), (dt.date(2025, 6, 29), dt.date(2025, 5, 31))):
        part = history.aging_history(books, day)
        assert part.count() > 0 and same(part, whole.filter(F.col("month_end") <= last))


def test_merging_vendors_loses_nothing_and_merges_once(spark, sf001):
    books = read_books(spark, sf001)
    merged = merges.merged_vendors(books)
    new = merges.merge_vendors(books, merged)
    assert merged.count() > 0 and new["fin_vendors"].count() == books.vendors.count() - merged.count()
    for name in merges.REFERRING:
        old = books.table(name)
        assert new[name].columns == old.columns and same(new[name].drop("vendor_id"), old.drop("vendor_id"))
    assert merges.merged_vendors(books.replaced(**new)).count() == 0


def test_pages_are_complete_and_in_order(spark, sf0001, tmp_path):
    books = read_books(spark, sf0001)
    places = pages.publish_list_pages(books, str(tmp_path), page_size=7).filter("list_name = 'payables'").collect()
    assert sorted((r.page - 1) * 7 + r.position for r in places) == list(range(1, len(places) + 1))
    third = pages.read_page(books, str(tmp_path), "payables", 3).collect()
    every = sorted(pages.aging.payables_aging(books).collect(), key=lambda r: (r.due_date is None, r.due_date or dt.date.min, r.id))
    assert [r.id for r in third] == [r.id for r in every[14:21]] and {r.amount for r in third} == {r.amount for r in every[14:21]}


def test_a_second_payment_run_pays_nothing(spark, sf0001):
    books, day = read_books(spark, sf0001), dt.date(2026, 7, 1)
    paid = payment_run.payment_run(books).checkpoint()
    rows = payment_run.log_rows(paid, day, T0).checkpoint()
    assert rows.count() == paid.count() == rows.select("id").distinct().count() > 0
    log = books.payments.unionByName(rows)
    assert payment_run.payment_run(books.replaced(fin_payments=log)).count() == 0


def test_a_rebuilt_store_is_accepted_whole(spark, odd_dir, tmp_path):
    books = read_books(spark, odd_dir)
    assert store.rebuild_store(books, str(tmp_path), "one").count() > 0
    new = {name: spark.read.parquet(f"{tmp_path}/{name}/v=one") for name in store._loads()}
    assert store.rebuild_store(books.replaced(**new), str(tmp_path), "two").count() == 0


def test_refusals_spread_to_what_depends_on_them(spark, tmp_path):
    profile = lambda i, role: {"id": i, "role": role, "created_at": T0}
    tour = lambda i, client: {"id": i, "code": "T", "client_id": client, "created_at": T0}
    bill = {"id": "b", "vendor_id": "v", "tour_id": "t2", "amount": Decimal(5), "paid_amount": Decimal(0)}
    payment = {"id": "p", "payable_id": "b", "amount": Decimal(5), "created_by": "boss"}
    rows = {"fin_users": [{"id": "u"}, {"id": "boss"}], "fin_vendors": [{"id": "v"}], "fin_clients": [{"id": "c"}],
            "fin_profiles": [profile("u", "viewer"), profile("boss", "owner"), profile("ghost", "admin")],
            "fin_tours": [tour("t1", "c"), tour("t2", None), tour("t0", "nobody")], "fin_payables": [bill],
            "fin_payments": [payment, payment]}
    books = books_from_frames(spark, **{name.removeprefix("fin_"): table(spark, name, *rows.get(name, [])) for name in store._loads()})
    found = {tuple(r) for r in store.rebuild_store(books, str(tmp_path), "one").collect()}
    assert found == {("fin_profiles", "boss", "role"), ("fin_profiles", "ghost", "missing_parent"),
                     ("fin_tours", "t0", "missing_parent"), ("fin_tours", "t2", "not_unique"),
                     ("fin_payables", "b", "missing_parent"), ("fin_payments", "p", "missing_parent")}


def test_moved_documents_never_share_a_path(spark):
    doc = lambda i, category, tier, path: {"id": i, "category": category, "sensitivity": tier, "storage_path": path}
    library = table(spark, "fin_documents", doc("ok", "budget", "internal", "internal/a"), doc("kept", "other", "restricted", "restricted/b"),
                    doc("m1", "manifest", "internal", "internal/b"), doc("m2", "manifest", "internal", "internal/c"),
                    doc("m3", "budget", "restricted", "internal/c"), doc("m4", "other", "internal", "restricted/d"),
                    doc("m5", "other", "secret", "loose"), doc("m6", "manifest", "Restricted", "public/x/y"))
    books = books_from_frames(spark, documents=library)
    moves = documents.refile_documents(books)
    assert {r.id: r.new_path for r in moves.collect()} == {
        "m1": "restricted/m1/b", "m2": "restricted/m2/c", "m3": "restricted/m3/c", "m4": "restricted/d", "m5": "restricted/loose",
        "m6": "restricted/x/y"}
    new = documents.refiled_library(books, moves)
    assert new.select("storage_path").distinct().count() == new.count() == 8
    assert documents.refile_documents(books.replaced(fin_documents=new)).count() == 0


def test_everybody_reads_and_writes_by_role(spark):
    # Made-up principals, one per role.
    who = [{"id": role, "role": role, "active": True} for role in ("viewer", "clerk", "manager", "admin")]
    who.append({"id": "gone", "role": "admin", "active": False})
    rows = {name: [{"id": "1"}, {"id": "2"}] for name in policy.PROTECTED_TABLES}
    rows |= {"fin_profiles": who, "fin_payments": [{"id": "1"}, {"id": "1"}],
             "fin_documents": [{"id": str(i), "sensitivity": tier} for i, tier in enumerate(("internal", "restricted", "restricted", "other"))]}
    books = books_from_frames(spark, **{name.removeprefix("fin_"): table(spark, name, *found) for name, found in rows.items()})
    found = {(r.principal, r.table_name): (r.readable_rows, r.may_insert, r.may_update, r.may_delete)
             for r in policy.policy_matrix(books).collect()}
    assert len(found) == 40
    assert [found[role, "documents"][0] for role in ("viewer", "clerk", "manager", "admin", "gone")] == [1, 1, 3, 3, 0]
    assert found["admin", "profiles"] == (5, True, True, True) and found["gone", "profiles"] == (1, False, False, False)
    assert found["clerk", "payables"] == (2, True, True, False) and found["clerk", "vendors"] == (2, True, True, True)
    assert found["manager", "payments"] == (1, True, False, False) and found["viewer", "tours"] == (2, False, False, False)
    for role in ("viewer", "manager", "gone", "admin"):
        seen = policy.tables_as_seen_by(books, role)
        assert {name: rows.distinct().count() for name, rows in seen.items()} == {
            f"fin_{name}": n for (principal, name), (n, *_) in found.items() if principal == role}


def test_recent_payments_with_very_many_copies(spark):
    row = lambda i, day: {"id": f"{i:03}", "direction": "out", "amount": Decimal(1), "paid_on": dt.date(2026, 1, day)}
    log = table(spark, "fin_payments", *[row(0, 31)] * 500, *[row(i, 30 - i % 20) for i in range(1, 100)])
    books = books_from_frames(spark, payments=log)
    for rows in (1, 5, 40, 300):
        found = [r.id for r in payments.payment_ledger_recent(books, rows).collect()]
        assert found == [r.id for r in sorted(log.distinct().collect(), key=lambda r: (-r.paid_on.day, r.id))][:rows]


def test_mistyped_bills_come_first(spark):
    rng = random.Random(4)
    bills = [{"id": f"{v}-{i}", "vendor_id": f"v{v}", "category": "hotel", "currency": "PHP", "status": "unpaid",
              "amount": Decimal(round(usual * rng.uniform(0.7, 1.4), 2)).quantize(Decimal("0.01")), "paid_amount": Decimal(0)}
             for v, usual in enumerate((200, 5_000, 90_000)) for i in range(60)]
    for i, factor in ((7, 100), (70, Decimal("0.01")), (130, 10)):
        bills[i]["amount"] = (bills[i]["amount"] * factor).quantize(Decimal("0.01"))
    bills.append(bills[7] | {"id": "paid", "paid_amount": bills[7]["amount"], "status": "paid"})
    books = books_from_frames(spark, payables=table(spark, "fin_payables", *bills), receivables=table(spark, "fin_receivables"),
                              payments=table(spark, "fin_payments"), vendors=table(spark, "fin_vendors", {"id": "v0", "name": "Inn"}))
    found = anomalies.unusual_bills(books).orderBy("rank").collect()
    assert {r.id for r in found[:3]} == {bills[i]["id"] for i in (7, 70, 130)} and len(found) <= 5
    assert [r.rank for r in found] == list(range(1, len(found) + 1))


@pytest.mark.parametrize("name", ["payables", "receivables", "bookings", "purchase_orders", "payments"])
def test_appended_rows_leave_the_table_as_it_was(spark, sf0001, name):
    books = read_books(spark, sf0001)
    append = getattr(ledger, f"append_{name}")
    everything, refused = append(books)
    old = everything.filter(F.abs(F.hash("id")) % 2 == 0)
    changed = "reference" if name in ("bookings", "payments") else "notes"
    old = old.withColumn(changed, F.lit("as it was"))
    new, refused_again = append(books, existing=old)
    assert new.count() == everything.count() and new.select("id").distinct().count() == new.count()
    kept = new.join(old.select("id"), "id", "left_semi").select(*old.columns)
    assert same(kept, old) and same(refused_again, refused)
