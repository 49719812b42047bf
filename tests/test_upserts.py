"""Supplier form edits and profile jobs on rows built here."""

from __future__ import annotations

import datetime as dt

from ledgerline.plans import ledger
from ledgerline.sources.tables import SCHEMAS, books_from_frames

T0 = dt.datetime(2026, 1, 1)
RUN = dt.datetime(2026, 7, 1, 9, 0)
CHANGES = ("id string, name string, category string, city string, country string, email string, phone string, "
           "contact_person string, notes string, terms_text string, active_text string, edited_at timestamp")


def _vendors(spark):
    return spark.createDataFrame([
        ("v1", "Hotel One", "hotel", "C1", "TX1", 30, True, T0, "Cebu", "PH", "a@x.test", None, None, "keep"),
        ("v2", "Air Two", "airline", None, None, 15, True, T0, None, None, None, None, None, None),
    ], SCHEMAS["fin_vendors"])


def test_upsert_vendors(spark):
    changes = spark.createDataFrame([
        ("v1", " Hotel One Renamed ", "hotel", "  ", "PH", None, "+63", None, "new", "45", "true",
         dt.datetime(2026, 2, 1)),
        ("v1", "Older edit", "hotel", None, None, None, None, None, None, "10", "true", dt.datetime(2026, 1, 15)),
        ("v2", "   ", "airline", None, None, None, None, None, None, "5", "true", dt.datetime(2026, 2, 1)),
        ("zz", "Ghost", "hotel", None, None, None, None, None, None, "5", "true", dt.datetime(2026, 2, 1)),
        (None, "New Guide", "guide", "Bohol", "PH", "g@x.test", None, None, None, "abc", None,
         dt.datetime(2026, 2, 2)),
    ], CHANGES)
    table, refused = ledger.upsert_vendors(books_from_frames(spark, vendors=_vendors(spark)), changes, RUN)
    rows = {r.id: r for r in table.collect()}
    v1 = rows["v1"]
    assert (v1.name, v1.city, v1.email, v1.phone, v1.notes, v1.terms_days, v1.active) == \
        ("Hotel One Renamed", None, None, "+63", "new", 45, True)
    assert (v1.contact, v1.tax_id, v1.created_at) == ("C1", "TX1", T0)
    assert rows["v2"].name == "Air Two" and rows["v2"].terms_days == 15
    assert "zz" not in rows
    new = [r for k, r in rows.items() if k not in ("v1", "v2")]
    assert len(new) == 1 and new[0].name == "New Guide" and new[0].terms_days == 30
    assert new[0].active is False and new[0].created_at == RUN and new[0].contact is None
    assert [r.id for r in refused.collect()] == ["v2"]
    assert len(rows) == 3


def test_new_and_activated_profiles(spark):
    profiles = spark.createDataFrame([("p1", "Ana", "viewer", False, T0), ("p2", "Ben", "clerk", True, T0)],
                                     SCHEMAS["fin_profiles"])
    signups = spark.createDataFrame([("p3", '{"full_name": "Cy"}', T0), ("p4", "{}", T0), ("p1", "{}", T0)],
                                    "id string, raw_user_meta_data string, created_at timestamp")
    out = {r.id: r for r in ledger.new_profiles(signups, profiles).collect()}
    assert out["p3"].full_name == "Cy" and out["p3"].role == "viewer" and out["p3"].active is False
    assert out["p4"].full_name == "" and out["p1"].full_name == "Ana"
    # made-up e-mail addresses for the test
    users = spark.createDataFrame([("p1", "ana@x.test"), ("p2", "ben@x.test")], "id string, email string")
    grants = spark.createDataFrame([(" ANA@x.test ", "manager", True, None, 1), ("ana@x.test", "clerk", True, "Ana B", 2)],
                                   "email string, role string, active boolean, full_name string, seq long")
    act = {r.id: r for r in ledger.activate_profiles(profiles, users, grants).collect()}
    assert (act["p1"].role, act["p1"].active, act["p1"].full_name) == ("clerk", True, "Ana B")
    assert (act["p2"].role, act["p2"].active) == ("clerk", True)
