"""Reusable operators against brute-force versions on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import components
from ledgerline.operators.components import connected_components
from ledgerline.operators.running import running_sum
from ledgerline.plans import suppliers
from ledgerline.sources.tables import SCHEMAS, books_from_frames, read_books
from tests.conftest import data_root


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g if len(g) > 1}


def test_components_long_chain(spark):
    # a chain 0-1-2-...-40 linked through alternating keys, plus an isolated pair
    links = [(f"n{i:02d}", f"k{i // 2}") for i in range(41)] + [(f"n{i:02d}", f"j{(i + 1) // 2}") for i in range(41)]
    links += [("x1", "solo"), ("x2", "solo"), ("x3", "alone")]
    df = spark.createDataFrame(links, "node string, key string")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert all(got[f"n{i:02d}"] == "n00" for i in range(41))
    assert got["x1"] == got["x2"] == "x1"
    assert "x3" not in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vendor_duplicate_groups_brute_force(spark, folder):
    books = read_books(spark, os.path.join(data_root(), folder))
    vendors = books.vendors.collect()

    def name_key(s):
        return " ".join(s.split()).lower() if s is not None else None

    keys = {}
    for v in vendors:
        for kind, k in (("n", name_key(v.name)),
                        ("e", v.email.strip().lower() if v.email else None),
                        ("t", v.tax_id.strip() if v.tax_id else None)):
            if k is not None and (kind == "n" or k != ""):
                keys.setdefault((kind, k), []).append(v.id)
    pairs = [(ids[0], other) for ids in keys.values() for other in ids[1:]]
    expected = _union_find(pairs, [v.id for v in vendors])
    got = {r.vendor_id: (r.group_id, r.group_size) for r in suppliers.vendor_duplicate_groups(books).collect()}
    assert got == expected


def test_running_sum_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{i % 17}"
        rows.append((key, dt.date(2026, 1, 1) + dt.timedelta(days=rnd.randrange(200)), f"e{i:05d}",
                     Decimal(rnd.randrange(-5000, 5000)) / 100))
    df = spark.createDataFrame(rows, "key string, d date, eid string, v decimal(15,2)")
    out = running_sum(df, "key", [F.col("d").asc(), F.col("eid").asc()], "v", partitions=6)
    got = {r.eid: (r.seq, r.running) for r in out.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        acc, seq = Decimal("0"), 0
        for r in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            acc += r[3]
            seq += 1
            expected[r[2]] = (seq, acc)
    assert got == expected
    # the hot key really was spread over several partitions
    spread = (df.repartitionByRange(6, "key", "d", "eid").withColumn("p", F.spark_partition_id())
                .filter(F.col("key") == "hot").select("p").distinct().count())
    assert spread > 1


def test_rate_contracts_fold(spark):
    t = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    saves = spark.createDataFrame([
        ("c1", "v1", "A", "promo", None, None, "EUR", "x", None, None, "internal/rates/a", "a.pdf", 10, t[0]),
        ("c1", "v2", "B", "promo", None, None, "EUR", None, None, None, None, None, None, t[1]),
        ("c1", "v2", "B", "promo", None, None, "EUR", None, None, None, None, None, None, t[1]),
        ("c2", "v3", "C", "seasonal", None, None, "EUR", None, None, None, None, None, None, t[2]),
    ], SCHEMAS["fin_rate_saves"])
    rows = {r.id: r for r in suppliers.rate_contracts(books_from_frames(spark, rate_saves=saves)).collect()}
    assert rows["c1"].vendor_id == "v2" and rows["c1"].rate_detail is None and rows["c1"].saves == 2
    assert (rows["c1"].storage_path, rows["c1"].file_name, rows["c1"].size_bytes) == ("internal/rates/a", "a.pdf", 10)
    assert rows["c2"].storage_path is None and rows["c2"].saves == 1


def test_rate_coverage_edges(spark):
    from ledgerline.plans import bookings

    d = dt.date
    saves = spark.createDataFrame([
        ("k1", "v1", "A", "promo", d(2026, 3, 1), d(2026, 3, 10), "EUR", None, None, None, None, None, None,
         dt.datetime(2026, 1, 1)),
        ("k2", "v1", "B", "promo", d(2026, 3, 5), d(2026, 3, 20), "EUR", None, None, None, None, None, None,
         dt.datetime(2026, 1, 1)),
        ("k3", "v2", "C", "promo", None, d(2026, 1, 31), "EUR", None, None, None, None, None, None,
         dt.datetime(2026, 1, 1)),
        ("k4", "v3", "D", "promo", d(2026, 6, 1), None, "EUR", None, None, None, None, None, None,
         dt.datetime(2026, 1, 1)),
    ], SCHEMAS["fin_rate_saves"])
    cases = {  # booking id: (vendor, service date, expected uncovered)
        "b1": ("v1", d(2026, 3, 1), False), "b2": ("v1", d(2026, 3, 20), False),
        "b3": ("v1", d(2026, 3, 21), True), "b4": ("v1", d(2026, 2, 28), True),
        "b5": ("v2", d(2020, 1, 1), False), "b6": ("v2", d(2026, 2, 1), True),
        "b7": ("v3", d(2030, 1, 1), False), "b8": ("v3", d(2026, 5, 31), True),
        "b9": ("v9", d(2026, 1, 1), True), "b10": ("v1", d(2026, 3, 7), False),
    }
    rows = [(b, v, None, "x", sd, None, "confirmed", None, "EUR", None, None, dt.datetime(2026, 1, 1))
            for b, (v, sd, _) in cases.items()]
    rows.append(("b11", "v9", None, "x", d(2026, 1, 1), None, "cancelled", None, "EUR", None, None,
                 dt.datetime(2026, 1, 1)))
    rows.append(("b12", "v9", None, "x", None, None, "confirmed", None, "EUR", None, None, dt.datetime(2026, 1, 1)))
    bk = spark.createDataFrame(rows, SCHEMAS["fin_bookings"])
    got = {r.id: r.vendor_contracts for r in bookings.bookings_without_valid_rate(
        books_from_frames(spark, rate_saves=saves, bookings=bk)).collect()}
    assert set(got) == {b for b, (_, _, unc) in cases.items() if unc}
    assert got["b3"] == 2 and got["b9"] == 0 and got["b6"] == 1


def test_few_edges_are_joined_without_shuffles(spark, monkeypatch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    expected = {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
    context, shuffles = spark.sparkContext, {}
    for few in (0, 100_000):
        monkeypatch.setattr(components, "FEW_EDGES", few)
        before = context._jsc.sc().newShuffleId()
        assert {tuple(r) for r in components.linked_components(edges).collect()} == expected
        shuffles[few] = context._jsc.sc().newShuffleId() - before
    assert 0 < shuffles[100_000] < shuffles[0]
