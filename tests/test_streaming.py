"""Streaming jobs equal their batch counterparts, across micro-batches and restarts."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import ledger
from ledgerline.sinks import releases
from ledgerline.sources.tables import SCHEMAS, books_from_frames, read_books
from ledgerline.streaming import ledgers
from ledgerline.streaming import payments as streams
from tests.oracle import duck, norm_rows


def _key(r):
    return tuple(str(x) for x in r)


@pytest.fixture(scope="module")
def log_parts(spark, sf001, tmp_path_factory):
    """The payment log cut into 6 files in stored order (repeats land in different files)."""
    root = tmp_path_factory.mktemp("log")
    pay = read_books(spark, sf001).payments.withColumn("_n", F.monotonically_increasing_id())
    parts = pay.withColumn("_part", (F.col("_n") % 6).cast("int")).drop("_n")
    for i in range(6):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(str(root / f"part{i}"))
    return [str(root / f"part{i}") for i in range(6)]


def _landing(tmp_path, parts, upto):
    """A landing folder holding the files of the first ``upto`` parts."""
    land = tmp_path / "landing"
    land.mkdir(exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = land / f"p{i}-{f}"
                if not target.exists():
                    target.symlink_to(os.path.join(p, f))
    return str(land)


def test_daily_stream_equals_batch(spark, sf001, log_parts, tmp_path):
    run = streams.StreamRun(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    land = _landing(tmp_path, log_parts, 3)
    streams.run_daily_stream(spark, land, run, max_files=2)
    _landing(tmp_path, log_parts, 6)
    got = streams.run_daily_stream(spark, land, run, max_files=2)
    _, expected = duck(streams.PAYMENTS_PER_DAY_SQL, sf001)
    assert sorted(norm_rows(got.collect()), key=_key) == sorted(norm_rows(expected), key=_key)


def test_streams_on_an_empty_log(spark, sf0001, tmp_path):
    books = read_books(spark, sf0001)
    land = tmp_path / "empty"
    land.mkdir()
    run = streams.StreamRun(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    balances = streams.run_balance_stream(spark, str(land), books.payables, books.receivables, run)
    assert balances.filter("payment_count > 0").count() == 0
    assert balances.count() == books.payables.count() + books.receivables.count()
    assert streams.run_daily_stream(spark, str(land), run).count() == 0
    assert streams.current_quarantine(spark, run).count() == 0


def equal(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ledger_tables_are_whole_after_every_micro_batch(spark, sf001, log_parts, tmp_path, monkeypatch):
    books = read_books(spark, sf001)
    monkeypatch.setattr(ledgers.open_ledgers, "__defaults__", (500,))
    run = streams.StreamRun(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    root, seen = run.path("ledgers"), []
    for upto in (1, 3, 6):
        land = _landing(tmp_path, log_parts, upto)
        streams.run_ledger_stream(spark, land, books.payables, books.receivables, run, max_files=2)
        log = spark.read.parquet(land)
        want = ledger.run_apply_payments(books_from_frames(spark, payables=books.payables, receivables=books.receivables,
                                                           payments=log), str(tmp_path / "batch"), str(upto))
        for name in ("fin_payables", "fin_receivables"):
            now = ledgers.current_ledger(spark, root, name)
            assert equal(now.drop("updated_at"), spark.read.parquet(want[name]).drop("updated_at"))
        seen.append(releases.released(spark, root)[0])
    assert seen == sorted(set(seen))


def test_the_folded_feed_does_not_depend_on_the_cut(spark, sf001, log_parts, tmp_path):
    books = read_books(spark, sf001)
    names, expected = duck(ledgers.APPLY_PAYMENTS_CHANGES_SQL, sf001)
    expected = sorted(norm_rows(expected), key=_key)
    for files in (1, 6):
        folder = tmp_path / str(files)
        folder.mkdir()
        run = streams.StreamRun(str(folder / "out"), str(folder / "ckpt"))
        land = _landing(folder, log_parts, 2)
        streams.run_ledger_stream(spark, land, books.payables, books.receivables, run, files)
        _landing(folder, log_parts, 6)
        feed = streams.run_ledger_stream(spark, land, books.payables, books.receivables, run, files)
        folded = ledgers.folded_changes(feed)
        assert folded.columns == names and sorted(norm_rows(folded.collect()), key=_key) == expected
        # Every entry starts where the one before it ended.
        steps = defaultdict(list)
        for r in feed.orderBy("batch_id").collect():
            steps[r.side, r.id].append(r)
            assert r.paid_after == r.paid_before + r.applied
        assert all(a.paid_after == b.paid_before and a.status_after == b.status_before
                   for rows in steps.values() for a, b in zip(rows, rows[1:]))


def test_a_repeated_micro_batch_changes_nothing(spark, sf001, tmp_path):
    books = read_books(spark, sf001)
    root = str(tmp_path / "ledgers")
    ledgers.open_ledgers(books.payables, books.receivables, root, part_rows=1000)
    log = books.payments.withColumn("n", F.abs(F.hash("id", "created_at")) % 2)
    for n in (0, 1):
        ledgers.apply_micro_batch(log.filter(F.col("n") == n).drop("n"), n, root)
    once, feed = ledgers.current_balances(spark, root).collect(), ledgers.change_feed(spark, root).collect()
    ledgers.apply_micro_batch(log.filter("n = 1").drop("n"), 1, root)
    assert sorted(ledgers.current_balances(spark, root).collect()) == sorted(once)
    assert sorted(ledgers.change_feed(spark, root).collect()) == sorted(feed)
    ledgers.apply_micro_batch(log.drop("n"), 2, root)  # copies of old rows
    assert sorted(ledgers.current_balances(spark, root).collect()) == sorted(once)


def test_readers_keep_the_old_release_until_the_new_one_is_published(spark, tmp_path):
    root = str(tmp_path)
    releases.start_releases(spark, root)
    assert releases.released(spark, root) == (-1, [])
    schema = spark.range(1).schema
    spark.range(3).write.parquet(f"{root}/a")
    releases.publish(spark, root, 0, [releases.Part("t", 0, 1, f"{root}/a")])
    spark.range(5).write.parquet(f"{root}/b")  # written, not yet published
    assert releases.read_released(spark, root, "t", schema).count() == 3
    releases.publish(spark, root, 1, [releases.Part("t", 0, 1, f"{root}/b")])
    assert releases.read_released(spark, root, "t", schema).count() == 5
    assert releases.released(spark, root, before=1)[1][0].path == f"{root}/a"


def test_whole_ledger_rows_are_shuffled_once_per_micro_batch(spark, tmp_path):
    def table(name, **values):
        ids = spark.range(60).select(F.concat(F.lit("made-up-"), "id").alias("id"))
        return ids.select(*[F.col("id") if f.name == "id" else F.lit(values.get(f.name)).cast(f.dataType).alias(f.name)
                            for f in SCHEMAS[name].fields])

    root = str(tmp_path / "ledgers")
    bills = table("fin_payables", amount=100, paid_amount=0, status="unpaid", updated_at="2026-01-01")
    invoices = table("fin_receivables", amount=100, received_amount=0, status="open", updated_at="2026-01-01")
    ledgers.open_ledgers(bills, invoices, root, part_rows=10)
    paid = table("fin_payments", amount=40, created_at="2026-02-01").withColumn("payable_id", F.col("id"))
    ledgers.apply_micro_batch(paid.filter("id < 'made-up-3'"), 0, root)
    _, parts = releases.released(spark, root)
    assert {p.part for p in parts if p.table == "fin_receivables"} == {ledgers.WHOLE}  # no invoice was paid
    stored = [p for p in parts if p.table == "fin_payables"]
    assert len(stored) > 1 and ledgers.WHOLE not in {p.part for p in stored}
    now = {r.id: (r.paid_amount, r.status) for r in ledgers.current_ledger(spark, root, "fin_payables").collect()}
    assert len(now) == 60 and all(v == ((40, "partial") if k < "made-up-3" else (0, "unpaid")) for k, v in now.items())

    changes = spark.read.parquet(f"{root}/changes/batch_id=0/ledger=fin_payables")
    ledger = releases.read_parts(spark, stored, ledgers._stored_schema("fin_payables"))
    after = ledgers._with_changes(ledger, changes, "fin_payables", stored[0].parts)
    plan = after._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
