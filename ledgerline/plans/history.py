"""The past of the ledgers and of the supplier records.

``aging_history`` shows open balances by age at every past month end. A bill's
place in it changes only when it is billed, when a payment comes in and when it
gets older than 0, 30, 60 and 90 days. So each bill gives a few changes, the
changes are added up per month, and running sums over that small table give
all month ends. The ledgers and the log are read once, however many months there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.operators import payments as P
from ledgerline.sources.tables import Books


def _month(date: Column) -> Column:
    """Months counted through, so that the next month is one more."""
    return F.year(date) * 12 + F.month(date) - 1


def _aging_changes(ledger: DataFrame, paid: DataFrame, side: str, party_paid: str, last: Column) -> DataFrame:
    """Per month, currency and bucket: what bills add to or take from the open balance in that month."""
    first = _month(F.col("invoice_date"))
    ages = F.array(*[_month(F.date_add("due_date", days)) for days in (1, 31, 61, 91)])
    bills = (ledger.filter(first <= last)
             .select("id", "currency", first.alias("first"), ages.alias("ages"), F.col("due_date").isNull().alias("undated"),
                     (F.col("amount") - F.col(party_paid)).alias("owed"))
             .join(paid.filter(F.col("side") == side).drop("side"), F.col("id") == F.col("target_id"), "left"))
    paid_by = lambda month: F.aggregate(F.filter(F.coalesce("paid", F.array()), lambda p: p["month"] <= month),
                                        F.lit(0).cast("decimal(20,2)"), lambda s, p: (s + p["sum"]).cast("decimal(20,2)"))
    buckets = F.array(*[F.lit(name) for name in ("current", "1-30", "31-60", "61-90", "90+")])
    bucket = lambda month: F.when(F.col("undated"), "undated").otherwise(
        F.element_at(buckets, F.size(F.filter("ages", lambda age: age <= month)) + 1))
    months = F.array_sort(F.array_distinct(F.filter(
        F.concat(F.array("first"), "ages", F.transform(F.coalesce("paid", F.array()), lambda p: p["month"])),
        lambda month: (month >= F.col("first")) & (month <= last))))
    states = F.transform("months", lambda month: F.struct(
        month.alias("month"), bucket(month).alias("bucket"), (F.col("owed") - paid_by(month)).alias("open")))
    comes = F.transform("states", lambda s: F.struct(s["month"], s["bucket"], s["open"], F.lit(1).alias("n")))
    goes = F.transform(F.slice("states", F.lit(2), F.size("states")), lambda s, i: F.struct(
        s["month"], F.get("states", i)["bucket"].alias("bucket"), F.get("states", i)["open"].alias("open"), F.lit(-1).alias("n")))
    return (bills.withColumn("months", months).withColumn("states", states)
            .select("currency", F.inline(F.concat(comes, goes))).filter(F.col("open") > 0)
            .groupBy("month", F.lit("payables" if side == "payable" else "receivables").alias("side"), "currency", "bucket")
            .agg(F.sum(F.col("open") * F.col("n")).alias("open"), F.sum("n").alias("n")))


def aging_history(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Open balance and number of bills and invoices per month end, side, currency and aging bucket, up to ``as_of``.

    Balances are those after the payments made by then. Void bills and
    written-off invoices are left out; the other states say nothing about the past.
    """
    ended = F.last_day(C.as_date(as_of)) == C.as_date(as_of)
    last = _month(C.as_date(as_of)) - F.when(ended, 0).otherwise(1)
    target = F.coalesce("payable_id", "receivable_id").alias("target_id")
    side = F.when(F.col("payable_id").isNotNull(), "payable").otherwise("receivable").alias("side")
    paid = (P.valid_payments(books.payments).groupBy(side, target, _month(F.col("paid_on")).alias("month"))
            .agg(F.sum("amount").alias("sum")).groupBy("side", "target_id")
            .agg(F.collect_list(F.struct("month", "sum")).alias("paid")))
    changes = _aging_changes(books.payables.filter("status != 'void'"), paid, "payable", "paid_amount", last).unionByName(
        _aging_changes(books.receivables.filter("status != 'written_off'"), paid, "receivable", "received_amount", last))
    group = Window.partitionBy("side", "currency", "bucket").orderBy("month")
    so_far = group.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("month").over(group) - 1, last)
    return (changes.select("month", "side", "currency", "bucket", F.sum("open").over(so_far).alias("open"),
                           F.sum("n").over(so_far).alias("n"), until.alias("until"))
            .filter("n > 0").withColumn("month", F.explode(F.sequence("month", "until")))
            .select(F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)))
                    .alias("month_end"), "side", "currency", F.col("bucket").alias("aging_bucket"),
                    F.col("open").cast("decimal(18,2)").alias("balance"), F.col("n").alias("row_count")))


FORM_TEXTS = ("name", "category", "city", "country", "email", "phone", "contact_person", "notes")


def vendor_history(books: Books) -> DataFrame:
    """Every version of each supplier record with the time from and until which it held.

    The stored record is the first version, without a start. Each save of the
    supplier form adds one, with all values as typed; a save without an id
    begins a new supplier under the save's own id. Saves of unknown suppliers
    and saves without a name are left out.
    """
    stored = books.vendors.select(F.col("id").alias("vendor_id"), F.lit(None).cast("timestamp").alias("valid_from"),
                                  F.lit(None).cast("string").alias("edit_id"), *FORM_TEXTS, "terms_days", "active")
    terms = C.strip_ws("terms_text").try_cast("int")
    saves = books.vendor_edits.select(
        "id", "edit_id", F.col("edited_at").alias("valid_from"), *[C.blank_to_null(name).alias(name) for name in FORM_TEXTS],
        F.when(terms > 0, terms).otherwise(30).alias("terms_days"),
        F.coalesce(F.col("active_text") == "true", F.lit(False)).alias("active")).filter("name IS NOT NULL")
    known = (saves.filter("id IS NOT NULL").join(books.vendors.select("id"), "id", "left_semi")
             .withColumnRenamed("id", "vendor_id"))
    new = saves.filter("id IS NULL").withColumn("vendor_id", F.col("edit_id")).drop("id")
    versions = stored.unionByName(known).unionByName(new)
    order = Window.partitionBy("vendor_id").orderBy(F.asc_nulls_first("valid_from"), "edit_id")
    return versions.select("vendor_id", F.row_number().over(order).alias("version"), "valid_from",
                           F.lead("valid_from").over(order).alias("valid_to"), *FORM_TEXTS, "terms_days", "active")


# DuckDB SQL: every bill at every month end.
AGING_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM fin_payments WHERE amount > 0 AND (payable_id IS NULL) <> (receivable_id IS NULL)),
l AS (SELECT 'payables' AS side, id, currency, invoice_date, due_date, amount - paid_amount AS owed FROM fin_payables
      WHERE status <> 'void'
      UNION ALL SELECT 'receivables', id, currency, invoice_date, due_date, amount - received_amount FROM fin_receivables
      WHERE status <> 'written_off'),
m AS (SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS month_end
      FROM (SELECT unnest(generate_series((SELECT date_trunc('month', min(invoice_date)) FROM l), DATE '2026-06-01',
                                          INTERVAL 1 MONTH)) AS d)),
p AS (SELECT CASE WHEN payable_id IS NULL THEN 'receivables' ELSE 'payables' END AS side,
             coalesce(payable_id, receivable_id) AS id, CAST(last_day(paid_on) AS DATE) AS paid_month, sum(amount) AS paid
      FROM v GROUP BY ALL),
b AS (SELECT m.month_end, l.side, l.id, l.currency, l.due_date, l.owed - coalesce(sum(p.paid), 0) AS balance
      FROM l JOIN m ON l.invoice_date <= m.month_end
      LEFT JOIN p ON p.side = l.side AND p.id = l.id AND p.paid_month <= m.month_end
      GROUP BY m.month_end, l.side, l.id, l.currency, l.due_date, l.owed)
SELECT month_end, side, currency,
       CASE WHEN due_date IS NULL THEN 'undated' WHEN due_date >= month_end THEN 'current'
            WHEN month_end - due_date <= 30 THEN '1-30' WHEN month_end - due_date <= 60 THEN '31-60'
            WHEN month_end - due_date <= 90 THEN '61-90' ELSE '90+' END AS aging_bucket,
       CAST(sum(balance) AS DECIMAL(18,2)) AS balance, count(*) AS row_count
FROM b WHERE balance > 0 GROUP BY ALL
"""

_TYPED = ", ".join(f"nullif(regexp_replace({name}, '^\\s+|\\s+$', '', 'g'), '') AS {name}" for name in FORM_TEXTS)

VENDOR_HISTORY_SQL = f"""
WITH e AS (SELECT id, edit_id, edited_at AS valid_from, {_TYPED},
                  try_cast(regexp_replace(terms_text, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS terms, active_text
           FROM fin_vendor_edits),
x AS (SELECT id AS vendor_id, CAST(NULL AS VARCHAR) AS edit_id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, {", ".join(FORM_TEXTS)},
             terms_days, active
      FROM fin_vendors
      UNION ALL
      SELECT coalesce(id, edit_id), edit_id, valid_from, {", ".join(FORM_TEXTS)}, CASE WHEN terms > 0 THEN terms ELSE 30 END,
             coalesce(active_text = 'true', false)
      FROM e WHERE name IS NOT NULL AND (id IS NULL OR id IN (SELECT id FROM fin_vendors)))
SELECT vendor_id, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to,
       {", ".join(FORM_TEXTS)}, terms_days, active
FROM x WINDOW w AS (PARTITION BY vendor_id ORDER BY valid_from NULLS FIRST, edit_id)
"""
