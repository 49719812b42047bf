"""Statements of account: bills and payments per supplier with a running balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import payments as P
from ledgerline.operators.running import running_sum
from ledgerline.sources.tables import Books


def statement_entries(books: Books) -> DataFrame:
    """Bills (opening balance, not void) and valid payments to bills, per supplier."""
    bills = books.payables.filter(F.col("status") != "void").select(
        "vendor_id", F.lit("bill").alias("entry"), F.col("id").alias("entry_id"),
        F.col("invoice_date").alias("entry_date"),
        (F.col("amount") - F.col("paid_amount")).cast("decimal(15,2)").alias("change"))
    paid = P.payable_payments(books, ["vendor_id"]).select(
        F.col("bill_vendor_id").alias("vendor_id"), F.lit("payment").alias("entry"),
        F.col("id").alias("entry_id"), F.col("paid_on").alias("entry_date"),
        (-F.col("amount")).cast("decimal(15,2)").alias("change"))
    return bills.unionByName(paid)


def vendor_statement(books: Books, partitions: int | None = None) -> DataFrame:
    """Every entry of every supplier in date order (bills before payments, then id) with running balance."""
    e = statement_entries(books).withColumn("_kind", F.when(F.col("entry") == "bill", 0).otherwise(1))
    order = [F.col("entry_date").asc(), F.col("_kind").asc(), F.col("entry_id").asc()]
    r = running_sum(e, "vendor_id", order, "change", partitions=partitions)
    return r.select("vendor_id", "seq", "entry", "entry_id", "entry_date", "change",
                    F.col("running").cast("decimal(18,2)").alias("running"))


def vendor_statement_by_currency(books: Books, partitions: int | None = None) -> DataFrame:
    """The statement kept per supplier and currency, so balances in different currencies never mix.

    A payment takes the currency of the bill it pays. Ordering within a
    (supplier, currency) account is the same as in ``vendor_statement``.
    """
    bills = books.payables.filter(F.col("status") != "void").select(
        "vendor_id", "currency", F.lit("bill").alias("entry"), F.col("id").alias("entry_id"),
        F.col("invoice_date").alias("entry_date"),
        (F.col("amount") - F.col("paid_amount")).cast("decimal(15,2)").alias("change"))
    paid = P.payable_payments(books, ["vendor_id", "currency"]).select(
        F.col("bill_vendor_id").alias("vendor_id"), F.col("bill_currency").alias("currency"),
        F.lit("payment").alias("entry"), F.col("id").alias("entry_id"), F.col("paid_on").alias("entry_date"),
        (-F.col("amount")).cast("decimal(15,2)").alias("change"))
    e = (bills.unionByName(paid)
         .withColumn("_kind", F.when(F.col("entry") == "bill", 0).otherwise(1))
         .withColumn("_account", F.concat_ws("\u0001", "vendor_id", "currency")))
    order = [F.col("entry_date").asc(), F.col("_kind").asc(), F.col("entry_id").asc()]
    r = running_sum(e, "_account", order, "change", partitions=partitions)
    return r.select("vendor_id", "currency", "seq", "entry", "entry_id", "entry_date", "change",
                    F.col("running").cast("decimal(18,2)").alias("running"))


VENDOR_STATEMENT_SQL = """
WITH u AS (SELECT DISTINCT * FROM fin_payments),
v AS (SELECT * FROM u WHERE amount > 0 AND (payable_id IS NULL) <> (receivable_id IS NULL) AND payable_id IS NOT NULL),
e AS (
  SELECT vendor_id, 'bill' AS entry, id AS entry_id, invoice_date AS entry_date,
         CAST(amount - paid_amount AS DECIMAL(15,2)) AS change, 0 AS k
  FROM fin_payables WHERE status <> 'void'
  UNION ALL
  SELECT p.vendor_id, 'payment', v.id, v.paid_on, CAST(-v.amount AS DECIMAL(15,2)), 1
  FROM v JOIN fin_payables p ON p.id = v.payable_id)
SELECT vendor_id, row_number() OVER w AS seq, entry, entry_id, entry_date, change,
       CAST(sum(change) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running
FROM e WINDOW w AS (PARTITION BY vendor_id ORDER BY entry_date, k, entry_id)
"""

VENDOR_STATEMENT_BY_CURRENCY_SQL = """
WITH u AS (SELECT DISTINCT * FROM fin_payments),
v AS (SELECT * FROM u WHERE amount > 0 AND (payable_id IS NULL) <> (receivable_id IS NULL) AND payable_id IS NOT NULL),
e AS (
  SELECT vendor_id, currency, 'bill' AS entry, id AS entry_id, invoice_date AS entry_date,
         CAST(amount - paid_amount AS DECIMAL(15,2)) AS change, 0 AS k
  FROM fin_payables WHERE status <> 'void'
  UNION ALL
  SELECT p.vendor_id, p.currency, 'payment', v.id, v.paid_on, CAST(-v.amount AS DECIMAL(15,2)), 1
  FROM v JOIN fin_payables p ON p.id = v.payable_id)
SELECT vendor_id, currency, row_number() OVER w AS seq, entry, entry_id, entry_date, change,
       CAST(sum(change) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running
FROM e WINDOW w AS (PARTITION BY vendor_id, currency ORDER BY entry_date, k, entry_id)
"""
