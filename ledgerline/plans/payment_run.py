"""Pay the suppliers: settle every bill that is due, with one transfer per supplier and currency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.operators import payments as P
from ledgerline.plans import ledger
from ledgerline.sources.tables import SCHEMAS, Books

DAYS_AHEAD = 7


def payment_run(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """One row per bill to pay: its whole balance, and the transfer that it is part of.

    Bills of known suppliers with an open balance are paid if they are due
    within a week. Transfers are summed per supplier and currency first and
    joined back, so a supplier with very many bills is not gathered in one task.
    """
    due = books.payables.filter(F.col("due_date") <= F.date_add(C.as_date(as_of), DAYS_AHEAD))
    totals = P.applied_totals(books.payments).filter("side = 'payable'")
    open_bills = (ledger.apply_totals(due, books.receivables.limit(0), totals)
                  .filter("balance > 0 AND status NOT IN ('paid', 'void')").select("id", "balance"))
    bills = (due.select("id", "vendor_id", "due_date", F.upper(C.strip_ws("currency")).alias("currency")).join(open_bills, "id")
             .join(books.vendors.select(F.col("id").alias("vendor_id")), "vendor_id", "left_semi"))
    transfers = bills.groupBy("vendor_id", "currency").agg(C.money_sum("balance").alias("transfer_total"))
    return bills.join(transfers, ["vendor_id", "currency"]).select(
        F.col("id").alias("payable_id"), "vendor_id", "due_date", "currency", F.col("balance").alias("amount"), "transfer_total")


def log_rows(paid: DataFrame, as_of: dt.date, run_ts: dt.datetime, recorded_by: str | None = None) -> DataFrame:
    """The run's payments as rows of the payment log. A bill's row has the same id however often it is written."""
    row_id = F.concat(F.lit("run-"), F.md5(F.concat_ws(":", "payable_id", F.lit(as_of.isoformat()))))
    return paid.select(row_id.alias("id"), "payable_id", F.lit(None).cast("string").alias("receivable_id"),
                       F.lit("out").alias("direction"), F.col("amount").cast("decimal(14,2)").alias("amount"),
                       F.lit("bank").alias("method"), F.lit(f"payment run {as_of.isoformat()}").alias("reference"),
                       F.lit(as_of).alias("paid_on"), F.lit(recorded_by).cast("string").alias("created_by"),
                       F.lit(run_ts).cast("timestamp").alias("created_at")).select(*SCHEMAS["fin_payments"].fieldNames())


PAYMENT_RUN_SQL = f"""
WITH b AS (SELECT p.id AS payable_id, p.vendor_id, p.due_date, upper(regexp_replace(p.currency, '^\\s+|\\s+$', '', 'g')) AS currency,
                  a.balance AS amount
           FROM fin_payables p JOIN ({ledger.APPLY_PAYMENTS_BATCH_SQL}) a ON a.side = 'payable' AND a.id = p.id
           WHERE p.vendor_id IN (SELECT id FROM fin_vendors) AND a.status NOT IN ('paid', 'void') AND a.balance > 0
             AND p.due_date <= DATE '2026-07-08')
SELECT *, CAST(sum(amount) OVER (PARTITION BY vendor_id, currency) AS DECIMAL(18,2)) AS transfer_total FROM b
"""
