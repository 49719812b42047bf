"""Audits of the ledgers: bills paid twice, and entries by people who may not make them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import codes
from ledgerline.functions import columns as C
from ledgerline.operators import payments as P
from ledgerline.plans.documents import effective_roles
from ledgerline.sources.tables import Books


def double_paid_bills(books: Books) -> DataFrame:
    """Bills keyed more than once of which at least two were paid, together beyond the amount.

    Copies agree in supplier and amount, and in invoice number and currency up
    to case and outer white space. Payments are summed per bill before the join.
    """
    totals = P.applied_totals(books.payments).filter("side = 'payable'").select("target_id", "applied")
    paid = F.col("paid_amount") + F.coalesce("applied", F.lit(0).cast("decimal(18,2)"))
    bills = (books.payables.select("id", "vendor_id", "amount", "paid_amount", F.lower(C.strip_ws("invoice_no")).alias("invoice_key"),
                                   F.upper(C.strip_ws("currency")).alias("currency_code"))
             .filter("invoice_key != ''").join(totals, F.col("id") == F.col("target_id"), "left").withColumn("paid", paid))
    copies = bills.groupBy("vendor_id", "invoice_key", "currency_code", "amount").agg(
        F.count(F.lit(1)).alias("copies"), F.count_if(F.col("paid") > 0).alias("paid_copies"), C.money_sum("paid").alias("total_paid"))
    return (copies.filter((F.col("paid_copies") >= 2) & (F.col("total_paid") > F.col("amount")))
            .withColumn("overpaid", (F.col("total_paid") - F.col("amount")).cast("decimal(18,2)")))


#: Who records an entry, and which roles may.
RECORDED = {"payables": ("created_by", codes.STAFF_ROLES), "receivables": ("created_by", codes.STAFF_ROLES),
            "payments": ("created_by", codes.STAFF_ROLES), "documents": ("uploaded_by", codes.MANAGER_ROLES)}


def unauthorised_entries(books: Books) -> DataFrame:
    """Bills, invoices, payments and documents recorded by somebody without a role that allows it now.

    An inactive or unknown recorder has no role. A payment delivered several times is listed once.
    """
    roles = effective_roles(books).select(F.col("id").alias("profile"), "role")
    found = []
    for table, (column, allowed) in RECORDED.items():
        rows = books.table(f"fin_{table}").select("id", F.col(column).alias("recorded_by"), "created_at")
        rows = rows.distinct() if table == "payments" else rows
        found.append(rows.join(roles, F.col("recorded_by") == F.col("profile"), "left")
                     .filter(F.col("role").isNull() | ~F.col("role").isin(*allowed))
                     .select(F.lit(table).alias("table_name"), "id", "recorded_by", "role", "created_at"))
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])


DOUBLE_PAID_BILLS_SQL = r"""
WITH t AS (SELECT payable_id, sum(amount) AS applied FROM (SELECT DISTINCT * FROM fin_payments)
           WHERE amount > 0 AND receivable_id IS NULL GROUP BY payable_id),
b AS (SELECT p.vendor_id, lower(regexp_replace(p.invoice_no, '^\s+|\s+$', '', 'g')) AS invoice_key,
             upper(regexp_replace(p.currency, '^\s+|\s+$', '', 'g')) AS currency_code, p.amount,
             p.paid_amount + coalesce(t.applied, 0) AS paid
      FROM fin_payables p LEFT JOIN t ON t.payable_id = p.id)
SELECT vendor_id, invoice_key, currency_code, amount, count(*) AS copies, count(*) FILTER (WHERE paid > 0) AS paid_copies,
       CAST(sum(paid) AS DECIMAL(18,2)) AS total_paid, CAST(sum(paid) - amount AS DECIMAL(18,2)) AS overpaid
FROM b WHERE invoice_key <> '' GROUP BY vendor_id, invoice_key, currency_code, amount
HAVING count(*) FILTER (WHERE paid > 0) >= 2 AND sum(paid) > amount
"""

UNAUTHORISED_ENTRIES_SQL = """
WITH e AS (
  SELECT 'payables' AS table_name, id, created_by AS recorded_by, created_at FROM fin_payables
  UNION ALL SELECT 'receivables', id, created_by, created_at FROM fin_receivables
  UNION ALL SELECT 'payments', id, created_by, created_at FROM (SELECT DISTINCT * FROM fin_payments)
  UNION ALL SELECT 'documents', id, uploaded_by, created_at FROM fin_documents)
SELECT e.table_name, e.id, e.recorded_by, p.role, e.created_at
FROM e LEFT JOIN fin_profiles p ON p.id = e.recorded_by AND p.active
WHERE p.role IS NULL OR p.role NOT IN ('manager', 'admin') AND (e.table_name = 'documents' OR p.role <> 'clerk')
"""
