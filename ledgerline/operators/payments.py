"""Operators over the payment log: one row per id, valid rows, and their targets.

The log is delivered with whole rows repeated (same id, same values), so
every report that counts or sums payments first keeps each id once. The
de-duplication is a whole-row hash aggregate: Spark removes repeats map-side
before the shuffle, so only distinct rows cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.sources.tables import Books


def unique_payments(payments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each payment id once, with the given columns (all when None; ``id`` always kept).

    Rows sharing an id are identical copies, so a ``distinct`` over the
    needed columns is exact. It runs as a hash aggregate with map-side
    combining, and projecting first lets the scan read only those columns;
    ``dropDuplicates(["id"])`` would carry the other columns with ``first``
    and fall back to a sort-based aggregate.
    """
    if columns is not None:
        payments = payments.select("id", *[c for c in columns if c != "id"])
    return payments.distinct()


TARGET_COLUMNS = ["id", "payable_id", "receivable_id", "amount", "paid_on"]


def valid_payments(payments: DataFrame, columns: list[str] | None = TARGET_COLUMNS) -> DataFrame:
    """Each id once, positive amount, exactly one of payable_id and receivable_id set.

    The filter runs before the de-duplication, so invalid rows never shuffle.
    By default only the columns that identify and size a payment are kept.
    """
    return unique_payments(payments.filter(C.valid_payment()), columns)


def payable_payments(books: Books, bill_columns: list[str]) -> DataFrame:
    """Valid payments whose payable_id names an existing bill, with chosen bill columns.

    Bill columns are prefixed ``bill_``.
    """
    pay = valid_payments(books.payments).filter(F.col("payable_id").isNotNull())
    bills = books.payables.select(F.col("id").alias("_bill_id"),
                                  *[F.col(c).alias(f"bill_{c}") for c in bill_columns])
    return pay.join(bills, pay["payable_id"] == bills["_bill_id"], "inner").drop("_bill_id")


def receivable_payments(books: Books, invoice_columns: list[str]) -> DataFrame:
    """Valid payments whose receivable_id names an existing invoice, with invoice columns.

    Invoice columns are prefixed ``inv_``.
    """
    pay = valid_payments(books.payments).filter(F.col("receivable_id").isNotNull())
    inv = books.receivables.select(F.col("id").alias("_inv_id"),
                                   *[F.col(c).alias(f"inv_{c}") for c in invoice_columns])
    return pay.join(inv, pay["receivable_id"] == inv["_inv_id"], "inner").drop("_inv_id")


def applied_totals(payments: DataFrame) -> DataFrame:
    """Sum and count of valid payments per target: side, target_id, applied, payment_count.

    The target is chosen by the key that is set, not by ``direction``.
    """
    v = valid_payments(payments)
    side = F.when(F.col("payable_id").isNotNull(), F.lit("payable")).otherwise(F.lit("receivable"))
    target = F.coalesce(F.col("payable_id"), F.col("receivable_id"))
    return (v.groupBy(side.alias("side"), target.alias("target_id"))
             .agg(F.sum("amount").cast("decimal(18,2)").alias("applied"),
                  F.count(F.lit(1)).alias("payment_count")))
