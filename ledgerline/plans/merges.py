"""Merge supplier records that are one supplier, and point all references to the record that stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.plans.suppliers import VENDOR_DUPLICATE_GROUPS_SQL, vendor_duplicate_groups
from ledgerline.session import checkpoint_root
from ledgerline.sources.tables import Books

#: Tables that name a supplier, with the column that counts their changed rows.
REFERRING = {"fin_payables": "bills", "fin_bookings": "bookings", "fin_purchase_orders": "orders",
             "fin_rate_saves": "rate_saves"}


def merged_vendors(books: Books) -> DataFrame:
    """``merged_id`` of every record that goes and ``kept_id`` of the one that replaces it."""
    checkpoint_root(books.spark)
    return (vendor_duplicate_groups(books).filter("vendor_id != group_id")
            .select(F.col("vendor_id").alias("merged_id"), F.col("group_id").alias("kept_id")).checkpoint())


def merge_vendors(books: Books, merged: DataFrame) -> dict[str, DataFrame]:
    """The supplier table without merged records, and the referring tables with the kept ids."""
    tables = {"fin_vendors": books.vendors.join(merged, F.col("id") == F.col("merged_id"), "left_anti")}
    for name in REFERRING:
        rows = books.table(name)
        tables[name] = rows.join(merged, F.col("vendor_id") == F.col("merged_id"), "left").select(*[
            F.coalesce("kept_id", "vendor_id").alias(c) if c == "vendor_id" else F.col(c) for c in rows.columns])
    return tables


def merge_report(books: Books, merged: DataFrame) -> DataFrame:
    """Per kept supplier: merged records, redirected rows of each table, and what is owed to it now."""
    report = merged.groupBy(F.col("kept_id").alias("vendor_id")).agg(F.count(F.lit(1)).alias("merged"))
    for name, column in REFERRING.items():
        moved = (books.table(name).groupBy(F.col("vendor_id").alias("merged_id")).agg(F.count(F.lit(1)).alias("n"))
                 .join(merged, "merged_id").groupBy(F.col("kept_id").alias("vendor_id")).agg(F.sum("n").alias(column)))
        report = report.join(moved, "vendor_id", "left")
    owed = (books.payables.filter(~F.col("status").isin("paid", "void")).groupBy(F.col("vendor_id").alias("owner"))
            .agg(F.sum(F.col("amount") - F.col("paid_amount")).alias("open")))
    group = merged.unionByName(merged.select(F.col("kept_id").alias("merged_id"), "kept_id").distinct())
    owed = owed.join(group, F.col("owner") == F.col("merged_id")).groupBy(F.col("kept_id").alias("vendor_id")).agg(
        C.money_sum("open").alias("outstanding"))
    return (report.join(owed, "vendor_id", "left").fillna(0, list(REFERRING.values()))
            .select("vendor_id", "merged", *REFERRING.values(),
                    F.coalesce("outstanding", F.lit(0).cast("decimal(18,2)")).alias("outstanding")))


_MOVED = "\n".join(f", (SELECT count(*) FROM {table} t JOIN m ON m.vendor_id = t.vendor_id WHERE m.group_id = k.group_id) AS {name}"
                   for table, name in REFERRING.items())

MERGE_REPORT_SQL = f"""
WITH g AS ({VENDOR_DUPLICATE_GROUPS_SQL}),
m AS (SELECT vendor_id, group_id FROM g WHERE vendor_id <> group_id),
k AS (SELECT group_id, count(*) AS merged FROM m GROUP BY group_id)
SELECT k.group_id AS vendor_id, merged {_MOVED},
       CAST((SELECT coalesce(sum(amount - paid_amount), 0) FROM fin_payables p JOIN g ON g.vendor_id = p.vendor_id
             WHERE g.group_id = k.group_id AND p.status NOT IN ('paid', 'void')) AS DECIMAL(18,2)) AS outstanding
FROM k
"""
