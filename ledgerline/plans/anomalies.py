"""Bills that are far from what their supplier usually bills, for review before they are paid.

What is usual is learnt per supplier and currency from all its live bills: the
median of the logarithm of the amount, and how widely it spreads. As the spread of
a handful of bills says little, it is mixed with that of the other suppliers;
suppliers with very few bills are measured by their category. Medians and quartiles come
from mergeable sketches, so a supplier with very many bills is not gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.operators import payments as P
from ledgerline.operators.pages import with_places
from ledgerline.plans import ledger
from ledgerline.sources.tables import Books

#: From so many bills on a supplier is measured by itself; the others' spread counts as much as so many bills.
ENOUGH = 8
#: Amounts that are nearly always the same still may vary by a twentieth.
LEAST_SPREAD = 0.05


def usual_amounts(bills: DataFrame, by: list[str], prefix: str) -> DataFrame:
    """Per group the number of bills, and the middle and spread of the logarithms of their amounts."""
    quartiles = F.percentile_approx("size", [0.25, 0.5, 0.75], 10_000)
    return bills.groupBy(*by).agg(F.count(F.lit(1)).alias(f"{prefix}_bills"), quartiles.alias("q")).select(
        *by, f"{prefix}_bills", F.get("q", F.lit(1)).alias(f"{prefix}_middle"),
        ((F.get("q", F.lit(2)) - F.get("q", F.lit(0))) / 1.35).alias(f"{prefix}_spread"))


def unusual_bills(books: Books, threshold: float = 3.5) -> DataFrame:
    """Open bills whose amount lies ``threshold`` spreads or more from the usual, the strangest first.

    ``usual_amount`` is what the supplier usually bills in that currency and
    ``times_usual`` how many times that the bill is: about 100 or 0.01 for a
    misplaced decimal point.
    """
    live = (books.payables.filter("status != 'void' AND amount > 0")
            .select("id", "vendor_id", "category", F.upper(C.strip_ws("currency")).alias("currency"), "invoice_no", "due_date",
                    "amount", F.ln(F.col("amount").cast("double")).alias("size")))
    own = usual_amounts(live, ["vendor_id", "currency"], "own")
    shared = usual_amounts(live, ["category", "currency"], "shared")
    typical = own.filter(F.col("own_bills") >= ENOUGH).groupBy("currency").agg(F.avg("own_spread").alias("typical"))
    known = F.col("own_bills") >= ENOUGH
    middle = F.when(known, F.col("own_middle")).otherwise(F.col("shared_middle"))
    mixed = (F.col("own_bills") * F.col("own_spread") + ENOUGH * F.col("typical")) / (F.col("own_bills") + ENOUGH)
    spread = F.greatest(F.when(known, mixed).otherwise(F.col("shared_spread")), F.lit(LEAST_SPREAD))
    scored = (live.join(own, ["vendor_id", "currency"]).join(shared, ["category", "currency"])
              .join(typical, "currency", "left")
              .withColumn("score", F.abs(F.col("size") - middle) / spread).withColumn("usual", F.exp(middle))
              .filter(F.col("score") >= threshold))
    totals = P.applied_totals(books.payments).filter("side = 'payable'")
    unpaid = (ledger.apply_totals(books.payables, books.receivables.limit(0), totals)
              .filter("balance > 0 AND status != 'void'").select("id", "balance"))
    vendors = books.vendors.select(F.col("id").alias("vendor_id"), F.col("name").alias("vendor_name"))
    found = scored.join(unpaid, "id").join(vendors, "vendor_id", "left").select(
        "id", "vendor_id", "vendor_name", "invoice_no", "currency", "due_date", "amount", "balance",
        F.round("usual", 2).alias("usual_amount"), F.round(F.col("amount").cast("double") / F.col("usual"), 3).alias("times_usual"),
        F.round("score", 3).alias("score"), "own_bills")
    return with_places(found, [F.desc("score"), F.asc("id")], "rank")
