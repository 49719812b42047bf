"""Bookings pages: by supplier category, overview figures, full list and gaps.

Counts per category are taken per supplier first and then rolled up to the
category, so the join to suppliers carries one row per supplier instead of
one per booking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import codes
from ledgerline.functions import columns as C
from ledgerline.operators.running import running_sum
from ledgerline.plans.suppliers import RATE_CONTRACTS_SQL, rate_contracts
from ledgerline.sources.tables import Books


def by_service() -> tuple:
    """Service date ascending with missing dates last, then id."""
    return (F.col("service_date").asc_nulls_last(), F.col("id").asc())


def bookings_by_kind(books: Books, category: str = "hotel", status: str | None = None,
                     q: str = "") -> DataFrame:
    """Bookings of suppliers of one category, optionally one status, matching free text."""
    b = books.bookings
    if status is not None:
        b = b.filter(F.col("status") == status)
    v = (books.vendors.filter(F.col("category") == category)
         .select(F.col("id").alias("_vid"), F.col("name").alias("supplier"), "city", "country"))
    out = b.join(v, b["vendor_id"] == v["_vid"], "inner")
    out = out.filter(C.text_match(q, ["reference", "description", "supplier", "notes"]))
    return out.select("id", "supplier", C.join_nonblank(", ", "city", "country").alias("location"),
                      "reference", "description", "service_date", "pax", "status",
                      C.booking_tag("status").alias("tag")).orderBy(*by_service())


def bookings_kind_stats(books: Books, category: str = "hotel") -> DataFrame:
    """All, live and confirmed bookings and suppliers booked, for one supplier category."""
    per_vendor = (books.bookings.groupBy("vendor_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(C.is_live("status")).alias("live_n"),
                       F.count_if(F.col("status") == "confirmed").alias("conf_n")))
    v = books.vendors.filter(F.col("category") == category).select(F.col("id").alias("_vid"))
    j = per_vendor.join(v, per_vendor["vendor_id"] == v["_vid"], "inner")
    return j.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("bookings"),
                 F.coalesce(F.sum("live_n"), F.lit(0)).cast("long").alias("live"),
                 F.coalesce(F.sum("conf_n"), F.lit(0)).cast("long").alias("confirmed"),
                 F.count(F.lit(1)).alias("suppliers"))


def bookings_overview_stats(books: Books) -> DataFrame:
    """All bookings: total, live, confirmed and the earliest live service date."""
    b = books.bookings
    live = C.is_live("status")
    return b.agg(F.count(F.lit(1)).alias("total"), F.count_if(live).alias("live"),
                 F.count_if(F.col("status") == "confirmed").alias("confirmed"),
                 F.min(F.when(live, F.col("service_date"))).alias("next_departure"))


def bookings_by_category(books: Books) -> DataFrame:
    """Bookings per supplier category ('other' when unknown), live count and share."""
    per_vendor = (books.bookings.groupBy("vendor_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(C.is_live("status")).alias("live_n")))
    v = books.vendors.select(F.col("id").alias("_vid"), F.col("category").alias("_cat"))
    j = per_vendor.join(v, per_vendor["vendor_id"] == v["_vid"], "left")
    category = F.coalesce(C.empty_to_null("_cat"), F.lit("other"))
    g = j.groupBy(category.alias("category")).agg(F.sum("n").cast("long").alias("total"),
                                                  F.sum("live_n").cast("long").alias("live"))
    return (g.select("category", "total", "live",
                     (F.col("live") / F.col("total") * 100).cast("double").alias("live_share"))
             .orderBy(F.col("total").desc(), F.col("category").asc()))


def bookings_all(books: Books) -> DataFrame:
    """Every booking with supplier name and category label, by service date."""
    b = books.bookings
    v = books.vendors.select(F.col("id").alias("_vid"), F.col("name").alias("_vname"),
                             F.col("category").alias("_cat"))
    j = b.join(v, b["vendor_id"] == v["_vid"], "left")
    cat = C.empty_to_null("_cat")
    category_label = F.when(cat.isNull(), F.lit(C.DASH)).otherwise(
        C.label(cat, codes.VENDOR_CATEGORY_LABELS))
    return j.select("id", F.coalesce(F.col("_vname"), F.lit(C.DASH)).alias("supplier"),
                    category_label.alias("category_label"), "reference", "description",
                    "service_date", "pax", "status", C.booking_tag("status").alias("tag")
                    ).orderBy(*by_service())


def unbilled_bookings(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Confirmed or delivered past bookings with no live bill for the same supplier and tour."""
    a = C.as_date(as_of)
    b = books.bookings.filter(F.col("status").isin("confirmed", "delivered")
                              & (F.col("service_date") < a) & F.col("tour_id").isNotNull())
    billed = (books.payables.filter((F.col("status") != "void") & F.col("tour_id").isNotNull())
              .select(F.col("vendor_id").alias("_v"), F.col("tour_id").alias("_t")).distinct())
    out = b.join(billed, (b["vendor_id"] == billed["_v"]) & (b["tour_id"] == billed["_t"]), "left_anti")
    return out.select("id", "vendor_id", "tour_id", "service_date", "amount", "currency",
                      F.datediff(a, F.col("service_date")).alias("days_since"))


def bookings_without_valid_rate(books: Books) -> DataFrame:
    """Bookings (not cancelled, dated) whose supplier has no contract covering the service date.

    Coverage is found by a sweep instead of comparing each booking with every
    contract of its supplier: a contract adds +1 on its first valid day and
    -1 on the day after its last one (open ends never close; an open start
    is a null date, sorted before every date), and a date is covered when the running
    sum of these changes up to and including that date is positive. Events
    and bookings are ordered per supplier by date, events before bookings of
    the same date, and the running sum is computed by ``running_sum``, which
    spreads a supplier with many rows over many tasks. Each booking costs one
    row of the sort, whatever the number of contracts of its supplier.
    """
    b = books.bookings.filter((F.col("status") != "cancelled") & F.col("service_date").isNotNull())
    k = rate_contracts(books)
    # A contract that ends before it begins covers no day, but counts as a contract.
    valid = k.filter(F.coalesce(F.col("valid_from") <= F.col("valid_to"), F.lit(True)))
    starts = valid.select("vendor_id", F.col("valid_from").alias("at"), F.lit(1).alias("delta"))
    ends = valid.filter(F.col("valid_to").isNotNull()).select(
        "vendor_id", F.date_add("valid_to", 1).alias("at"), F.lit(-1).alias("delta"))
    events = starts.unionByName(ends).select(
        "vendor_id", "at", "delta", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("_bid"))
    queries = b.select("vendor_id", F.col("service_date").alias("at"), F.lit(0).alias("delta"),
                       F.lit(1).alias("_kind"), F.col("id").alias("_bid"))
    swept = running_sum(events.unionByName(queries), "vendor_id",
                        [F.col("at").asc_nulls_first(), F.col("_kind").asc(), F.col("_bid").asc_nulls_first()],
                        "delta", out_sum="_open")
    uncovered = swept.filter((F.col("_kind") == 1) & (F.col("_open") <= 0)).select(F.col("_bid").alias("id"))
    counts = k.groupBy(F.col("vendor_id").alias("_kv")).agg(F.count(F.lit(1)).alias("_n"))
    out = b.join(uncovered, "id", "left_semi")
    out = out.join(counts, out["vendor_id"] == counts["_kv"], "left")
    return out.select("id", "vendor_id", "service_date", "status",
                      F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("vendor_contracts"))


BOOKINGS_BY_KIND_SQL = """
SELECT b.id, v.name AS supplier,
       coalesce(nullif(concat_ws(', ', nullif(v.city, ''), nullif(v.country, '')), ''), '—') AS location,
       b.reference, b.description, b.service_date, b.pax, b.status,
       CASE b.status WHEN 'confirmed' THEN 'paid' WHEN 'cancelled' THEN 'void' ELSE 'partial' END AS tag
FROM fin_bookings b JOIN fin_vendors v ON v.id = b.vendor_id AND v.category = 'hotel'
ORDER BY b.service_date ASC NULLS LAST, b.id
"""

BOOKINGS_KIND_STATS_SQL = """
SELECT count(*) AS bookings, count(*) FILTER (WHERE b.status IN ('enquiry', 'quoted', 'confirmed')) AS live,
       count(*) FILTER (WHERE b.status = 'confirmed') AS confirmed, count(DISTINCT b.vendor_id) AS suppliers
FROM fin_bookings b JOIN fin_vendors v ON v.id = b.vendor_id AND v.category = 'hotel'
"""

BOOKINGS_OVERVIEW_STATS_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE status IN ('enquiry', 'quoted', 'confirmed')) AS live,
       count(*) FILTER (WHERE status = 'confirmed') AS confirmed,
       min(service_date) FILTER (WHERE status IN ('enquiry', 'quoted', 'confirmed')) AS next_departure
FROM fin_bookings
"""

BOOKINGS_BY_CATEGORY_SQL = """
SELECT category, total, live, CAST(live AS DOUBLE) / total * 100 AS live_share FROM (
  SELECT coalesce(nullif(v.category, ''), 'other') AS category, count(*) AS total,
         count(*) FILTER (WHERE b.status IN ('enquiry', 'quoted', 'confirmed')) AS live
  FROM fin_bookings b LEFT JOIN fin_vendors v ON v.id = b.vendor_id GROUP BY 1)
ORDER BY total DESC, category
"""

BOOKINGS_ALL_SQL = """
SELECT b.id, coalesce(v.name, '—') AS supplier,
       CASE WHEN v.category IS NULL OR v.category = '' THEN '—'
         WHEN v.category = 'airline' THEN 'Airline' WHEN v.category = 'hotel' THEN 'Hotel'
         WHEN v.category = 'transportation' THEN 'Transportation' WHEN v.category = 'admission' THEN 'Admission / attractions'
         WHEN v.category = 'guide' THEN 'Tour guide' WHEN v.category = 'tour' THEN 'Tour operator'
         WHEN v.category = 'restaurant' THEN 'Restaurant' WHEN v.category = 'landlord' THEN 'Landlord'
         WHEN v.category = 'utility' THEN 'Utility' WHEN v.category = 'payroll' THEN 'Payroll'
         WHEN v.category = 'other' THEN 'Other' ELSE v.category END AS category_label,
       b.reference, b.description, b.service_date, b.pax, b.status,
       CASE b.status WHEN 'confirmed' THEN 'paid' WHEN 'cancelled' THEN 'void' ELSE 'partial' END AS tag
FROM fin_bookings b LEFT JOIN fin_vendors v ON v.id = b.vendor_id
ORDER BY b.service_date ASC NULLS LAST, b.id
"""

UNBILLED_BOOKINGS_SQL = """
SELECT b.id, b.vendor_id, b.tour_id, b.service_date, b.amount, b.currency,
       CAST(DATE '2026-07-01' - b.service_date AS INTEGER) AS days_since
FROM fin_bookings b
WHERE b.status IN ('confirmed', 'delivered') AND b.service_date < DATE '2026-07-01' AND b.tour_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fin_payables p WHERE p.status <> 'void' AND p.vendor_id = b.vendor_id
                  AND p.tour_id = b.tour_id)
"""

BOOKINGS_WITHOUT_VALID_RATE_SQL = f"""
WITH k AS ({RATE_CONTRACTS_SQL})
SELECT b.id, b.vendor_id, b.service_date, b.status,
       (SELECT count(*) FROM k WHERE k.vendor_id = b.vendor_id) AS vendor_contracts
FROM fin_bookings b
WHERE b.status <> 'cancelled' AND b.service_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.vendor_id = b.vendor_id
                  AND (k.valid_from IS NULL OR k.valid_from <= b.service_date)
                  AND (k.valid_to IS NULL OR k.valid_to >= b.service_date))
"""
