"""Dashboard figures and the supplier directory summary.

Each figure is a conditional aggregate, computed in one pass over its
table; one-row figures from different tables are combined with scalar
subqueries, so no join between them is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.operators import payments as P
from ledgerline.plans import aging
from ledgerline.sources.tables import Books


def latest_contract_vendor(books: Books) -> DataFrame:
    """id and vendor_id of each rate contract, taken from its latest save."""
    return (books.rate_saves.groupBy("id")
            .agg(F.max_by("vendor_id", "updated_at").alias("vendor_id")))


def vendor_summary(books: Books) -> DataFrame:
    """Every supplier with live booking count, open amount owed and rate contract count.

    The three figures are aggregated per vendor before the joins, so each
    join sees one row per supplier.
    """
    live = (books.bookings.filter(C.is_live("status"))
            .groupBy(F.col("vendor_id").alias("_bv")).agg(F.count(F.lit(1)).alias("_live")))
    owed = (books.payables.filter(~F.col("status").isin("void", "paid"))
            .groupBy(F.col("vendor_id").alias("_pv"))
            .agg(F.sum(F.col("amount") - F.col("paid_amount")).alias("_owed")))
    rates = (latest_contract_vendor(books)
             .groupBy(F.col("vendor_id").alias("_rv")).agg(F.count(F.lit(1)).alias("_rates")))
    v = books.vendors
    out = (v.join(live, v["id"] == live["_bv"], "left")
            .join(owed, v["id"] == owed["_pv"], "left")
            .join(rates, v["id"] == rates["_rv"], "left"))
    return out.select(
        "id", "name", "category", "city", "country", "email", "phone", "contact_person",
        "terms_days", "active", "notes",
        F.coalesce(F.col("_live"), F.lit(0)).cast("long").alias("upcoming_bookings"),
        F.coalesce(F.col("_owed"), F.lit(0)).cast("decimal(18,2)").alias("outstanding"),
        F.coalesce(F.col("_rates"), F.lit(0)).cast("long").alias("rate_count"))


def dashboard_payables(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Open amount owed, open bill count and overdue count per kind and category."""
    p = aging.open_payables(books, as_of, names=False, tours=False)
    late = F.col("due_date").isNotNull() & (F.col("due_date") < C.as_date(as_of))
    return (p.groupBy("kind", "category")
            .agg(C.money_sum("balance").alias("open_balance"),
                 F.count(F.lit(1)).alias("open_count"),
                 F.count_if(late).alias("overdue_count")))


def dashboard_receivables(books: Books) -> DataFrame:
    """Open amount due per invoice type (a missing type counts as 'client')."""
    r = aging.open_receivables(books, names=False, tours=False)
    return (r.groupBy(F.coalesce(F.col("invoice_type"), F.lit("client")).alias("invoice_type"))
            .agg(C.money_sum("balance").alias("open_balance"),
                 F.count(F.lit(1)).alias("open_count")))


def dashboard_counts(books: Books) -> DataFrame:
    """One row: active suppliers, tours, open orders, distinct payments out and in.

    Each table is aggregated once; the payment log is de-duplicated by id
    (map-side first) and both directions are counted in the same pass.
    """
    tours = books.tours.agg(F.count(F.lit(1))).scalar()
    open_pos = books.purchase_orders.agg(F.count_if(F.col("status") == "open")).scalar()
    pay = (P.unique_payments(books.payments.select("id", "direction"))
           .agg(F.struct(F.count_if(F.col("direction") == "out").alias("o"),
                         F.count_if(F.col("direction") == "in").alias("i"))).scalar())
    return books.vendors.agg(F.count_if(F.col("active")).alias("vendors")).select(
        F.col("vendors").cast("long").alias("vendors"), tours.cast("long").alias("tours"),
        open_pos.cast("long").alias("open_pos"), pay["o"].cast("long").alias("payments_out"),
        pay["i"].cast("long").alias("payments_in"))


def live_bookings_by_category(books: Books) -> DataFrame:
    """Live bookings per supplier category, active suppliers only.

    Bookings are counted per vendor first, so the join to suppliers carries
    one row per vendor rather than one per booking.
    """
    per_vendor = (books.bookings.filter(C.is_live("status"))
                  .groupBy(F.col("vendor_id").alias("_bv")).agg(F.count(F.lit(1)).alias("_n")))
    v = books.vendors.filter(F.col("active")).select("id", "category")
    return (per_vendor.join(v, per_vendor["_bv"] == v["id"], "inner")
            .groupBy("category").agg(F.sum("_n").cast("long").alias("live_bookings")))


def dashboard_figures(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """The one-row dashboard: bills owed, operating costs, client dues and counts."""
    p = dashboard_payables(books, as_of)
    r = dashboard_receivables(books)
    booking = F.col("kind") == "booking"
    ops = F.col("kind") == "operational"

    def ops_cat(cat: str):
        return C.money_sum(F.when(ops & (F.col("category") == cat), F.col("open_balance")))

    figures = p.agg(
        C.money_sum(F.when(booking, F.col("open_balance"))).alias("owed"),
        F.coalesce(F.sum(F.when(booking, F.col("overdue_count"))), F.lit(0)).cast("long").alias("overdue"),
        F.coalesce(F.sum(F.when(booking, F.col("open_count"))), F.lit(0)).cast("long").alias("open_bills"),
        C.money_sum(F.when(ops, F.col("open_balance"))).alias("ops_all"),
        ops_cat("utilities").alias("ops_utilities"),
        ops_cat("office_rental").alias("ops_rental"),
        ops_cat("salary").alias("ops_salary"),
        ops_cat("office").alias("ops_office"),
        ops_cat("other").alias("ops_other"))
    dues = r.agg(F.struct(
        C.money_sum(F.when(F.col("invoice_type") == "client", F.col("open_balance"))).alias("c"),
        C.money_sum(F.when(F.col("invoice_type") == "visa", F.col("open_balance"))).alias("v"),
        C.money_sum("open_balance").alias("t"))).scalar()
    counts = dashboard_counts(books).select(F.struct("*")).scalar()
    schedule = (F.when(F.col("overdue") > 0, F.concat(F.col("overdue").cast("string"), F.lit(" overdue")))
                .when(F.col("open_bills") > 0, F.col("open_bills").cast("string"))
                .otherwise(F.lit("")))
    return figures.select(
        "owed", "overdue", "open_bills", schedule.alias("schedule_text"), "ops_all",
        "ops_utilities", "ops_rental", "ops_salary", "ops_office", "ops_other",
        dues["c"].alias("client_due"), dues["v"].alias("visa_due"), dues["t"].alias("total_due"),
        *[counts[c].alias(c) for c in ("open_pos", "payments_out", "payments_in", "vendors", "tours")])


VENDOR_SUMMARY_SQL = """
WITH latest AS (SELECT id, arg_max(vendor_id, updated_at) AS vendor_id FROM fin_rate_saves GROUP BY id),
live AS (SELECT vendor_id, count(*) AS n FROM fin_bookings
         WHERE status IN ('enquiry', 'quoted', 'confirmed') GROUP BY vendor_id),
owed AS (SELECT vendor_id, sum(amount - paid_amount) AS s FROM fin_payables
         WHERE status NOT IN ('void', 'paid') GROUP BY vendor_id),
rates AS (SELECT vendor_id, count(*) AS n FROM latest GROUP BY vendor_id)
SELECT v.id, v.name, v.category, v.city, v.country, v.email, v.phone, v.contact_person,
       v.terms_days, v.active, v.notes,
       CAST(coalesce(live.n, 0) AS BIGINT) AS upcoming_bookings,
       CAST(coalesce(owed.s, 0) AS DECIMAL(18,2)) AS outstanding,
       CAST(coalesce(rates.n, 0) AS BIGINT) AS rate_count
FROM fin_vendors v LEFT JOIN live ON live.vendor_id = v.id
LEFT JOIN owed ON owed.vendor_id = v.id LEFT JOIN rates ON rates.vendor_id = v.id
"""

DASHBOARD_PAYABLES_SQL = f"""
WITH pa AS ({aging.PAYABLES_AGING_SQL})
SELECT kind, category, CAST(sum(balance) AS DECIMAL(18,2)) AS open_balance, count(*) AS open_count,
       count(*) FILTER (WHERE due_date < DATE '2026-07-01') AS overdue_count
FROM pa WHERE status <> 'paid' GROUP BY kind, category
"""

DASHBOARD_RECEIVABLES_SQL = f"""
WITH ra AS ({aging.RECEIVABLES_AGING_SQL})
SELECT coalesce(invoice_type, 'client') AS invoice_type, CAST(sum(balance) AS DECIMAL(18,2)) AS open_balance,
       count(*) AS open_count
FROM ra WHERE status <> 'settled' GROUP BY 1
"""

DASHBOARD_COUNTS_SQL = """
SELECT (SELECT count(*) FILTER (WHERE active) FROM fin_vendors) AS vendors,
       (SELECT count(*) FROM fin_tours) AS tours,
       (SELECT count(*) FILTER (WHERE status = 'open') FROM fin_purchase_orders) AS open_pos,
       (SELECT count(DISTINCT id) FILTER (WHERE direction = 'out') FROM fin_payments) AS payments_out,
       (SELECT count(DISTINCT id) FILTER (WHERE direction = 'in') FROM fin_payments) AS payments_in
"""

LIVE_BOOKINGS_BY_CATEGORY_SQL = """
SELECT v.category, count(*) AS live_bookings
FROM fin_bookings b JOIN fin_vendors v ON v.id = b.vendor_id AND v.active
WHERE b.status IN ('enquiry', 'quoted', 'confirmed')
GROUP BY v.category
"""

DASHBOARD_FIGURES_SQL = f"""
WITH p AS ({DASHBOARD_PAYABLES_SQL}), r AS ({DASHBOARD_RECEIVABLES_SQL}), c AS ({DASHBOARD_COUNTS_SQL}),
pf AS (
  SELECT CAST(coalesce(sum(open_balance) FILTER (WHERE kind = 'booking'), 0) AS DECIMAL(18,2)) AS owed,
         CAST(coalesce(sum(overdue_count) FILTER (WHERE kind = 'booking'), 0) AS BIGINT) AS overdue,
         CAST(coalesce(sum(open_count) FILTER (WHERE kind = 'booking'), 0) AS BIGINT) AS open_bills,
         CAST(coalesce(sum(open_balance) FILTER (WHERE kind = 'operational'), 0) AS DECIMAL(18,2)) AS ops_all,
         CAST(coalesce(sum(open_balance) FILTER (WHERE kind = 'operational' AND category = 'utilities'), 0) AS DECIMAL(18,2)) AS ops_utilities,
         CAST(coalesce(sum(open_balance) FILTER (WHERE kind = 'operational' AND category = 'office_rental'), 0) AS DECIMAL(18,2)) AS ops_rental,
         CAST(coalesce(sum(open_balance) FILTER (WHERE kind = 'operational' AND category = 'salary'), 0) AS DECIMAL(18,2)) AS ops_salary,
         CAST(coalesce(sum(open_balance) FILTER (WHERE kind = 'operational' AND category = 'office'), 0) AS DECIMAL(18,2)) AS ops_office,
         CAST(coalesce(sum(open_balance) FILTER (WHERE kind = 'operational' AND category = 'other'), 0) AS DECIMAL(18,2)) AS ops_other
  FROM p),
rf AS (
  SELECT CAST(coalesce(sum(open_balance) FILTER (WHERE invoice_type = 'client'), 0) AS DECIMAL(18,2)) AS client_due,
         CAST(coalesce(sum(open_balance) FILTER (WHERE invoice_type = 'visa'), 0) AS DECIMAL(18,2)) AS visa_due,
         CAST(coalesce(sum(open_balance), 0) AS DECIMAL(18,2)) AS total_due
  FROM r)
SELECT owed, overdue, open_bills,
       CASE WHEN overdue > 0 THEN CAST(overdue AS VARCHAR) || ' overdue'
            WHEN open_bills > 0 THEN CAST(open_bills AS VARCHAR) ELSE '' END AS schedule_text,
       ops_all, ops_utilities, ops_rental, ops_salary, ops_office, ops_other,
       client_due, visa_due, total_due, open_pos, payments_out, payments_in, vendors, tours
FROM pf, rf, c
"""
