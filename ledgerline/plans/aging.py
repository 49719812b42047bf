"""Aging of bills and invoices, tour margins and the reports built on them.

``payables_aging`` and ``receivables_aging`` are the two base views: every
live bill (invoice) with its party name, tour code, open balance and aging
bucket as of a date. Most other reports filter or aggregate them.

Plan notes: the party and tour tables are joined to the fact once; AQE turns
these into broadcast joins when the runtime size of the dimension is below
the broadcast threshold and otherwise keeps a sort-merge join with skew
splitting, so a supplier holding a large share of all bills does not land in
a single task. Aggregates are computed before joins wherever the join only
adds a label (tour margin, tour cost breakdown), so the join sees one row
per key instead of one per bill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import codes
from ledgerline.functions import columns as C
from ledgerline.sources.tables import Books


def payables_aging(books: Books, as_of: dt.date = C.DEFAULT_AS_OF, *,
                   names: bool = True, tours: bool = True) -> DataFrame:
    """Every bill that is not void and whose supplier exists, with balance and bucket.

    Reports that need neither the supplier name nor the tour code pass
    ``names=False`` / ``tours=False``: the supplier check then becomes a
    semi join and the tour lookup is skipped (tour ids are unique, so the
    left join never changes the row set).
    """
    p = books.payables.filter(F.col("status") != "void").alias("p")
    v = books.vendors.select(F.col("id").alias("_vid"), F.col("name").alias("vendor_name"))
    if names:
        out = p.join(v, p["vendor_id"] == v["_vid"], "inner")
    else:
        out = p.join(v.select("_vid"), p["vendor_id"] == v["_vid"], "left_semi")
        out = out.withColumn("vendor_name", F.lit(None).cast("string"))
    if tours:
        t = books.tours.select(F.col("id").alias("_tid"), F.col("code").alias("tour_code"))
        out = out.join(t, p["tour_id"] == t["_tid"], "left")
    else:
        out = out.withColumn("tour_code", F.lit(None).cast("string"))
    return out.select(
        "p.*", "vendor_name", "tour_code",
        (F.col("amount") - F.col("paid_amount")).alias("balance"),
        C.aging_bucket("status", "paid", "due_date", as_of).alias("aging_bucket"))


def receivables_aging(books: Books, as_of: dt.date = C.DEFAULT_AS_OF, *,
                      names: bool = True, tours: bool = True) -> DataFrame:
    """Every invoice that is not written off and whose client exists, with balance and bucket."""
    r = books.receivables.filter(F.col("status") != "written_off").alias("r")
    c = books.clients.select(F.col("id").alias("_cid"), F.col("name").alias("client_name"))
    if names:
        out = r.join(c, r["client_id"] == c["_cid"], "inner")
    else:
        out = r.join(c.select("_cid"), r["client_id"] == c["_cid"], "left_semi")
        out = out.withColumn("client_name", F.lit(None).cast("string"))
    if tours:
        t = books.tours.select(F.col("id").alias("_tid"), F.col("code").alias("tour_code"))
        out = out.join(t, r["tour_id"] == t["_tid"], "left")
    else:
        out = out.withColumn("tour_code", F.lit(None).cast("string"))
    return out.select(
        "r.*", "client_name", "tour_code",
        (F.col("amount") - F.col("received_amount")).alias("balance"),
        C.aging_bucket("status", "settled", "due_date", as_of).alias("aging_bucket"))


def open_payables(books: Books, as_of: dt.date = C.DEFAULT_AS_OF, **kw) -> DataFrame:
    """Aged bills that are still open (status not 'paid')."""
    return payables_aging(books, as_of, **kw).filter(F.col("status") != "paid")


def open_receivables(books: Books, as_of: dt.date = C.DEFAULT_AS_OF, **kw) -> DataFrame:
    """Aged invoices that are still open (status not 'settled')."""
    return receivables_aging(books, as_of, **kw).filter(F.col("status") != "settled")


def tour_margin(books: Books) -> DataFrame:
    """Revenue against supplier cost for every tour, zeros for tours with nothing billed.

    Both sides are summed per tour before the join, and null tour ids are
    dropped first so that operational bills never form one hot group.
    """
    rev = (books.receivables
           .filter((F.col("status") != "written_off") & F.col("tour_id").isNotNull())
           .groupBy(F.col("tour_id").alias("_rt")).agg(F.sum("amount").alias("_rev")))
    cost = (books.payables
            .filter((F.col("status") != "void") & F.col("tour_id").isNotNull())
            .groupBy(F.col("tour_id").alias("_ct")).agg(F.sum("amount").alias("_cost")))
    t = books.tours
    out = (t.join(rev, t["id"] == rev["_rt"], "left")
            .join(cost, t["id"] == cost["_ct"], "left"))
    revenue = F.coalesce(F.col("_rev"), F.lit(0)).cast("decimal(18,2)")
    cost_c = F.coalesce(F.col("_cost"), F.lit(0)).cast("decimal(18,2)")
    return out.select(
        "id", "code", "title", "pax", "status", "start_date",
        revenue.alias("revenue"), cost_c.alias("cost"),
        (revenue - cost_c).cast("decimal(18,2)").alias("margin"))


def bucket_rows(df: DataFrame, side: str, buckets: tuple[str, ...]) -> DataFrame:
    """One pass of conditional sums, then one output row per bucket (zeros kept)."""
    aggs = []
    for i, b in enumerate(buckets):
        hit = F.col("aging_bucket") == b
        aggs.append(C.money_sum(F.when(hit, F.col("balance"))).alias(f"b{i}"))
        aggs.append(F.count_if(hit).alias(f"n{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(b).alias("aging_bucket"),
                              F.col(f"b{i}").alias("balance"), F.col(f"n{i}").alias("row_count"))
                     for i, b in enumerate(buckets)])
    return wide.select(F.inline(rows))


def aging_report(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Open balances of both sides in the five displayed buckets: exactly ten rows."""
    pay = bucket_rows(open_payables(books, as_of, names=False, tours=False), "payables", codes.DISPLAY_BUCKETS)
    rec = bucket_rows(open_receivables(books, as_of, names=False, tours=False), "receivables", codes.DISPLAY_BUCKETS)
    return pay.unionByName(rec)


def oldest_outstanding(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Bills and invoices more than 90 days late, oldest due date first."""
    pay = (payables_aging(books, as_of, tours=False).filter(F.col("aging_bucket") == "90+")
           .select(F.lit("Owed").alias("direction"), "id", F.col("vendor_name").alias("party"),
                   "due_date", "balance"))
    rec = (receivables_aging(books, as_of, tours=False).filter(F.col("aging_bucket") == "90+")
           .select(F.lit("Due in").alias("direction"), "id", F.col("client_name").alias("party"),
                   "due_date", "balance"))
    return pay.unionByName(rec).orderBy(F.col("due_date").asc_nulls_last(), "direction", "id")


def margin_by_tour(books: Books) -> DataFrame:
    """Tour margins with percentage, latest departures first (undated tours on top)."""
    m = tour_margin(books)
    return (m.select("id", "code", "title", "start_date", "pax", "revenue", "cost", "margin",
                     C.ratio_pct_1("margin", "revenue").alias("margin_pct"))
             .orderBy(F.col("start_date").desc_nulls_first(), "id"))


def margin_totals(books: Books) -> DataFrame:
    """Company-wide revenue, cost, margin and margin percentage: one row."""
    m = tour_margin(books)
    tot = m.agg(F.count(F.lit(1)).alias("tours"), C.money_sum("revenue").alias("revenue"),
                C.money_sum("cost").alias("cost"))
    margin = (F.col("revenue") - F.col("cost")).cast("decimal(18,2)")
    return tot.select("tours", "revenue", "cost", margin.alias("margin"),
                      C.ratio_pct_1(margin, "revenue").alias("margin_pct"))


def outstanding_by_currency(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Open balances per side, currency and bucket (undated included), never mixing currencies."""
    pay = open_payables(books, as_of, names=False, tours=False).select(F.lit("payables").alias("side"), "currency",
                                             "aging_bucket", "balance")
    rec = open_receivables(books, as_of, names=False, tours=False).select(F.lit("receivables").alias("side"), "currency",
                                                "aging_bucket", "balance")
    return (pay.unionByName(rec).groupBy("side", "currency", "aging_bucket")
            .agg(C.money_sum("balance").alias("balance"), F.count(F.lit(1)).alias("row_count")))


def client_overdue_exposure(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Per client: open balance, overdue balance and count, oldest overdue due date."""
    r = open_receivables(books, as_of, tours=False)
    late = F.col("due_date").isNotNull() & (F.col("due_date") < C.as_date(as_of))
    return (r.groupBy("client_id", "client_name")
            .agg(C.money_sum("balance").alias("open_balance"),
                 C.money_sum(F.when(late, F.col("balance"))).alias("overdue_balance"),
                 F.count_if(late).alias("overdue_count"),
                 F.min(F.when(late, F.col("due_date"))).alias("oldest_due")))


def tour_cost_breakdown(books: Books) -> DataFrame:
    """Supplier cost of each tour split by bill category, for tours that have bills."""
    p = books.payables.filter((F.col("status") != "void") & F.col("tour_id").isNotNull())
    per = (p.groupBy("tour_id", "category")
            .agg(C.money_sum("amount").alias("cost"), F.count(F.lit(1)).alias("bills"),
                 C.money_sum(F.when(F.col("status") != "paid",
                                    F.col("amount") - F.col("paid_amount"))).alias("open_balance")))
    t = books.tours.select(F.col("id").alias("_tid"), "code")
    return (per.join(t, per["tour_id"] == t["_tid"], "inner")
               .select("tour_id", "code", "category", "cost", "bills", "open_balance"))


# Oracle SQL (DuckDB dialect) over the tables registered as views under their
# names, with the default as-of date 2026-07-01.
PAYABLES_AGING_SQL = """
SELECT p.*, v.name AS vendor_name, t.code AS tour_code,
       CAST(p.amount - p.paid_amount AS DECIMAL(15,2)) AS balance,
       CASE WHEN p.status = 'paid' THEN 'settled'
            WHEN p.due_date IS NULL THEN 'undated'
            WHEN p.due_date >= DATE '2026-07-01' THEN 'current'
            WHEN DATE '2026-07-01' - p.due_date <= 30 THEN '1-30'
            WHEN DATE '2026-07-01' - p.due_date <= 60 THEN '31-60'
            WHEN DATE '2026-07-01' - p.due_date <= 90 THEN '61-90'
            ELSE '90+' END AS aging_bucket
FROM fin_payables p
JOIN fin_vendors v ON v.id = p.vendor_id
LEFT JOIN fin_tours t ON t.id = p.tour_id
WHERE p.status <> 'void'
"""

RECEIVABLES_AGING_SQL = """
SELECT r.*, c.name AS client_name, t.code AS tour_code,
       CAST(r.amount - r.received_amount AS DECIMAL(15,2)) AS balance,
       CASE WHEN r.status = 'settled' THEN 'settled'
            WHEN r.due_date IS NULL THEN 'undated'
            WHEN r.due_date >= DATE '2026-07-01' THEN 'current'
            WHEN DATE '2026-07-01' - r.due_date <= 30 THEN '1-30'
            WHEN DATE '2026-07-01' - r.due_date <= 60 THEN '31-60'
            WHEN DATE '2026-07-01' - r.due_date <= 90 THEN '61-90'
            ELSE '90+' END AS aging_bucket
FROM fin_receivables r
JOIN fin_clients c ON c.id = r.client_id
LEFT JOIN fin_tours t ON t.id = r.tour_id
WHERE r.status <> 'written_off'
"""

TOUR_MARGIN_SQL = """
WITH rev AS (SELECT tour_id, sum(amount) AS s FROM fin_receivables
             WHERE status <> 'written_off' AND tour_id IS NOT NULL GROUP BY tour_id),
     cost AS (SELECT tour_id, sum(amount) AS s FROM fin_payables
              WHERE status <> 'void' AND tour_id IS NOT NULL GROUP BY tour_id)
SELECT t.id, t.code, t.title, t.pax, t.status, t.start_date,
       CAST(coalesce(rev.s, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(cost.s, 0) AS DECIMAL(18,2)) AS cost,
       CAST(coalesce(rev.s, 0) - coalesce(cost.s, 0) AS DECIMAL(18,2)) AS margin
FROM fin_tours t LEFT JOIN rev ON rev.tour_id = t.id LEFT JOIN cost ON cost.tour_id = t.id
"""

AGING_REPORT_SQL = f"""
WITH pa AS ({PAYABLES_AGING_SQL}), ra AS ({RECEIVABLES_AGING_SQL}),
open_items AS (
  SELECT 'payables' AS side, aging_bucket, balance FROM pa WHERE status <> 'paid'
  UNION ALL
  SELECT 'receivables', aging_bucket, balance FROM ra WHERE status <> 'settled'),
grid AS (
  SELECT s.side, b.aging_bucket FROM (VALUES ('payables'), ('receivables')) s(side),
         (VALUES ('current'), ('1-30'), ('31-60'), ('61-90'), ('90+')) b(aging_bucket))
SELECT g.side, g.aging_bucket, CAST(coalesce(sum(o.balance), 0) AS DECIMAL(18,2)) AS balance,
       count(o.balance) AS row_count
FROM grid g LEFT JOIN open_items o ON o.side = g.side AND o.aging_bucket = g.aging_bucket
GROUP BY g.side, g.aging_bucket
"""

OLDEST_OUTSTANDING_SQL = f"""
WITH pa AS ({PAYABLES_AGING_SQL}), ra AS ({RECEIVABLES_AGING_SQL})
SELECT * FROM (
  SELECT 'Owed' AS direction, id, vendor_name AS party, due_date, balance FROM pa WHERE aging_bucket = '90+'
  UNION ALL
  SELECT 'Due in', id, client_name, due_date, balance FROM ra WHERE aging_bucket = '90+')
ORDER BY due_date ASC NULLS LAST, direction, id
"""

MARGIN_BY_TOUR_SQL = f"""
WITH m AS ({TOUR_MARGIN_SQL})
SELECT id, code, title, start_date, pax, revenue, cost, margin,
       CASE WHEN revenue <> 0 THEN CAST(round(CAST(margin AS DECIMAL(38,10)) * 100 / revenue, 1) AS DOUBLE) END AS margin_pct
FROM m ORDER BY start_date DESC NULLS FIRST, id
"""

MARGIN_TOTALS_SQL = f"""
WITH m AS ({TOUR_MARGIN_SQL}),
s AS (SELECT count(*) AS tours, CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS revenue,
             CAST(coalesce(sum(cost), 0) AS DECIMAL(18,2)) AS cost FROM m)
SELECT tours, revenue, cost, CAST(revenue - cost AS DECIMAL(18,2)) AS margin,
       CASE WHEN revenue <> 0 THEN CAST(round(CAST(revenue - cost AS DECIMAL(38,10)) * 100 / revenue, 1) AS DOUBLE) END AS margin_pct
FROM s
"""

OUTSTANDING_BY_CURRENCY_SQL = f"""
WITH pa AS ({PAYABLES_AGING_SQL}), ra AS ({RECEIVABLES_AGING_SQL})
SELECT side, currency, aging_bucket, CAST(sum(balance) AS DECIMAL(18,2)) AS balance, count(*) AS row_count
FROM (SELECT 'payables' AS side, currency, aging_bucket, balance FROM pa WHERE status <> 'paid'
      UNION ALL
      SELECT 'receivables', currency, aging_bucket, balance FROM ra WHERE status <> 'settled')
GROUP BY side, currency, aging_bucket
"""

CLIENT_OVERDUE_EXPOSURE_SQL = f"""
WITH ra AS ({RECEIVABLES_AGING_SQL})
SELECT client_id, client_name, CAST(sum(balance) AS DECIMAL(18,2)) AS open_balance,
       CAST(coalesce(sum(balance) FILTER (WHERE due_date < DATE '2026-07-01'), 0) AS DECIMAL(18,2)) AS overdue_balance,
       count(*) FILTER (WHERE due_date < DATE '2026-07-01') AS overdue_count,
       min(due_date) FILTER (WHERE due_date < DATE '2026-07-01') AS oldest_due
FROM ra WHERE status <> 'settled' GROUP BY client_id, client_name
"""

TOUR_COST_BREAKDOWN_SQL = """
SELECT p.tour_id, t.code, p.category, CAST(sum(p.amount) AS DECIMAL(18,2)) AS cost, count(*) AS bills,
       CAST(coalesce(sum(p.amount - p.paid_amount) FILTER (WHERE p.status <> 'paid'), 0) AS DECIMAL(18,2)) AS open_balance
FROM fin_payables p JOIN fin_tours t ON t.id = p.tour_id
WHERE p.status <> 'void'
GROUP BY p.tour_id, t.code, p.category
"""
