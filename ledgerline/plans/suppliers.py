"""Supplier directory, supplier pages, purchase orders and supplier data quality.

Per-supplier figures are aggregated per ``vendor_id`` before they are joined
to the supplier table, so joins carry one row per supplier. Where a figure
must be attached back to every row of a supplier (its booking count), an
aggregate is joined back instead of a window over the supplier: a window
would put all rows of a hot supplier into one task, while the join lets AQE
split the hot partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import codes
from ledgerline.functions import columns as C
from ledgerline.operators.components import connected_components
from ledgerline.plans.dashboard import vendor_summary
from ledgerline.sources.tables import Books


def supplier_stats(books: Books) -> DataFrame:
    """Headline figures over all suppliers: one row."""
    s = vendor_summary(books)
    return s.agg(F.count(F.lit(1)).alias("suppliers"),
                 F.count_distinct(F.when(C.has_text("country"), F.col("country"))).alias("countries"),
                 F.count_if(F.col("category") == "hotel").alias("hotels"),
                 F.coalesce(F.sum("upcoming_bookings"), F.lit(0)).cast("long").alias("live_bookings"),
                 F.coalesce(F.sum("rate_count"), F.lit(0)).cast("long").alias("rates"),
                 F.count_if(C.has_text("email")).alias("with_email"))


def supplier_facets(books: Books) -> DataFrame:
    """Supplier counts per category, per country and per city within country."""
    v = books.vendors
    null_s = F.lit(None).cast("string")
    cat = v.groupBy(F.col("category").alias("value")).agg(F.count(F.lit(1)).alias("suppliers")) \
        .select(F.lit("category").alias("facet"), "value", null_s.alias("country"), "suppliers")
    country = (v.filter(C.has_text("country"))
               .groupBy(F.col("country").alias("value")).agg(F.count(F.lit(1)).alias("suppliers"))
               .select(F.lit("country").alias("facet"), "value", null_s.alias("country"), "suppliers"))
    city = (v.filter(C.has_text("city"))
            .groupBy(F.col("city").alias("value"), "country").agg(F.count(F.lit(1)).alias("suppliers"))
            .select(F.lit("city").alias("facet"), "value", "country", "suppliers"))
    return cat.unionByName(country).unionByName(city)


def supplier_search(books: Books, country: str | None = None, city: str | None = None,
                    category: str | None = None, mode: str | None = None, q: str = "") -> DataFrame:
    """The supplier directory filtered by place, category, live/owed status and free text."""
    s = vendor_summary(books)
    for column, value in (("country", country), ("city", city), ("category", category)):
        if value is not None:
            s = s.filter(F.col(column) == value)
    if mode == "live":
        s = s.filter(F.col("upcoming_bookings") > 0)
    elif mode == "owed":
        s = s.filter(F.col("outstanding") > 0)
    elif mode is not None:
        raise ValueError(f"unknown mode {mode!r}")
    return s.filter(C.text_match(q, ["name", "email", "phone", "contact_person", "city", "notes"]))


def supplier_live_bookings(books: Books) -> DataFrame:
    """Live bookings of known suppliers with the supplier's name."""
    b = books.bookings.filter(C.is_live("status"))
    v = books.vendors.select(F.col("id").alias("_vid"), F.col("name").alias("vendor_name"))
    return b.join(v, b["vendor_id"] == v["_vid"], "inner").drop("_vid").drop("created_at")


def supplier_bookings(books: Books) -> DataFrame:
    """Every booking with its supplier's booking count and a status tag."""
    b = books.bookings
    counts = b.groupBy(F.col("vendor_id").alias("_vid")).agg(F.count(F.lit(1)).alias("vendor_bookings"))
    out = b.join(counts, b["vendor_id"] == counts["_vid"], "inner")
    return out.select("id", "vendor_id", "reference", "description", "service_date", "pax", "status",
                      "amount", "currency", "tour_id", "notes", "vendor_bookings",
                      C.booking_tag("status").alias("tag"))


def supplier_detail(books: Books) -> DataFrame:
    """Display record of each supplier."""
    v = books.vendors
    status = F.when(F.col("active") == F.lit(False), F.lit("Inactive")).otherwise(F.lit("Active"))
    return v.select("id", "name",
                    C.label("category", codes.VENDOR_CATEGORY_LABELS).alias("category_label"),
                    C.join_nonblank(", ", "city", "country").alias("location"),
                    C.or_dash("email").alias("email"), C.or_dash("phone").alias("phone"),
                    C.or_dash("contact_person").alias("contact_person"),
                    F.concat(F.col("terms_days").cast("string"), F.lit(" days")).alias("terms_text"),
                    status.alias("status_label"))


def rate_contracts(books: Books) -> DataFrame:
    """Fold the save history of rate contracts into the current contract per id.

    Plain columns come from the latest save (a later null wins); the three
    file columns come together from the latest save that attached a file.
    Both are ``max_by`` aggregates, merged map-side, so a contract saved
    many times is never gathered in one place. Exact repeats of a save share
    ``updated_at`` and therefore count once.
    """
    plain = ["vendor_id", "title", "rate_type", "valid_from", "valid_to", "currency",
             "rate_detail", "url", "notes", "updated_at"]
    files = ["storage_path", "file_name", "size_bytes"]
    s = books.rate_saves
    with_file = F.when(F.col("storage_path").isNotNull(), F.col("updated_at"))
    g = s.groupBy("id").agg(
        F.max_by(F.struct(*plain), "updated_at").alias("_latest"),
        F.max_by(F.struct(*files), with_file).alias("_file"),
        F.count_distinct("updated_at").alias("saves"))
    return g.select("id", *[F.col(f"_latest.{c}").alias(c) for c in plain[:-1]],
                    *[F.col(f"_file.{c}").alias(c) for c in files],
                    F.col("_latest.updated_at").alias("updated_at"), "saves")


def supplier_rates(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Current rate contracts with validity text and an expired flag as of a date."""
    r = rate_contracts(books)
    validity = (F.when(F.col("valid_from").isNull() & F.col("valid_to").isNull(), F.lit(C.DASH))
                .otherwise(F.concat(C.long_date_or_dash("valid_from"), F.lit(" → "),
                                    F.coalesce(C.long_date("valid_to"), F.lit("open")))))
    return r.select("id", "vendor_id", "title",
                    F.regexp_replace("rate_type", "^([^_]*)_", "$1 ").alias("rate_type_text"),
                    validity.alias("validity"), "valid_to",
                    F.coalesce(F.col("valid_to") < C.as_date(as_of), F.lit(False)).alias("expired"),
                    "rate_detail", "url", F.col("storage_path").isNotNull().alias("has_file"))


def top_vendors_by_spend(books: Books, k: int = 20) -> DataFrame:
    """The k suppliers with the largest billed amounts, ranked.

    Bills are summed per supplier first; the top-k is a ``TakeOrderedAndProject``
    that keeps only k candidates per task, and the rank is numbered over those k rows.
    """
    p = books.payables.filter(F.col("status") != "void")
    per = p.groupBy("vendor_id").agg(C.money_sum("amount").alias("billed"),
                                     F.count(F.lit(1)).alias("bills"))
    v = books.vendors.select(F.col("id").alias("_vid"), "name")
    top = (per.join(v, per["vendor_id"] == v["_vid"], "inner")
              .orderBy(F.col("billed").desc(), F.col("vendor_id").asc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("billed").desc(), F.col("vendor_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "vendor_id", "name", "billed", "bills")


def po_stats(books: Books) -> DataFrame:
    """Open orders, committed amount, closed orders and all orders: one row."""
    po = books.purchase_orders
    is_open = F.col("status") == "open"
    return po.agg(F.count_if(is_open).alias("open_orders"),
                  C.money_sum(F.when(is_open, F.col("amount"))).alias("committed"),
                  F.count_if(F.col("status") == "closed").alias("closed_orders"),
                  F.count(F.lit(1)).alias("total_raised"))


def po_list(books: Books) -> DataFrame:
    """Purchase orders with the active supplier's name, status tag, by needed-by date."""
    po = books.purchase_orders
    v = books.vendors.filter(F.col("active")).select(F.col("id").alias("_vid"), F.col("name").alias("_vname"))
    out = po.join(v, po["vendor_id"] == v["_vid"], "left")
    return (out.select("id", "po_number", F.coalesce(F.col("_vname"), F.lit(C.DASH)).alias("supplier"),
                       "category", "description", "needed_by", "amount", "currency", "status",
                       C.po_tag("status").alias("tag"))
               .orderBy(F.col("needed_by").asc_nulls_last(), F.col("id").asc()))


def po_vs_billed(books: Books) -> DataFrame:
    """Per supplier with orders: open and closed orders, committed amount, amount billed."""
    po = books.purchase_orders
    is_open = F.col("status") == "open"
    orders = po.groupBy("vendor_id").agg(F.count_if(is_open).alias("open_pos"),
                                         C.money_sum(F.when(is_open, F.col("amount"))).alias("committed"),
                                         F.count_if(F.col("status") == "closed").alias("closed_pos"))
    bills = (books.payables.filter(F.col("status") != "void")
             .groupBy(F.col("vendor_id").alias("_bv"))
             .agg(F.sum("amount").alias("_billed"), F.count(F.lit(1)).alias("_bills")))
    out = orders.join(bills, orders["vendor_id"] == bills["_bv"], "left")
    return out.select("vendor_id", "open_pos", "committed", "closed_pos",
                      F.coalesce(F.col("_billed"), F.lit(0)).cast("decimal(18,2)").alias("billed"),
                      F.coalesce(F.col("_bills"), F.lit(0)).cast("long").alias("bills"))


def duplicate_bill_candidates(books: Books) -> DataFrame:
    """Bills of one supplier sharing invoice number (up to case and padding) and amount."""
    p = books.payables.filter(F.col("status") != "void").select(
        "id", "vendor_id", F.lower(C.strip_ws("invoice_no")).alias("invoice_key"), "amount")
    p = p.filter(C.has_text("invoice_key"))
    keys = ["vendor_id", "invoice_key", "amount"]
    groups = (p.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_rows"), F.min("id").alias("first_id"))
               .filter(F.col("group_rows") >= 2))
    return p.join(groups, keys, "inner").select("id", "vendor_id", "invoice_key", "amount",
                                                "group_rows", "first_id")


def vendor_duplicate_groups(books: Books) -> DataFrame:
    """Suppliers that are probably one, linked transitively by name, e-mail or tax id."""
    v = books.vendors
    name_key = F.lower(F.regexp_replace(C.strip_ws("name"), r"(?U)\s+", " "))
    email_key = F.lower(C.strip_ws("email"))
    tax_key = C.strip_ws("tax_id")
    links = (v.select(F.col("id").alias("node"), F.concat(F.lit("n:"), name_key).alias("key"))
             .unionByName(v.select(F.col("id").alias("node"), F.concat(F.lit("e:"), email_key).alias("key"))
                          .filter(F.col("key") != "e:"))
             .unionByName(v.select(F.col("id").alias("node"), F.concat(F.lit("t:"), tax_key).alias("key"))
                          .filter(F.col("key") != "t:"))
             .filter(F.col("key").isNotNull()))
    labels = connected_components(links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label").filter(F.col("group_size") >= 2)
            .select(F.col("node").alias("vendor_id"), F.col("label").alias("group_id"), "group_size"))


SUPPLIER_STATS_SQL = """
WITH latest AS (SELECT id, arg_max(vendor_id, updated_at) AS vendor_id FROM fin_rate_saves GROUP BY id)
SELECT count(*) AS suppliers,
       count(DISTINCT country) FILTER (WHERE country <> '') AS countries,
       count(*) FILTER (WHERE category = 'hotel') AS hotels,
       (SELECT count(*) FROM fin_bookings b JOIN fin_vendors v2 ON v2.id = b.vendor_id
        WHERE b.status IN ('enquiry', 'quoted', 'confirmed')) AS live_bookings,
       (SELECT count(*) FROM latest JOIN fin_vendors v3 ON v3.id = latest.vendor_id) AS rates,
       count(*) FILTER (WHERE email <> '') AS with_email
FROM fin_vendors
"""

SUPPLIER_FACETS_SQL = """
SELECT 'category' AS facet, category AS value, CAST(NULL AS VARCHAR) AS country, count(*) AS suppliers
FROM fin_vendors GROUP BY category
UNION ALL
SELECT 'country', country, NULL, count(*) FROM fin_vendors WHERE country <> '' GROUP BY country
UNION ALL
SELECT 'city', city, country, count(*) FROM fin_vendors WHERE city <> '' GROUP BY city, country
"""

SUPPLIER_LIVE_BOOKINGS_SQL = """
SELECT b.id, b.vendor_id, b.reference, b.description, b.service_date, b.pax, b.status, b.amount, b.currency,
       b.tour_id, b.notes, v.name AS vendor_name
FROM fin_bookings b JOIN fin_vendors v ON v.id = b.vendor_id
WHERE b.status IN ('enquiry', 'quoted', 'confirmed')
"""

SUPPLIER_BOOKINGS_SQL = """
SELECT id, vendor_id, reference, description, service_date, pax, status, amount, currency, tour_id, notes,
       count(*) OVER (PARTITION BY vendor_id) AS vendor_bookings,
       CASE status WHEN 'confirmed' THEN 'paid' WHEN 'cancelled' THEN 'void' ELSE 'partial' END AS tag
FROM fin_bookings
"""

SUPPLIER_DETAIL_SQL = """
SELECT id, name,
       CASE category WHEN 'airline' THEN 'Airline' WHEN 'hotel' THEN 'Hotel' WHEN 'transportation' THEN 'Transportation'
         WHEN 'admission' THEN 'Admission / attractions' WHEN 'guide' THEN 'Tour guide' WHEN 'tour' THEN 'Tour operator'
         WHEN 'restaurant' THEN 'Restaurant' WHEN 'landlord' THEN 'Landlord' WHEN 'utility' THEN 'Utility'
         WHEN 'payroll' THEN 'Payroll' WHEN 'other' THEN 'Other' ELSE category END AS category_label,
       coalesce(nullif(concat_ws(', ', nullif(city, ''), nullif(country, '')), ''), '—') AS location,
       coalesce(nullif(email, ''), '—') AS email, coalesce(nullif(phone, ''), '—') AS phone,
       coalesce(nullif(contact_person, ''), '—') AS contact_person,
       CAST(terms_days AS VARCHAR) || ' days' AS terms_text,
       CASE WHEN active = false THEN 'Inactive' ELSE 'Active' END AS status_label
FROM fin_vendors
"""

RATE_CONTRACTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM fin_rate_saves),
latest AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM s),
files AS (SELECT id, storage_path, file_name, size_bytes,
                 row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
          FROM s WHERE storage_path IS NOT NULL),
n AS (SELECT id, count(*) AS saves FROM s GROUP BY id)
SELECT l.id, l.vendor_id, l.title, l.rate_type, l.valid_from, l.valid_to, l.currency, l.rate_detail, l.url,
       l.notes, f.storage_path, f.file_name, f.size_bytes, l.updated_at, n.saves
FROM latest l JOIN n ON n.id = l.id LEFT JOIN files f ON f.id = l.id AND f.rn = 1
WHERE l.rn = 1
"""

TOP_VENDORS_BY_SPEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY billed DESC, vendor_id) AS INTEGER) AS rank, vendor_id, name, billed, bills
FROM (SELECT p.vendor_id, v.name, CAST(sum(p.amount) AS DECIMAL(18,2)) AS billed, count(*) AS bills
      FROM fin_payables p JOIN fin_vendors v ON v.id = p.vendor_id
      WHERE p.status <> 'void' GROUP BY p.vendor_id, v.name)
ORDER BY billed DESC, vendor_id LIMIT 20
"""

PO_STATS_SQL = """
SELECT count(*) FILTER (WHERE status = 'open') AS open_orders,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'open'), 0) AS DECIMAL(18,2)) AS committed,
       count(*) FILTER (WHERE status = 'closed') AS closed_orders, count(*) AS total_raised
FROM fin_purchase_orders
"""

PO_LIST_SQL = """
SELECT po.id, po.po_number, coalesce(v.name, '—') AS supplier, po.category, po.description, po.needed_by,
       po.amount, po.currency, po.status,
       CASE po.status WHEN 'closed' THEN 'paid' WHEN 'cancelled' THEN 'void' ELSE 'unpaid' END AS tag
FROM fin_purchase_orders po LEFT JOIN fin_vendors v ON v.id = po.vendor_id AND v.active
ORDER BY po.needed_by ASC NULLS LAST, po.id
"""

PO_VS_BILLED_SQL = """
WITH o AS (SELECT vendor_id, count(*) FILTER (WHERE status = 'open') AS open_pos,
                  CAST(coalesce(sum(amount) FILTER (WHERE status = 'open'), 0) AS DECIMAL(18,2)) AS committed,
                  count(*) FILTER (WHERE status = 'closed') AS closed_pos
           FROM fin_purchase_orders GROUP BY vendor_id),
b AS (SELECT vendor_id, sum(amount) AS billed, count(*) AS bills FROM fin_payables
      WHERE status <> 'void' GROUP BY vendor_id)
SELECT o.vendor_id, o.open_pos, o.committed, o.closed_pos,
       CAST(coalesce(b.billed, 0) AS DECIMAL(18,2)) AS billed, coalesce(b.bills, 0) AS bills
FROM o LEFT JOIN b ON b.vendor_id = o.vendor_id
"""

DUPLICATE_BILL_CANDIDATES_SQL = """
WITH p AS (SELECT id, vendor_id, lower(regexp_replace(invoice_no, '^\\s+|\\s+$', '', 'g')) AS invoice_key, amount
           FROM fin_payables WHERE status <> 'void'),
k AS (SELECT * FROM p WHERE invoice_key <> ''),
g AS (SELECT vendor_id, invoice_key, amount, count(*) AS group_rows, min(id) AS first_id
      FROM k GROUP BY vendor_id, invoice_key, amount HAVING count(*) >= 2)
SELECT k.id, k.vendor_id, k.invoice_key, k.amount, g.group_rows, g.first_id
FROM k JOIN g USING (vendor_id, invoice_key, amount)
"""

SUPPLIER_RATES_SQL = f"""
WITH k AS ({RATE_CONTRACTS_SQL})
SELECT id, vendor_id, title, regexp_replace(rate_type, '^([^_]*)_', '\\1 ') AS rate_type_text,
       CASE WHEN valid_from IS NULL AND valid_to IS NULL THEN '—'
            ELSE coalesce(strftime(valid_from, '%b %-d, %Y'), '—') || ' → ' || coalesce(strftime(valid_to, '%b %-d, %Y'), 'open')
       END AS validity,
       valid_to, coalesce(valid_to < DATE '2026-07-01', false) AS expired, rate_detail, url,
       storage_path IS NOT NULL AS has_file
FROM k
"""

VENDOR_DUPLICATE_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT id AS node, 'n:' || lower(regexp_replace(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS key
  FROM fin_vendors WHERE name IS NOT NULL
  UNION ALL
  SELECT id, 'e:' || lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) FROM fin_vendors
  WHERE regexp_replace(email, '^\\s+|\\s+$', '', 'g') <> ''
  UNION ALL
  SELECT id, 't:' || regexp_replace(tax_id, '^\\s+|\\s+$', '', 'g') FROM fin_vendors
  WHERE regexp_replace(tax_id, '^\\s+|\\s+$', '', 'g') <> ''),
edges AS (SELECT DISTINCT a.node AS x, b.node AS y FROM links a JOIN links b ON a.key = b.key AND a.node <> b.node),
walk(node, label) AS (
  SELECT DISTINCT x, x FROM edges
  UNION
  SELECT e.y, w.label FROM walk w JOIN edges e ON e.x = w.node),
groups AS (SELECT node, min(label) AS group_id FROM walk GROUP BY node)
SELECT node AS vendor_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
"""
