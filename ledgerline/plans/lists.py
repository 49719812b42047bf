"""Filterable lists of bills and invoices, their headline figures and the payment schedule.

Lists are ordered by due date (missing dates last) and then by id, so the
order is total and the same on every run. Filters are plain predicates on
the aged views; those on stored columns (kind, category, status) reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import codes
from ledgerline.functions import columns as C
from ledgerline.plans import aging
from ledgerline.sources.tables import Books


def by_due() -> tuple:
    """Due date ascending with missing dates last, then id."""
    return (F.col("due_date").asc_nulls_last(), F.col("id").asc())


def _optional_eq(df: DataFrame, column: str, value: str | None) -> DataFrame:
    return df if value is None else df.filter(F.col(column) == value)


def payables_list(books: Books, as_of: dt.date = C.DEFAULT_AS_OF, kind: str = "booking",
                  category: str | None = None, status: str | None = None,
                  q: str = "") -> DataFrame:
    """Bills of one kind, optionally of one category and status, matching free text."""
    p = aging.payables_aging(books, as_of).filter(F.col("kind") == kind)
    p = _optional_eq(_optional_eq(p, "category", category), "status", status)
    p = p.filter(C.text_match(q, ["vendor_name", "invoice_no", "description", "tour_code"]))
    return p.select("id", "vendor_name", "category", "tour_code", "description", "invoice_no",
                    "due_date", "amount", "balance", "status",
                    C.display_status("due_date", "status", as_of).alias("display_status")
                    ).orderBy(*by_due())


def payables_list_totals(books: Books, as_of: dt.date = C.DEFAULT_AS_OF, kind: str = "booking",
                         category: str | None = None, status: str | None = None, q: str = "") -> DataFrame:
    """How many bills ``payables_list`` gives for the same filters, and their outstanding balance: one row."""
    return payables_list(books, as_of, kind, category, status, q).agg(
        F.count(F.lit(1)).alias("bills"), _outstanding())


def receivables_list_totals(books: Books, as_of: dt.date = C.DEFAULT_AS_OF, invoice_type: str | None = None,
                            status: str | None = None, q: str = "") -> DataFrame:
    """How many invoices ``receivables_list`` gives for the same filters, and their outstanding balance: one row."""
    return receivables_list(books, as_of, invoice_type, status, q).agg(
        F.count(F.lit(1)).alias("invoices"), _outstanding())


def _outstanding():
    return F.coalesce(F.sum("balance"), F.lit(0)).cast("decimal(18,2)").alias("outstanding")


def receivables_list(books: Books, as_of: dt.date = C.DEFAULT_AS_OF, invoice_type: str | None = None,
                     status: str | None = None, q: str = "") -> DataFrame:
    """Client invoices, optionally of one type and status, matching free text."""
    r = aging.receivables_aging(books, as_of).withColumn(
        "invoice_type", F.coalesce(F.col("invoice_type"), F.lit("client")))
    r = _optional_eq(_optional_eq(r, "invoice_type", invoice_type), "status", status)
    r = r.filter(C.text_match(q, ["client_name", "invoice_no", "tour_code", "description"]))
    return r.select("id", "client_name", "invoice_type", "tour_code", "invoice_no", "invoice_date",
                    "due_date", "amount", "balance", "status",
                    C.display_status("due_date", "status", as_of).alias("display_status")
                    ).orderBy(*by_due())


def ops_stats(books: Books, as_of: dt.date = C.DEFAULT_AS_OF, category: str | None = None) -> DataFrame:
    """Outstanding, paid to date, bill count and overdue count of operating bills: one row."""
    p = aging.payables_aging(books, as_of, names=False, tours=False).filter(F.col("kind") == "operational")
    p = _optional_eq(p, "category", category)
    unpaid = F.col("status") != "paid"
    late = unpaid & F.col("due_date").isNotNull() & (F.col("due_date") < C.as_date(as_of))
    return p.agg(C.money_sum(F.when(unpaid, F.col("balance"))).alias("outstanding"),
                 F.count_if(unpaid).alias("unpaid_count"),
                 C.money_sum("paid_amount").alias("paid_to_date"),
                 F.count(F.lit(1)).alias("bills"),
                 F.count_if(late).alias("overdue_count"))


def ops_list(books: Books, as_of: dt.date = C.DEFAULT_AS_OF, category: str | None = None,
             q: str = "") -> DataFrame:
    """Operating bills, optionally of one category, matching free text."""
    p = aging.payables_aging(books, as_of).filter(F.col("kind") == "operational")
    p = _optional_eq(p, "category", category)
    p = p.filter(C.text_match(q, ["vendor_name", "invoice_no", "description"]))
    return p.select("id", "vendor_name", "category", "tour_code", "description", "invoice_no",
                    "due_date", "amount", "balance", "status",
                    C.display_status("due_date", "status", as_of).alias("display_status")
                    ).orderBy(*by_due())


def due_group(due: str, as_of: dt.date) -> F.Column:
    """Overdue, Next 7 days, Next 30 days or Later, by calendar days from ``as_of``."""
    d = F.col(due)
    a = C.as_date(as_of)
    return (F.when(d < a, F.lit("Overdue"))
            .when(d <= F.date_add(a, 7), F.lit("Next 7 days"))
            .when(d <= F.date_add(a, 30), F.lit("Next 30 days"))
            .otherwise(F.lit("Later")))


def _scheduled(books: Books, as_of: dt.date, **kw) -> DataFrame:
    return (aging.open_payables(books, as_of, **kw).filter(F.col("due_date").isNotNull())
            .withColumn("due_group", due_group("due_date", as_of)))


def payment_schedule_totals(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Balance and count of unpaid dated bills in each of the four due groups (empty ones too)."""
    s = _scheduled(books, as_of, names=False, tours=False)
    aggs = []
    for i, g in enumerate(codes.DUE_GROUPS):
        hit = F.col("due_group") == g
        aggs += [C.money_sum(F.when(hit, F.col("balance"))).alias(f"b{i}"),
                 F.count_if(hit).alias(f"n{i}")]
    rows = F.array(*[F.struct(F.lit(g).alias("due_group"), F.col(f"b{i}").alias("balance"),
                              F.col(f"n{i}").alias("bill_count"))
                     for i, g in enumerate(codes.DUE_GROUPS)])
    return s.agg(*aggs).select(F.inline(rows))


def payment_schedule(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Every unpaid dated bill with its due group and reference, by group and due date."""
    s = _scheduled(books, as_of)
    order = F.array_position(F.array(*[F.lit(g) for g in codes.DUE_GROUPS]), F.col("due_group"))
    reference = F.coalesce(F.col("invoice_no"), F.col("tour_code"), F.lit(C.DASH))
    return (s.select("id", "due_group", "due_date", "vendor_name", "category",
                     reference.alias("reference"), "balance", order.alias("_g"))
             .orderBy("_g", "due_date", "id").drop("_g"))


def collections_stats(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Open receivables split client versus visa, plus the overdue count: one row."""
    r = aging.receivables_aging(books, as_of, names=False, tours=False)
    open_ = F.col("status") != "settled"
    kind = F.coalesce(F.col("invoice_type"), F.lit("client"))
    client = open_ & (kind == "client")
    visa = open_ & (kind == "visa")
    late = open_ & F.col("due_date").isNotNull() & (F.col("due_date") < C.as_date(as_of))
    return r.agg(C.money_sum(F.when(open_, F.col("balance"))).alias("total_open"),
                 F.count_if(open_).alias("open_count"),
                 C.money_sum(F.when(client, F.col("balance"))).alias("client_open"),
                 F.count_if(client).alias("client_count"),
                 C.money_sum(F.when(visa, F.col("balance"))).alias("visa_open"),
                 F.count_if(visa).alias("visa_count"),
                 F.count_if(late).alias("overdue_count"))


def collections_open(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Open client and visa invoices by due date with type label and overdue status."""
    r = aging.open_receivables(books, as_of, tours=False)
    type_label = F.when(F.col("invoice_type") == "visa", F.lit("Visa service")).otherwise(F.lit("Client"))
    return r.select("id", "client_name", type_label.alias("type_label"), "invoice_no", "due_date",
                    "amount", "balance", "aging_bucket",
                    C.display_status("due_date", "status", as_of).alias("display_status")
                    ).orderBy(*by_due())


def ledger_display_rows(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Bill rows rendered as the lists show them: labels, money text, date text."""
    p = aging.payables_aging(books, as_of, names=False, tours=False)
    return p.select("id",
                    C.label("category", codes.PAYABLE_CATEGORY_LABELS).alias("category_label"),
                    C.money_text("amount").alias("amount_text"),
                    C.money_text("balance").alias("balance_text"),
                    C.long_date_or_dash("due_date").alias("due_text"),
                    C.or_dash("invoice_no").alias("reference"),
                    C.display_status("due_date", "status", as_of).alias("display_status"))


_OVERDUE = ("(due_date IS NOT NULL AND due_date < DATE '2026-07-01' AND status NOT IN "
            "('paid', 'settled', 'void', 'written_off'))")

PAYABLES_LIST_SQL = f"""
WITH pa AS ({aging.PAYABLES_AGING_SQL})
SELECT id, vendor_name, category, tour_code, description, invoice_no, due_date, amount, balance, status,
       CASE WHEN {_OVERDUE} THEN 'Overdue' ELSE status END AS display_status
FROM pa WHERE kind = 'booking' ORDER BY due_date ASC NULLS LAST, id
"""

RECEIVABLES_LIST_SQL = f"""
WITH ra AS ({aging.RECEIVABLES_AGING_SQL})
SELECT id, client_name, coalesce(invoice_type, 'client') AS invoice_type, tour_code, invoice_no, invoice_date,
       due_date, amount, balance, status,
       CASE WHEN {_OVERDUE} THEN 'Overdue' ELSE status END AS display_status
FROM ra ORDER BY due_date ASC NULLS LAST, id
"""

OPS_STATS_SQL = f"""
WITH pa AS ({aging.PAYABLES_AGING_SQL})
SELECT CAST(coalesce(sum(balance) FILTER (WHERE status <> 'paid'), 0) AS DECIMAL(18,2)) AS outstanding,
       count(*) FILTER (WHERE status <> 'paid') AS unpaid_count,
       CAST(coalesce(sum(paid_amount), 0) AS DECIMAL(18,2)) AS paid_to_date,
       count(*) AS bills,
       count(*) FILTER (WHERE status <> 'paid' AND due_date < DATE '2026-07-01') AS overdue_count
FROM pa WHERE kind = 'operational'
"""

OPS_LIST_SQL = f"""
WITH pa AS ({aging.PAYABLES_AGING_SQL})
SELECT id, vendor_name, category, tour_code, description, invoice_no, due_date, amount, balance, status,
       CASE WHEN {_OVERDUE} THEN 'Overdue' ELSE status END AS display_status
FROM pa WHERE kind = 'operational' ORDER BY due_date ASC NULLS LAST, id
"""

_GROUP = """CASE WHEN due_date < DATE '2026-07-01' THEN 'Overdue'
                 WHEN due_date <= DATE '2026-07-01' + 7 THEN 'Next 7 days'
                 WHEN due_date <= DATE '2026-07-01' + 30 THEN 'Next 30 days' ELSE 'Later' END"""

PAYMENT_SCHEDULE_TOTALS_SQL = f"""
WITH pa AS ({aging.PAYABLES_AGING_SQL}),
s AS (SELECT {_GROUP} AS due_group, balance FROM pa WHERE status <> 'paid' AND due_date IS NOT NULL),
g AS (SELECT * FROM (VALUES ('Overdue'), ('Next 7 days'), ('Next 30 days'), ('Later')) g(due_group))
SELECT g.due_group, CAST(coalesce(sum(s.balance), 0) AS DECIMAL(18,2)) AS balance, count(s.balance) AS bill_count
FROM g LEFT JOIN s ON s.due_group = g.due_group GROUP BY g.due_group
"""

PAYMENT_SCHEDULE_SQL = f"""
WITH pa AS ({aging.PAYABLES_AGING_SQL})
SELECT id, due_group, due_date, vendor_name, category, reference, balance FROM (
  SELECT id, {_GROUP} AS due_group, due_date, vendor_name, category,
         coalesce(invoice_no, tour_code, '—') AS reference, balance
  FROM pa WHERE status <> 'paid' AND due_date IS NOT NULL)
ORDER BY CASE due_group WHEN 'Overdue' THEN 1 WHEN 'Next 7 days' THEN 2 WHEN 'Next 30 days' THEN 3 ELSE 4 END,
         due_date, id
"""

COLLECTIONS_STATS_SQL = f"""
WITH ra AS ({aging.RECEIVABLES_AGING_SQL})
SELECT CAST(coalesce(sum(balance) FILTER (WHERE status <> 'settled'), 0) AS DECIMAL(18,2)) AS total_open,
       count(*) FILTER (WHERE status <> 'settled') AS open_count,
       CAST(coalesce(sum(balance) FILTER (WHERE status <> 'settled' AND coalesce(invoice_type, 'client') = 'client'), 0) AS DECIMAL(18,2)) AS client_open,
       count(*) FILTER (WHERE status <> 'settled' AND coalesce(invoice_type, 'client') = 'client') AS client_count,
       CAST(coalesce(sum(balance) FILTER (WHERE status <> 'settled' AND invoice_type = 'visa'), 0) AS DECIMAL(18,2)) AS visa_open,
       count(*) FILTER (WHERE status <> 'settled' AND invoice_type = 'visa') AS visa_count,
       count(*) FILTER (WHERE status <> 'settled' AND due_date < DATE '2026-07-01') AS overdue_count
FROM ra
"""

COLLECTIONS_OPEN_SQL = f"""
WITH ra AS ({aging.RECEIVABLES_AGING_SQL})
SELECT id, client_name, CASE WHEN invoice_type = 'visa' THEN 'Visa service' ELSE 'Client' END AS type_label,
       invoice_no, due_date, amount, balance, aging_bucket,
       CASE WHEN {_OVERDUE} THEN 'Overdue' ELSE status END AS display_status
FROM ra WHERE status <> 'settled' ORDER BY due_date ASC NULLS LAST, id
"""


def cash_forecast_by_week(books: Books, as_of: dt.date = C.DEFAULT_AS_OF, weeks: int = 13) -> DataFrame:
    """Open balances falling due per week and currency for the coming weeks, both sides.

    Week starts are Mondays. Items already past due are put in the week of
    ``as_of`` (they are due now); items due after the horizon and undated
    items are left out. One row per (week_start, side, currency) present.
    """
    a = C.as_date(as_of)
    this_week = F.date_trunc("week", a).cast("date")
    horizon = F.date_add(this_week, 7 * weeks)
    pay = aging.open_payables(books, as_of, names=False, tours=False).select(
        F.lit("payables").alias("side"), "currency", "due_date", "balance")
    rec = aging.open_receivables(books, as_of, names=False, tours=False).select(
        F.lit("receivables").alias("side"), "currency", "due_date", "balance")
    items = pay.unionByName(rec).filter(F.col("due_date").isNotNull() & (F.col("due_date") < horizon))
    week = F.greatest(F.date_trunc("week", F.col("due_date")).cast("date"), this_week)
    return (items.groupBy(week.alias("week_start"), "side", "currency")
                 .agg(C.money_sum("balance").alias("balance"), F.count(F.lit(1)).alias("row_count")))


CASH_FORECAST_BY_WEEK_SQL = f"""
WITH pa AS ({aging.PAYABLES_AGING_SQL}), ra AS ({aging.RECEIVABLES_AGING_SQL}),
items AS (SELECT 'payables' AS side, currency, due_date, balance FROM pa WHERE status <> 'paid'
          UNION ALL SELECT 'receivables', currency, due_date, balance FROM ra WHERE status <> 'settled')
SELECT greatest(CAST(date_trunc('week', due_date) AS DATE), CAST(date_trunc('week', DATE '2026-07-01') AS DATE)) AS week_start,
       side, currency, CAST(sum(balance) AS DECIMAL(18,2)) AS balance, count(*) AS row_count
FROM items
WHERE due_date IS NOT NULL AND due_date < CAST(date_trunc('week', DATE '2026-07-01') AS DATE) + 91
GROUP BY 1, 2, 3
"""

LEDGER_DISPLAY_ROWS_SQL = f"""
WITH pa AS ({aging.PAYABLES_AGING_SQL})
SELECT id,
       CASE category WHEN 'airline' THEN 'Airline' WHEN 'hotel' THEN 'Hotel' WHEN 'transportation' THEN 'Transportation'
         WHEN 'admission' THEN 'Admission fee' WHEN 'guide' THEN 'Tour guide' WHEN 'tour' THEN 'Tours'
         WHEN 'restaurant' THEN 'Restaurants' WHEN 'office_rental' THEN 'Office rental' WHEN 'utilities' THEN 'Utilities'
         WHEN 'salary' THEN 'Employee salary' WHEN 'office' THEN 'Office expenses' WHEN 'other' THEN 'Other operating'
         ELSE category END AS category_label,
       format('{{:,.2f}}', amount) AS amount_text, format('{{:,.2f}}', balance) AS balance_text,
       coalesce(strftime(due_date, '%b %-d, %Y'), '—') AS due_text,
       coalesce(nullif(invoice_no, ''), '—') AS reference,
       CASE WHEN {_OVERDUE} THEN 'Overdue' ELSE status END AS display_status
FROM pa
"""

PAYABLES_LIST_TOTALS_SQL = f"""
SELECT count(*) AS bills, CAST(coalesce(sum(balance), 0) AS DECIMAL(18, 2)) AS outstanding
FROM ({PAYABLES_LIST_SQL})
"""

RECEIVABLES_LIST_TOTALS_SQL = f"""
SELECT count(*) AS invoices, CAST(coalesce(sum(balance), 0) AS DECIMAL(18, 2)) AS outstanding
FROM ({RECEIVABLES_LIST_SQL})
"""
