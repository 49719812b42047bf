"""Reports over the payment log: figures, lists, cash flow and payment timing.

The log repeats whole rows, so every report first keeps each id once
(an aggregate on ``id`` that removes repeats map-side). Reports that need
the target bill or invoice join valid payments to it by the key that is
set; the direction column is only used where the report says so.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import codes
from ledgerline.functions import columns as C
from ledgerline.operators import payments as P
from ledgerline.sources.tables import Books


def payments_stats(books: Books, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Per direction ('out', 'in'): totals, counts, this month's figures, methods, latest date."""
    pay = P.unique_payments(books.payments, ["direction", "amount", "paid_on", "method"])
    month = F.trunc(F.col("paid_on"), "month") == F.trunc(C.as_date(as_of), "month")
    aggs = []
    for d in codes.DIRECTIONS:
        is_d = F.col("direction") == d
        aggs += [C.money_sum(F.when(is_d, F.col("amount"))).alias(f"{d}_total"),
                 F.count_if(is_d).alias(f"{d}_count"),
                 C.money_sum(F.when(is_d & month, F.col("amount"))).alias(f"{d}_mtotal"),
                 F.count_if(is_d & month).alias(f"{d}_mcount"),
                 F.count_distinct(F.when(is_d & C.has_text("method"), F.col("method"))).alias(f"{d}_methods"),
                 F.max(F.when(is_d, F.col("paid_on"))).alias(f"{d}_latest")]
    rows = F.array(*[F.struct(F.lit(d).alias("direction"), F.col(f"{d}_total").alias("total"),
                              F.col(f"{d}_count").alias("payment_count"),
                              F.col(f"{d}_mtotal").alias("month_total"),
                              F.col(f"{d}_mcount").alias("month_count"),
                              F.col(f"{d}_methods").alias("methods"),
                              F.col(f"{d}_latest").alias("latest"))
                     for d in codes.DIRECTIONS])
    return pay.agg(*aggs).select(F.inline(rows))


def payments_list(books: Books, direction: str = "out") -> DataFrame:
    """Payments of one direction as stored, each id once, newest payment date first."""
    pay = P.unique_payments(books.payments.filter(F.col("direction") == direction),
                            ["paid_on", "method", "reference", "amount", "payable_id", "receivable_id"])
    return (pay.select("id", "paid_on", "method", "reference", "amount", "payable_id", "receivable_id")
               .orderBy(F.col("paid_on").desc_nulls_first(), F.col("id").asc()))


def _since(payments: DataFrame, rows: int) -> dt.date | None:
    """A day from which the log has at least ``rows`` different payments; None if the whole log is needed.

    Days are counted with their repeated rows, one number per day. If repeats
    make up too much of the days chosen, earlier ones are added.
    """
    days = payments.groupBy("paid_on").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc_nulls_first("paid_on")).collect()
    wanted = 2 * rows
    while wanted < 2 * sum(day.n for day in days):
        seen = 0
        for day in days:
            seen += day.n
            if seen >= wanted and day.paid_on is not None:
                break
        recent = payments.filter(F.col("paid_on").isNull() | (F.col("paid_on") >= day.paid_on))
        if day is not days[-1] and recent.agg(F.count_distinct("id")).first()[0] >= rows:
            return day.paid_on
        wanted *= 4
    return None


def payment_ledger_recent(books: Books, rows: int = 300) -> DataFrame:
    """The most recent payments in and out (300 by default), for the ledger page.

    Only the days that can hold them are read whole and freed from repeats.
    """
    log, since = books.payments, _since(books.payments, rows)
    if since is not None:
        log = log.filter(F.col("paid_on").isNull() | (F.col("paid_on") >= since))
    pay = P.unique_payments(log, ["paid_on", "direction", "method", "reference", "amount"])
    label = F.when(F.col("direction") == "out", F.lit("Paid out")).otherwise(F.lit("Received"))
    return (pay.select("id", "paid_on", "direction", label.alias("direction_label"), "method",
                       "reference", "amount")
               .orderBy(F.col("paid_on").desc_nulls_first(), F.col("id").asc()).limit(rows))


def _targeted(books: Books) -> DataFrame:
    """Valid payments with an existing target: flow, party id, currency and due date of the target."""
    out = P.payable_payments(books, ["vendor_id", "currency", "due_date", "category"]).select(
        "id", "amount", "paid_on", F.lit("out").alias("flow"),
        F.col("bill_vendor_id").alias("party_id"), F.col("bill_currency").alias("currency"),
        F.col("bill_due_date").alias("due_date"), F.col("bill_category").alias("category"))
    inn = P.receivable_payments(books, ["client_id", "currency", "due_date"]).select(
        "id", "amount", "paid_on", F.lit("in").alias("flow"),
        F.col("inv_client_id").alias("party_id"), F.col("inv_currency").alias("currency"),
        F.col("inv_due_date").alias("due_date"), F.lit(None).cast("string").alias("category"))
    return out.unionByName(inn)


def cash_flow_by_month(books: Books) -> DataFrame:
    """Money paid out and received per calendar month and target currency."""
    t = _targeted(books)
    return (t.groupBy(F.trunc("paid_on", "month").alias("month"), "flow", "currency")
             .agg(F.count(F.lit(1)).alias("payment_count"), C.money_sum("amount").alias("total")))


def approx_payees_per_month(books: Books, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct suppliers paid and clients paying per month (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the sketch; the default
    keeps the error well inside 5%. The sketch is mergeable, so a hot month
    is combined from partial sketches and never gathered in one task.
    """
    t = _targeted(books)
    return (t.groupBy(F.trunc("paid_on", "month").alias("month"), "flow")
             .agg(F.count(F.lit(1)).alias("payments"),
                  F.approx_count_distinct("party_id", rsd).alias("parties")))


def payment_delay_quantiles(books: Books, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days from due date to payment, per category.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregate is partial before the shuffle; the relative rank error is
    about 1/accuracy.
    """
    t = _targeted(books).filter((F.col("flow") == "out") & F.col("due_date").isNotNull())
    delay = F.datediff("paid_on", "due_date")
    return (t.groupBy("category")
             .agg(F.count(F.lit(1)).alias("payments"),
                  F.percentile_approx(delay, 0.5, accuracy).cast("int").alias("p50_days"),
                  F.percentile_approx(delay, 0.9, accuracy).cast("int").alias("p90_days")))


def vendor_on_time_rate(books: Books) -> DataFrame:
    """Per supplier: payments made after the bill's due date and the mean days late."""
    t = _targeted(books).filter((F.col("flow") == "out") & F.col("due_date").isNotNull())
    late_days = F.datediff("paid_on", "due_date")
    late = F.col("paid_on") > F.col("due_date")
    g = (t.groupBy(F.col("party_id").alias("vendor_id"))
          .agg(F.count(F.lit(1)).alias("payments"), F.count_if(late).alias("late_payments"),
               F.avg(F.when(late, late_days)).alias("avg_days_late")))
    return g.select("vendor_id", "payments", "late_payments",
                    (F.col("late_payments") / F.col("payments")).cast("double").alias("late_share"),
                    F.col("avg_days_late").cast("double").alias("avg_days_late"))


_UNIQUE = "(SELECT DISTINCT * FROM fin_payments)"
_VALID = (f"(SELECT * FROM {_UNIQUE} WHERE amount > 0 AND "
          "((payable_id IS NULL) <> (receivable_id IS NULL)))")

PAYMENTS_STATS_SQL = f"""
WITH u AS {_UNIQUE}, d AS (SELECT * FROM (VALUES ('out'), ('in')) d(direction))
SELECT d.direction, CAST(coalesce(sum(u.amount), 0) AS DECIMAL(18,2)) AS total, count(u.id) AS payment_count,
       CAST(coalesce(sum(u.amount) FILTER (WHERE date_trunc('month', u.paid_on) = DATE '2026-07-01'), 0) AS DECIMAL(18,2)) AS month_total,
       count(u.id) FILTER (WHERE date_trunc('month', u.paid_on) = DATE '2026-07-01') AS month_count,
       count(DISTINCT u.method) FILTER (WHERE u.method <> '') AS methods,
       max(u.paid_on) AS latest
FROM d LEFT JOIN u ON u.direction = d.direction GROUP BY d.direction
"""

PAYMENTS_LIST_SQL = f"""
SELECT id, paid_on, method, reference, amount, payable_id, receivable_id
FROM {_UNIQUE} WHERE direction = 'out' ORDER BY paid_on DESC, id ASC
"""

PAYMENT_LEDGER_RECENT_SQL = f"""
SELECT id, paid_on, direction, CASE WHEN direction = 'out' THEN 'Paid out' ELSE 'Received' END AS direction_label,
       method, reference, amount
FROM {_UNIQUE} ORDER BY paid_on DESC, id ASC LIMIT 300
"""

_TARGETED = f"""
SELECT v.id, v.amount, v.paid_on, 'out' AS flow, p.vendor_id AS party_id, p.currency, p.due_date, p.category
FROM {_VALID} v JOIN fin_payables p ON p.id = v.payable_id
UNION ALL
SELECT v.id, v.amount, v.paid_on, 'in', r.client_id, r.currency, r.due_date, NULL
FROM {_VALID} v JOIN fin_receivables r ON r.id = v.receivable_id
"""

CASH_FLOW_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', paid_on) AS DATE) AS month, flow, currency, count(*) AS payment_count,
       CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM ({_TARGETED}) GROUP BY 1, 2, 3
"""

VENDOR_ON_TIME_RATE_SQL = f"""
SELECT party_id AS vendor_id, count(*) AS payments, count(*) FILTER (WHERE paid_on > due_date) AS late_payments,
       CAST(count(*) FILTER (WHERE paid_on > due_date) AS DOUBLE) / count(*) AS late_share,
       avg(paid_on - due_date) FILTER (WHERE paid_on > due_date) AS avg_days_late
FROM ({_TARGETED}) WHERE flow = 'out' AND due_date IS NOT NULL GROUP BY party_id
"""

# Exact figures to check the approximate reports against.
EXACT_PAYEES_PER_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', paid_on) AS DATE) AS month, flow, count(*) AS payments,
       count(DISTINCT party_id) AS parties
FROM ({_TARGETED}) GROUP BY 1, 2
"""

EXACT_DELAYS_SQL = f"""
SELECT category, paid_on - due_date AS delay
FROM ({_TARGETED}) WHERE flow = 'out' AND due_date IS NOT NULL
"""


def collections_by_client_month(books: Books) -> DataFrame:
    """Per client and month: amount invoiced (live invoices) against amount received (valid payments).

    Both sides are aggregated per (client, month) before they are combined
    with a full outer join on that key, so a client-month appears when it
    has either figure; the missing one is 0. Currencies are summed as they
    are, as in the other ledger reports.
    """
    inv = (books.receivables.filter(F.col("status") != "written_off")
           .groupBy("client_id", F.trunc("invoice_date", "month").alias("month"))
           .agg(C.money_sum("amount").alias("invoiced"), F.count(F.lit(1)).alias("invoices")))
    rec = (P.receivable_payments(books, ["client_id"])
           .groupBy(F.col("inv_client_id").alias("client_id"), F.trunc("paid_on", "month").alias("month"))
           .agg(C.money_sum("amount").alias("received"), F.count(F.lit(1)).alias("payments")))
    j = inv.join(rec, ["client_id", "month"], "full")
    return j.select("client_id", "month",
                    F.coalesce("invoiced", F.lit(0)).cast("decimal(18,2)").alias("invoiced"),
                    F.coalesce("invoices", F.lit(0)).alias("invoices"),
                    F.coalesce("received", F.lit(0)).cast("decimal(18,2)").alias("received"),
                    F.coalesce("payments", F.lit(0)).alias("payments"))


COLLECTIONS_BY_CLIENT_MONTH_SQL = f"""
WITH inv AS (SELECT client_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, sum(amount) AS invoiced,
                    count(*) AS invoices
             FROM fin_receivables WHERE status <> 'written_off' GROUP BY 1, 2),
rec AS (SELECT r.client_id, CAST(date_trunc('month', v.paid_on) AS DATE) AS month, sum(v.amount) AS received,
               count(*) AS payments
        FROM {_VALID} v JOIN fin_receivables r ON r.id = v.receivable_id GROUP BY 1, 2)
SELECT coalesce(inv.client_id, rec.client_id) AS client_id, coalesce(inv.month, rec.month) AS month,
       CAST(coalesce(invoiced, 0) AS DECIMAL(18,2)) AS invoiced, coalesce(invoices, 0) AS invoices,
       CAST(coalesce(received, 0) AS DECIMAL(18,2)) AS received, coalesce(payments, 0) AS payments
FROM inv FULL OUTER JOIN rec ON inv.client_id = rec.client_id AND inv.month = rec.month
"""
