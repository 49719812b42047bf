"""The end-of-day run: new balances, and aging and margins that agree with them.

The payment log is applied to both ledgers, the reports are computed from the
new ledgers as written, and all tables are published together
(:mod:`ledgerline.sinks.releases`). Readers see either yesterday's tables or all
of today's. The stored ledgers are never changed, so a rerun gives the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import codes
from ledgerline.functions import columns as C
from ledgerline.plans import aging, ledger
from ledgerline.sinks.releases import Part, publish, released, start_releases
from ledgerline.sinks.versions import write_version
from ledgerline.sources.tables import Books


def daily_close(books: Books, root: str, run_id: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    """Publish ledgers, aging and margins below ``root``; returns the aging report before and after, ten rows."""
    spark = books.spark
    start_releases(spark, root)
    paths = ledger.run_apply_payments(books, root, run_id)
    read = spark.read.parquet
    new = books.replaced(fin_payables=read(paths["fin_payables"]), fin_receivables=read(paths["fin_receivables"]))
    for name, report in (("payables_aging", aging.payables_aging(new, as_of)),
                         ("receivables_aging", aging.receivables_aging(new, as_of)),
                         ("tour_margin", aging.tour_margin(new))):
        paths[name] = write_version(report, root, name, run_id)
    publish(spark, root, released(spark, root)[0] + 1, [Part(name, 0, 1, path) for name, path in paths.items()])
    after = (aging.bucket_rows(read(paths["payables_aging"]).filter("status != 'paid'"), "payables", codes.DISPLAY_BUCKETS)
             .unionByName(aging.bucket_rows(read(paths["receivables_aging"]).filter("status != 'settled'"), "receivables",
                                            codes.DISPLAY_BUCKETS)))
    before = aging.aging_report(books, as_of).select("side", "aging_bucket", F.col("balance").alias("balance_before"),
                                                     F.col("row_count").alias("rows_before"))
    return before.join(after, ["side", "aging_bucket"])


# DuckDB SQL: the stored ledgers, and the same ledgers after the log, in one aging report each.
DAILY_CLOSE_SQL = f"""
WITH applied AS ({ledger.APPLY_PAYMENTS_BATCH_SQL}),
l AS (SELECT 'payables' AS side, p.due_date, p.amount - p.paid_amount AS old, p.status AS old_status, a.balance AS new,
             a.status AS new_status
      FROM fin_payables p JOIN applied a ON a.side = 'payable' AND a.id = p.id
      WHERE p.vendor_id IN (SELECT id FROM fin_vendors)
      UNION ALL
      SELECT 'receivables', r.due_date, r.amount - r.received_amount, r.status, a.balance, a.status
      FROM fin_receivables r JOIN applied a ON a.side = 'receivable' AND a.id = r.id
      WHERE r.client_id IN (SELECT id FROM fin_clients)),
b AS (SELECT *, DATE '2026-07-01' - due_date AS late, old_status IN ('void', 'written_off', 'paid', 'settled') AS old_closed,
             new_status IN ('void', 'written_off', 'paid', 'settled') AS new_closed FROM l),
k(aging_bucket, low, high) AS (VALUES ('current', -1000000, 0), ('1-30', 1, 30), ('31-60', 31, 60), ('61-90', 61, 90),
                                      ('90+', 91, 1000000))
SELECT s.side, k.aging_bucket, CAST(coalesce(sum(old) FILTER (WHERE NOT old_closed), 0) AS DECIMAL(18,2)) AS balance_before,
       count(*) FILTER (WHERE NOT old_closed) AS rows_before,
       CAST(coalesce(sum(new) FILTER (WHERE NOT new_closed), 0) AS DECIMAL(18,2)) AS balance,
       count(*) FILTER (WHERE NOT new_closed) AS row_count
FROM (VALUES ('payables'), ('receivables')) s(side) CROSS JOIN k LEFT JOIN b ON b.side = s.side AND b.late BETWEEN low AND high
GROUP BY ALL
"""
