"""The ledgers kept current by the payment log, micro-batch by micro-batch.

The bills and invoices are stored in parts, by a hash of their id; the opening
ledgers stay as they come until the first payments deal them out. A
micro-batch reads only the parts that hold its targets, writes them anew and
publishes both ledgers together (:mod:`ledgerline.sinks.releases`), so readers
always find whole tables that agree. The published ledgers are also the job's
memory: what a bill had been paid before a micro-batch is read from them.

Every micro-batch also appends to a feed of changes, one entry per ledger row
that it changed, with the values before and after. A micro-batch that is
repeated after a failure starts from the release before it and writes the same
entries and tables again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from ledgerline.functions import columns as C
from ledgerline.sinks.releases import Part, publish, read_parts, read_released, released, start_releases
from ledgerline.sources.tables import SCHEMAS
from ledgerline.streaming.arrivals import new_rows

#: Per ledger: the name of its side, its paid column, and its states from unpaid to paid.
LEDGERS = {"fin_payables": ("payable", "paid_amount", "unpaid", "paid"),
           "fin_receivables": ("receivable", "received_amount", "open", "settled")}
#: A part has about so many ledger rows.
PART_ROWS = 250_000
#: The number of a part that holds a whole ledger, not yet dealt out.
WHOLE = -1
PAYMENT_COLUMNS = ["id", "payable_id", "receivable_id", "amount", "created_at"]
CHANGES_SCHEMA = ("side string, id string, applied decimal(18,2), payment_count long, paid_before decimal(18,2), "
                  "paid_after decimal(18,2), status_before string, status_after string, changed_at timestamp, "
                  "batch_id long")


def _stored_schema(table: str) -> StructType:
    """A ledger's columns, then the sum and number of the payments applied by the stream."""
    return StructType([*SCHEMAS[table].fields, StructField("applied", DecimalType(18, 2)),
                       StructField("payment_count", LongType())])


def _part_of(key: str, parts: int):
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("part")


def _write_parts(rows: DataFrame, table: str, parts: int, path: str) -> list[Part]:
    """Write a ledger's rows, dealt out by their ``part``, one folder per part; returns the parts that have rows."""
    rows.write.mode("overwrite").partitionBy("part").parquet(path)
    found = rows.sparkSession.read.schema("id string, part int").parquet(path).select("part").distinct().collect()
    return [Part(table, r.part, parts, f"{path}/part={r.part}") for r in found]


def open_ledgers(payables: DataFrame, receivables: DataFrame, root: str, part_rows: int = PART_ROWS) -> None:
    """Publish the opening ledgers below ``root``, unless ledgers are published there already."""
    spark = payables.sparkSession
    start_releases(spark, root)
    no_changes = spark.createDataFrame([], CHANGES_SCHEMA).drop("batch_id")
    no_changes.write.mode("ignore").parquet(f"{root}/changes/batch_id=-1/ledger=none")
    if released(spark, root)[1]:
        return
    parts = []
    for table, rows in (("fin_payables", payables), ("fin_receivables", receivables)):
        opening = rows.select(*SCHEMAS[table].fieldNames(), F.lit(0).cast("decimal(18,2)").alias("applied"),
                              F.lit(0).cast("long").alias("payment_count"))
        path = f"{root}/{table}/release=0"
        opening.write.mode("overwrite").parquet(path)
        parts.append(Part(table, WHOLE, rows.count() // part_rows + 1, path))
    publish(spark, root, 0, parts)


def _batch_totals(payments: DataFrame, table: str, parts: int) -> DataFrame:
    """Sum, number and latest time of a micro-batch's payments per row of one ledger."""
    own, other = ("payable_id", "receivable_id") if table == "fin_payables" else ("receivable_id", "payable_id")
    return (payments.filter(F.col(own).isNotNull() & F.col(other).isNull())
            .groupBy(F.col(own).alias("target"))
            .agg(F.sum("amount").cast("decimal(18,2)").alias("sum"), F.count(F.lit(1)).alias("n"),
                 F.max("created_at").alias("changed_at"))
            .withColumn("part", _part_of("target", parts)))


def _paid_after(table: str, applied: str) -> tuple[Column, Column]:
    """What a ledger row has been paid after more payments, and its status then."""
    _, paid_column, unpaid, settled = LEDGERS[table]
    after = (F.col(paid_column).cast("decimal(18,2)") + F.col(applied)).cast("decimal(18,2)")
    return after, F.when(after >= F.col("amount"), settled).when(after > 0, "partial").otherwise(unpaid)


def _changes(ledger: DataFrame, totals: DataFrame, table: str) -> DataFrame:
    """One feed entry per ledger row with payments in the micro-batch."""
    side, paid_column, _, _ = LEDGERS[table]
    before = F.col(paid_column).cast("decimal(18,2)")
    after, status = _paid_after(table, "sum")
    return ledger.join(totals, F.col("id") == F.col("target")).select(
        F.lit(side).alias("side"), "id", F.col("sum").alias("applied"), F.col("n").alias("payment_count"),
        before.alias("paid_before"), after.alias("paid_after"), F.col("status").alias("status_before"),
        status.alias("status_after"), "changed_at")


def _with_changes(ledger: DataFrame, changes: DataFrame, table: str, parts: int) -> DataFrame:
    """The ledger after a micro-batch, dealt out by ``part``; other rows stay as they are.

    Ledger rows and changes meet in the part they are written to, so whole ledger rows are shuffled only once.
    """
    entries = changes.select("id", F.struct("applied", "payment_count", "changed_at").alias("entry"))
    dealt = (ledger.unionByName(entries, allowMissingColumns=True).withColumn("part", _part_of("id", parts))
             .repartition("part").withColumn("new", F.max("entry").over(Window.partitionBy("part", "id")))
             .filter("entry IS NULL"))
    paid, status = _paid_after(table, "new.applied")
    values = {LEDGERS[table][1]: paid.cast("decimal(14,2)"), "status": status,
              "updated_at": F.greatest("updated_at", "new.changed_at"), "applied": F.col("applied") + F.col("new.applied"),
              "payment_count": F.col("payment_count") + F.col("new.payment_count")}
    return dealt.select(*[
        F.when(F.col("new").isNotNull(), values[f.name]).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name)
        if f.name in values else F.col(f.name) for f in _stored_schema(table).fields], "part")


def apply_micro_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Apply a micro-batch of log rows: store its payments, append to the feed, publish the new ledgers."""
    spark = batch.sparkSession
    payments = new_rows(batch.filter(C.valid_payment()), batch_id, f"{root}/payments", PAYMENT_COLUMNS)
    release = batch_id + 1  # release 0 is the opening
    _, current = released(spark, root, before=release)
    feed = f"{root}/changes/batch_id={batch_id}"
    published = []
    for table in LEDGERS:
        stored = {part.part: part for part in current if part.table == table}
        parts = next(iter(stored.values())).parts if stored else 1
        totals = _batch_totals(payments, table, parts)
        hit = {r.part for r in totals.select("part").distinct().collect()}
        touched = [part for part in stored if part in hit or (part == WHOLE and hit)]
        ledger = read_parts(spark, [stored[part] for part in touched], _stored_schema(table))
        side = f"{feed}/ledger={table}"
        _changes(ledger, totals, table).write.mode("overwrite").parquet(side)
        if touched:
            changes = spark.read.parquet(side)
            written = _write_parts(_with_changes(ledger, changes, table, parts), table, parts,
                                   f"{root}/{table}/release={release}")
            stored.pop(WHOLE, None)
            stored |= {part.part: part for part in written}
        published += stored.values()
    publish(spark, root, release, published)


def start_ledger_stream(payments: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the ledgers opened below ``root`` current with a stream of log rows."""
    writer = (payments.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: apply_micro_batch(batch, batch_id, root)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def current_ledger(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A ledger table as the stream has updated it so far."""
    return read_released(spark, root, table, _stored_schema(table)).drop("applied", "payment_count")


def current_balances(spark: SparkSession, root: str) -> DataFrame:
    """Every bill and invoice with the payments applied so far, its balance and its status."""
    _, parts = released(spark, root)
    sides = []
    for table, (side, paid_column, _, _) in LEDGERS.items():
        rows = read_parts(spark, [part for part in parts if part.table == table], _stored_schema(table))
        paid = F.col(paid_column).cast("decimal(18,2)")
        sides.append(rows.select(F.lit(side).alias("side"), "id", "amount", "applied", paid.alias("paid"),
                                 (F.col("amount") - paid).cast("decimal(18,2)").alias("balance"), "payment_count", "status"))
    return sides[0].unionByName(sides[1])


def change_feed(spark: SparkSession, root: str) -> DataFrame:
    """All feed entries so far, with the number of the micro-batch that wrote them."""
    return spark.read.schema(CHANGES_SCHEMA).parquet(f"{root}/changes").drop("ledger")


def folded_changes(feed: DataFrame) -> DataFrame:
    """One row per changed bill or invoice: all that was applied, and its first and last values."""
    ends = feed.groupBy("side", "id").agg(
        F.sum("applied").cast("decimal(18,2)").alias("applied"), F.sum("payment_count").alias("payment_count"),
        F.min_by(F.struct("paid_before", "status_before"), "batch_id").alias("first"),
        F.max_by(F.struct("paid_after", "status_after"), "batch_id").alias("last"))
    return ends.select("side", "id", "applied", "payment_count", "first.paid_before", "last.paid_after",
                       "first.status_before", "last.status_after")


# DuckDB SQL of the folded feed after the whole log has streamed in.
APPLY_PAYMENTS_CHANGES_SQL = """
WITH t AS (
  SELECT payable_id, receivable_id, sum(amount) AS applied, count(*) AS n
  FROM (SELECT DISTINCT * FROM fin_payments) WHERE amount > 0 AND (payable_id IS NULL) <> (receivable_id IS NULL)
  GROUP BY ALL),
l AS (SELECT 'payable' AS side, p.id, p.amount, t.applied, t.n, p.paid_amount AS before, p.status, 'unpaid' AS none, 'paid' AS full_
      FROM fin_payables p JOIN t ON t.payable_id = p.id
      UNION ALL
      SELECT 'receivable', r.id, r.amount, t.applied, t.n, r.received_amount, r.status, 'open', 'settled'
      FROM fin_receivables r JOIN t ON t.receivable_id = r.id)
SELECT side, id, CAST(applied AS DECIMAL(18,2)) AS applied, n AS payment_count,
       CAST(before AS DECIMAL(18,2)) AS paid_before, CAST(before + applied AS DECIMAL(18,2)) AS paid_after,
       status AS status_before,
       CASE WHEN before + applied >= amount THEN full_ WHEN before + applied > 0 THEN 'partial' ELSE none END AS status_after
FROM l
"""
