"""Streaming jobs over the payment log: daily totals and quarantine, and the source that all log streams read.

* The log is read with ``readStream`` from a folder (or glob) of Parquet
  files with the declared schema; ``maxFilesPerTrigger`` bounds a
  micro-batch.
* Rows that come again are told from new ones by the stored log
  (:mod:`ledgerline.streaming.arrivals`), so no state grows with it.
* Each micro-batch writes its share of the daily totals to a folder named
  after the batch id. A replayed batch overwrites its own folder with the
  same rows; readers add the shares up.
* Quarantined rows go to a Parquet file sink, which is exactly-once with its
  own metadata log in the checkpoint. Only ids of bad rows are kept in state.

A job survives a restart from its checkpoint at any point. The ledgers are kept
current by :mod:`ledgerline.streaming.ledgers`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import columns as C
from ledgerline.plans.quality import payment_rule_hits
from ledgerline.sources.tables import SCHEMAS
from ledgerline.streaming import ledgers
from ledgerline.streaming.arrivals import new_rows


def stream_source(data_dir_or_folder: str, table: str | None = None) -> str:
    """Streaming source path: a folder of log files, or a glob naming one table file.

    A file-stream source needs a folder or a glob; when the log is a single
    ``<table>.parquet`` file, the last character is written as a one-letter
    class so the path becomes a glob matching only that file.
    """
    if table is None:
        return data_dir_or_folder
    name = f"{table}.parquet"
    return f"{data_dir_or_folder.rstrip('/')}/{name[:-1]}[{name[-1]}]"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names another provider.

    The provider of an existing checkpoint is recorded in it and wins on restart.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def read_payment_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    use_rocksdb_state(spark)
    reader = spark.readStream.schema(SCHEMAS["fin_payments"])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


@dataclass
class StreamRun:
    """Where a streaming job keeps its checkpoint and its outputs."""

    out_root: str
    checkpoint: str

    def path(self, name: str) -> str:
        return f"{self.out_root.rstrip('/')}/{name}"


DAILY_SCHEMA = "paid_on date, direction string, payment_count long, total decimal(18,2)"
QUARANTINE_SCHEMA = "id string, rule string"


def _seed(spark: SparkSession, folder: str, schema: str) -> None:
    """An empty batch -1 so the output folder exists before the first micro-batch."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/batch_id=-1")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_quarantine_stream(payments: DataFrame, payables: DataFrame, receivables: DataFrame,
                            run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Append (id, rule) of bad payment rows to the quarantine table, each id once."""
    hits = payment_rule_hits(payments, payables, receivables).filter(F.size("rules") > 0)
    bad = hits.dropDuplicates(["id"]).select("id", F.explode("rules").alias("rule"))
    writer = (bad.writeStream.outputMode("append").format("parquet")
              .option("path", run.path("quarantine"))
              .option("checkpointLocation", f"{run.checkpoint}/quarantine"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_daily_stream(payments: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Count and sum of valid payments per (paid_on, direction), one share per micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        new = new_rows(batch.filter(C.valid_payment()), batch_id, run.path("payments"),
                       ["id", "paid_on", "direction", "amount", "created_at"])
        daily = new.groupBy("paid_on", "direction").agg(F.count(F.lit(1)).alias("payment_count"),
                                                        F.sum("amount").cast("decimal(18,2)").alias("total"))
        daily.write.mode("overwrite").parquet(f"{run.path('daily')}/batch_id={batch_id}")

    writer = payments.writeStream.foreachBatch(write).option("checkpointLocation", f"{run.checkpoint}/daily")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_daily(spark: SparkSession, run: StreamRun) -> DataFrame:
    shares = spark.read.schema(DAILY_SCHEMA).parquet(run.path("daily"))
    return shares.groupBy("paid_on", "direction").agg(
        F.sum("payment_count").alias("payment_count"), F.sum("total").cast("decimal(18,2)").alias("total"))


def current_quarantine(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(run.path("quarantine")).select("id", "rule")


def run_balance_stream(spark: SparkSession, source: str, payables: DataFrame, receivables: DataFrame,
                       run: StreamRun, max_files: int | None = None) -> DataFrame:
    """Consume what the log holds now; return the current balances.

    The ledger stream and the quarantine stream run side by side over the
    same source, each with its own checkpoint.
    """
    run_ledger_stream(spark, source, payables, receivables, run, max_files)
    run_quarantine_stream(spark, source, payables, receivables, run, max_files)
    return ledgers.current_balances(spark, run.path("ledgers"))


def run_ledger_stream(spark: SparkSession, source: str, payables: DataFrame, receivables: DataFrame,
                      run: StreamRun, max_files: int | None = None) -> DataFrame:
    """Bring the ledgers up to date with what the log holds now; returns the feed of all changes so far."""
    root = run.path("ledgers")
    ledgers.open_ledgers(payables, receivables, root)
    _run(ledgers.start_ledger_stream(read_payment_stream(spark, source, max_files), root, f"{run.checkpoint}/ledgers"))
    return ledgers.change_feed(spark, root)


def run_daily_stream(spark: SparkSession, source: str, run: StreamRun, max_files: int | None = None) -> DataFrame:
    _seed(spark, run.path("daily"), DAILY_SCHEMA)
    _run(start_daily_stream(read_payment_stream(spark, source, max_files), run))
    return current_daily(spark, run)


def run_quarantine_stream(spark: SparkSession, source: str, payables: DataFrame, receivables: DataFrame,
                          run: StreamRun, max_files: int | None = None) -> DataFrame:
    _run(start_quarantine_stream(read_payment_stream(spark, source, max_files), payables, receivables, run))
    return current_quarantine(spark, run)


# Oracle SQL (DuckDB) of the final state after the whole log has streamed in.
PAYMENTS_PER_DAY_SQL = """
SELECT paid_on, direction, count(*) AS payment_count, CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM (SELECT DISTINCT * FROM fin_payments)
WHERE amount > 0 AND (payable_id IS NULL) <> (receivable_id IS NULL)
GROUP BY paid_on, direction
"""
