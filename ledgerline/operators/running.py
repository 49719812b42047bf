"""Running totals per key that stay parallel when one key holds most rows.

A window ``PARTITION BY key ORDER BY ...`` sends every row of a key to one
task, so a supplier with a third of all entries would be summed by one task.
Instead:

1. Range-partition the rows by (key, order columns). Spark samples the sort
   keys to cut the data into partitions of similar size, so a hot key is
   spread over many consecutive partitions. The result is checkpointed to
   the shared checkpoint folder, which fixes the partition assignment (a
   recomputation could otherwise sample different cut points) and cuts the
   lineage.
2. Within each (key, partition) pair, compute the local running sum and
   row number with a window; each such group is at most one partition.
3. Sum each (key, partition) pair: a table with at most keys + partitions
   rows. A window over it gives, per pair, the total of all earlier
   partitions of the same key.
4. Add that offset back to the local figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def running_sum(df: DataFrame, key: str, order: list[Column], value: str,
                out_sum: str = "running", out_seq: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``out_sum`` (sum of ``value`` over this and earlier rows of the key) and ``out_seq`` (1-based)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(key).asc()] + order
    ranged = (df.repartitionByRange(n, *sort_cols)
                .withColumn("_pid", F.spark_partition_id())
                .checkpoint())
    local_w = Window.partitionBy(key, "_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = (ranged.withColumn("_lsum", F.sum(value).over(local_w))
                   .withColumn("_lseq", F.row_number().over(Window.partitionBy(key, "_pid").orderBy(*order))))
    parts = ranged.groupBy(key, "_pid").agg(F.sum(value).alias("_psum"), F.count(F.lit(1)).alias("_pn"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(key, "_pid",
                           F.coalesce(F.sum("_psum").over(before), F.lit(0)).alias("_osum"),
                           F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_on"))
    out = local.join(offsets, [key, "_pid"], "inner")
    return (out.withColumn(out_sum, F.col("_osum") + F.col("_lsum"))
               .withColumn(out_seq, (F.col("_on") + F.col("_lseq")).cast("long"))
               .drop("_pid", "_lsum", "_lseq", "_osum", "_on"))
