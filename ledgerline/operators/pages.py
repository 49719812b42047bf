"""Places of rows in one long order, without one task that counts through them all.

Rows are cut into ranges of the order and numbered within each range; the sizes
of the ranges before give the rest. The cut is checkpointed, as a repeated task
might otherwise draw other borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def with_places(rows: DataFrame, order: list[Column], place: str = "place") -> DataFrame:
    """The rows with their place in the order, from 1 and without gaps; ``order`` should leave no ties."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))  # one row per range
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranged.withColumn("_row", within).join(F.broadcast(starts), "_range")
            .withColumn(place, F.col("_start") + F.col("_row")).drop("_range", "_row", "_start"))


def with_pages(rows: DataFrame, order: list[Column], page_size: int) -> DataFrame:
    """The rows with ``page`` and ``position`` on it, both from 1."""
    last = F.col("place") - 1
    return (with_places(rows, order).withColumn("page", F.floor(last / page_size) + 1)
            .withColumn("position", last % page_size + 1).drop("place"))
