"""Each row of a log once, however often and however late its copies arrive.

Copies of a row are equal, so they also share their creation time. The rows
that a micro-batch brings are compared with the stored rows of the same months
and times only, and stored themselves. Nothing is kept in memory between
micro-batches, there is no age from which a row is too late, and a micro-batch of
recent rows reads recent rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType


def new_rows(batch: DataFrame, batch_id: int, folder: str, columns: list[str]) -> DataFrame:
    """The given columns of the rows whose ``id`` no earlier micro-batch had; they are stored below ``folder``.

    A repeated micro-batch finds and stores the same rows again. ``columns`` must hold id and created_at.
    """
    spark = batch.sparkSession
    month = F.trunc(F.coalesce("created_at", F.timestamp_seconds(F.lit(0))), "month")
    rows = batch.select(*columns).distinct().withColumn("month", month)
    if batch_id > 0:
        span = batch.agg(F.collect_set(month), F.min("created_at"), F.max("created_at")).first()
        schema = StructType([*rows.drop("month").schema.fields, StructField("batch_id", LongType()),
                             StructField("month", DateType())])
        known = spark.read.schema(schema).parquet(folder).filter(
            (F.col("batch_id") < batch_id) & F.col("month").isin(span[0])
            & (F.col("created_at").isNull() | F.col("created_at").between(span[1], span[2])))
        rows = rows.join(known.select("id"), "id", "left_anti")
    path = f"{folder}/batch_id={batch_id}"
    (rows.hint("rebalance", "month").sortWithinPartitions("month", "created_at")
     .write.mode("overwrite").partitionBy("month").parquet(path))
    return spark.read.schema(rows.drop("month").schema).parquet(path)
