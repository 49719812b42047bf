"""Shards of near equal bytes, cut at sampled splitters.

Documents are ordered by a hash of their text, so copies of a text stand side
by side while sources are mixed. A sample in which a document's chance grows
with its size gives quantiles of that order, which cut it into many small
ranges. The ranges are then weighed exactly; one that is overfull, as when a
text has very many copies, is subdivided. Consecutive ranges form a shard, so
shards differ by about one small range, whatever the sample was.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

#: Ranges per shard at least, rows per range at most (about), and sampled documents per range.
RANGES_PER_SHARD, ROWS_PER_RANGE, SAMPLES_PER_RANGE = 64, 500_000, 32


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at most ``key``: first among every step-th, then among the next step."""
    step = math.isqrt(len(splitters)) + 1
    coarse, fine = F.array(*map(F.lit, splitters[step - 1::step])), F.array(*map(F.lit, splitters))
    whole = F.size(F.filter(coarse, lambda s: s <= key)) * step
    return whole + F.size(F.filter(F.slice(fine, whole + 1, step - 1), lambda s: s <= key))


def assign_shards(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the UTF-8 length of the text plus one (null: no bytes), and
    ``slot`` numbers the documents of a shard from 0. Repeated rows and null
    ids are rows like others. An empty table gives an empty result, and other
    columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    content = F.coalesce(F.col(text), F.lit(""))
    rows = (docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(content) + 1).cast("long").alias("size"),
                        F.crc32(content.cast("binary")).alias("text_crc32"), F.xxhash64(content).alias("key"))
            .checkpoint().withColumn("row", F.monotonically_increasing_id()))
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(1)), F.count(F.lit(1))).first()
    ranges = max(shards * RANGES_PER_SHARD, math.ceil(n / ROWS_PER_RANGE))
    drawn = (F.pmod(F.xxhash64("row", "key"), F.lit(1 << 40)) / (1 << 40)
             < F.col("size") * (SAMPLES_PER_RANGE * ranges / total))
    quantiles = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    found = rows.filter(drawn).agg(F.percentile_approx("key", quantiles, 20 * ranges)).first()[0] or []
    rows = rows.withColumn("range", _range_of(F.col("key"), sorted(set(found))) if found else F.lit(0))
    target = total / ranges
    full = (rows.groupBy("range").agg(F.sum("size").alias("bytes"))
            .select("range", F.when(F.col("bytes") > 2 * target, F.ceil(F.col("bytes") / target)).otherwise(1)
                    .alias("parts")))
    rows = rows.join(F.broadcast(full), "range").withColumn("part", F.pmod(F.xxhash64("row"), "parts"))
    # The weighed parts are a few thousand rows, however many documents there are.
    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    in_shard = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("bytes").over(before), F.lit(0)) + F.col("bytes") / 2
    parts = (rows.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
             .withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
             .select("range", "part", "shard", F.coalesce(F.sum("rows").over(in_shard), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("range", "part").orderBy("key", "doc_id", "row"))
    return (rows.withColumn("place", place).join(F.broadcast(parts), ["range", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot")))


def write_shards(docs: DataFrame, assignment: DataFrame, path: str, doc_id: str = "doc_id") -> None:
    """Write the documents below ``path`` as one folder per shard, each in slot order."""
    placed = docs.join(assignment.select(F.col("doc_id").alias(doc_id), "shard", "slot"), doc_id)
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
