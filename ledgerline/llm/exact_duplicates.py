"""Exact duplicates of texts, with frequent texts taken out before the shuffle.

Texts are equal when they are identical after each run of white space is
replaced by one space. A frequent-items sketch (a mergeable Misra-Gries
summary) names the most frequent digests; their groups are counted exactly
and, being at most ``frequent`` rows, are broadcast, so their copies are
settled where they are read. All other digests have few copies each and are
settled by one ordinary shuffle of the digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

#: Digests that are settled by broadcast, and digests that the sketch tracks to find them.
FREQUENT, TRACKED = 2_000, 16_384


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of a text with each run of white space as one space; null counts as empty.

    A single space is left alone by the pattern, as it would be replaced by itself.
    """
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ").cast("binary"), 256))


def _frequent_groups(rows: DataFrame, frequent: int) -> DataFrame:
    """Exact size and first row of the groups of the most frequent digests: at most ``frequent`` hashes."""
    key = F.xxhash64("digest")
    sketch = rows.agg(F.expr(f"approx_top_k(xxhash64(digest), {frequent}, {max(TRACKED, frequent)})").alias("top"))
    keys = sketch.select(F.explode("top.item").alias("key"))
    return (rows.join(F.broadcast(keys), key == F.col("key"), "left_semi")
            .groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("group_size")))


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     frequent: int = FREQUENT) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest``.

    Of equal texts the row with the smallest id stays (``kept``), and
    ``keep_id`` is its id; rows without an id come last, and of repeated rows
    with one id exactly one stays. Null texts are empty texts. An empty table
    gives an empty result, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("digest")).checkpoint()
    # The checkpoint fixes the partitions, so these row numbers are the same at every reading.
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("place", place)
    known = F.broadcast(_frequent_groups(rows, frequent))
    settled = rows.join(known, "digest")
    same = Window.partitionBy("digest")
    rest = (rows.join(known, "digest", "left_anti")
            .withColumns({"first": F.min("place").over(same), "group_size": F.count(F.lit(1)).over(same)}))
    return settled.unionByName(rest).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("first")).alias("kept"), "digest")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """The documents without copies of equal texts, with all their columns.

    The same rows stay as in ``duplicate_groups``. Copies of frequent texts
    are removed where they are read; the other rows are shuffled once.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_digest(F.col(text)).alias("digest")).checkpoint()
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id")
    known = _frequent_groups(rows.withColumn("place", place), frequent).select("digest", "first.doc_id")
    whole = docs.select(F.struct("*").alias("row"), text_digest(F.col(text)).alias("digest"))
    marked = whole.join(F.broadcast(known), "digest", "left")
    row_id = F.col("row").getField(doc_id)
    copy = F.col("doc_id").isNotNull() & ~row_id.eqNullSafe(F.col("doc_id"))
    order = Window.partitionBy("digest").orderBy(row_id.asc_nulls_last())
    return marked.filter(~copy).withColumn("rank", F.row_number().over(order)).filter("rank = 1").select("row.*")
