"""Near-duplicate documents by bottom-k sketches of word shingles.

One hash function orders all shingles; a document's sketch is its smallest
hashes. Two documents are linked when their full shingle sets have a Jaccard
similarity of at least 0.75.

1. Documents with equal sets form a class; only classes are compared.
2. Inverted lists of retained values bring classes together. Each class is
   first compared with one partner, the smallest class of most of its lists.
   That joins a group of many near copies with one comparison each.
3. Linked classes share at least ``SHARED`` of their indexed values, so they
   also share one of the rarest ``INDEXED - SHARED + 1`` of each. Values held by
   very many classes (a passage or line that is common) are among these only for
   classes that mostly consist of them. Such classes are compared with the most
   typical class of each of these lists, and with a few others of the list: where many
   classes of a list are linked, that joins nearly all of them without listing all pairs.
   Then all lists are searched for pairs that are still in different components.
   In the lists of common values a parity sketch drops pairs that differ in too many
   shingles; it never counts more differences than there are, so no link is lost.
4. The similarity estimated from the union of two sketches drops most false
   pairs, and the rest is decided on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import hashing
from ledgerline.llm.joins import join_keys
from ledgerline.operators.components import FEW_EDGES, linked_components
from ledgerline.session import checkpoint_root

SIMILARITY = 0.75
#: Retained values per document, and how many of them (the smallest) have inverted lists.
SKETCH, INDEXED = 48, 24
#: Sketches this similar go on to the exact comparison: over three standard deviations below 0.75.
ESTIMATE = 0.54
#: A value in more classes than this is common. Linked classes share this many indexed values: three standard
#: deviations below what is expected when one text is a part of the other, the least favourable case.
COMMON, SHARED = 64, 12
#: Classes in each of the random parts of a common list whose members are compared first.
PART = 16
#: Bits of a parity sketch.
PARITY = 512


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = hashing.utf8(batch.column(1))
        for first, last in hashing.blocks(offsets):
            sets = list(hashing.shingles(data, offsets[first:last + 1]))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, last - first), batch.column(2).slice(first, last - first),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                         pa.binary()),
                pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64())),
                pa.array([_parity(s) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "key", "n_shingles", "set_id", "sketch", "parity"])


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each slot of a table, whether an odd number of shingles falls into it."""
    return np.packbits(np.bincount(shingles & (PARITY - 1), minlength=PARITY) & 1 > 0).view(np.int64)


def _few_differences(a: Column, b: Column, total: Column) -> Column:
    """May two sets with these parity sketches and this total size be similar enough?"""
    differences = sum(F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(PARITY // 64))
    return differences * (1 + SIMILARITY) <= total * (1 - SIMILARITY)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = hashing.utf8(batch.column(1))
        for first, last in hashing.blocks(offsets):
            sets = list(hashing.shingles(data, offsets[first:last + 1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def estimated_similarity(a: Column, b: Column) -> Column:
    """Share of the smallest values of the union of two sketches that both hold."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


def _linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of classes that are linked: estimated on sketches, decided on full sets."""
    side = lambda name, *columns: classes.select(
        F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])
    pairs = (pairs.join(side("a", "sketch", "key"), "a").join(side("b", "sketch", "key"), "b")
             .filter(estimated_similarity(F.col("sketch_a"), F.col("sketch_b")) >= ESTIMATE)
             .select("a", "b", "key_a", "key_b").checkpoint())
    ends = [F.struct(F.col(end).alias("node"), F.col(f"key_{end}").alias("key")) for end in "ab"]
    wanted = pairs.select(F.inline(F.array(*ends))).distinct().checkpoint()
    sets = (join_keys(docs, wanted, "key", "inner").select("node", "text")
            .mapInArrow(_full_sets, "node bigint, shingles array<bigint>"))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    both = F.size("shingles_a") + F.size("shingles_b") - shared
    of = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .filter(shared * 100 >= both * int(100 * SIMILARITY)).select("a", "b").distinct().checkpoint())


def _open_pairs(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of classes in one list and different components, of sizes (and parity sketches) that allow a link."""
    lists = join_keys(lists, labels, "node", "left", FEW_EDGES).withColumn("label", F.coalesce("label", "node"))
    mixed = lists.groupBy("value").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x < y")
    lists = lists.join(mixed.select("value"), "value", "left_semi")
    a, b = (lists.select("value", F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in lists.columns
                                                               if c not in ("value", "node")]) for side in "ab")
    likely = F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b")
    if "parity" in lists.columns:
        likely &= _few_differences(F.col("parity_a"), F.col("parity_b"), F.col("n_a") + F.col("n_b"))
    if "values" in lists.columns:
        # Two classes may meet in many lists; only the first of them makes a pair.
        likely &= F.array_min(F.array_intersect("values_a", "values_b")) == F.col("value")
    pairs = a.join(b, "value").filter((F.col("a") < F.col("b")) & (F.col("label_a") != F.col("label_b")) & likely)
    return pairs.select("a", "b")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id of the documents that links lead to.
    Null and blank texts have no shingles and no links. Rows without an id can
    be linked, and are ``kept`` only if no row of their group has one; repeated
    rows with one id are one document. An empty table gives an empty result,
    and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("key"))
    kind = dict(docs.dtypes)["doc_id"]
    rows = (docs.mapInArrow(_sketches, f"doc_id {kind}, key bigint, n_shingles bigint, set_id binary, sketch array<bigint>, "
                           "parity array<bigint>")
            .checkpoint().withColumn("row", F.monotonically_increasing_id()))
    first = rows.filter("set_id IS NOT NULL").groupBy("set_id").agg(F.min("row").alias("node"))
    classes = rows.join(first.select(F.col("node").alias("row")), "row", "left_semi").withColumnRenamed("row", "node")

    values = classes.select("node", F.col("n_shingles").alias("n"),
                            F.explode(F.slice("sketch", 1, INDEXED)).alias("value"))
    shared = (values.groupBy("value").agg(F.count(F.lit(1)).alias("held"), F.min("node").alias("center"))
              .filter("held > 1"))
    lists = values.join(shared, "value").checkpoint()

    partner = (lists.filter("node != center").groupBy("node", "center").agg(F.count(F.lit(1)).alias("together"))
               .groupBy("node").agg(F.max_by("center", F.struct("together", -F.col("center"))).alias("center")))
    links = _linked(partner.select(F.col("center").alias("a"), F.col("node").alias("b")), classes, docs)
    labels = linked_components(links)

    common = F.col("held") > COMMON
    # Of each class the common values, rarest first, as far as they are among its rarest values.
    needed = F.ceil(F.least("n", F.lit(INDEXED)) * (SHARED / INDEXED)).cast("int")
    mostly = (lists.filter(common).groupBy("node", "n")
              .agg(F.array_sort(F.collect_list(F.struct("held", "value"))).alias("values"))
              .withColumn("common", F.size("values")).filter(F.col("common") >= needed)
              .withColumn("values", F.slice("values.value", F.lit(1), F.col("common") - needed + 1))
              .select("node", "n", "common", "values", F.explode("values").alias("value")).checkpoint())
    typical = mostly.groupBy("value").agg(F.max_by("node", F.struct("common", "node")).alias("center"),
                                          F.count(F.lit(1)).alias("classes"))
    central = mostly.join(typical, "value").filter("node != center").select(
        F.least("node", "center").alias("a"), F.greatest("node", "center").alias("b"))
    parities = mostly.select("node").distinct().join(classes.select("node", "parity"), "node").checkpoint()
    part = F.pmod(F.xxhash64("node", "value"), F.ceil(F.col("classes") / PART))
    parts = mostly.join(typical, "value").select("node", "n", F.xxhash64("value", part).alias("value"))
    near = _open_pairs(parts.join(parities, "node"), labels)
    links = links.union(_linked(central.union(near).distinct(), classes, docs))
    labels = linked_components(links)

    rare = _open_pairs(lists.filter(~common).select("node", "n", "value"), labels)
    others = _open_pairs(mostly.select("node", "n", "value", "values").join(parities, "node"), labels)
    more = _linked(rare.union(others).distinct(), classes, docs)
    labels = linked_components(links.union(more)) if not more.isEmpty() else labels

    grouped = (rows.join(first, "set_id", "left").withColumn("node", F.coalesce("node", "row"))
               .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (grouped.select("doc_id", "n_shingles", "label").join(smallest, "label")
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id"))
                    .alias("kept")))


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one of each near-duplicate group, with all their columns; rows without an id stay."""
    dropped = (near_duplicate_groups(docs, doc_id, text).filter("NOT kept AND doc_id IS NOT NULL")
               .select(F.col("doc_id").alias(doc_id)).distinct().checkpoint())
    return join_keys(docs, dropped, doc_id, "left_anti")
