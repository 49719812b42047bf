"""Benchmark items that stand inside documents, found by containment search.

An item is contained in a document that has at least 0.75 of the item's
five-word shingles, however long the document is.

1. Items are partitioned by the size of their shingle sets. An item's sketch is
   its smallest hashes: one more than the number of shingles that the largest item
   of its partition may miss. A document that contains the item must hold one of them.
2. A document's shingles are looked up in the sketches only. That gives its candidates,
   less the items that are too large for it.
3. The exact share of each candidate's whole shingle set decides.

The sets of a benchmark suite are small, so they are sent to all tasks and
documents are searched where they are read. Beyond a checked size the same
steps run as shuffled joins, after a bitmap of the sketches has passed over
documents and shingles that cannot match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import hashing
from ledgerline.llm.joins import join_keys
from ledgerline.session import checkpoint_root

CONTAINMENT = 0.75
#: Shingles of all items that may be sent to every task (8 bytes each, and up to twice as much again for the sketches).
INDEX_LIMIT = 2_000_000
_SLOTS = 1 << 20
#: Bits of the bitmap of sketches for the shuffled search (16 MB).
BITMAP_BITS = 1 << 27
#: Bits in one value of Spark's bitmap functions.
_BITMAP_PART = 1 << 15


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = hashing.utf8(batch.column(1))
        for first, last in hashing.blocks(offsets):
            sets = list(hashing.shingles(data, offsets[first:last + 1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array(sets, pa.list_(pa.int64()))],
                ["id", "shingles"])


def shingle_sets(rows: DataFrame, key: str, text: str) -> DataFrame:
    """``id, shingles``: the distinct shingle hashes of each row's text, smallest first."""
    rows = rows.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(_sets, f"id {dict(rows.dtypes)['id']}, shingles array<bigint>")


def _may_miss(size):
    """Shingles that a document may lack of the largest item in the partition (sizes up to a power of two)."""
    largest = F.pow(F.lit(2), F.ceil(F.log2(size)))
    return F.floor(largest * (1 - CONTAINMENT)).cast("int")


class _Index:
    """The sketches of all items as sorted arrays, and their whole shingle sets."""

    def __init__(self, items: pa.Table) -> None:
        self.ids = items.column("id").combine_chunks()
        shingles = items.column("shingles").combine_chunks()
        self.sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        self.shingles = shingles.flatten().to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        owner = np.repeat(np.arange(len(self.ids)), self.sizes)
        place = np.arange(len(owner)) - self.starts[owner]
        sketched = np.flatnonzero(place <= items.column("may_miss").to_numpy()[owner])
        order = sketched[np.argsort(self.shingles[sketched], kind="stable")]
        self.sketched, self.owner = self.shingles[order], owner[order]
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[self.sketched & (_SLOTS - 1)] = True

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Numbers of the items with a sketched hash among these shingles that are not too large."""
        likely = shingles[self.slots[shingles & (_SLOTS - 1)]]
        first, last = (np.searchsorted(self.sketched, likely, side) for side in ("left", "right"))
        found = np.unique(self.owner[_ranges(first, last - first)])
        return found[self.sizes[found] * CONTAINMENT <= len(shingles)]

    def search(self, shingles: np.ndarray) -> list[tuple[int, int]]:
        """Number of each contained item, and how many of its shingles are among these (sorted) ones."""
        items = self.candidates(shingles)
        if not len(items):
            return []
        sizes = self.sizes[items]
        wanted = self.shingles[_ranges(self.starts[items], sizes)]
        held = shingles[np.minimum(np.searchsorted(shingles, wanted), len(shingles) - 1)] == wanted
        shared = np.add.reduceat(held.astype(np.int64), np.cumsum(sizes) - sizes)
        inside = shared >= CONTAINMENT * sizes
        return list(zip(items[inside].tolist(), shared[inside].tolist(), strict=True))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` numbers from each of the starts on."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))


def _items(items: DataFrame, item_id: str, text: str) -> DataFrame:
    sets = shingle_sets(items, item_id, text).filter(F.size("shingles") > 0)
    # Items may share an id, so each row has a number; the checkpoint fixes it.
    return (sets.withColumn("may_miss", _may_miss(F.size("shingles")))
            .withColumn("number", F.monotonically_increasing_id()).checkpoint())


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                    text: str = "text", index_limit: int = INDEX_LIMIT) -> DataFrame:
    """One row per contained item: ``doc_id, item_id, shared, containment``.

    An item of fewer than five words is contained only in a document of just
    these words; null and blank texts contain nothing and are contained
    nowhere. Repeated rows give repeated results. An empty table on either
    side gives an empty result, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    found = _items(items, item_id, text)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kinds = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(found.dtypes)['id']}"
    if (found.agg(F.sum(F.size("shingles"))).first()[0] or 0) > index_limit:
        return _contained_by_join(docs, found)
    index = docs.sparkSession.sparkContext.broadcast(_Index(found.toArrow()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sets(batches):
            found = [(row, *hit) for row, shingles in enumerate(batch.column(1))
                     for hit in index.value.search(shingles.values.to_numpy())]
            rows, numbers, shared = (list(c) for c in zip(*found, strict=True)) if found else ([], [], [])
            share = np.array(shared, float) / index.value.sizes[np.array(numbers, int)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(pa.array(rows, pa.int64())),
                "item_id": index.value.ids.take(pa.array(numbers, pa.int64())), "shared": pa.array(shared, pa.int64()),
                "containment": pa.array(share, pa.float64())})

    return docs.mapInArrow(search, kinds + ", shared bigint, containment double")


def _bitmap(sketches: DataFrame) -> np.ndarray:
    """A bit for the last bits of every sketched hash."""
    slot = F.col("shingle").bitwiseAND(F.lit(BITMAP_BITS - 1)) + 1
    parts = (sketches.groupBy(F.bitmap_bucket_number(slot).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toLocalIterator())
    bits = np.zeros((BITMAP_BITS // _BITMAP_PART, _BITMAP_PART // 8), np.uint8)
    for part in parts:
        bits[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return bits.reshape(-1)


def _contained_by_join(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The same search for an index of any size: lookups and the exact check as joins."""
    postings = items.select("number", F.size("shingles").alias("size"), "may_miss",
                            F.posexplode("shingles").alias("place", "shingle"))
    sketches = postings.filter(F.col("place") <= F.col("may_miss")).select("number", "size", "shingle")
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(sketches))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sets(batches):
            shingles = batch.column("shingles")
            values = shingles.flatten().to_numpy()
            slot = values & (BITMAP_BITS - 1)
            marked = (bitmap.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(marked)])[
                np.concatenate([[0], np.cumsum(shingles.value_lengths().to_numpy())])]
            lookups = pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(values[marked], pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lookups], ["id", "shingles", "lookups"]).filter(
                pa.array(np.diff(before) > 0))

    # The checkpoint fixes the numbers of the rows, so that candidates find them again.
    rows = (docs.mapInArrow(likely, f"id {dict(docs.dtypes)['doc_id']}, shingles array<bigint>, lookups array<bigint>")
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    lookups = rows.select("row", F.size("shingles").alias("held"), F.explode("lookups").alias("shingle"))
    candidates = (lookups.join(sketches, "shingle").filter(F.col("size") * CONTAINMENT <= F.col("held"))
                  .select("row", "number").distinct().checkpoint())
    held = (rows.join(candidates.select("row").distinct(), "row", "left_semi")
            .select("row", F.explode("shingles").alias("shingle")))
    shared = (candidates.join(postings.select("number", "size", "shingle"), "number").join(held, ["row", "shingle"])
              .groupBy("row", "number", "size").agg(F.count(F.lit(1)).alias("shared"))
              .filter(F.col("shared") >= CONTAINMENT * F.col("size")))
    return (shared.join(rows.select("row", F.col("id").alias("doc_id")), "row")
            .join(items.select("number", F.col("id").alias("item_id")), "number")
            .select("doc_id", "item_id", "shared", (F.col("shared") / F.col("size")).alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                      text: str = "text") -> DataFrame:
    """The documents that contain no item, with all their columns; rows without an id stay."""
    leaks = contained_items(docs.filter(F.col(doc_id).isNotNull()), items, doc_id, item_id, text)
    leaks = leaks.select(F.col("doc_id").alias(doc_id)).distinct().checkpoint()
    return join_keys(docs, leaks, doc_id, "left_anti")
