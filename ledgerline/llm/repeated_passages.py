"""Passages that an earlier document holds already, found with suffix arrays of shards.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Equal strings must meet in one shard without
sending every string, so each string is represented by an anchor: of the
``GRAM``-byte strings inside it, the one with the smallest hash. Strings with
one anchor that follow each other travel together, as one excerpt.

1. Copies of whole texts are settled by their digests. The other documents are
   put into compressed blocks, and the blocks are checkpointed.
2. The hashes of all anchors are shuffled once. Those that occur more than once
   mark a bitmap of bounded size. As it fills up, more excerpts than needed
   travel; none is lost.
3. Excerpts at marked anchors are dealt into shards by anchor, each distinct
   one once per block. Those that share an anchor with another text go on: a shard's
   suffix array brings their equal strings together, and
   the common prefix of neighbours shows where they are as long as ``LENGTH``.
   The answer is a few bits per excerpt: the strings that an earlier document holds.
   Around an anchor in very many places, each string is dealt by itself, by a hash
   of its content: equal strings still meet, and no shard gets all surroundings.
4. The answers go back to the blocks, where the bytes are removed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import hashing
from ledgerline.llm.joins import join_keys
from ledgerline.llm.suffixes import suffix_array
from ledgerline.session import checkpoint_root

LENGTH, GRAM = 50, 24
#: Bytes of text in a block, and of text for each shard; a longer document is a block of its own.
BLOCK_BYTES, SHARD_BYTES = 2 << 20, 4 << 20
#: The bitmap has a bit for eight bytes of text, and at most 2 ** 30 bits (128 MB).
MOST_BITS, BUCKET_BITS = 30, 8
#: An anchor is crowded if its hash is sent more often than this; a block sends it twice, and again for every ``STEP`` places.
CROWDED, STEP = 4096, 16
#: Stands for a missing id: later than all others.
_LAST = int(np.iinfo(np.int64).max)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed texts of about ``BLOCK_BYTES``, with the ids and lengths of their documents."""
    pack = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        data, offsets = hashing.utf8(batch.column(1))
        for first, last in hashing.blocks(offsets, BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays([0, last - first], batch.column(0).slice(first, last - first)),
                pa.array([np.diff(offsets[first:last + 1])]),
                pa.array([pack.compress(data[offsets[first]:offsets[last]].tobytes())])], ["ids", "lengths", "texts"])


@dataclass
class Excerpts:
    """The anchored excerpts of a block: the anchor's hash, the first string's place, and the number of strings."""

    anchor: np.ndarray
    start: np.ndarray
    strings: np.ndarray

    def __getitem__(self, chosen: np.ndarray) -> Excerpts:
        return Excerpts(self.anchor[chosen], self.start[chosen], self.strings[chosen])


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on, put together from shorter strings."""
    whole, length, part, size = None, 0, data.astype(np.uint64) + np.uint64(1), 1
    while True:
        factor = np.uint64(pow(0x9E3779B97F4A7C15, size, 1 << 64))
        if GRAM & size:
            whole = part if whole is None else whole[:len(part) - length] * factor + part[length:]
            length += size
        if length == GRAM:
            return hashing.mix(whole)
        part = part[:-size] * factor + part[size:]
        size *= 2


def find_excerpts(data: np.ndarray, lengths: np.ndarray) -> Excerpts:
    """The excerpts of texts that stand side by side in ``data``; every string of a text is in exactly one."""
    if len(data) < LENGTH:
        return Excerpts(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    hashes = _gram_hashes(data)
    # The smallest hash wins, and of equal ones the first: the place is in the lower half.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    grams, covered = LENGTH - GRAM + 1, 1
    while covered < grams:
        step = min(covered, grams - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(lengths)
    within = np.zeros(len(place) + 1, np.int8)  # +1 where a text's strings begin, -1 after its last
    held = lengths >= LENGTH
    within[(ends - lengths)[held]] += 1
    within[(ends - LENGTH + 1)[held]] -= 1
    inside = np.cumsum(within[:-1]).astype(bool)
    edge = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])]))
    strings = np.diff(edge, append=len(place))
    return Excerpts(hashes[place[edge]], edge, strings)[inside[edge]]


def _opened(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Row, ids, lengths and bytes of each block."""
    unpack = zstandard.ZstdDecompressor()
    for row in range(batch.num_rows):
        column = lambda name: batch.column(name)[row].values
        data = np.frombuffer(unpack.decompress(batch.column("texts")[row].as_py()), np.uint8)
        yield row, column("ids").to_numpy(), column("lengths").to_numpy(), data


def _bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors' hashes by their leading bits; one that the block holds often is sent twice and for every ``STEP`` places."""
    for batch in batches:
        for _, _, lengths, data in _opened(batch):
            found = np.sort(find_excerpts(data, lengths).anchor >> np.uint64(32 - BUCKET_BITS))
            sent = np.arange(len(found)) % STEP == 0
            sent[:2] = True
            sent[2:] |= found[2:] != found[:-2]
            found = found[sent]
            edges = np.searchsorted(found, np.arange((1 << BUCKET_BITS) + 1, dtype=np.uint64) << np.uint64(32))
            parts = [found[a:b].astype(np.uint32).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                             ["bucket", "hashes"])


@dataclass
class Anchors:
    """Anchors that occur more than once, as a bitmap over the leading ``bits`` of hashes, and the crowded ones."""

    bitmap: np.ndarray
    bits: int
    crowded: np.ndarray  # leading 32 + BUCKET_BITS bits, in order


def repeated_anchors(blocks: DataFrame, bits: int, crowded: int = CROWDED) -> Anchors:
    """The anchors that occur more than once; those sent more than ``crowded`` times are crowded."""

    def marked(group: pa.Table) -> pa.Table:
        hashes = np.sort(np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in group.column("hashes")]))
        bitmap = np.zeros(1 << (bits - BUCKET_BITS), bool)
        bitmap[hashes[1:][hashes[1:] == hashes[:-1]] >> np.uint32(32 + BUCKET_BITS - bits)] = True
        many = np.unique(hashes[crowded:][hashes[crowded:] == hashes[:-crowded]])
        return pa.table({"bucket": group.column("bucket")[:1], "marks": pa.array([np.packbits(bitmap).tobytes()]),
                         "crowded": pa.array([many.tobytes()])})

    rows = (blocks.mapInArrow(_bucketed, "bucket int, hashes binary").groupBy("bucket")
            .applyInArrow(marked, "bucket int, marks binary, crowded binary").collect())
    out = np.zeros((1 << BUCKET_BITS, 1 << (bits - BUCKET_BITS - 3)), np.uint8)
    for row in rows:
        out[row.bucket] = np.frombuffer(row.marks, np.uint8)
    many = [np.frombuffer(row.crowded, np.uint32) | np.uint64(row.bucket << 32) for row in rows]
    return Anchors(out.reshape(-1), bits, np.sort(np.concatenate([np.empty(0, np.uint64), *many])))


def _marked(found: Excerpts, anchors: Anchors) -> tuple[Excerpts, np.ndarray]:
    """The excerpts at repeated anchors, cut into single strings at crowded ones, and which these are."""
    slot = (found.anchor >> np.uint64(64 - anchors.bits)).astype(np.int64)
    found = found[(anchors.bitmap[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)]
    single = np.isin(found.anchor >> np.uint64(32 - BUCKET_BITS), anchors.crowded)
    if not single.any():
        return found, single
    parts = np.where(single, found.strings, 1)
    of = np.repeat(np.arange(len(parts)), parts)
    start = found.start[of] + np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
    return Excerpts(found.anchor[of], start, np.where(single, 1, found.strings)[of]), single[of]


def _excerpt_keys(data: np.ndarray, found: Excerpts) -> np.ndarray:
    """A hash of each excerpt's whole content."""
    factor = 0x9E3779B97F4A7C15
    powers = hashing.powers(factor, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[:-1], out=sums[1:])
    back = hashing.powers(pow(factor, -1, 1 << 64), len(data) + 1)
    return hashing.mix((sums[found.start + found.strings + LENGTH - 1] - sums[found.start]) * back[found.start])


@dataclass
class Dealt:
    """A block's distinct excerpts in the order in which they are dealt to shards."""

    found: Excerpts
    shard: np.ndarray  # of each distinct excerpt
    key: np.ndarray  # a hash of its content
    first: np.ndarray  # an excerpt with this content
    holder: np.ndarray  # the smallest id of the block's documents with this content
    of: np.ndarray  # the distinct excerpt of each excerpt
    ids: np.ndarray  # the document of each excerpt
    sizes: np.ndarray  # bytes to send of each distinct excerpt; single strings are compared by their keys


def _deal(data, ids, lengths, anchors: Anchors, shards: int) -> Dealt:
    found, single = _marked(find_excerpts(data, lengths), anchors)
    owner = ids[np.searchsorted(np.cumsum(lengths), found.start, "right")]
    keys = _excerpt_keys(data, found)
    shard = ((np.where(single, keys, found.anchor) & np.uint64(0xFFFFFFFF)) % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((owner, keys, shard))
    new = np.ones(len(order), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    of = np.empty(len(order), np.int64)
    of[order] = np.cumsum(new) - 1
    first = order[new]
    sizes = np.where(single, 0, found.strings + LENGTH - 1)[first]
    return Dealt(found, shard[first], keys[first], first, owner[first], of, owner, sizes)


def _concatenated(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    before = np.cumsum(size) - size
    return data[np.repeat(start - before, size) + np.arange(int(size.sum()))]


def held_earlier(texts: np.ndarray, sizes: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """Per excerpt a bit for each of its strings that an excerpt with a smaller holder also has.

    ``texts`` has the excerpts side by side. Their suffix array has equal strings as neighbours.
    """
    n, total = len(sizes), int(sizes.sum())
    number = np.repeat(np.arange(n), sizes)
    at = np.arange(total) + number  # one separator after each excerpt
    joined = np.ones(total + n + 1, np.uint16)
    joined[at] = texts + np.uint16(2)
    joined[-1] = 0
    ends = np.cumsum(sizes + 1) - 1
    strings = sizes - LENGTH + 1
    starts = np.repeat(ends - sizes - np.cumsum(strings) + strings, strings) + np.arange(int(strings.sum()))
    owner = np.repeat(np.arange(n), strings)
    string = np.full(len(joined), -1, np.int32)
    string[starts] = np.arange(len(starts))
    order = string[suffix_array(joined)]
    order = order[order >= 0]
    # Common prefixes with the string before in the array, kept and compared in text order.
    before = np.full(len(starts), -1, np.int64)
    before[order[1:]] = starts[order[:-1]]
    word = joined[:-1].astype(np.uint64)
    word = word[:-1] | word[1:] << np.uint64(16)
    word = word[:-2] | word[2:] << np.uint64(32)
    alive = np.flatnonzero(before >= 0)
    for offset in [*range(0, LENGTH - 3, 4), LENGTH - 4]:
        alive = alive[word[starts[alive] + offset] == word[before[alive] + offset]]
    new = np.ones(len(starts), bool)
    new[alive] = False
    group = np.flatnonzero(new[order])
    holder = holders[owner]
    smallest = np.minimum.reduceat(holder[order], group)
    earlier = np.empty(len(starts), bool)
    earlier[order] = np.repeat(smallest, np.diff(group, append=len(order))) < holder[order]
    bit = starts - (ends - sizes)[owner]
    return np.bitwise_or.reduceat(earlier.astype(np.int64) << bit, np.cumsum(strings) - strings)


def share_an_anchor(texts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Does each excerpt have the anchor of another one? No others can have a string in common."""
    grams = (np.cumsum(sizes) - sizes)[:, None] + np.arange(LENGTH - GRAM + 1)
    anchors = (_gram_hashes(texts) >> np.uint64(32)).astype(np.uint32)[grams].min(axis=1)
    _, of, count = np.unique(anchors, return_inverse=True, return_counts=True)
    return count[of] > 1


def _answers(group: pa.Table) -> pa.Table:
    """Per block of a shard, the bits of its excerpts."""
    join = lambda name, kind: np.frombuffer(b"".join(x.as_py() for x in group.column(name)), kind)
    keys, sizes, holders = join("keys", np.int64), join("sizes", np.uint8), join("holders", np.int64)
    unpack = zstandard.ZstdDecompressor()
    texts = np.frombuffer(b"".join(unpack.decompress(x.as_py()) for x in group.column("texts")), np.uint8)
    sizes = sizes.astype(np.int64)
    order = np.lexsort((holders, keys))
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    first = order[new]
    start = np.cumsum(sizes) - sizes
    bits = np.zeros(len(first), np.int64)
    sent = np.flatnonzero(sizes[first])
    if len(sent):
        held = first[sent]
        sent = sent[share_an_anchor(_concatenated(texts, start[held], sizes[held]), sizes[held])]
    if len(sent):
        held = first[sent]
        bits[sent] = held_earlier(_concatenated(texts, start[held], sizes[held]), sizes[held], holders[held])
    answer = np.empty(len(keys), np.int64)
    of = np.cumsum(new) - 1
    # All strings of an excerpt go where another block has it in an earlier document.
    answer[order] = np.where(holders[order] > holders[first][of], -1, bits[of])
    ends = np.cumsum([len(x.as_py()) for x in group.column("sizes")])[:-1]
    return pa.table({"block": group.column("block"), "shard": group.column("shard"),
                     "answers": pa.array([x.tobytes() for x in np.split(answer, ends)], pa.binary())})


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", crowded: int = CROWDED) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept`` (binary, the bytes that are left).

    The id must be an integer; rows without one count as later than all
    others, and rows that share an id do not remove each other's bytes. Null
    texts are empty. What is left of a text may end inside a character. An
    empty table gives an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    source = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(_LAST)).alias("doc_id"),
                         F.coalesce(F.col(text), F.lit("")).alias("text"))
    source = source.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    copies = _later_copies(source)
    originals = join_keys(source, copies.select("doc_id", "digest").distinct(), ["doc_id", "digest"], "left_anti")
    # The checkpoint fixes the blocks, so that answers find them again.
    blocks = (originals.select("doc_id", "text").mapInArrow(_blocks, "ids array<bigint>, lengths array<bigint>, texts binary").checkpoint()
              .withColumn("block", F.monotonically_increasing_id()))
    total = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x))).first()[0] or 0
    bits = min(MOST_BITS, max(BUCKET_BITS + 12, math.ceil(math.log2(total / 8 + 1))))
    shards = math.ceil(total / SHARD_BYTES) or 1
    anchors = spark.sparkContext.broadcast(repeated_anchors(blocks, bits, crowded))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for row, ids, lengths, data in _opened(batch):
                dealt = _deal(data, ids, lengths, anchors.value, shards)
                if not len(dealt.first):
                    continue
                start, sizes = dealt.found.start[dealt.first], dealt.sizes
                begin = np.flatnonzero(np.diff(dealt.shard, prepend=-1))
                parts = list(zip(begin.tolist(), [*begin[1:].tolist(), len(sizes)], strict=True))
                cut = lambda values: pa.array([values[a:b].tobytes() for a, b in parts], pa.binary())
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([batch.column("block")[row].as_py()] * len(parts), pa.int64()),
                    "shard": pa.array(dealt.shard[begin], pa.int64()), "keys": cut(dealt.key), "holders": cut(dealt.holder),
                    "sizes": cut(sizes.astype(np.uint8)),
                    "texts": pa.array([pack.compress(_concatenated(data, start[a:b], sizes[a:b]).tobytes())
                                       for a, b in parts], pa.binary())})

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids, lengths, data in _opened(batch):
                dealt = _deal(data, ids, lengths, anchors.value, shards)
                answers = sorted((x["shard"], x["answers"]) for x in batch.column("answers")[row].as_py() or [])
                bits_of = np.frombuffer(b"".join(x for _, x in answers), np.int64)
                yield _left_over(batch.column("ids")[row].values, lengths, data, dealt, bits_of)

    sent = blocks.mapInArrow(send, "block bigint, shard bigint, keys binary, holders binary, sizes binary, texts binary")
    answers = (sent.groupBy("shard").applyInArrow(_answers, "block bigint, shard bigint, answers binary")
               .groupBy("block").agg(F.collect_list(F.struct("shard", "answers")).alias("answers")))
    rest = blocks.join(answers, "block", "left").mapInArrow(
        remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    whole = copies.select("doc_id", "n_bytes", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("bigint").alias("n_spans"),
                          F.lit("").cast("binary").alias("kept"))
    return rest.union(whole).withColumn("doc_id", F.when(F.col("doc_id") != _LAST, F.col("doc_id")))


def _later_copies(source: DataFrame) -> DataFrame:
    """``doc_id, digest, n_bytes`` of the texts that an earlier document has as a whole."""
    rows = source.select("doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes"))
    rows = rows.filter(F.col("n_bytes") >= LENGTH).checkpoint()
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return (rows.join(first.filter("first < last").select("digest", "first"), "digest").filter("doc_id > first")
            .drop("first").checkpoint())


def _left_over(ids: pa.Array, lengths: np.ndarray, data: np.ndarray, dealt: Dealt, answers: np.ndarray) -> pa.RecordBatch:
    """What is left of a block's documents."""
    found = dealt.found
    # The block knows itself which of its documents come after the first holder.
    gone = np.where(dealt.ids > dealt.holder[dealt.of], -1, answers[dealt.of]) if len(answers) else np.empty(0, np.int64)
    string = np.arange(LENGTH - GRAM + 1)
    removed = ((gone[:, None] >> string) & 1).astype(bool) & (string < found.strings[:, None])
    starts = (found.start[:, None] + string)[removed]
    cover = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + LENGTH, minlength=len(data) + 1)
    covered = np.cumsum(cover[:len(data)]) > 0
    ends = np.cumsum(lengths)
    begins = covered.copy()
    begins[1:] &= ~covered[:-1]
    edge = (ends - lengths)[lengths > 0]
    begins[edge] = covered[edge]
    count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[np.concatenate([[0], ends])])
    kept = [data[a:b][~covered[a:b]].tobytes() for a, b in zip(ends - lengths, ends, strict=True)]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(lengths, pa.int64()), pa.array(count(covered), pa.int64()), pa.array(count(begins), pa.int64()),
         pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
