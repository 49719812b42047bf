"""Packing of tokenized documents into training sequences of one length.

Documents longer than a sequence are first cut into full windows. What is left
is packed by best fit, longest piece first: a segment tree over the possible
remaining capacities finds the fullest open sequence that still has room.
Pieces are dealt at random into groups of bounded size that are packed side by
side, so the work spreads over the cluster; each group leaves at most a few
sequences partly filled.
"""

from __future__ import annotations

import base64
import math
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.session import checkpoint_root

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"(?<!\s)\s{10000}")
PIECES_PER_GROUP = 50_000


class Vocabulary(NamedTuple):
    """A tokenizer's definition (JSON) and its rank file (lines of base64 token and id)."""

    definition: str
    ranks: bytes


def encoder(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    """Token ids as the defined tokenizer gives them, special tokens in the text included.

    A faster library with the same rules does nearly all the work. Its search for
    words fails on very long runs of white space, so texts with such a run take the
    defined tokenizer itself.
    """
    defined = Tokenizer.from_str(vocabulary.definition)
    pairs = (line.split() for line in vocabulary.ranks.splitlines() if line)
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT,
                             mergeable_ranks={base64.b64decode(token): int(i) for token, i in pairs},
                             special_tokens={token.content: i for i, token in defined.get_added_tokens_decoder().items()})

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return defined.encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed longest first into the fullest sequence with room."""
    leaves = 1 << window.bit_length()
    tree = [False] * (2 * leaves)  # does any open sequence have a capacity below this node?
    open_at: list[list[int]] = [[] for _ in range(leaves)]
    sequences, offsets, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        node = leaves + length
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
            while 0 < node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        if node:
            room = node - leaves
            sequence = open_at[room].pop()
            if not open_at[room]:
                _mark(tree, node, False)
        else:
            room, sequence, made = window, made, made + 1
        sequences[piece], offsets[piece] = sequence, window - room
        if left := room - length:
            if not open_at[left]:
                _mark(tree, leaves + left, True)
            open_at[left].append(sequence)
    return sequences, offsets


def _mark(tree: list[bool], node: int, value: bool) -> None:
    while node and tree[node] != value:
        tree[node] = value
        node >>= 1
        value = tree[2 * node] or tree[2 * node + 1] if node else value


def cut_documents(docs: DataFrame, vocabulary: Vocabulary, window: int = 1024, end_id: int = 0, keep_ids: bool = False,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens`` and, if asked for, ``ids``.

    A document is its token ids and then ``end_id``; a null text is empty, so
    every document has at least one piece.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))  # a few megabytes, whatever the corpus

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(Vocabulary(*shipped.value))
        for batch in batches:
            rows, found, kept = [], [], []
            for row, content in enumerate(batch.column(1)):
                ids = np.array([*encode(content.as_py() or ""), end_id], "<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    rows.append(row)
                    found.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
                    if keep_ids:
                        kept.append(piece.astype(np.int32))
            columns = [pa.array(c, pa.int64()) for c in np.array(found, np.int64).reshape(-1, 4).T]
            ids_column = [pa.array(kept, pa.list_(pa.int32()))] if keep_ids else []
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *columns, *ids_column],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids])

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = dict(source.dtypes)["doc_id"]
    return source.mapInArrow(cut, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
                             + ", ids array<int>" * keep_ids)


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, window: int = 1024, end_id: int = 0, keep_ids: bool = False,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of ``cut_documents`` with ``sequence_id`` and ``offset``; each token id is in exactly one piece.

    Only lengths are packed; token ids join their places afterwards.
    Repeated rows and rows without an id are packed like others. An empty
    table gives an empty result, and other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    pieces = cut_documents(docs, vocabulary, window, end_id, keep_ids, doc_id, text).checkpoint()
    columns = [*pieces.columns, "offset", "sequence_id"]
    groups = max(1, math.ceil(pieces.count() / PIECES_PER_GROUP))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequences, rows["offset"] = best_fit(rows["length"].to_numpy(), window)
        rows["sequence_id"] = sequences * groups + key[0]
        return rows.drop(columns="group")

    # The checkpoint fixes the numbers of the pieces.
    pieces = pieces.withColumn("piece", F.monotonically_increasing_id())
    lengths = pieces.select("piece", "length") if keep_ids else pieces
    schema = ", ".join(f"`{name}` {kind}" for name, kind in lengths.dtypes)
    places = (lengths.withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
              .groupBy("group").applyInPandas(pack, schema + ", offset bigint, sequence_id bigint"))
    return (pieces.join(places.drop("length"), "piece") if keep_ids else places).select(columns)
