"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are taken as whole numbers, so scores are exact. Every shard packs
its rows into an R-tree: sorted into tiles along one coordinate after the other,
64 times over if need be, with a bounding box around each tile and each group of
tiles. For an anchor, every coordinate of a box gives an interval of products;
their sums bound all scores inside. The boxes wait in a queue, highest
bound first. One is passed over only if all its scores lie outside the wanted
window or strictly below the last place of a full list, so no result is lost.

Anchors visit the shards twice: for their positives, then for the negatives in the
score windows that the positives set. The lists of all shards are merged each time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm import vectors as V

LEAF, FANOUT = 256, 8


class Goal(NamedTuple):
    """What to look for: the ``k`` best rows with the anchor's label or with others, scored from low to high."""

    same_label: bool
    k: int
    low: float = -np.inf
    high: float = np.inf


def tiles(points: np.ndarray, rows: np.ndarray, coordinate: int = 0, leaf: int = LEAF) -> Iterator[np.ndarray]:
    """Cut rows into tiles of at most ``leaf``, along one coordinate after the other."""
    pages = -(-len(rows) // leaf)
    if pages <= 1:
        yield rows
        return
    left = points.shape[1] - coordinate
    slabs = pages if left == 1 else int(np.ceil(pages ** (1 / left)))
    rows = rows[np.argsort(points[rows, coordinate], kind="stable")]
    size = -(-pages // slabs) * leaf
    for a in range(0, len(rows), size):
        yield from tiles(points, rows[a:a + size], min(coordinate + 1, points.shape[1] - 1), leaf)


class Tree:
    """Boxes level by level; node i of a level covers a run of nodes (or rows) of the level below."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray, leaf: int = LEAF, fanout: int = FANOUT):
        cut = list(tiles(points, np.arange(len(points)), leaf=leaf))
        order = np.concatenate(cut)
        self.points, self.ids, self.labels, self.order = points[order], ids[order], labels[order], order
        edges = np.cumsum([0, *map(len, cut)])
        low, high = (reduce.reduceat(self.points, edges[:-1]) for reduce in (np.minimum, np.maximum))
        self.levels = [(edges, low, high)]
        while len(low) > 1:
            edges = np.append(np.arange(0, len(low), fanout), len(low))
            low, high = np.minimum.reduceat(low, edges[:-1]), np.maximum.reduceat(high, edges[:-1])
            self.levels.append((edges, low, high))

    def best(self, anchor: np.ndarray, own_id: int, label: int, goals: list[Goal]) -> list[list[tuple[float, int]]]:
        """For each goal the rows with the highest scores, as (-score, row), equal scores by id."""
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        found: list[list[tuple[float, int, int]]] = [[] for _ in goals]

        def reach(top: float, bottom: float) -> float:
            """The highest score that a box can add to a list, or -inf."""
            return max((min(top, goal.high) for goal, held in zip(goals, found, strict=True)
                        if top >= goal.low and bottom <= goal.high
                        and (len(held) < goal.k or min(top, goal.high) >= -held[-1][0])), default=-np.inf)

        queue = []

        def push(level: int, a: int, b: int) -> None:
            _, low, high = self.levels[level]
            tops, bottoms = high[a:b] @ up + low[a:b] @ down, low[a:b] @ up + high[a:b] @ down
            for node, top, bottom in zip(range(a, b), tops.tolist(), bottoms.tolist(), strict=True):
                hope = reach(top, bottom)
                if hope > -np.inf:
                    heapq.heappush(queue, (-hope, level, node, top, bottom))

        push(len(self.levels) - 1, 0, 1)
        while queue:
            _, level, node, top, bottom = heapq.heappop(queue)
            if reach(top, bottom) == -np.inf:
                continue
            a, b = self.levels[level][0][node:node + 2].tolist()
            if level:
                push(level - 1, a, b)
                continue
            scores = self.points[a:b] @ anchor
            same = self.labels[a:b] == label
            for goal, held in zip(goals, found, strict=True):
                fits = (same if goal.same_label else ~same) & (scores >= goal.low) & (scores <= goal.high)
                if len(held) == goal.k:
                    fits &= scores >= -held[-1][0]
                hits = np.flatnonzero(fits & (self.ids[a:b] != own_id))
                if len(hits):
                    hits = hits[np.lexsort((self.ids[a + hits], -scores[hits]))[:goal.k]]
                    held += zip((-scores[hits]).tolist(), self.ids[a + hits].tolist(), self.order[a + hits].tolist(),
                                strict=True)
                    held.sort()
                    del held[goal.k:]
        return [[(score, row) for score, _, row in held] for held in found]


def _visit(dealt: DataFrame, answer, schema: T.StructType) -> DataFrame:
    """Index each shard, then let ``answer`` give the output rows of (tree, anchor's vector, id rank, label, anchor)."""
    names = schema.fieldNames()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = ids = None
        for held, asked in V.by_shard(batches):
            if held is not None:
                ids = held.column("id").combine_chunks().to_pylist()
                places = {known: place for place, known in enumerate(sorted(set(ids)))}
                tree = Tree(_whole_numbers(held.column("vector").combine_chunks()), np.array([places[i] for i in ids]),
                            held.column("label").to_numpy())
                continue
            rows = []
            vectors = _whole_numbers(asked.column("vector"))
            for vector, anchor in zip(vectors, asked.drop_columns(["vector"]).to_pylist(), strict=True):
                rows += answer(tree, vector, places.get(anchor["id"], -1), anchor, ids)
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows])

    return dealt.mapInArrow(search, schema)


SCALE = 256


def _whole_numbers(column: pa.Array) -> np.ndarray:
    return np.floor(SCALE * V.matrix(column).astype(np.float64))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), key: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in the positive's score window.

    The window is given in hundredths of the positive's score. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Scores are inner products of the components times 256,
    rounded down; they are exact below 2 ** 53. Higher scores come first, then smaller ids.

    Rows without id or label and vectors that are null, empty or have null or
    non-finite components take no part; shorter vectors are filled up with
    zeros. Repeated rows count once; of several rows with one id the largest
    (by vector, then label) counts. Anchors without positives, positives
    without negatives and empty tables give no rows. Further columns are left out.
    """
    known = (rows.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & V.whole(F.col(vector)))
             .groupBy(F.col(key).alias("id")).agg(F.max(F.struct(F.col(vector).alias("vector"), F.col(label).alias("label"),
                                                                 F.coalesce(is_anchor, F.lit(False)).alias("asks"))).alias("row"))
             .select("id", "row.*"))
    known, shards = V.even(known, "vector")
    anchors = known.filter("asks").drop("asks")
    known = known.drop("asks")
    id_type = known.schema["id"].dataType
    field = lambda name, kind=T.LongType(): T.StructField(name, kind)

    def find_positives(tree: Tree, vector: np.ndarray, own: int, anchor: dict, ids: list) -> list[tuple]:
        best, = tree.best(vector, own, anchor["label"], [Goal(True, positives)])
        return [(anchor["id"], ids[row], int(-score)) for score, row in best]

    def find_negatives(tree: Tree, vector: np.ndarray, own: int, anchor: dict, ids: list) -> list[tuple]:
        goals = [Goal(False, negatives, -(-window[0] * p["positive_score"] // 100), window[1] * p["positive_score"] // 100)
                 for p in anchor["positives"]]
        return [(anchor["id"], p["positive_id"], ids[row], p["positive_score"], int(-score))
                for p, best in zip(anchor["positives"], tree.best(vector, own, anchor["label"], goals), strict=True)
                for score, row in best]

    found = _visit(V.sharded(known, anchors, "id", shards), find_positives,
                   T.StructType([field("anchor_id", id_type), field("positive_id", id_type), field("positive_score")]))
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (found.withColumn("place", F.row_number().over(by_score)).filter(F.col("place") <= positives)
              .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asked = anchors.join(chosen, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    dealt = V.sharded(known.withColumn("positives", F.lit(None).cast(asked.schema["positives"].dataType)), asked, "id", shards)
    found = _visit(dealt, find_negatives, T.StructType([
        field("anchor_id", id_type), field("positive_id", id_type), field("negative_id", id_type),
        field("positive_score"), field("negative_score")]))
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
