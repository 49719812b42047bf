"""Approximate nearest neighbours by inner product: a proximity graph per shard, results merged.

Each shard indexes its different vectors once and keeps, for every vector, the
smallest ids that have it; so thousands of equal vectors neither crowd the graph
nor push each other out of the answers. Vectors of any length are lifted by one
coordinate onto a sphere, where the nearest point has the largest inner product.
Candidates come from the graphs; their scores are exact, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm import proximity_graph as graphs
from ledgerline.llm import vectors as V


class _Shard:
    """The different vectors of a shard in random order, their graph, and the ids that have each vector."""

    def __init__(self, rows: pa.Table, key: str, vector: str, copies: int):
        self.ids = rows.column(key).combine_chunks()
        found = V.matrix(rows.column(vector).combine_chunks()) + 0.0  # -0.0 equals 0.0
        _, first, group = np.unique(found.view(f"V{found.itemsize * found.shape[1]}").ravel(), return_index=True,
                                    return_inverse=True)
        shuffled = np.random.default_rng(0).permutation(len(first))
        group = np.argsort(shuffled)[group.ravel()]
        self.vectors = found[first[shuffled]].astype(np.float64)
        rank = pc.rank(self.ids, "ascending", tiebreaker="dense").to_numpy()
        order = np.lexsort((rank, group))
        new = np.r_[True, (np.diff(group[order]) != 0) | (np.diff(rank[order]) != 0)]  # a repeated row counts once
        self.owners = order[new]
        self.rank = rank
        counts = np.bincount(group[self.owners], minlength=len(first))
        self.first, self.count = np.cumsum(counts) - counts, np.minimum(counts, copies)
        length = np.linalg.norm(self.vectors / np.abs(self.vectors).max(), axis=1)
        unit = self.vectors / np.abs(self.vectors).max() / length.max()
        lift = np.sqrt(np.maximum(0, 1 - (length / length.max()) ** 2))
        self.graph = graphs.build(np.column_stack([unit, lift]).astype(np.float32))

    def nearest(self, queries: np.ndarray, own: pa.Array, k: int, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of the k nearest rows found for every query, without rows of its own id."""
        queries = queries.astype(np.float64)
        unit = queries / np.abs(queries).max(1, keepdims=True)
        unit = np.column_stack([unit / np.linalg.norm(unit, axis=1, keepdims=True), np.zeros(len(unit))])
        found = graphs.search(self.graph, unit.astype(np.float32), beam)
        query, place = np.nonzero(found >= 0)
        point = found[query, place]
        score = np.zeros(len(query))
        for x, y in zip(queries.T, self.vectors.T, strict=True):  # one order of additions: equal vectors, equal scores
            score += x[query] * y[point]
        times = self.count[point]
        copy = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        row = self.owners[np.repeat(self.first[point], times) + copy]
        query, score = np.repeat(query, times), np.repeat(score, times)
        other = pc.not_equal(self.ids.take(row), own.take(query)).to_numpy(zero_copy_only=False).astype(bool)
        query, row, score = query[other], row[other], score[other]
        order = np.lexsort((self.rank[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        counts = np.bincount(query, minlength=len(queries))
        best = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts) < k
        return query[best], row[best], score[best]


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                       beam: int = graphs.SEARCH_BEAM) -> DataFrame:
    """The k rows with the largest inner product found for each query: query_id, rank, ``key`` and score.

    ``is_query`` chooses the queries among the rows. A wider ``beam`` finds more and takes longer.
    Vectors that are null or zero, and those with null or non-finite
    components, take no part; shorter vectors are filled up with zeros. Equal
    scores are ordered by id. Rows with a query's id are not its neighbours. Repeated rows
    count once; a query id with several vectors asks with the largest one.
    Rows without an id take no part. Further columns are left out, and no rows give no result.
    """
    known = (rows.filter(F.col(key).isNotNull() & V.whole(F.col(vector)) & F.exists(vector, lambda x: x != 0))
             .select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    known, shards = V.even(known, "vector")
    queries = known.filter("asks").groupBy("id").agg(F.max("vector").alias("vector"))
    types = {name: known.schema[name].dataType for name in ("id", "vector")}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for held, asked in V.by_shard(batches):
            if held is not None:
                shard = _Shard(held, "id", "vector", k + 1)
                continue
            ids = asked.column("id")
            query, row, score = shard.nearest(V.matrix(asked.column("vector")), ids, k, max(beam, k + 1))
            yield pa.record_batch([ids.take(query), shard.ids.take(row), pa.array(score)], ["query_id", "id", "score"])

    schema = T.StructType([T.StructField("query_id", types["id"]), T.StructField("id", types["id"]),
                           T.StructField("score", T.DoubleType())])
    dealt = V.sharded(known.select("id", "vector"), queries, "id", shards)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (dealt.mapInArrow(search, schema).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
