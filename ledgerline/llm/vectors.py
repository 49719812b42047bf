"""Vector tables dealt over shards, with a set of queries that visits every shard.

A shard is one partition. Its own rows come first and are indexed; the queries
follow and are answered batch by batch, so a task holds one shard and never
all queries. The rows of a shard are chosen by a hash of their id, so many equal
vectors are spread like any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A shard has at most so many rows; smaller tables are cut further, so that all cores have work.
MOST_ROWS, LEAST_ROWS = 250_000, 4_096


def whole(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, number), F.lit(False))


def even(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows with all vectors as long as the longest, zeros added, and the number of shards they need."""
    found = rows.agg(F.count("*"), F.max(F.size(vector)), F.min(F.size(vector))).first()
    count, longest, shortest = found[0], found[1] or 0, found[2] or 0
    if shortest < longest:
        zeros = F.array_repeat(F.lit(0).cast(rows.schema[vector].dataType.elementType), F.lit(longest) - F.size(vector))
        rows = rows.withColumn(vector, F.concat(vector, zeros))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows, max(1, -(-count // MOST_ROWS), min(cores, count // LEAST_ROWS))


def sharded(rows: DataFrame, queries: DataFrame, key: str, shards: int) -> DataFrame:
    """Per shard its rows, then all queries; ``is_query`` tells them apart. Both have the same columns."""
    own = rows.withColumns({"shard": F.pmod(F.xxhash64(key), F.lit(shards)).cast("int"), "is_query": F.lit(False)})
    visits = queries.withColumns({"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "is_query": F.lit(True)})
    return own.unionByName(visits).repartitionById(shards, "shard").sortWithinPartitions("shard", "is_query", key)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table | None, pa.RecordBatch | None]]:
    """(all rows of a shard, None), then (None, queries) for every batch of queries that visits it."""
    held, current = [], None
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        is_query = batch.column("is_query").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(is_query.astype(np.int8)) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)], strict=True):
            if a == b:
                continue
            if shard[a] != current:
                held, current = [], shard[a]
            if not is_query[a]:
                held.append(batch.slice(a, b - a))
                continue
            if held:
                yield pa.Table.from_batches(held).combine_chunks(), None
                held = None
            if held is None:
                yield None, batch.slice(a, b - a)
