"""Searches among vectors against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from corpus_rows import CLASHING, table
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives, neighbours, vectors

ODD = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [3.0], [0.5, 0.5, 0.5]]


def vector_rows(spark, n: int, dims: int, copies: int = 0):
    """Random vectors of many lengths, one of them many times, then odd ones; label and id may be null."""
    rng = np.random.default_rng(5)
    found = (rng.normal(size=(n, dims)) * rng.lognormal(0, 0.3, size=(n, 1))).astype(np.float32).tolist()
    found += [found[1]] * copies + ODD + ODD
    rows = [(i, v, i * 7 % 5 or None if i > n else i * 7 % 5) for i, v in enumerate(found)]
    rows += [rows[20], rows[40], rows[21], (None, found[0], 1), (len(rows), found[0], None)]
    made = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    return made.withColumns({name: F.lit(name) for name in CLASHING if name != "label"} | {"id": F.lit("x"), "shard": F.lit(1)})


def usable(rows, label: bool) -> dict:
    """Vectors that take part by id, filled up with zeros, with their labels."""
    found = {}
    for r in rows.select("vec_id", "embedding", "label").collect():
        v = r.embedding
        if r.vec_id is None or not v or any(x is None or not np.isfinite(x) for x in v) or (label and r.label is None):
            continue
        if label or any(v):
            found[r.vec_id] = (v, r.label)
    longest = max((len(v) for v, _ in found.values()), default=0)
    return {i: (np.array(v + [0.0] * (longest - len(v))), known) for i, (v, known) in found.items()}


@pytest.mark.parametrize("source", ["made", "copies", "odd table", "large"])
def test_nearest_neighbours_are_found(spark, odd_dir, monkeypatch, source):
    monkeypatch.setattr(vectors, "LEAST_ROWS", 300)
    rows = (table(spark, odd_dir, "embeddings") if source == "odd table" else
            vector_rows(spark, {"made": 900, "copies": 500, "large": 6000}[source], 24, 400 * (source == "copies")))
    known = usable(rows, label=False)
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    asked = [i for i in known if i % 20 == 0]
    assert sorted(found) == sorted(asked)
    ids = np.array(sorted(known))
    every = np.array([known[i][0] for i in ids])
    hits = 0
    for i in asked:
        scores = sum(every[:, j] * known[i][0][j] for j in range(every.shape[1]))
        best = [(-scores[p], ids[p]) for p in np.lexsort((ids, -scores)) if ids[p] != i][:20]
        assert [rank for rank, _, _ in found[i]] == list(range(1, 21))
        assert [(-s, v) for _, v, s in found[i]] == sorted((-s, v) for _, v, s in found[i])
        exact = dict(zip(ids.tolist(), scores.tolist(), strict=True))
        assert all(exact[v] == s for _, v, s in found[i])
        hits += len({v for _, v in best} & {v for _, v, _ in found[i]})
    assert hits >= 0.95 * 20 * len(asked)


@pytest.mark.parametrize("source", ["made", "copies", "odd table"])
def test_hard_negatives_equal_brute_force(spark, odd_dir, monkeypatch, source):
    monkeypatch.setattr(vectors, "LEAST_ROWS", 300)
    monkeypatch.setattr(hard_negatives, "LEAF", 16)
    rows = (table(spark, odd_dir, "embeddings") if source == "odd table" else
            vector_rows(spark, 900, 6 if source == "made" else 24, 400 * (source == "copies")))
    known = {i: (np.floor(256 * v).astype(int), label) for i, (v, label) in usable(rows, label=True).items()}
    want = set()
    for a, (vector, label) in known.items():
        if a % 10:
            continue
        scores = sorted((-int(vector @ v), i) for i, (v, _) in known.items() if i != a)
        for p_score, p in [s for s in scores if known[s[1]][1] == label][:5]:
            fits = [(s, i) for s, i in scores if known[i][1] != label and 30 * -p_score <= 100 * -s <= 90 * -p_score]
            want |= {(a, p, rank, i, -p_score, -s) for rank, (s, i) in enumerate(fits[:10], 1)}
    found = [tuple(r) for r in hard_negatives.hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(want) > 100 and set(found) == want


def test_a_tree_passes_over_boxes_without_results():
    rng = np.random.default_rng(2)
    points = np.floor(rng.normal(size=(4096, 2)) * 100)
    tree = hard_negatives.Tree(points, np.arange(4096), np.zeros(4096, int), leaf=16)
    tree.points = CountedRows(tree.points)
    (found,), = [tree.best(np.array([3.0, 1.0]), -1, 0, [hard_negatives.Goal(True, 10)])]
    scores = points @ [3.0, 1.0]
    assert [row for _, row in found] == np.lexsort((np.arange(4096), -scores))[:10].tolist()
    assert tree.points.read < 1000


class CountedRows:
    """Points that count how many of them are read."""

    def __init__(self, points):
        self.points, self.read = points, 0

    def __getitem__(self, rows):
        self.read += len(self.points[rows])
        return self.points[rows]


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert neighbours.nearest_neighbours(none, F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(none, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1)], none.schema)
    assert neighbours.nearest_neighbours(one, F.lit(True)).count() == 0
