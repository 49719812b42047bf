"""Connected components of linked records, in rounds that grow with the logarithm of a chain's length.

Records are linked when they share any key value (an exact name key, an
e-mail, a tax id...) or by an edge list. Instead of emitting all pairs inside
a key group - quadratic in the size of the group - each record is linked to
the smallest record of its key.

Every round, each node takes the smallest of its neighbours as parent and then
that node's own parent, and the graph is contracted: edges between nodes become
edges between their parents, and edges inside a parent vanish. A chain at
least halves per round in whatever order its ids run, and the loop ends when
no edge is left. The remaining edges and the labels are checkpointed to the
shared checkpoint folder, so the lineage stays short and a lost executor only
recomputes one round. Once few edges are left, their nodes are broadcast: a
round then shuffles only to group and to drop repeated edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

#: So many edges are few: the parents of their nodes take some MB at most.
FEW_EDGES = 100_000


def connected_components(membership: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``membership`` has one row per (node, key) link; nodes sharing a key are
    in one component. Nodes without any shared key are left out. Returns
    ``node, label``.
    """
    m = membership.select(F.col(node).alias("a"), F.col(key).alias("key")).filter("a IS NOT NULL AND key IS NOT NULL")
    smallest = m.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("last")).filter("b < last")
    return linked_components(m.join(smallest, "key").select("a", "b"))


def linked_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of the edges ``a, b``; the label is the smallest node of its component."""
    checkpoint_root(edges.sparkSession)
    edges = edges.select("a", "b").filter("a != b").distinct().checkpoint()
    labels = None
    while left := edges.count():
        few = F.broadcast if left <= FEW_EDGES else lambda nodes: nodes
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        parent = both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("parent"))
        above = parent.select(F.col("node").alias("parent"), F.col("parent").alias("label"))
        moved = parent.join(few(above), "parent").select("node", "label").checkpoint()
        labels = moved if labels is None else (
            labels.withColumnRenamed("label", "old")
            .join(few(moved.withColumnRenamed("node", "old")), "old", "left")
            .select("node", F.coalesce("label", "old").alias("label")).checkpoint())
        to_a = few(moved.select(F.col("node").alias("a"), F.col("label").alias("la")))
        to_b = few(moved.select(F.col("node").alias("b"), F.col("label").alias("lb")))
        between = edges.join(to_a, "a").join(to_b, "b").select(F.col("la").alias("a"), F.col("lb").alias("b"))
        # A label may itself have moved on: keep it linked to where it went.
        onward = moved.select(F.col("label").alias("a")).distinct().join(to_a, "a").select("a", F.col("la").alias("b"))
        edges = between.union(onward).filter("a != b").distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")) if labels is None else labels
