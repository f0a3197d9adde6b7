"""Connected components by contraction, in a logarithmic number of rounds.

In each round every node moves to the neighbour with the smallest hash, and
edges follow their ends.  Hashes put the nodes in a random order, so a long
chain shrinks by a constant factor a round instead of by one node.  Edges and
labels are materialised with ``checkpoint()`` in the shared checkpoint folder,
which cuts lineage and lets a lost executor's work be redone from the last
round only.  Each join has one side with unique keys and stands alone in its
stage, so adaptive execution can split the rows of a node with very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_root


def _moves(edges: DataFrame) -> DataFrame:
    """``(node, target)``: the neighbour or node itself that has the smallest hash."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("e"))
    ranked = ends.select("e.node", F.struct(F.xxhash64("e.other").alias("h"), F.col("e.other").alias("id")).alias("o"))
    own = F.struct(F.xxhash64("node").alias("h"), F.col("node").alias("id"))
    return (ranked.groupBy("node").agg(F.min("o").alias("o"))
            .select("node", F.least("o", own)["id"].alias("target")))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges(a, b)`` with bigint ends.

    ``component`` is the smallest id that can be reached.  Repeated edges and
    loops are allowed; edges with a null end are ignored.
    """
    checkpoint_root(spark)
    edges = (edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .filter("a is not null and b is not null").distinct().checkpoint())
    labels = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("root", F.col("id"))
    edges = edges.filter("a < b")
    while not edges.isEmpty():
        moves = _moves(edges).checkpoint()
        labels = (labels.join(moves, labels["root"] == moves["node"], "left")
                  .select("id", F.coalesce("target", "root").alias("root")).checkpoint())
        edges = (edges.select("a", "b", F.explode(F.array("a", "b")).alias("node")).join(moves, "node")
                 .groupBy("a", "b").agg(F.min("target").alias("low"), F.max("target").alias("high"))
                 .filter("low < high").select(F.col("low").alias("a"), F.col("high").alias("b"))
                 .distinct().checkpoint())
    smallest = labels.groupBy("root").agg(F.min("id").alias("component"))
    return labels.join(smallest, "root").select("id", "component")


def bipartite_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Component label of every left node of ``edges(left, right)``.

    Right nodes (items, ISBNs, control numbers) only relay links.  Returns
    ``(left, component)`` where ``component`` is the smallest left id reachable
    through the graph.  Each right node links its left nodes to the smallest of
    them, so no pairs are enumerated within a group.
    """
    edges = edges.select("left", "right")
    hubs = edges.groupBy("right").agg(F.min("left").alias("hub"))
    links = edges.join(hubs, "right").select(F.col("left").alias("a"), F.col("hub").alias("b"))
    return connected_components(spark, links).select(F.col("id").alias("left"), "component")


def component_sizes(labels: DataFrame, name: str = "size") -> DataFrame:
    """Adds the number of left nodes sharing each node's component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias(name))
    return labels.join(sizes, "component")
