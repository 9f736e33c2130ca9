"""Connected components in a logarithmic number of rounds.

Every node points at a parent, at first itself. A round looks at each edge
and offers the grandparent of one end to the other end and to its parent;
every node keeps the smallest offer, and then jumps to its parent's parent.
Offers hook whole trees onto each other and jumps halve their height, so a
chain of n nodes is done after about log(n) rounds. The loop ends when a round
changes nothing; the parents are then the smallest node of each component.

Each round is a few joins and grouped minimums, partially aggregated before
their shuffles, so a node with very many neighbours is not gathered into one
task. Parents are checkpointed every round to the shared checkpoint folder,
which keeps plans small and lets the loss of an executor repeat only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargewise.session import shared_root


def components_of_links(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node of ``links`` with the smallest node it is connected to.

    ``links`` has one row per undirected link between columns ``a`` and ``b``
    (rows with a null end are ignored). Returns ``(node, component)``.
    """
    shared_root(links.sparkSession)
    one_way = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = (one_way.select(F.col(a).alias("u"), F.col(b).alias("v"))
             .union(one_way.select(F.col(b).alias("u"), F.col(a).alias("v")))
             .distinct().checkpoint())
    # p: the node's parent, g: its parent's parent.
    parents = edges.groupBy(F.col("u").alias("node")).agg(F.least("node", F.min("v")).alias("p"))
    parents = _with_grandparents(parents).checkpoint()
    while True:
        near = (edges.join(parents.select(F.col("node").alias("v"), "g"), "v")
                .groupBy("u").agg(F.min("g").alias("offer")))
        offers = parents.join(near.withColumnRenamed("u", "node"), "node")
        own = offers.select("node", F.least("p", "g", "offer").alias("p"))
        to_parent = offers.select(F.col("p").alias("node"), F.col("offer").alias("p"))
        moved = _with_grandparents(own.union(to_parent).groupBy("node").agg(F.min("p").alias("p")))
        moved = (moved.join(parents.select("node", F.col("p").alias("old_p"), F.col("g").alias("old_g")), "node")
                 .checkpoint())
        parents = moved.select("node", "p", "g")
        if moved.where("p != old_p OR g != old_g").isEmpty():
            return parents.select("node", F.col("g").alias("component"))


def _with_grandparents(parents: DataFrame) -> DataFrame:
    above = parents.select(F.col("node").alias("p"), F.col("p").alias("g"))
    return parents.select("node", "p").join(above, "p").select("node", "p", "g")


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Components of a two-sided graph, such as facility ids and their addresses.

    Left nodes that share a right node belong together. Each right node links
    its left nodes to the smallest of them, so the number of links stays that
    of the edges. Returns ``(left, component)`` for every left node of an edge,
    where ``component`` is the smallest left node of its component.
    """
    known = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(
        F.col(left).alias("l"), F.col(right).alias("r"))
    centres = known.groupBy("r").agg(F.min("l").alias("centre"))
    labels = components_of_links(known.join(centres, "r"), "l", "centre")
    return labels.select(F.col("node").alias(left), "component")
