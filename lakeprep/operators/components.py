"""Connected components of an undirected graph held as an edge DataFrame.

Alternates two relinking steps until no edge changes. In the *large star* step every node links
its larger neighbours to its smallest one; in the *small star* step it links its smaller
neighbours, and itself, to the smallest. Both shorten paths from either end, so a long chain
needs a number of rounds that grows with the logarithm of its length, and the edges end as one
star around the smallest id of each component. There is no limit on the rounds.

A step is a grouped minimum (partial aggregation absorbs high-degree nodes) and one lookup of
that minimum per edge, through :func:`balanced_lookup`: a size-checked broadcast, or a merge join
salted on hot nodes. Each round's edges are written to the shared folder, which keeps the plan
short and lets the job survive lost executors; tables of earlier rounds are removed at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.operators.joins import balanced_lookup
from lakeprep.session import WorkTable


def _nearest(links: DataFrame) -> tuple[DataFrame, WorkTable]:
    """``links`` (node, neighbour) with ``least``: the node's smallest id among itself and its neighbours."""
    least = WorkTable(
        links.groupBy(F.col("node").alias("_node")).agg(F.least(F.first("node"), F.min("neighbour")).alias("least")),
        "components-least",
    )
    return balanced_lookup(links, least.df, "node", "_node").drop("_node"), least


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("neighbour")).unionByName(
        edges.select(F.col("dst").alias("node"), F.col("src").alias("neighbour"))
    )


def _state(edges: DataFrame) -> tuple[int, int]:
    """Number of edges and an order-free digest of them."""
    digest = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
    row = edges.agg(F.count(F.lit(1)).alias("n"), digest.alias("digest")).first()
    return row["n"], row["digest"]


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``. Direction, repeated edges,
    NULL endpoints and edges from a node to itself have no effect. Returns one row per distinct
    non-NULL node with ``node`` and ``component``. Both ends of an edge must be among the nodes.
    """
    current = WorkTable(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(),
        "components-edges",
    )
    state = _state(current.df)
    while state[0]:
        linked, least = _nearest(_both_ways(current.df))
        large = WorkTable(
            linked.where(F.col("neighbour") > F.col("node"))
            .select(F.col("neighbour").alias("src"), F.col("least").alias("dst"))
            .distinct(),
            "components-large",
        )
        least.drop()
        # Every edge now points from a larger id to a smaller one, as the small star step needs.
        downward = large.df.select(F.col("src").alias("node"), F.col("dst").alias("neighbour"))
        linked, least = _nearest(downward)
        relinked = WorkTable(
            linked.select(F.explode(F.array("node", "neighbour")).alias("src"), F.col("least").alias("dst"))
            .where(F.col("src") != F.col("dst"))
            .distinct(),
            "components-edges",
        )
        for table in (least, large, current):
            table.drop()
        current, before, state = relinked, state, _state(relinked.df)
        if state == before:
            break
    known = nodes.select("node").where(F.col("node").isNotNull()).distinct()
    roots = current.df.select(F.col("src").alias("node"), F.col("dst").alias("_root"))
    return known.join(roots, "node", "left").select("node", F.coalesce("_root", "node").alias("component"))
