"""Keyed latest-version merging and connected components, against brute-force answers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeprep.operators.components import connected_components
from lakeprep.plans.identity import customer_identity_clusters

SCHEMA = "id long, estado long, estado_pago long, estado_fecha long, fecha_pago long, monto double"
ROWS = [
    (1, 1, 2, 100, None, 5.0),
    (1, 2, 1, 200, 150, 5.0),
    (1, 2, 1, 200, 150, 5.0),
    (2, 1, None, None, None, None),
    (2, 1, 3, None, None, 1.0),
    (3, 4, 1, 50, 10, 2.0),
    (3, 4, 2, 50, 10, 2.0),
    (4, None, None, None, None, None),
]


def brute_latest(rows):
    def order(r):
        return tuple((v is not None, v if v is not None else 0) for v in (r[3], r[2], r[1], r[4], r[5]))

    best = {}
    for r in rows:
        if r[0] not in best or order(r) > order(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=lambda r: r[0])


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find_on_random_graphs(spark):
    rng = random.Random(11)
    nodes = list(range(1, 200))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    edges += [(i, i + 1) for i in range(150, 190)]  # a long chain
    edges += [(1000, 3)]  # an edge to a node that is not in the graph
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    assert {r["node"]: r["component"] for r in got.collect()} == union_find(nodes, edges)


def test_identity_clusters_link_through_shared_addresses(spark):
    # Made-up customers and carts; e-mails differ only in case and padding where they match.
    customers = spark.createDataFrame(
        [(1, "guest@shop.test"), (10, "Ana@Mail.test"), (11, " ana@mail.test "), (12, "bea@mail.test"),
         (13, None), (14, "cruz@mail.test"), (14, "cruz@mail.test")],
        "id long, email string",
    )
    carts = spark.createDataFrame(
        [(12, "CRUZ@mail.test"), (1, "ana@mail.test"), (1, "bea@mail.test"), (99, "ana@mail.test"), (None, "x@y")],
        "id_cliente long, email string",
    )
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in customer_identity_clusters(customers, carts).collect()}
    assert got == {1: (1, 1), 10: (10, 2), 11: (10, 2), 12: (12, 2), 13: (13, 1), 14: (12, 2)}


def test_star_graph_has_one_component(spark):
    edges = spark.range(1, 2000).select(F.col("id").alias("src"), F.lit(0).cast("long").alias("dst"))
    nodes = spark.range(0, 2000).select(F.col("id").alias("node"))
    got = connected_components(nodes, edges).groupBy("component").count().collect()
    assert [(r["component"], r["count"]) for r in got] == [(0, 2000)]


def test_components_without_broadcasts_salt_the_hub(spark):
    # A hub that half of all edges point to, plus a chain, with broadcasting switched off so the
    # label lookups take the salted merge path.
    rng = random.Random(5)
    nodes = list(range(400))
    edges = [(i, 0) for i in range(1, 200)] + [(i, i + 1) for i in range(250, 300)]
    edges += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(40)]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = connected_components(
            spark.createDataFrame([(n,) for n in nodes], "node long"),
            spark.createDataFrame(edges, "src long, dst long"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert {r["node"]: r["component"] for r in got} == union_find(nodes, edges)


def test_components_of_a_chain_whose_order_hides_the_smallest_id(spark):
    # 0 - 299 - 298 - ... - 1: passing the smallest label along would take one round per node.
    order = [0, *range(299, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    got = connected_components(spark.range(300).withColumnRenamed("id", "node"), edges)
    assert got.count() == 300 and got.where("component <> 0").count() == 0


def test_components_ignore_nulls_loops_and_empty_graphs(spark):
    nodes = spark.createDataFrame([(3,), (None,), (3,), (5,)], "node long")
    edges = spark.createDataFrame([(3, 3), (None, 5), (3, None)], "src long, dst long")
    assert sorted(tuple(r) for r in connected_components(nodes, edges).collect()) == [(3, 3), (5, 5)]
    assert connected_components(nodes.limit(0), edges.limit(0)).count() == 0
