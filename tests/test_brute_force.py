"""Queries without an SQL statement, checked against brute-force answers on the smallest tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from lakeprep import jobs
from lakeprep.plans import reports
from tests.test_latest_and_components import union_find


def test_identity_clusters_match_union_find(spark, small_folder):
    customers = spark.read.parquet(os.path.join(small_folder, "shop_clientes.parquet")).collect()
    carts = spark.read.parquet(os.path.join(small_folder, "shop_carrito.parquet")).collect()
    nodes = sorted({r["id"] for r in customers if r["id"] is not None})
    known = set(nodes)
    by_address = defaultdict(set)
    for r in customers:
        if r["email"] is not None:
            by_address[r["email"].strip(" ").lower()].add(r["id"])
    for r in carts:
        if r["id_cliente"] in known and r["id_cliente"] != 1 and r["email"] is not None:
            by_address[r["email"].strip(" ").lower()].add(r["id_cliente"])
    edges = [(min(ids), i) for ids in by_address.values() for i in ids]
    expected = union_find(nodes, edges)
    sizes = defaultdict(int)
    for root in expected.values():
        sizes[root] += 1
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.customer_identity_clusters(spark, small_folder).collect()}
    assert got == {n: (expected[n], sizes[expected[n]]) for n in nodes}


def test_quantiles_are_within_one_percent_of_the_exact_rank(spark, small_folder):
    wide = jobs.parquet_scan(spark, small_folder)
    values = defaultdict(list)
    for r in wide.select("provincia", "monto_DLS").collect():
        if r["monto_DLS"] is not None:
            values[r["provincia"]].append(r["monto_DLS"])
    for r in reports.approx_amount_quantiles_by_province(wide).collect():
        ordered = sorted(values[r["provincia"]])
        n = len(ordered)
        assert r["carts"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n
