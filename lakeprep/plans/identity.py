"""Customer identity resolution: customer ids that share an e-mail address, transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.operators.components import connected_components
from lakeprep.operators.joins import balanced_lookup
from lakeprep.session import WorkTable

GUEST_CUSTOMER_ID = 1


def email_key(c: str) -> F.Column:
    """The e-mail compared for identity: outer spaces removed, lower-cased."""
    return F.lower(F.trim(F.col(c)))


def customer_identity_clusters(customers: DataFrame, carts: DataFrame, guest_id: int = GUEST_CUSTOMER_ID) -> DataFrame:
    """One row per customer id: its cluster (smallest id in the component) and the cluster size.

    Ids are linked through e-mail addresses: a customer's own address, and the address typed on
    each of its carts (the shared guest account excluded). Instead of pairing every two ids of
    an address, each id is linked to the smallest id of the address, so an address used by a
    huge number of ids yields one edge per id, not a quadratic number of pairs.
    """
    nodes = customers.select(F.col("id").alias("node")).where(F.col("node").isNotNull()).distinct()
    own = customers.select(F.col("id").alias("node"), email_key("email").alias("key"))
    typed = carts.where(F.col("id_cliente") != F.lit(guest_id)).select(
        F.col("id_cliente").alias("node"), email_key("email").alias("key")
    )
    # Distinct first: carts repeat the same (customer, address) pair many times over.
    uses = WorkTable(
        own.unionByName(typed)
        .where(F.col("node").isNotNull() & F.col("key").isNotNull())
        .distinct()
        .join(nodes, "node", "left_semi"),
        "identity-uses",
    ).df
    anchors = uses.groupBy(F.col("key").alias("_key")).agg(F.min("node").alias("anchor"))
    edges = balanced_lookup(uses, anchors, "key", "_key").select(F.col("node").alias("src"), F.col("anchor").alias("dst"))
    labels = WorkTable(connected_components(nodes, edges), "identity-labels").df
    sizes = labels.groupBy(F.col("component").alias("_component")).agg(F.count(F.lit(1)).alias("cluster_size"))
    return balanced_lookup(labels, sizes, "component", "_component").select(
        F.col("node").alias("id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
