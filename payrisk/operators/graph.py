"""Connected payment networks over hashed IBANs.

Components are found with the alternating large-star / small-star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014).
Each round is two grouped minimums and two joins on node ids, so no node's
neighbour list is ever gathered in one task, and the number of rounds grows
with the logarithm of the component size. Lineage is cut after every round with
a reliable checkpoint in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.sources.tables import shared_root


def _symmetric(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the minimum of u's closed neighbourhood."""
    sym = _symmetric(edges)
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = sym.filter(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    sym = _symmetric(edges)
    lower = sym.filter(F.col("v") < F.col("u"))
    m = lower.groupBy("u").agg(F.min("v").alias("m"))
    to_min = lower.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    out = to_min.unionByName(own).filter(F.col("a") != F.col("b"))
    # Orient each undirected edge as (larger, smaller).
    return out.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points from a leaf to a root and every leaf has one root (one job)."""
    children = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    parents = edges.select(F.col("b").alias("a")).distinct()
    multi_parent = children.filter(F.col("n") > 1).select("a")
    parent_is_child = children.join(parents, "a", "left_semi").select("a")
    return multi_parent.unionByName(parent_is_child).limit(1).count() == 0


def connected_components(edges: DataFrame, nodes: DataFrame, checkpoint_input: bool = True) -> DataFrame:
    """Label each node with the smallest node id of its component.

    `edges` has string columns (src, dst); `nodes` has column `node`. Returns
    (node, component_id). Pass `checkpoint_input=False` when `edges` already
    comes from a checkpointed or written table.
    """
    spark = edges.sparkSession
    shared_root(spark)
    e = (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
    )
    if checkpoint_input:
        e = e.checkpoint()
    while True:
        e = _small_star(_large_star(e)).checkpoint()
        if _is_star_forest(e):
            break
    parent = e.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    return nodes.select("node").distinct().join(parent, "node", "left").select(
        "node", F.coalesce("component_id", "node").alias("component_id")
    )


def mule_network_components(silver_with_raw_flags: DataFrame) -> DataFrame:
    """Per hashed IBAN: its component, the component's size and the payments inside it.

    Input: silver rows with `iban_hash`, `counterparty_iban_hash` and booleans
    `_payer_iban_ok` / `_payee_iban_ok` (raw IBAN neither NULL nor empty).
    Silver is read once, reduced to a checkpointed table of (payer, payee,
    payments) pairs; nodes, edges and payment counts all come from that table.
    """
    rows = silver_with_raw_flags
    pairs = (
        rows.select(
            F.when(F.col("_payer_iban_ok"), F.col("iban_hash")).alias("payer"),
            F.when(F.col("_payee_iban_ok"), F.col("counterparty_iban_hash")).alias("payee"),
        )
        .filter(F.col("payer").isNotNull() | F.col("payee").isNotNull())
        .groupBy("payer", "payee")
        .agg(F.count(F.lit(1)).alias("payments"))
    )
    shared_root(rows.sparkSession)
    pairs = pairs.checkpoint()
    nodes = (
        pairs.select(F.col("payer").alias("node"))
        .unionByName(pairs.select(F.col("payee").alias("node")))
        .filter(F.col("node").isNotNull())
        .distinct()
    )
    edge_pairs = pairs.filter(F.col("payer").isNotNull() & F.col("payee").isNotNull())
    edges = edge_pairs.select(F.col("payer").alias("src"), F.col("payee").alias("dst"))
    labels = connected_components(edges, nodes, checkpoint_input=False)
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    payments = (
        edge_pairs.join(labels, edge_pairs.payer == labels.node)
        .groupBy("component_id")
        .agg(F.sum("payments").alias("component_payments"))
    )
    return (
        labels.join(sizes, "component_id")
        .join(payments, "component_id", "left")
        .select(
            F.col("node").alias("iban_hash"),
            "component_id",
            F.col("component_size").cast("bigint").alias("component_size"),
            F.coalesce("component_payments", F.lit(0)).cast("bigint").alias("component_payments"),
        )
    )
