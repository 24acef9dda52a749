"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.plans.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst longs); the
    component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones,
    below the smallest node next to it. The minimum of a node's neighbours is
    a partial aggregate and goes back to the links by a join, so a node with
    very many links is split by adaptive execution instead of filling a task.
    Every round is written to shared storage, which ends its lineage.
    """
    edges = materialize(_downward(links), "components")
    while True:
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = _hang(both, F.col("dst") > F.col("src"))
        small = _hang(_downward(large), F.lit(True), keep_node=True)
        new = materialize(_downward(small), "components")
        if _signature(new) == _signature(edges):
            break
        edges = new
    roots = edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)


def _downward(links: DataFrame) -> DataFrame:
    """Links once each, from the larger node to the smaller."""
    return (links.filter("src != dst")
            .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())


def _hang(links: DataFrame, which, keep_node: bool = False) -> DataFrame:
    """Links from the chosen neighbours of each node to its smallest neighbour
    or, if smaller, itself; with ``keep_node`` from the node too."""
    lowest = links.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    moved = links.filter(which).join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(lowest.select("src", F.col("low").alias("dst"))) if keep_node else moved


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
