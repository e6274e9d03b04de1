"""Connected components of an undirected graph with DataFrame joins and aggregates.

The alternating large-star / small-star rounds of Kiveris et al. ("Connected Components in
MapReduce and Beyond", SoCC 2014) turn every component into a star around its smallest node in
a logarithmic number of rounds. Each round is a few aggregations and joins; the edge table is
checkpointed between rounds so that lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.settings import checkpoint_root


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(hi, lo)`` with ``hi > lo``, without repeats or self loops."""
    return edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).filter(
        F.col("hi") != F.col("lo")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.join(low, "u").filter(F.col("v") > F.col("u"))
    return _normalise(linked.select(F.col("v").alias("src"), F.col("m").alias("dst")))


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = e.join(low, "hi")
    moved = joined.select(F.col("lo").alias("src"), F.col("m").alias("dst"))
    own = low.select(F.col("hi").alias("src"), F.col("m").alias("dst"))
    return _normalise(moved.unionByName(own))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node of its component: ``(node, component)``.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (any orderable type).
    Raises if the rounds do not settle within ``max_rounds`` (a guard, far above the
    logarithmic number needed).
    """
    checkpoint_root(edges.sparkSession)
    e = _normalise(edges).checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not settle")
    roots = e.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component"))
    labelled = nodes.select("node").distinct().join(roots, "node", "left")
    return labelled.select("node", F.coalesce("component", "node").alias("component"))
