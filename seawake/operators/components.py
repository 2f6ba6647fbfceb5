"""Connected components of an undirected graph held as an edge DataFrame.

The large-star / small-star algorithm (Kiveris et al., "Connected Components
in MapReduce and Beyond", SoCC 2014) alternates two local rewiring steps
until every component is a star around its smallest node; it needs
O(log^2 n) rounds, each a handful of aggregations and joins keyed by node.
Per-node minima are partial aggregations, so a hub with many neighbours is
never gathered in one task. Every round is materialized (a reliable
checkpoint when one is configured), which keeps the plan short and lets a
lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _normalize(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a < b, no self loops, no repeats."""
    return (
        edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    # Every node links its larger neighbours to the smallest node of its neighbourhood.
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return _normalize(both.where(F.col("v") > F.col("u")).join(low, "u").select(
        F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    # Every node links itself and its smaller neighbours to the smallest of them.
    down = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(low, "u")
    return _normalize(
        linked.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            low.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    )


def connected_components(edges: DataFrame, materialize) -> DataFrame:
    """(node, component) for every node with an edge; component = smallest node id.

    `edges` has long columns a and b. `materialize` computes a table once and
    cuts its lineage. Rounds go on until nothing changes.
    """
    current = materialize(_normalize(edges))
    changed = True
    while changed:
        nxt = materialize(_small_star(_large_star(current)))
        changed = not (nxt.join(current, ["a", "b"], "left_anti").isEmpty()
                       and current.join(nxt, ["a", "b"], "left_anti").isEmpty())
        current = nxt
    stars = current.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        current.select(F.col("a").alias("node"), F.col("a").alias("component"))
    )
    return stars.groupBy("node").agg(F.min("component").alias("component"))
