"""Connected components of a graph, by alternating star contractions.

Every node is re-linked to the smallest node it can see, first through all
its neighbours, then through the smaller ones.  Long chains halve from one
contraction to the next, so the number of passes grows with the logarithm of
the longest chain and needs no limit.  Each pass works on grouped minimums
and an equi-join, and its links are checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.session import shared_root


def _through_all(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    nearest = both.groupBy("high").agg(F.min("low").alias("_min"))
    return (
        both.join(nearest, "high")
        .where(F.col("low") > F.col("high"))
        .select(F.col("low").alias("high"), F.least("_min", "high").alias("low"))
        .distinct()
    )


def _through_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    nearest = links.groupBy("high").agg(F.min("low").alias("_min"))
    moved = links.join(nearest, "high").where(F.col("low") > F.col("_min")).select(F.col("low").alias("high"), "_min")
    return moved.unionAll(nearest).select("high", F.col("_min").alias("low")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    return tuple(row)


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of ``links`` that has a link to another.

    ``component`` is the smallest node of the component.  Links may repeat
    and point either way; links with a NULL end or to the same node are
    ignored.
    """
    shared_root(links.sparkSession)
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges = edges.checkpoint()
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = _through_smaller(_through_all(edges)).checkpoint()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node", hub: str = "hub") -> DataFrame:
    """``node, component`` where component is the smallest node in its component.

    ``nodes`` lists every node (one column ``node``); ``memberships`` holds
    ``(node, hub)`` rows: nodes that share a hub are linked.  Each member is
    linked to its hub's smallest member, so a crowded hub costs one link per
    member instead of all pairs.  A node without memberships is its own
    component.
    """
    members = memberships.select(node, hub).where(F.col(node).isNotNull() & F.col(hub).isNotNull())
    first = members.groupBy(hub).agg(F.min(node).alias("_first"))
    found = linked_components(members.join(first, hub), node, "_first").withColumnRenamed("node", node)
    return (
        nodes.select(node)
        .distinct()
        .join(found, node, "left")
        .select(node, F.coalesce("component", node).alias("component"))
    )
