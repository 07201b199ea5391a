"""Connected components of any graph, and of customers linked by shared contact details.

Components are found by alternating two rewrites of the edge table. The first
hangs every larger neighbour of a node on the smallest node it can see, the
second does the same with the smaller neighbours. Both keep the components and
never add edges; they end when every node hangs on the smallest of its component.
Chains shorten by a constant factor each time, so a chain of a million links
needs a few dozen steps, and there is no limit on them.

The minima combine before the shuffle and are checkpointed, so that the join with
them can split a node that holds a large share of all edges over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.session import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``edges`` (its first two columns).

    ``component`` is the smallest node of the component. Loops, repeated edges
    and edges with a null end add nothing; a node that has only those is left out.
    """
    a, b = edges.columns[:2]
    links = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links, before = checkpointed(links.distinct()), None
    while (state := _state(links)) != before:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = checkpointed(both.groupBy("u").agg(F.min("v").alias("m")))
        # larger neighbours hang on the smallest node seen, the node itself included
        larger = both.filter(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        links = checkpointed(larger.distinct())
        least = checkpointed(links.groupBy("u").agg(F.min("v").alias("m")))
        smaller = links.join(least, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = checkpointed(smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        before = state
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _state(links: DataFrame) -> tuple:
    """Tells two edge tables apart: their size and an order-free checksum."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, node: str = "node", other: str = "contact") -> DataFrame:
    """``node, component`` where nodes that share a contact belong together.

    ``links`` has one row per (node, contact) link; a node whose contacts are all
    NULL is its own component.
    """
    links = checkpointed(links.select(F.col(node).alias("n"), F.col(other).alias("c")).distinct())
    # every node of a contact hangs on the contact's smallest node, so no pairs arise
    least = checkpointed(links.filter(F.col("c").isNotNull()).groupBy("c").agg(F.min("n").alias("m")))
    found = components(links.join(least, "c").select("n", "m"))
    nodes = links.select(F.col("n").alias("node")).distinct()
    return nodes.join(found, "node", "left").select(
        F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
