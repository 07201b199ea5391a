"""Comparing the rows of shards in blocks of bounded size.

A similarity search sends each row to the shards that may hold a partner. Shards
differ in size, and one may hold a third of all rows, so each falls into a grid of
cells: a cell compares one block of the shard's members with one block of its
queries. Every member meets every query in exactly one cell, and no task holds
more than two blocks of a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.session import checkpointed

CELL_ROWS = 1024
BROADCAST_ROWS = 1_000_000


def small_side(side: DataFrame) -> DataFrame:
    """Checkpoint a side of a join; broadcast it if it has few rows, else leave it to a shuffle."""
    side = checkpointed(side)
    return F.broadcast(side) if side.count() <= BROADCAST_ROWS else side


def deal_cells(rows: DataFrame, key: str, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``rows`` by cell: add ``cell`` and ``as_member``, one row for each cell that a row goes to.

    ``rows`` has ``shard`` and ``member``; all rows are
    queries. Rows are dealt over a shard's blocks by a hash of ``key``.
    """
    blocks = rows.groupBy("shard").agg(
        F.ceil(F.sum(F.col("member").cast("int")) / cell_rows).alias("members"), F.ceil(F.count(F.lit(1)) / cell_rows).alias("queries"))
    rows = rows.join(small_side(blocks.filter("members > 0")), "shard")
    spot = F.xxhash64(F.lit(3), key)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows to their own block on one side of the grid, and to every block on the other."""
        part = rows.withColumn(f"of_{own}", F.pmod(spot, F.col(own))).withColumn(
            f"of_{other}", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        cell = F.struct("shard", "of_members", "of_queries")
        return part.withColumn("cell", cell).drop("shard", "member", "members", "queries", "of_members", "of_queries")

    members = dealt(rows.filter("member"), "members", "queries").withColumn("as_member", F.lit(True))
    return members.unionByName(dealt(rows, "queries", "members").withColumn("as_member", F.lit(False)))


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links ``a[i] - b[i]`` and, for each, the smallest node it can reach.

    A cell hands on these instead of its links: as many rows as nodes at most.
    """
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new
