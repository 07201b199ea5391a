"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has 64 bits; each bit is the majority of that bit among
the hashes of its word shingles. Texts that share most shingles differ in few
bits, and documents within ``distance`` bits are linked.

Links are searched in vantage-point trees. A node keeps one fingerprint, its
vantage point, and a radius: fingerprints within the radius lie inside, others
outside. By the triangle inequality, two fingerprints within ``distance`` bits can
be parted only where the inner one lies within ``distance`` bits of the boundary;
those also go outside, so each linked pair meets in some leaf, where its bits are
compared. Distances between unrelated fingerprints crowd around 32, which puts
many near every boundary; two that differ in 3 bits, though, differ in at most one
bit of one half. So there is a tree for each half with a bound of one bit, and
about a tenth as many pairs to compare.

Letters A-Z count as a-z, ASCII white space separates words. A text of fewer words
than a shingle is one shingle; null and wordless texts have fingerprint zero, which
links like any other. Rows with the same fingerprint belong together. A row without
an id gets its fingerprint's group, but links nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.pairs import deal_cells, local_roots
from shopscope.operators.graph import components
from shopscope.session import checkpointed
from shopscope.sources.tables import table_path

SHINGLE = 3
DISTANCE = 3
HALVES = 2
LEAF_ROWS = 250  # distinct fingerprints for each leaf, before those that lie near a boundary join them
SAMPLED_LEAVES = 1 << 14  # of a tree built from a sample; for more, these leaves are split further
SAMPLE_PER_LEAF = 12  # fingerprints that the trees are built from


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text, over XXH64 hashes of its word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    size = min(shingle, len(words))
    ends = (starts + lengths)[size - 1:] - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, for every row of ``docs``."""

    def of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batch, "doc_id long, bits long")


def build_tree(sample: np.ndarray, leaf_rows: int) -> list[tuple[int, int, int, int]]:
    """Nodes ``(vantage point, radius, inside, outside)``, the root first; a negative child is a leaf."""
    nodes: list = []
    chance, leaves = np.random.default_rng(7), 0
    waiting = [(sample, -1, 0)]  # fingerprints, parent, side
    while waiting:
        own, parent, side = waiting.pop()
        point = own[chance.integers(len(own))] if len(own) else np.uint64(0)
        apart = np.bitwise_count(own ^ point)
        radius = int(np.median(apart)) if len(own) else 0
        inside = apart <= radius
        if len(own) > leaf_rows and inside.all():  # more than half lie on the boundary itself
            radius -= 1
            inside = apart <= radius
        if len(own) <= leaf_rows or inside.all() or not inside.any():
            leaves += 1
            child = -leaves
        else:
            child = len(nodes)
            nodes.append([int(point), radius, 0, 0])
            waiting += [(own[inside], child, 2), (own[~inside], child, 3)]
        if parent >= 0:
            nodes[parent][side] = child
    return [tuple(n) for n in nodes]


def leaves_of(own: np.ndarray, tree: list[tuple[int, int, int, int]], bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and the leaves they go to: all that two rows within ``bound`` bits need to meet."""
    rows, leaves = [], []
    waiting = [(0 if tree else -1, np.arange(len(own)))]
    while waiting:
        node, at = waiting.pop()
        if node < 0:
            rows.append(at)
            leaves.append(np.full(len(at), -node))
        elif len(at):
            point, radius, inside, outside = tree[node]
            apart = np.bitwise_count(own[at] ^ np.uint64(point)).astype(np.int64)
            waiting += [(inside, at[apart <= radius]), (outside, at[apart > radius - bound])]
    return np.concatenate(rows), np.concatenate(leaves)


def split_leaves(own: np.ndarray, rows: np.ndarray, leaves: np.ndarray, times: int, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and leaves after every leaf has been halved ``times`` more.

    A leaf's number draws its vantage point, half of whose bits an unrelated
    fingerprint shares. No sample is needed, so the number of leaves can grow with the
    data while the driver holds only the upper part of a tree.
    """
    width = 64 // HALVES
    for _ in range(times):
        point = leaves.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        point = (point ^ (point >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - width)
        apart = np.bitwise_count(own[rows] ^ point).astype(np.int64)
        inside, outside = apart <= width // 2, apart > width // 2 - bound
        rows = np.concatenate([rows[inside], rows[outside]])
        leaves = np.concatenate([2 * leaves[inside], 2 * leaves[outside] + 1])
    return rows, leaves


def link_fingerprints(nodes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``node, root`` links that join exactly the nodes whose ``bits`` are linked.

    ``nodes`` has ``node`` and distinct ``bits``; it should be stored, since it is
    read several times.
    """
    count = nodes.count()
    n_leaves = 1 + count // LEAF_ROWS
    sampled = min(SAMPLED_LEAVES, n_leaves)
    halvings = (-(-n_leaves // sampled) - 1).bit_length()
    wanted = sampled * SAMPLE_PER_LEAF
    share = min(1.0, wanted / max(count, 1))
    chosen = nodes.filter(F.xxhash64(F.lit(1), "bits") < int((share * 2 - 1) * 2**63) if share < 1 else F.lit(True))
    sample = np.array([r[0] for r in chosen.select("bits").limit(2 * wanted).collect()], np.int64).view(np.uint64)
    width, bound = 64 // HALVES, distance // HALVES

    def half(bits: np.ndarray, i: int) -> np.ndarray:
        return (bits >> np.uint64(i * width)) & np.uint64(2**width - 1)

    trees = [build_tree(half(sample, i), SAMPLE_PER_LEAF) for i in range(HALVES)]

    def to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            for i, tree in enumerate(trees):
                rows, leaves = split_leaves(half(bits, i), *leaves_of(half(bits, i), tree, bound), halvings, bound)
                found = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaves * HALVES + i), pa.array(np.ones(len(rows), bool)), *found.columns], ["shard", "member", *found.schema.names])

    def compare(cell: pa.Table) -> pa.Table:
        node, bits = cell["node"].to_numpy(), cell["bits"].to_numpy().view(np.uint64)
        member = cell["as_member"].to_numpy()
        a, b = np.nonzero(np.bitwise_count(bits[~member][:, None] ^ bits[member][None, :]) <= distance)
        a, b = node[~member][a], node[member][b]
        found, root = local_roots(a[a != b], b[a != b])
        return pa.table({"node": found[found != root], "root": root[found != root]})

    shards = nodes.select("node", "bits").mapInArrow(to_leaves, "shard long, member boolean, node long, bits long")
    return deal_cells(checkpointed(shards), "node").groupBy("cell").applyInArrow(compare, "node long, root long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``doc_id, bits, component_id`` for every row; the component is its smallest document id."""
    marked = checkpointed(fingerprints(docs, shingle))
    # one node for each fingerprint, however many documents have it
    nodes = checkpointed(marked.filter("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")))
    found = components(link_fingerprints(nodes, distance))
    named = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marked.join(checkpointed(named), "bits", "left").select("doc_id", "bits", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest id; rows without an id all stay."""
    groups = near_duplicates(docs, shingle, distance)
    copies = checkpointed(groups.filter("doc_id != component_id").select("doc_id").distinct())
    kept = docs.filter("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.filter("doc_id is null")).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document of a dataset folder."""
    found = near_duplicates(spark.read.parquet(table_path(root, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
