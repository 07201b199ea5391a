"""Near-duplicate embeddings by product quantisation with inverted lists.

Vectors of one label are linked when their cosine reaches a threshold. A coarse
codebook deals unit vectors into inverted lists, by their nearest centre. Of each
vector's residual to its centre the index keeps a code: the nearest codeword in
each of several subspaces, and how far the decoded vector lies from the true one.

A query visits every list that can hold a partner: a partner lies within a known
distance, so its list's centre is hardly farther from the query than the nearest
one. There it adds up table distances between itself and the codes. A code farther
away than that distance and its own error together cannot be a partner; for all
others the exact cosine decides, in double precision. Nothing is lost to the
quantisation, only time is gained, so the recall is that of a full search.

Equal vectors are one entry with a count. A null, empty or zero vector, one with
null or non-finite components, and one without a label or id links with nothing and
is its own component. Vectors of different lengths are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.pairs import deal_cells, local_roots
from shopscope.operators.graph import components
from shopscope.session import checkpointed
from shopscope.sources.tables import table_path

SAMPLE = 10_000  # vectors that the codebooks are fitted on
LIST_ROWS = 500  # vectors in a list on average
LEVEL_LISTS = 1024  # centres of a level of the coarse codebook; more lists take more levels
PROBE_ROWS = 500  # vectors whose lists are looked up together
SUBSPACES = 8
CODEWORDS = 32


def k_means(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Up to ``k`` centres of ``rows``."""
    centres = np.unique(rows[np.random.default_rng(5).permutation(len(rows))[:k]], axis=0)
    for _ in range(rounds):
        nearest = _nearest(rows, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * rows @ centres.T, axis=1)


class Codebooks:
    """Coarse centres, and the codewords of their residuals in each subspace, for vectors of one length.

    The coarse centres have levels: each level divides every list of the one before by
    the residuals to its centre. ``LEVEL_LISTS`` centres a level are enough for lists that
    grow in number with the data.
    """

    def __init__(self, sample: np.ndarray, lists: int) -> None:
        self.levels, rest = [], sample
        while lists > 1 or not self.levels:
            self.levels.append(k_means(rest, min(lists, LEVEL_LISTS)))
            rest = rest - self.levels[-1][_nearest(rest, self.levels[-1])]
            lists = -(-lists // LEVEL_LISTS)
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.words = [k_means(rest[:, p], CODEWORDS) for p in self.parts]

    def centres(self, lists: np.ndarray) -> np.ndarray:
        """The centres of lists by their numbers."""
        out = 0
        for level in reversed(self.levels):
            lists, own = np.divmod(lists, len(level))
            out = out + level[own]
        return out

    def encode(self, rows: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of ``rows`` and how far each decoded row lies from the true one."""
        rest = rows - self.centres(lists)
        codes = np.stack([_nearest(rest[:, p], w) for p, w in zip(self.parts, self.words)], axis=1)
        decoded = np.concatenate([w[codes[:, i]] for i, w in enumerate(self.words)], axis=1)
        return codes, np.sqrt(((rest - decoded) ** 2).sum(1))

    @cached_property
    def gaps(self) -> list[np.ndarray]:
        """For each level, the distances between its centres."""
        return [np.stack([np.sqrt(((level - centre) ** 2).sum(1)) for centre in level]) for level in self.levels]

    def probes(self, rows: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, the lists that can hold a vector within ``reach``, and whether a row belongs to the list itself.

        A vector belongs to a list if it lies on its side of the plane half way to
        any other centre; a query reaches it from at most ``reach`` beyond that plane.
        Two vectors are as far apart when the same centre is taken from both, so this
        holds for every level.
        """
        at, lists, member, rest = np.arange(len(rows)), np.zeros(len(rows), np.int64), np.ones(len(rows), bool), rows
        for level, gap in zip(self.levels, self.gaps):
            squared = (level**2).sum(1) - 2 * rest @ level.T
            home = squared.argmin(1)
            beyond = squared - squared[np.arange(len(rest)), home][:, None]
            found, to = np.nonzero(beyond <= 2 * reach * gap[home] + 1e-9)
            at, lists, member = at[found], lists[found] * len(level) + to, member[found] & (home[found] == to)
            if level is not self.levels[-1]:
                rest = rest[found] - level[to]
        return at, lists, member

    def table_distances(self, queries: np.ndarray, of_list: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances of each query to each decoded member of a list."""
        rest = queries - self.centres(np.array([of_list]))
        out = np.zeros((len(queries), len(codes)))
        for i, (p, words) in enumerate(zip(self.parts, self.words)):
            table = ((rest[:, p][:, None] - words[None]) ** 2).sum(2)
            out += table[:, codes[:, i]]
        return out


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)  # keeps squares of huge and tiny values finite
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def link_vectors(nodes: DataFrame, threshold: float) -> DataFrame:
    """``node, root, links`` from stored ``node, copies, label, embedding``.

    ``links`` sums to the vectors linked to the node, copies counted, itself not;
    ``node - root`` links join exactly the nodes that are linked.
    """
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-6
    count = nodes.count()
    share = min(1.0, SAMPLE / max(count, 1))
    chosen = nodes.filter(F.xxhash64(F.lit(1), "node") < int((share * 2 - 1) * 2**63) if share < 1 else F.lit(True))
    sample = [np.array(r[0], np.float64) for r in chosen.select("embedding").limit(2 * SAMPLE).collect()]
    lists = 1 + count // LIST_ROWS
    books = {n: Codebooks(_unit(np.stack([v for v in sample if len(v) == n])), lists) for n in {len(v) for v in sample}}

    def book(size: int) -> Codebooks:
        """A length that the sample lacks has one list and no codewords but zero."""
        return books.get(size) or Codebooks(np.zeros((1, size)), 1)

    def to_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = np.diff(whole.column("embedding").offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                of_size = np.flatnonzero(sizes == size)
                for start in range(0, len(of_size), PROBE_ROWS):
                    batch = whole.take(pa.array(of_size[start: start + PROBE_ROWS]))
                    at, to, member = book(size).probes(_unit(_matrix(batch.column("embedding"), size)), reach)
                    found = batch.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), size)), pa.array(to), pa.array(member), *found.columns],
                        ["size", "list", "member", *found.schema.names])

    def compare(key: tuple, cell: pa.Table) -> pa.Table:
        size, of_list = key[0].as_py()["shard"]["size"], key[0].as_py()["shard"]["list"]
        rows, node = _unit(_matrix(cell["embedding"], size)), cell["node"].to_numpy()
        member, copies = cell["as_member"].to_numpy(), cell["copies"].to_numpy()
        members, queries = np.flatnonzero(member), np.flatnonzero(~member)
        codes, error = book(size).encode(rows[members], np.full(len(members), of_list))
        near = book(size).table_distances(rows[queries], of_list, codes) <= (reach + error) ** 2 + 1e-9
        linked = []
        for start in range(0, len(queries), 64):  # the exact check holds few rows of pairs at a time
            a, b = np.nonzero(near[start: start + 64])
            a, b = queries[a + start], members[b]
            same = np.einsum("ij,ij->i", rows[a], rows[b]) >= threshold
            linked.append(np.stack([a[same], b[same]]))
        a, b = np.concatenate([np.empty((2, 0), np.int64), *linked], axis=1)
        a, b = a[node[a] != node[b]], b[node[a] != node[b]]
        found, root = local_roots(node[a], node[b])
        links = np.bincount(np.searchsorted(found, node[a]), copies[b], len(found)).astype(np.int64)
        return pa.table({"node": found, "root": root, "links": links})

    rows = nodes.mapInArrow(to_lists, "size long, list long, member boolean, node long, copies long, label int, embedding array<float>")
    shards = rows.withColumn("shard", F.struct("label", "size", "list")).drop("label", "size", "list")
    return deal_cells(checkpointed(shards), "node").groupBy("cell").applyInArrow(compare, "node long, root long, links long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``)."""
    vector = F.col("embedding").cast("array<float>")
    usable = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    content = F.when(usable, F.struct("label", F.xxhash64(F.lit(1), vector).alias("a"), F.xxhash64(F.lit(2), vector).alias("b")))
    marked = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), vector.alias("embedding"), content.alias("content"))
    of_content = marked.filter("content is not null").groupBy("content").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
    nodes = checkpointed(of_content.select("content", "node", "copies", "content.label", "embedding"))
    found = checkpointed(link_vectors(nodes.select("node", "copies", "label", "embedding"), threshold))
    groups = components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.select("content", "node", "copies").join(links, "node", "left").join(groups, "node", "left").select(
        "content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    own = F.coalesce("component_id", "vec_id")
    return marked.select("vec_id", "content").join(checkpointed(named), "content", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), F.col("vec_id").eqNullSafe(own).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of a dataset folder."""
    return near_duplicate_vectors(spark.read.parquet(table_path(root, "embeddings")))
