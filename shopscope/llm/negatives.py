"""Hard negatives for contrastive training: close rows of another label.

An anchor's positives are its best-scoring other rows of the same label. For each
positive, the hard negatives are the best rows of other labels that score nearly as
high as the positive, but not higher. A score is the inner product of two vectors of
whole numbers, so equal scores are equal and ties go to the smaller id.

Both searches use the threshold algorithm. Rows are dealt into blocks, and a block
keeps one sorted list of its rows for each dimension. For an anchor, every list is
read from the end at which its entries raise the score: from the top where the
anchor's entry is positive, from the bottom where it is negative. A row met for the
first time gets its whole score at once. What the lists show at the depth reached so
far bounds the score of all rows not met yet. The search ends once that bound lies
strictly below the worst score that each window still needs. The best of every block
then meet by anchor, and each anchor meets every block in exactly one task.

Rows with a null id or label or a null vector, or with a null, non-finite or huge
component (2**25 steps or more), take no part. Rows with the same id count as one, the smallest by
label and vector. Vectors of different lengths are never compared. An anchor without
positives, or a positive without rows in its window, gives no rows, and so does an
empty table. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.llm.pairs import small_side
from shopscope.operators.ranking import top_k_per_group
from shopscope.session import checkpointed

BLOCK_VALUES = 1 << 19  # vector entries in a block of rows, about
BLOCK_ANCHORS = 4096
LARGEST = 1 << 25  # keeps the scores of vectors of up to 8,192 entries within a long
UNSEEN = -(2**62)


def whole_vectors(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """``vec_id, label, x`` of the rows that take part; ``x`` counts steps of 1/``steps``."""
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c * steps) < LARGEST)) & (F.size(entries) > 0)
    return vectors.filter(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform(entries, lambda c: F.floor(c * steps).cast("int")).alias("x"))


class SortedLists:
    """The rows that an anchor may find, with a list for each dimension, sorted by its entries."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids, self.rows = ids, rows  # by rising id
        self.lists = np.argsort(rows, axis=0, kind="stable").T.copy()
        self.entries = np.take_along_axis(rows.T, self.lists, axis=1)

    def search(self, anchor: np.ndarray, own_id: int, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window ``(low, high)``, the ids and scores of the best ``k`` rows that score within it.

        Higher scores come first, equal ones by smaller id; the row ``own_id`` is left out.
        """
        size = len(self.ids)
        scores = np.full(size, UNSEEN, self.rows.dtype)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met = np.zeros(size, bool)
        done, depth = 0, 1 + size // (4 * len(anchor))
        while done < size:
            depth = min(depth, size)
            now = np.zeros(size, bool)
            now[self.lists[up, size - depth: size - done]] = True
            now[self.lists[down, done:depth]] = True
            now &= ~met
            if len(up) + len(down) == 0:  # every score is zero
                now[:] = True
            new = np.flatnonzero(now)
            scores[new] = self.rows[new] @ anchor
            scores[new[self.ids[new] == own_id]] = UNSEEN
            met |= now
            bound = anchor[up] @ self.entries[up, size - depth] + anchor[down] @ self.entries[down, depth - 1]
            if met.all() or all(bound < low or bound < high and bound < self._last_needed(scores, low, high, k) for low, high in windows):
                break
            done, depth = depth, 4 * depth
        return [self._best(scores, low, high, k) for low, high in windows]

    @staticmethod
    def _last_needed(scores: np.ndarray, low: int, high: int, k: int) -> int:
        inside = scores[(scores >= low) & (scores <= high)]
        return np.partition(inside, len(inside) - k)[len(inside) - k] if len(inside) >= k else low

    def _best(self, scores: np.ndarray, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        low = max(low, self._last_needed(scores, low, high, k))
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        inside = inside[np.lexsort((inside, -scores[inside]))[:k]]
        return self.ids[inside], scores[inside]


def _one_row_an_id(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*rows.T[::-1], labels, ids))
    order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    return ids[order], labels[order], rows[order]


def _in_blocks(anchors: DataFrame, rows: DataFrame) -> DataFrame:
    """Anchors and rows by ``cell``: one block of anchors with one block of rows of the same length."""
    length, spot = F.size("x").alias("length"), F.xxhash64(F.lit(7), "vec_id")
    counts = rows.groupBy(length).agg(F.count(F.lit(1)).alias("n")).select(
        "length", F.ceil(F.col("n") * F.col("length") / BLOCK_VALUES).alias("blocks"))
    anchor_counts = anchors.groupBy(length).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ANCHORS).alias("anchor_blocks"))
    grid = small_side(counts.join(anchor_counts, "length"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        side = side.withColumn("length", length).join(grid, "length").withColumn(f"of_{own}", F.pmod(spot, own))
        side = side.withColumn(f"of_{other}", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        return side.withColumn("cell", F.struct("length", "of_blocks", "of_anchor_blocks")).select("cell", "vec_id", "label", "x", "positives")

    none = F.lit(None).cast("array<struct<id: bigint, score: bigint>>")
    return dealt(anchors, "anchor_blocks", "blocks").unionByName(dealt(rows.withColumn("positives", none), "blocks", "anchor_blocks"))


def _search(anchors: DataFrame, rows: DataFrame, k: int, least_share: float | None) -> DataFrame:
    """Best rows of every block: of the anchor's label if ``least_share`` is None, else of other labels in the
    window that each positive opens."""
    same_label = least_share is None

    def windows(positives: list[dict] | None) -> list[tuple[int | None, int, int, int]]:
        if same_label:
            return [(None, 0, UNSEEN // 2, -UNSEEN)]
        per_cent = round(100 * least_share)
        return [(p["id"], p["score"], -(-per_cent * p["score"] // 100), p["score"]) for p in positives]

    def compare(key: tuple, cell: pa.Table) -> pa.Table:
        length = key[0].as_py()["length"]
        x = cell["x"].combine_chunks().flatten().to_numpy().reshape(-1, length)
        exact = int(np.abs(x).max()) ** 2 * length < 2**53  # then floats are as good, and multiplied faster
        x = x.astype(np.float64 if exact else np.int64)
        ids, labels = cell["vec_id"].to_numpy(), cell["label"].to_numpy()
        is_anchor = cell["positives"].is_valid().to_numpy()
        found = []
        if is_anchor.any() and not is_anchor.all():
            opened = dict(zip(ids[is_anchor].tolist(), cell["positives"].filter(pa.array(is_anchor)).to_pylist()))
            anchor_ids, anchor_labels, anchor_rows = _one_row_an_id(ids[is_anchor], labels[is_anchor], x[is_anchor])
            ids, labels, x = _one_row_an_id(ids[~is_anchor], labels[~is_anchor], x[~is_anchor])
            for label in np.unique(anchor_labels).tolist():
                wanted = np.flatnonzero((labels == label) == same_label)
                if not len(wanted):
                    continue
                lists = SortedLists(ids[wanted], x[wanted])
                for i in np.flatnonzero(anchor_labels == label).tolist():
                    own = anchor_ids[i].item()
                    asked = windows(opened[own])
                    best = lists.search(anchor_rows[i], own, [w[2:] for w in asked], k)
                    found += [(own, w[0], w[1], int(n), int(s)) for w, b in zip(asked, best) for n, s in zip(*b)]
        columns = list(zip(*found)) or [[]] * 5
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(["anchor_id", "positive_id", "positive_score", "found_id", "found_score"], columns)})

    schema = "anchor_id long, positive_id long, positive_score long, found_id long, found_score long"
    return _in_blocks(anchors, rows).groupBy("cell").applyInArrow(compare, schema)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_share: float = 0.8) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors among ``rows``.

    ``rows`` has ``vec_id, label, x`` (see ``whole_vectors``). A negative scores at
    least ``least_share`` (in whole per cent) of the positive's score and at most all of it.
    """
    rows = checkpointed(rows.select("vec_id", "label", "x"))
    empty = F.array().cast("array<struct<id: bigint, score: bigint>>")
    anchors = rows.filter(is_anchor)
    best_first = [F.col("found_score").desc(), F.col("found_id").asc()]
    near = top_k_per_group(_search(anchors.withColumn("positives", empty), rows, positives, None), ["anchor_id"], best_first, positives,
                           salt_by=["found_id"])
    opened = near.groupBy("anchor_id").agg(  # at most ``positives`` for each anchor
        F.collect_list(F.struct(F.col("found_id").alias("id"), F.col("found_score").alias("score"))).alias("positives"))
    with_positives = checkpointed(anchors.join(opened.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
    found = _search(with_positives, rows, negatives, least_share)
    ranked = top_k_per_group(found, ["anchor_id", "positive_id"], best_first, negatives, salt_by=["found_id"])
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("found_id").alias("negative_id"),
                         "positive_score", F.col("found_score").alias("negative_score"))
