"""Whitening and hard negatives against plain computations on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopscope.llm.negatives import SortedLists, hard_negatives, whole_vectors
from shopscope.llm.whitening import eigenpairs, on_grid, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string"  # x clashes with a column made on the way


def _rows(count, length, seed=3):
    rnd = np.random.default_rng(seed)
    vectors = rnd.normal(0, 1, (count, length)) @ rnd.normal(0, 1, (length, length))
    vectors[count // 2:] = vectors[0] + rnd.normal(0, 0.3, (count - count // 2, length))
    return [(i, v.tolist(), i % 3, "a") for i, v in enumerate(vectors.astype(np.float32))]


ODD = [(900, None, 1, "a"), (901, [1.0, None, 2.0, 3.0], 1, "a"), (902, [1.0, float("nan"), 0.0, 1.0], 2, None),
       (903, [1.0, float("-inf"), 0.0, 1.0], 2, "a"), (904, [], 1, "a"), (905, [1e30, 0.0, 0.0, 0.0], 1, "a")]


@pytest.mark.parametrize("rank", [1, 4, 9])
def test_eigenpairs_of_any_rank(rank):
    part = np.random.default_rng(rank).normal(0, 1, (9, rank)) * np.logspace(0, 4, 9)[:, None]
    values, vectors = eigenpairs(part @ part.T)
    assert len(values) == rank
    np.testing.assert_allclose(values, np.linalg.eigvalsh(part @ part.T)[::-1][:rank], rtol=1e-9)
    np.testing.assert_allclose(vectors * values @ vectors.T, part @ part.T, atol=1e-6 * values[0])


def test_whitening_matches_a_dense_eigendecomposition(spark):
    rows = _rows(60, 4)
    rows += [(60, rows[0][1], 1, "b"), (0, rows[0][1], 0, "a")] + ODD
    got = whiten(on_grid(spark.createDataFrame(rows, SCHEMA).repartition(5)), most=3).collect()
    kept = [(i, v) for i, v, *_ in rows if i < 900]
    x = np.floor(64 * np.array([v for _, v in kept])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    off = fit - fit.mean(0)
    values, vectors = np.linalg.eigh(off.T @ off / len(fit))
    white = (x - fit.mean(0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == 3 * len(kept)
    for component in (1, 2, 3):
        mine = sorted((r.vec_id, r.whitened, int(r.deviation)) for r in got if r.component == component)
        deviation = ((len(fit) * x - fit.sum(0)) ** 2).sum(1).tolist()
        want = sorted(zip([i for i, _ in kept], white[:, component - 1].tolist(), deviation))
        sign = np.sign(mine[5][1] * want[5][1])
        np.testing.assert_allclose([m[1] for m in mine], [sign * w[1] for w in want], atol=1e-9)
        assert [(m[0], m[2]) for m in mine] == [(w[0], w[2]) for w in want]
        share, = {r.explained for r in got if r.component == component}
        assert share == pytest.approx(values[-component] / values.sum())
    assert {r.n for r in got} == {len(fit)} and max(r.identity_error for r in got) < 1e-9


def test_whitening_without_variation(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(on_grid(spark.createDataFrame([], schema))).count() == 0
    assert whiten(on_grid(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema))).count() == 0
    mixed = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0]), (3, [5.0]), (4, [7.0]), (5, [7.0])], schema)
    got = {(r.vec_id, r.component): (r.n, round(abs(r.whitened), 9), r.explained) for r in whiten(on_grid(mixed)).collect()}
    assert got == {(i, 1): (2, 1.0, 1.0) for i in (1, 2, 3, 4, 5)}


def _negatives(rows, is_anchor, k=5):
    """Every anchor against every row."""
    taken = {}
    for i, v, label, _ in rows:
        if i is not None and label is not None and v and all(c is not None and abs(c) < 1e5 for c in v):
            row = (label, [int(np.floor(256 * c)) for c in v])
            taken[i] = min(taken.get(i, row), row)
    out = []
    for a, (label, x) in taken.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, of) for i, (of, y) in taken.items() if i != a and len(y) == len(x))
        for p, pid, _ in [s for s in scored if s[2] == label][:k]:
            window = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out += [(a, pid, rank, n[1], -p, -n[0]) for rank, n in enumerate(window, 1)]
    return sorted(out)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("shopscope.llm.negatives.BLOCK_VALUES", 4 * 40)  # several blocks
    monkeypatch.setattr("shopscope.llm.negatives.BLOCK_ANCHORS", 7)
    rows = _rows(150, 4)
    rows += [(300 + i, rows[i % 4][1], i % 3, "c") for i in range(40)]  # ties
    rows += [(5, rows[9][1], 2, "again"), (10, rows[3][1], 0, "again"), (400, [0.0] * 4, 1, "zero"), (401, [0.5, 1.0], 1, "short"),
             (402, [0.5, 1.5], 2, "short"), (405, [0.75, 1.5], 1, "short"), (None, [1.0] * 4, 1, "a"), (406, [1.0] * 4, None, "a")] + ODD
    table = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives(whole_vectors(table), F.col("vec_id") % 5 == 0)
    want = _negatives(rows, lambda i: i % 5 == 0)
    assert len(want) > 300 and sorted(map(tuple, got.collect())) == want
    assert hard_negatives(whole_vectors(table.limit(0)), F.col("vec_id") % 5 == 0).count() == 0


def test_the_search_stops_before_it_has_met_all_rows():
    rows = np.zeros((10_000, 2))
    rows[:, 0] = np.arange(10_000)
    lists = SortedLists(np.arange(10_000), rows)
    lists.rows = np.where(rows[:, :1] < 5000, np.nan, rows)  # a score of a low row would spoil the result
    ids, scores = lists.search(np.array([2.0, 0.0]), 9999, [(0, 10**9)], 3)[0]
    assert ids.tolist() == [9998, 9997, 9996] and scores.tolist() == [19996, 19994, 19992]
