"""Every member of a shard meets every query in exactly one cell, however many cells a shard has."""

from collections import Counter

import numpy as np

from shopscope.llm.pairs import deal_cells, local_roots


def test_each_pair_meets_once(spark):
    rows = [(shard, i % 3 != 0, i) for shard, size in ((1, 40), (2, 7), (3, 1)) for i in range(size)]
    cells = deal_cells(spark.createDataFrame(rows, "shard long, member boolean, node long"), "node", cell_rows=5)
    held = {}
    for r in cells.collect():
        held.setdefault(tuple(r.cell), ([], []))[r.as_member].append(r.node)
    met = Counter((cell[0], m, q) for cell, (queries, members) in held.items() for m in members for q in queries)
    wanted = {(s, i, q) for s, member, i in rows if member for t, _, q in rows if t == s}
    assert set(met) == wanted and set(met.values()) == {1}
    assert max(len(x) for pair in held.values() for x in pair) < 15


def test_local_roots_of_a_chain_and_a_star():
    a, b = np.array([5, 4, 3, 9, 9, 9]), np.array([4, 3, 2, 10, 11, 8])
    nodes, roots = local_roots(a, b)
    assert dict(zip(nodes.tolist(), roots.tolist())) == {2: 2, 3: 2, 4: 2, 5: 2, 8: 8, 9: 8, 10: 8, 11: 8}
    assert len(local_roots(a[:0], b[:0])[0]) == 0
