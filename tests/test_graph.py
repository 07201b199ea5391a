import random

from shopscope.operators.graph import connected_components


def _brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_contact = {}
    for n, c in edges:
        find(n)
        if c is not None:
            by_contact.setdefault(c, []).append(n)
    for members in by_contact.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(rnd.randint(1, 300), rnd.choice([None] + [f"c{i}" for i in range(120)])) for _ in range(400)]
    # a long chain needs many rounds
    edges += [(1000 + i, f"chain{i}") for i in range(30)] + [(1001 + i, f"chain{i}") for i in range(30)]
    df = spark.createDataFrame(edges, "node int, contact string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _brute(edges)
