"""Components match a brute-force flood fill."""

import random

from paddock.functions.graph import connected_components


def flood(edges):
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            n = todo.pop()
            if n not in out:
                out[n] = start
                todo += near[n]
    return out


def test_components(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1150)]
    star = [(5000, i) for i in range(5001, 5100)]
    loose = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    edges = chain + star + loose + [(7, 7), (None, 3), (9000, 9000)] + loose[:10]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == flood(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
