"""Graph walks against plain Python searches."""

import itertools
import random
from decimal import Decimal

from taxonomist.operators import graph
from taxonomist.operators.graph import connected_components, resolve_chains, weighted_closure


def test_closure_depth_and_strongest_path(spark):
    rng = random.Random(3)
    nodes = [f"n{i}" for i in range(9)]
    edges = {}
    for a, b in itertools.permutations(nodes, 2):
        if rng.random() < 0.2:
            edges[(a, b)] = Decimal(rng.randint(0, 100)) / 100
    edges[("n0", "n0")] = Decimal("0.5")
    df = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()],
                               "src string, dst string, w decimal(3,2)")
    got = {(r.src, r.dst): (r.depth, r.best) for r in weighted_closure(df).collect()}
    want = {}
    for s in nodes:
        # depth by BFS, strongest product by exhaustive simple paths
        best = {}

        def walk(node, prod, seen):
            for (a, b), w in edges.items():
                if a == node and b not in seen:
                    p = prod * w
                    if b not in best or p > best[b]:
                        best[b] = p
                    walk(b, p, seen | {b})
        walk(s, Decimal(1), {s})
        depth, frontier, d = {}, {s}, 0
        while frontier:
            d += 1
            nxt = {b for (a, b) in edges if a in frontier and b not in depth and b != s}
            for b in nxt:
                depth[b] = d
            frontier = nxt
        for t in depth:
            want[(s, t)] = (depth[t], best[t])
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0]
        assert abs(got[k][1] - want[k][1]) < Decimal("1e-12")


def test_closure_does_not_write_its_pairs_again_and_again(spark, monkeypatch):
    written, store = [], graph.cut_lineage

    def counted(df, step=0):
        df = store(df, step)
        written.append(df.count())
        return df

    monkeypatch.setattr(graph, "cut_lineage", counted)
    chain = spark.createDataFrame([(i, i + 1, Decimal("1.00")) for i in range(40)], "src long, dst long, w decimal(3,2)")
    pairs = weighted_closure(chain).collect()
    assert {(r.src, r.dst): r.depth for r in pairs} == {(a, b): b - a for b in range(41) for a in range(b)}
    assert sum(written) < 2 * len(pairs)


def test_redirect_chains_and_cycles(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y"), ("y", "z"), ("z", "y"),
                                ("p", "p2")], "src string, dst string")
    got = {r.src: (r.final, r.hops, r.cycle) for r in resolve_chains(df).collect()}
    assert got["a"] == ("c", 2, False)
    assert got["b"] == ("c", 1, False)
    assert got["x"] == (None, 2, True)
    assert got["y"] == (None, 1, True)
    assert got["p"] == ("p2", 1, False)


def test_components(spark):
    df = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("x", "y")], "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}
