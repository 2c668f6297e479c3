"""Merkle trees against a plain list version."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from taxonomist.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha("".join(last[i:i + 16])) for i in range(0, len(last), 16)])
    return levels


def proof_of(levels, index):
    """Digests before and after the node, from each level but the root's."""
    out = []
    for level in levels[:-1]:
        run = index // 16 * 16
        out.append(("".join(level[run:index]), "".join(level[index + 1:run + 16])))
        index //= 16
    return out


@pytest.mark.parametrize("sizes", [{None: 3, "a": 1, "b": 16, "c": 17, "d": 257, "é": 5000}, {"x": 1}, {"x": 70_000},
                                   {f"s{i:02}": i % 3 + 1 for i in range(40)}, {}])
def test_manifest(spark, sizes):
    rows, ids = [], random.Random(2).sample(range(10 ** 6), sum(sizes.values()))
    for source, size in sizes.items():
        rows += [(ids.pop(), source) for _ in range(size)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, source string").select(
        "doc_id", "source", merkle.sha256(F.col("doc_id").cast("string")).alias("leaf"), F.lit(1).alias("tree"))
    got = merkle.manifest(df).select("*", merkle.fold(F.col("leaf"), F.col("proof")).alias("folded"),
                                     merkle.fold(merkle.sha256(F.lit("x")), F.col("proof")).alias("other"))
    names = sorted(sizes, key=lambda s: (s or "").encode())
    trees = {s: levels_of([sha(str(i)) for i in sorted(i for i, own in rows if own == s)]) for s in names}
    top = levels_of([trees[s][-1][0] for s in names])
    places = {s: {i: n for n, i in enumerate(sorted(i for i, own in rows if own == s))} for s in names}
    found = got.collect()
    assert len(found) == len(rows) and {r.doc_id for r in found} == {i for i, _ in rows}
    for r in found:
        assert r.subroot == trees[r.source][-1][0] and r.root == r.folded == top[-1][0] != r.other
        assert [tuple(p) for p in r.proof] == (
            proof_of(trees[r.source], places[r.source][r.doc_id]) + proof_of(top, names.index(r.source)))


def test_addresses_fill_each_subtree_in_turn(spark, monkeypatch):
    monkeypatch.setattr(merkle, "LEAVES", 2)
    numbers = {}
    for depth in range(4):
        rows = spark.range(2 ** depth).select("id", merkle.address(4, depth, F.col("id")).alias("at")).collect()
        numbers |= {r.at: (depth, r.id) for r in rows}
    assert [numbers[i] for i in range(15)] == [
        (0, 0), (1, 0), (1, 1), (2, 0), (3, 0), (3, 1), (2, 1), (3, 2), (3, 3), (2, 2), (3, 4), (3, 5), (2, 3), (3, 6),
        (3, 7)]


def test_a_record_hash_tells_nulls_and_borders_apart(spark):
    df = spark.sql("select * from values ('a', 'bc'), ('ab', 'c'), (null, 'abc'), ('-', 'abc') as t(x, y)")
    rows = df.select(merkle.record_hash(F.col("x"), F.col("y")).alias("h")).collect()
    assert [r.h for r in rows] == [sha("1:a2:bc"), sha("2:ab1:c"), sha("-3:abc"), sha("1:-3:abc")]
