"""Stable ids against a sequential model of the loader."""

import random
import re

from taxonomist.operators import stable_ids
from taxonomist.operators.stable_ids import allocate_ids, upsert_id_map


def loader_slug(text):
    text = text.replace("++", "-plus-plus").replace("#", "-sharp")
    s = re.sub(r"[^a-z0-9]+", "-", text.lower()).strip("-")
    return s or "unnamed"


def sequential(rows, issued):
    taken, out = set(issued), {}
    for sid, name, *_ in sorted(rows, key=lambda r: tuple(r[2:])):
        base = loader_slug(name)
        cand, k = base, 2
        while cand in taken:
            cand, k = f"{base}-{k}", k + 1
        taken.add(cand)
        out[sid] = cand
    return out


def allocate(spark, rows, issued):
    new = spark.createDataFrame(rows, "source_id string, name string, v long, p long")
    iss = None if issued is None else spark.createDataFrame([(x,) for x in issued], "skill_id string")
    return {r.source_id: r.skill_id for r in allocate_ids(new, iss, ["v", "p"]).collect()}


def test_documented_orders(spark):
    assert allocate(spark, [("1", "a", 1, 1), ("2", "a", 1, 2), ("3", "a 2", 1, 3)], None) == {
        "1": "a", "2": "a-2", "3": "a-2-2"}
    assert allocate(spark, [("1", "a 2", 1, 1), ("2", "a", 1, 2), ("3", "a", 1, 3)], None) == {
        "1": "a-2", "2": "a", "3": "a-3"}


def test_random_families_match_sequential_model(spark):
    rng = random.Random(11)
    names = ["a", "a 2", "a-2", "A", "a 2 2", "b", "C++", "c#", "---", "x 3", "x", "x-3-2", "y",
             "Café", "caf"]
    for _ in range(4):
        rows = [(f"s{i}", rng.choice(names), rng.randint(1, 3), rng.randint(0, 300000))
                for i in range(250)]
        issued = rng.sample(["a", "a-3", "x", "y-2", "b", "b-2", "b-3", "caf"], rng.randint(0, 5))
        got = allocate(spark, rows, issued)
        assert got == sequential(rows, issued)
        assert len(set(got.values())) == len(got)
        assert not set(got.values()) & set(issued)


def test_hot_single_slug_family_spans_blocks(spark):
    rows = [(f"s{i}", "Python", 1, i * 40000) for i in range(300)]
    got = allocate(spark, rows, ["python", "python-2"])
    assert got == sequential(rows, ["python", "python-2"])


def test_names_that_are_candidates_of_others(spark, monkeypatch):
    """Long runs of numbered names and issued ids, in blocks of a few positions."""
    monkeypatch.setattr(stable_ids, "RANK_BLOCK", 4)
    rng = random.Random(5)
    names = ["a"] * 12 + [f"a {i}" for i in range(2, 15)] + [f"a {i} {j}" for i in (2, 3) for j in (2, 3, 2)] + ["a 2 3 4", "a 02"]
    ids = ["a", *(f"a-{i}" for i in range(2, 30)), "a-2-2", "a-2-3", "a-3-2", "b-2", "a-2-3-4", "a-40"]
    for _ in range(5):
        rows = [(f"s{i}", rng.choice(names), 1, p) for i, p in enumerate(rng.sample(range(400), 120))]
        issued = ids[:rng.randrange(14)] + rng.sample(ids, 6)
        assert allocate(spark, rows, issued) == sequential(rows, issued)
        assert allocate(spark, rows, None) == sequential(rows, [])


def test_upsert_keeps_first_and_refreshes_last(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    m = spark.createDataFrame([("s1", "a", t0, t0, "A", "A"), ("s2", "b", t0, t0, "B", "B")],
                              "source_id string, skill_id string, first_seen_at timestamp, "
                              "last_seen_at timestamp, first_name string, last_name string")
    seen = spark.createDataFrame([("s1", "a", "A renamed"), ("s3", "c", "C")],
                                 "source_id string, skill_id string, name string")
    got = {r.source_id: r for r in upsert_id_map(m, seen, t1).collect()}
    assert (got["s1"].first_name, got["s1"].last_name, got["s1"].last_seen_at) == ("A", "A renamed", t1)
    assert (got["s2"].last_seen_at, got["s2"].last_name) == (t0, "B")
    assert (got["s3"].skill_id, got["s3"].first_seen_at, got["s3"].first_name) == ("c", t1, "C")


def test_new_records_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(f"i{i}", f"name {i % 7}", i) for i in range(50)]
    new = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "source_id string, name string, p long")
    assert allocate_ids(new, None, ["p"]).select("skill_id").distinct().count() == len(rows)
    assert read.value == len(rows)
