"""Exact and approximate set-overlap search against brute force."""

import random
from fractions import Fraction

from taxonomist.operators.minhash import estimated_pairs
from taxonomist.operators.overlap import similar_pairs


def members_df(spark, sets):
    rows = [(k, e) for k, es in sets.items() for e in es]
    return spark.createDataFrame(rows, "set_id string, element string")


def brute(sets, t_milli=300):
    out = {}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            sa, sb = sets[a], sets[b]
            shared = len({x for x in sa if x is not None} & {x for x in sb if x is not None})
            if not shared:
                continue
            union = len(sa) + len(sb) - shared
            milli = int(Fraction(shared, union) * 1000 + Fraction(1, 2))
            if milli >= t_milli:
                out[(a, b)] = (shared, milli)
    return out


def test_prefix_filtered_pairs_equal_brute_force(spark):
    rng = random.Random(5)
    universe = [f"k{i}" for i in range(40)]
    sets = {}
    for c in range(60):
        base = rng.sample(universe, rng.randint(1, 12))
        if rng.random() < 0.4:
            base.append("hub")
        sets[f"c{c:02d}"] = base
    sets["dup1"] = ["k1", "k2", "k3"]
    sets["dup2"] = ["k1", "k2", "k3"]
    sets["nul"] = ["k1", None]
    got = {(r.set_a, r.set_b): (r.shared, r.jaccard_milli)
           for r in similar_pairs(members_df(spark, sets)).collect()}
    assert got == brute(sets)


def test_threshold_applies_after_rounding(spark):
    shared = [f"s{i}" for i in range(599)]
    a = shared + [f"a{i}" for i in range(701)]
    b = shared + [f"b{i}" for i in range(700)]
    # 599 / 2000 = 0.2995 rounds half up to 0.300 and passes.
    got = similar_pairs(members_df(spark, {"a": a, "b": b})).collect()
    assert [(r.shared, r.jaccard_milli) for r in got] == [(599, 300)]


def test_minhash_bounds(spark):
    rng = random.Random(9)
    universe = [f"k{i}" for i in range(400)]
    sets = {}
    for c in range(40):
        core = rng.sample(universe, 30)
        sets[f"x{c:02d}"] = core
        extra = rng.sample(universe, rng.randint(0, 10))
        sets[f"y{c:02d}"] = list(dict.fromkeys(core[: rng.randint(12, 30)] + extra))
    exact = brute(sets, 0)
    got = {(r.set_a, r.set_b): r for r in estimated_pairs(members_df(spark, sets)).collect()}
    for (a, b), r in got.items():
        sa, sb = set(sets[a]), set(sets[b])
        j = len(sa & sb) / len(sa | sb)
        assert j >= 0.2 and r.shared == len(sa & sb)
    high = [(a, b) for (a, b) in exact
            if len(set(sets[a]) & set(sets[b])) / len(set(sets[a]) | set(sets[b])) >= 0.5]
    assert high and sum((k in got) for k in high) >= 0.95 * len(high)
    close = sum(abs(r.est_jaccard - len(set(sets[a]) & set(sets[b])) / len(set(sets[a]) | set(sets[b])))
                <= 0.1 for (a, b), r in got.items())
    assert close >= 0.95 * len(got)


def test_rank_in_small_blocks(spark, monkeypatch):
    import taxonomist.operators.overlap as ov
    rng = random.Random(21)
    universe = [f"k{i}" for i in range(300)]
    sets = {}
    for c in range(12):
        core = rng.sample(universe, 60)
        sets[f"big{c:02d}"] = core
        sets[f"mix{c:02d}"] = list(dict.fromkeys(core[: rng.randint(15, 60)] + rng.sample(universe, 20)))
    sets["tiny"] = ["k1", "k2"]
    monkeypatch.setattr(ov, "BLOCK_BITS", 28)
    got = {(r.set_a, r.set_b): (r.shared, r.jaccard_milli)
           for r in ov.similar_pairs(members_df(spark, sets)).collect()}
    assert got == brute(sets)
