"""Scores of capabilities and corrections of mentions, against plain Python on made-up rows."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from taxonomist.plans import profiles
from taxonomist.plans.profiles import capability_scores, corrected_mentions, mention_scores, profile_skills


def test_scores_equal_a_plain_computation(spark):
    rng = random.Random(5)
    skills = [f"s{i}" for i in range(12)]
    synonyms = [(f"name {i % 9}", s) for i, s in enumerate(skills)] + [(None, "s1"), ("name 1", None)]
    retired = {"s3": "s4", "s5": "s0"}
    edges = [(rng.choice(skills), rng.choice(skills), Decimal(rng.choice(["0.00", "0.30", "0.90", "1.20"])),
              rng.choice(["published", "suppressed", None])) for _ in range(40)]
    mentions = [(f"p{rng.randrange(8)}", rng.choice([" NAME ", "name "]) + str(rng.randrange(12))) for _ in range(40)]
    mentions += [("p1", None), ("p1", "")]
    links = {(f"c{rng.randrange(6)}", rng.choice(skills)): Decimal(rng.choice(["0.00", "0.25", "1.00", "1.50"]))
             for _ in range(40)}
    states = {f"c{i}": "published" if i else "draft" for i in range(6)}

    confidence = defaultdict(dict)
    for profile, mention in mentions:
        for synonym, skill in synonyms:
            if skill and mention and synonym == mention.strip().lower():
                confidence[profile][retired.get(skill, skill)] = Decimal(1)
    for own in confidence.values():
        for seen in [s for s, c in own.items() if c == 1]:
            for a, b, strength, state in edges:
                if a == seen and state == "published" and 0 <= strength <= 1:
                    own[b] = max(own.get(b, Decimal(0)), strength)
    expected = {}
    for profile, own in confidence.items():
        for c in (c for c, state in states.items() if state == "published"):
            usable = {s: w for (cap, s), w in links.items() if cap == c and 0 < w <= 1}
            matched = [s for s in usable if own.get(s, 0) > 0]
            if matched:
                expected[profile, c] = (float(sum(usable[s] * own[s] for s in matched) / sum(usable.values())), len(matched))

    found = profile_skills(
        spark.createDataFrame(mentions, "profile_id string, mention string"),
        spark.createDataFrame(synonyms, "synonym string, skill_id string"),
        spark.createDataFrame(list(retired.items()), "old_skill_id string, new_skill_id string"),
        spark.createDataFrame(edges, "from_skill_id string, to_skill_id string, strength decimal(3,2), lifecycle_state string"))
    scores = capability_scores(
        found, spark.createDataFrame([(*k, w) for k, w in links.items()],
                                     "capability_id string, skill_id string, weight decimal(3,2)"),
        spark.createDataFrame(list(states.items()), "capability_id string, lifecycle_state string")).collect()
    got = {(r.profile_id, r.capability_id): (r.score, r.matched_skills) for r in scores}
    assert len(got) == len(scores) and got.keys() == expected.keys() and len(got) > 10
    for key, (score, matched) in expected.items():
        assert got[key] == (pytest.approx(score), matched)


def test_shared_mentions_give_the_same_scores(spark):
    rng = random.Random(11)
    skills = [f"s{i}" for i in range(30)]
    synonyms = spark.createDataFrame([("", s) for s in skills[:20]] + [("wide", s) for s in skills[12:26]]
                                     + [(f"name {i}", s) for i, s in enumerate(skills)], "synonym string, skill_id string")
    mentions = spark.createDataFrame(
        [(f"p{i}", m) for i in range(30) for m in rng.sample(["", " ", "WIDE", None, *(f"name {j}" for j in range(33))], 9)],
        "profile_id string, mention string")
    retired = spark.createDataFrame([("s3", "s4"), ("s29", "s0")], "old_skill_id string, new_skill_id string")
    edges = spark.createDataFrame(
        [(rng.choice(skills), rng.choice(skills), Decimal(rng.choice(["0.00", "0.30", "0.90"])), "published")
         for _ in range(60)], "from_skill_id string, to_skill_id string, strength decimal(3,2), lifecycle_state string")
    links = spark.createDataFrame([(f"c{c}", s, Decimal(rng.choice(["0.25", "1.00"]))) for c in range(8)
                                   for s in rng.sample(skills, 5)], "capability_id string, skill_id string, weight decimal(3,2)")
    states = spark.createDataFrame([(f"c{c}", "published") for c in range(8)], "capability_id string, lifecycle_state string")

    def rows(scores):
        return sorted(tuple(r) for r in scores.select("profile_id", "capability_id", "score", "matched_skills").collect())

    expected = rows(capability_scores(profile_skills(mentions, synonyms, retired, edges), links, states))
    assert len(expected) > 100
    for wide in (0, 10, 1000):
        assert rows(mention_scores(mentions, synonyms, retired, edges, links, states, wide)) == expected


def test_a_shared_mention_is_not_joined_for_each_profile(spark, monkeypatch):
    """200 profiles with a mention of 200 skills: 40,000 pairs, which must not all be made."""
    joined, original = [], profiles.covered_links

    def counted(skills, *args):
        joined.append(skills.count())
        return original(skills, *args)

    monkeypatch.setattr(profiles, "covered_links", counted)
    none = spark.createDataFrame([], "old_skill_id string, new_skill_id string")
    edges = spark.createDataFrame([], "from_skill_id string, to_skill_id string, strength decimal(3,2), lifecycle_state string")
    scores = mention_scores(
        spark.range(200).selectExpr("string(id) profile_id", "'' mention"),
        spark.range(200).selectExpr("'' synonym", "string(id) skill_id"), none, edges,
        spark.range(200).selectExpr("'c' capability_id", "string(id) skill_id", "cast(1 as decimal(3,2)) weight"),
        spark.range(1).selectExpr("'c' capability_id", "'published' lifecycle_state")).collect()
    assert len(scores) == 200 and {(r.score, r.matched_skills) for r in scores} == {(1.0, 200)}
    assert sum(joined) == 200


def slips(a: str, b: str) -> int:
    """0 if equal, 1 if one slip apart, else 2."""
    if a == b:
        return 0
    one = {a[:i] + a[i + 1:] for i in range(len(a))}
    if b in one or a in {b[:i] + b[i + 1:] for i in range(len(b))}:
        return 1
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        if len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]]
                                and a[differ[1]] == b[differ[0]]):
            return 1
    return 2


def test_corrections_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)

    def text():
        return "".join(rng.choice("abé😀 ") for _ in range(rng.randrange(6)))

    mentions = [text() for _ in range(150)] + [" AB", None, "", "a" * 3000 + "b"]
    synonyms = [text() for _ in range(60)] + ["ab", None, " ", "a" * 3001 + "b"]
    known = {s.strip(" ").lower() for s in synonyms if s and s.strip(" ")}
    expected = set()
    for m in {m for m in mentions if m and m.strip(" ")}:
        folded = m.strip(" ").lower()
        least = 0 if folded in known else 1
        expected |= {(m, s, least) for s in known if slips(folded, s) == least}
    rows = [tuple(r) for r in corrected_mentions(spark.createDataFrame([(m,) for m in mentions], "mention string"),
                                                 spark.createDataFrame([(s,) for s in synonyms], "synonym string")).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected and {r[2] for r in rows} == {0, 1}
