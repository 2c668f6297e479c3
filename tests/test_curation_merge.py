"""Merge rules and curation reports on small hand-made rows."""

import datetime as dt
from decimal import Decimal

from taxonomist.plans import curation as cu
from taxonomist.plans import merge as mg

T = dt.datetime(2025, 1, 1)
SKILL = ("skill_id string, name string, description string, skill_type string, "
         "lifecycle_state string, created_at timestamp, updated_at timestamp, source string")
CAP = ("capability_id string, name string, description string, group_name string, "
       "lifecycle_state string, created_at timestamp, updated_at timestamp, source string")


def test_winner_taken_whole_with_nulls(spark):
    curated = spark.createDataFrame([("py", "Python", None, "hard", "published", T, T, "manual")], SKILL)
    catalog = spark.createDataFrame([("py", "Python", "A language", "hard", "published", T, T,
                                      "lightcast")], SKILL)
    got = mg.merge_skills([curated, catalog]).collect()
    assert [(r.source, r.description) for r in got] == [("manual", None)]


def test_link_weight_and_source_merge_independently(spark):
    schema = "capability_id string, skill_id string, weight decimal(3,2), source string"
    a = spark.createDataFrame([("c", "s", Decimal("0.40"), "mind")], schema)
    b = spark.createDataFrame([("c", "s", Decimal("0.90"), "x-vendor"), ("c", "s", None, "lightcast")],
                              schema)
    r = mg.merge_capability_skills([a, b]).first()
    assert (r.weight, r.source) == (Decimal("0.90"), "lightcast")


def test_capability_state_breaks_rank_ties(spark):
    caps = spark.createDataFrame([("c", "B", None, "g", "draft", T, T, "mind"),
                                  ("c", "A", None, "g", "retired", T, T, "mind"),
                                  ("c", "Z", None, "g", "published", T, T, "mind")], CAP)
    assert mg.merge_capabilities([caps]).first().name == "Z"


def test_publish_and_depublish_candidates(spark):
    caps = spark.createDataFrame([("d1", "Draft one", None, "g", "draft", T, T, "manual"),
                                  ("p1", "Published", None, "g", "published", T, T, "manual"),
                                  ("u1", "Unlinked", None, "g", "draft", T, T, "manual"),
                                  ("u2", "Also unlinked", None, None, "published", T, T, "mind")], CAP)
    links = spark.createDataFrame([("d1", "a", Decimal("0.25")), ("d1", "b", Decimal("0.50")),
                                   ("d1", "c", None), ("p1", "a", Decimal("1.00"))],
                                  "capability_id string, skill_id string, weight decimal(3,2)")
    prov = spark.createDataFrame([("u1", "manual"), ("u1", "hr"), ("d1", "manual")],
                                 "capability_id string, source string")
    pub = cu.publish_candidates(caps, links).collect()
    # mean of 0.25 and 0.50 is 0.375, rounded half up to 0.38
    assert [(r.capability_id, r.skill_count, r.avg_weight) for r in pub] == [("d1", 3, Decimal("0.38"))]
    dep = [(r.capability_id, r.source) for r in cu.depublish_candidates(caps, links, prov).collect()]
    assert sorted(dep[:2]) == [("u1", "hr"), ("u1", "manual")] and dep[2] == ("u2", None)
