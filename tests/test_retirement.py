"""References of retired skills, on small made-up tables and on the odd copy of the tables."""

from datetime import datetime
from decimal import Decimal

from taxonomist.plans.publish import staged_taxonomy
from taxonomist.plans.retirement import migrated_tables, moved_references, retired_skills
from taxonomist.sources.tables import Inputs

LINKS = "capability_id string, skill_id string, weight decimal(3,2), source string"
SYNONYMS = "skill_id string, synonym string, is_preferred boolean, source string"
EDGES = ("from_skill_id string, to_skill_id string, strength decimal(3,2), source string, lifecycle_state string, "
         "created_at timestamp, updated_at timestamp")
OVERRIDES = ("tenant_id string, entity_kind string, entity_id string, visibility_state string, updated_at timestamp, "
             "updated_by string")


def day(n):
    return datetime(2025, 1, n)


def edge(a, b, strength, state="published"):
    return a, b, Decimal(strength), "mind", state, None, None


def made_up(spark):
    """Skills old1 and old2 lead to new; gone leads to a skill that doesn't exist."""
    redirects = spark.createDataFrame([("old1", "old2"), ("old2", "new"), ("gone", "nowhere"), ("x", "y"), ("y", "x")],
                                      "from_skill_id string, to_skill_id string")
    skills = spark.createDataFrame([("new",), ("old1",), ("b",), ("x",), (None,)], "skill_id string")
    tables = {
        "capability_skills": spark.createDataFrame([
            ("c", "old1", Decimal("0.90"), "mind"), ("c", "new", Decimal("0.50"), "manual"),
            ("d", "old2", Decimal("0.10"), "mind"), (None, "old1", None, "mind"), (None, "old2", None, "mind"),
            ("c", "gone", None, None), ("c", None, None, None)], LINKS),
        "synonyms": spark.createDataFrame([
            ("old1", "old", True, "mind"), ("new", "new", True, "mind"), ("new", "old", False, "manual"),
            ("old2", "older", True, "mind"), ("b", "b", True, "mind")], SYNONYMS),
        "implies": spark.createDataFrame([
            edge("old1", "new", "0.9"), edge("b", "old1", "0.4"), edge("b", "new", "0.3"), edge("b", "old2", "0.8", "draft"),
            edge("b", "x", "0.5"), edge("b", "x", "0.5"), edge(None, "old1", "0.2"), edge(None, "old2", "0.3")], EDGES),
        "visibility": spark.createDataFrame([
            ("t", "skill", "old1", "enabled", day(2), "me"), ("t", "skill", "new", "hidden", day(1), "me"),
            ("t", "capability", "old1", "hidden", day(1), "me"), ("t", None, "old1", "hidden", day(1), "me"),
            ("u", "skill", "b", "hidden", day(1), "me"), ("u", "skill", "b", "hidden", day(1), "me"),
            ("u", "skill", "old1", "enabled", day(1), "me"), ("u", "skill", "old2", "hidden", day(1), "me")], OVERRIDES),
    }
    return tables, retired_skills(redirects, skills)


def test_every_reference_to_a_retired_skill_is_reported_once(spark):
    tables, retired = made_up(spark)
    assert {tuple(r) for r in retired.collect()} == {("old1", "new"), ("old2", "new")}
    rows = [tuple(r) for r in moved_references(tables, retired).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == {
        ("capability_skills", "c", "old1", "new", True), ("capability_skills", "d", "old2", "new", False),
        ("capability_skills", None, "old1", "new", True), ("capability_skills", None, "old2", "new", True),
        ("synonyms", "old", "old1", "new", True), ("synonyms", "older", "old2", "new", False),
        ("implies_from", "new", "old1", "new", False),
        ("implies_to", "b", "old1", "new", True), ("implies_to", "b", "old2", "new", True),
        ("implies_to", None, "old1", "new", True), ("implies_to", None, "old2", "new", True),
        ("visibility", "t", "old1", "new", True),
        ("visibility", "u", "old1", "new", True), ("visibility", "u", "old2", "new", True),
    }


def test_migrated_tables_merge_what_coincides(spark):
    tables, retired = made_up(spark)
    new = {name: sorted((tuple(r) for r in df.collect()), key=repr) for name, df in migrated_tables(tables, retired).items()}
    assert new["capability_skills"] == sorted([
        ("c", "new", Decimal("0.90"), "manual"), ("d", "new", Decimal("0.10"), "mind"), (None, "new", None, "mind"),
        ("c", "gone", None, None), ("c", None, None, None)], key=repr)
    assert new["synonyms"] == sorted([
        ("new", "new", True, "mind"), ("new", "old", False, "manual"), ("new", "older", False, "mind"),
        ("b", "b", True, "mind")], key=repr)
    assert new["implies"] == sorted([edge("b", "new", "0.4"), edge("b", "x", "0.5"), edge("b", "x", "0.5"),
                                     edge(None, "new", "0.3")], key=repr)
    assert new["visibility"] == sorted([
        ("t", "skill", "new", "enabled", day(2), "me"), ("t", "capability", "old1", "hidden", day(1), "me"),
        ("t", None, "old1", "hidden", day(1), "me"), ("u", "skill", "b", "hidden", day(1), "me"),
        ("u", "skill", "b", "hidden", day(1), "me"), ("u", "skill", "new", "hidden", day(1), "me")], key=repr)


def test_no_reference_is_left_in_the_odd_tables(spark, odd_dir, tmp_path):
    t = staged_taxonomy(Inputs(spark, odd_dir), str(tmp_path))
    tables = {"capability_skills": t.capability_skills, "synonyms": t.synonyms, "implies": t.implies,
              "visibility": t.visibility}
    retired = retired_skills(t.redirects, t.skills)
    assert moved_references(tables, retired).count() > 0
    new = migrated_tables(tables, retired)
    assert moved_references(new, retired).count() == 0
    assert new["implies"].filter("from_skill_id = to_skill_id").count() == 0
