"""Release changes, hidden values and coverage on small made-up tables."""

from decimal import Decimal

from taxonomist.plans import queries
from taxonomist.plans.catalog_state import history_with_ids, release_order
from taxonomist.plans.releases import KEY_ONLY, RELEASE_KEYS, TIMES, capability_coverage, overruled_values
from taxonomist.plans.taxonomy import Taxonomy
from taxonomist.schemas import MART_COLUMNS
from taxonomist.sources.tables import Inputs


def test_changes_lead_from_one_release_to_the_next(spark, odd_dir):
    i = Inputs(spark, odd_dir)
    history = history_with_ids(i.catalog_records, i.catalog_manifests)
    versions = [v.version for v in release_order(i.catalog_manifests)][-2:]
    old, new = (Taxonomy(i, history.filter(f"version = '{v}'")).marts() for v in versions)
    changes = {t: {} for t in RELEASE_KEYS}
    for r in queries.taxonomy_release_changes(spark, odd_dir).collect():
        key = (r.key_1, r.key_2, r.key_3)
        assert key not in changes[r.table_name]
        changes[r.table_name][key] = r.change_type
    assert {c for own in changes.values() for c in own.values()} == {"added", "removed", "changed"}
    for table, keys in RELEASE_KEYS.items():
        others = [c for c in MART_COLUMNS[table] if c not in keys and c not in TIMES and table not in KEY_ONLY]
        before, after = ({(*(r[k] for k in keys), *[None] * (3 - len(keys))): [r[c] for c in others]
                          for r in release[table].collect()} for release in (old, new))
        expected = {k: "added" if k not in before else "removed" if k not in after else "changed"
                    for k in before.keys() | after.keys() if k not in before or k not in after or before[k] != after[k]}
        assert changes[table] == expected, table


def test_overruled_values(spark):
    schema = "skill_id string, source string, name string, description string, skill_type string, lifecycle_state string"
    manual = spark.createDataFrame([("a", "manual", "A", None, "hard", "published"), (None, "manual", "N", "n", None, None),
                                    ("c", "manual", "C", "c", "hard", "draft")], schema)
    mind = spark.createDataFrame([("a", "mind", "A ", "lost", "hard", None), ("a", "mind", "A ", "lost", "hard", None),
                                  ("b", "mind", "B", None, "soft", "draft"), (None, "mind", "M", "m", "x", "y")], schema)
    merged = manual.unionByName(mind.filter("skill_id = 'b'"))
    assert {tuple(r) for r in overruled_values(merged, [manual, mind]).collect()} == {
        ("a", "name", "mind", "A ", "manual", "A"), ("a", "description", "mind", "lost", "manual", None)}


def test_coverage(spark):
    capabilities = spark.createDataFrame([("c", "C"), ("d", "D"), (None, "N")], "capability_id string, name string")
    links = spark.createDataFrame(
        [("c", "a", Decimal("0.50")), ("c", "b", None), ("c", None, Decimal("1.50")), ("c", "zz", Decimal("0.25")),
         (None, "a", Decimal("1.00")), ("x", "a", Decimal("1.00"))], "capability_id string, skill_id string, weight decimal(3,2)")
    skills = spark.createDataFrame([("a", "published"), ("b", "draft"), (None, "published")],
                                   "skill_id string, lifecycle_state string")
    assert {tuple(r) for r in capability_coverage(capabilities, links, skills).collect()} == {
        ("c", "C", 4, 1, 0.25, Decimal("2.25")), ("d", "D", 0, 0, None, Decimal("0.00")),
        (None, "N", 0, 0, None, Decimal("0.00"))}
