"""One planted violation per rule kind; nulls pass the enum, range and key checks."""

import datetime as dt
from decimal import Decimal

from taxonomist.operators import quality as qc
from taxonomist.plans.publish import input_quality_report
from taxonomist.schemas import INPUT_TABLES
from taxonomist.sources.tables import Inputs


def test_planted_violations(spark):
    skills = spark.createDataFrame(
        [("a", "hard", "published"), ("a", "soft", "retired"), ("b", None, None), (None, "x", "draft")],
        "skill_id string, skill_type string, lifecycle_state string")
    assert qc.check_not_null(skills, ["skill_id"]).count() == 1
    assert [tuple(r) for r in qc.check_unique(skills, ["skill_id"]).collect()] == [("a", 2)]
    bad = qc.check_accepted_values(skills, "skill_type", ["hard", "soft"]).collect()
    assert [r.skill_type for r in bad] == ["x"]
    links = spark.createDataFrame([("c", "a", Decimal("1.20")), ("c", "zz", None),
                                   ("c", None, Decimal("-0.10"))],
                                  "capability_id string, skill_id string, weight decimal(3,2)")
    assert [r.skill_id for r in qc.check_relationship(links, "skill_id", skills, "skill_id").collect()] == ["zz"]
    assert qc.check_range(links, "weight").count() == 2
    edges = spark.createDataFrame([("a", "a"), ("a", "b"), (None, None)], "f string, t string")
    assert qc.check_no_self_loop(edges, "f", "t").count() == 1
    syn = spark.createDataFrame([("a", True)], "skill_id string, is_preferred boolean")
    sk2 = spark.createDataFrame([("a", "published"), ("b", "deprecated"), ("c", "draft")],
                                "skill_id string, lifecycle_state string")
    assert [r.skill_id for r in qc.check_preferred_synonym(sk2, syn).collect()] == ["b"]


def test_report_counts_every_rule(spark):
    t = spark.createDataFrame([("a", Decimal("2.00")), ("a", None)], "k string, w decimal(3,2)")
    rules = [qc.Rule("t", "not_null", ["w"]), qc.Rule("t", "range", ["w"]),
             qc.Rule("t", "unique", ["k"]), qc.Rule("t", "accepted_values", ["k"], ["a"])]
    got = {(r.rule, r.column_name): r.failures for r in qc.quality_report({"t": t}, rules).collect()}
    assert got == {("not_null", "w"): 1, ("range", "w"): 1, ("unique", "k"): 1,
                   ("accepted_values", "k"): 0}


ENUMS = {"skill_type": "hard", "lifecycle_state": "published", "reason": "merged", "visibility_state": "hidden",
         "entity_kind": "skill"}


def made_up(field, name):
    kind = field.dataType.typeName()
    return {"string": f" {ENUMS.get(field.name, name + field.name).upper()}", "boolean": True, "decimal": Decimal("0.50"),
            "timestamp": dt.datetime(2025, 1, 1), "long": 1, "integer": 1}.get(kind)


def test_every_input_rule_finds_its_violation(spark, tmp_path):
    """Each table has a repeated row, a row of nulls, and a row with values outside all limits."""
    for name, schema in INPUT_TABLES.items():
        good, bad = ([made_up(f, x) for f in schema] for x in "ab")
        for i, field in enumerate(schema):
            if field.name in ENUMS and field.name != "entity_kind":
                bad[i] = "other"
            if field.dataType.typeName() == "decimal":
                bad[i] = Decimal("1.01")
            if field.name in ("from_skill_id", "to_skill_id"):
                bad[i] = "same "
        again = list(good)
        nothing = [None] * len(good)
        if name == "catalog_records":
            again[schema.names.index("record_pos")] = 2
            nothing[schema.names.index("record_pos")] = 3
        spark.createDataFrame([good, again, nothing, bad], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    report = input_quality_report(Inputs(spark, str(tmp_path))).collect()
    assert len(report) == len({(r.table_name, r.rule, r.column_name) for r in report}) == 61
    assert {(r.table_name, r.rule, r.column_name): r.failures for r in report if r.failures != 1} == {}
