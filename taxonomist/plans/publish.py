"""Build, check and refresh the ten published taxonomy tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxonomist.functions.text import fold
from taxonomist.operators.quality import Rule, quality_report, row_condition
from taxonomist.plans import merge as mg
from taxonomist.plans.store import publish_marts
from taxonomist.plans.taxonomy import Taxonomy
from taxonomist.schemas import INPUT_TABLES, MART_COLUMNS
from taxonomist.session import reuse
from taxonomist.sources.catalog import unique_records
from taxonomist.sources.tables import Inputs

SKILL_TYPES = ["hard", "soft"]
LIFECYCLE_STATES = ["draft", "published", "deprecated", "suppressed"]
EDGE_STATES = ["published", "deprecated", "suppressed"]
REDIRECT_REASONS = ["duplicate", "renamed", "merged", "standardised"]
VISIBILITY_STATES = ["enabled", "hidden"]


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path` and read it back: a durable lineage cut that survives
    the loss of executors."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# Columns of the raw inputs that may be null.
OPTIONAL = {"description", "group_name", "source_uri", "updated_by"}

# Keys of the raw inputs.
INPUT_KEYS = {
    "curated_skills": ["skill_id"],
    "curated_capabilities": ["capability_id"],
    "curated_redirects": ["from_skill_id"],
    "curated_synonyms": ["skill_id", "synonym"],
    "curated_implies": ["from_skill_id", "to_skill_id"],
    "curated_capability_skills": ["capability_id", "skill_id"],
    "curated_sources": ["entity_kind", "entity_id", "source"],
    "tenant_visibility": ["tenant_id", "entity_kind", "entity_id"],
}

# Ids and enums of the raw inputs that are compared in their folded form.
FOLDED = {
    "curated_skills": ["skill_id", "skill_type", "lifecycle_state"],
    "curated_capabilities": ["capability_id", "lifecycle_state"],
    "curated_redirects": ["from_skill_id", "to_skill_id", "reason"],
    "curated_synonyms": ["skill_id", "synonym", "source"],
    "curated_implies": ["from_skill_id", "to_skill_id", "source", "lifecycle_state"],
    "curated_capability_skills": ["capability_id", "skill_id", "source"],
    "curated_sources": ["entity_id", "source"],
    "tenant_visibility": ["tenant_id", "entity_id", "visibility_state"],
}


def input_rules() -> list[Rule]:
    """Declared rules over the raw curated and catalog inputs."""
    rules = [Rule("catalog_records", "not_null", ["id"]), Rule("catalog_records", "not_null", ["name"]),
             Rule("catalog_records", "unique", ["version", "id"], label="id")]
    for table, key in INPUT_KEYS.items():
        rules += [Rule(table, "not_null", [c]) for c in INPUT_TABLES[table].names if c not in OPTIONAL]
        rules.append(Rule(table, "unique" if len(key) == 1 else "unique_combination", key))
    return rules + [
        Rule("curated_skills", "accepted_values", ["skill_type"], SKILL_TYPES),
        Rule("curated_skills", "accepted_values", ["lifecycle_state"], LIFECYCLE_STATES),
        Rule("curated_capabilities", "accepted_values", ["lifecycle_state"], LIFECYCLE_STATES),
        Rule("curated_implies", "accepted_values", ["lifecycle_state"], EDGE_STATES),
        Rule("curated_redirects", "accepted_values", ["reason"], REDIRECT_REASONS),
        Rule("tenant_visibility", "accepted_values", ["visibility_state"], VISIBILITY_STATES),
        Rule("curated_capability_skills", "range", ["weight"]),
        Rule("curated_implies", "range", ["strength"]),
        Rule("curated_implies", "no_self_loop", ["from_skill_id", "to_skill_id"]),
        Rule("curated_redirects", "no_self_loop", ["from_skill_id", "to_skill_id"]),
    ]


def input_tables(inputs: Inputs) -> dict[str, DataFrame]:
    """Raw inputs as the input rules see them: ids and enums folded, and catalog copies once, so that a repeated
    catalog id is one at several positions of a version."""
    tables = {name: inputs.table(name).withColumns({c: fold(c) for c in columns}) for name, columns in FOLDED.items()}
    return tables | {"catalog_records": unique_records(inputs.catalog_records).select(
        "version", "id", "name", "record_pos")}


def input_quality_report(inputs: Inputs) -> DataFrame:
    """One failure count per declared rule over the raw inputs."""
    return quality_report(input_tables(inputs), input_rules())


def mart_rules() -> list[Rule]:
    """Declared rules over the ten published tables."""
    r: list[Rule] = []
    required = {
        "dim_skills": ["skill_id", "name", "skill_type", "lifecycle_state", "created_at",
                       "updated_at"],
        "dim_skill_synonyms": ["skill_id", "synonym", "is_preferred", "source"],
        "dim_skill_redirects": ["from_skill_id", "to_skill_id", "reason", "created_at"],
        "bridge_skill_implies": ["from_skill_id", "to_skill_id", "strength", "source",
                                 "lifecycle_state", "created_at", "updated_at"],
        "dim_capabilities": ["capability_id", "name", "lifecycle_state", "created_at",
                             "updated_at"],
        "bridge_capability_skills": ["capability_id", "skill_id", "weight", "source"],
        "dim_skill_sources": ["skill_id", "source", "source_id", "imported_at"],
        "dim_capability_sources": ["capability_id", "source", "source_id", "imported_at"],
        "tenant_skill_visibility": ["tenant_id", "skill_id", "visibility_state", "updated_at"],
        "tenant_capability_visibility": ["tenant_id", "capability_id", "visibility_state",
                                         "updated_at"],
    }
    for t, cols in required.items():
        r += [Rule(t, "not_null", [c]) for c in cols]
    r += [Rule("dim_skills", "unique", ["skill_id"]),
          Rule("dim_capabilities", "unique", ["capability_id"]),
          Rule("dim_skill_redirects", "unique", ["from_skill_id"]),
          Rule("dim_skill_synonyms", "unique_combination", ["skill_id", "synonym"]),
          Rule("bridge_skill_implies", "unique_combination", ["from_skill_id", "to_skill_id"]),
          Rule("bridge_capability_skills", "unique_combination", ["capability_id", "skill_id"]),
          Rule("dim_skill_sources", "unique_combination", ["skill_id", "source"]),
          Rule("dim_capability_sources", "unique_combination", ["capability_id", "source"]),
          Rule("tenant_skill_visibility", "unique_combination", ["tenant_id", "skill_id"]),
          Rule("tenant_capability_visibility", "unique_combination",
               ["tenant_id", "capability_id"])]
    r += [Rule("dim_skills", "accepted_values", ["skill_type"], SKILL_TYPES),
          Rule("dim_skills", "accepted_values", ["lifecycle_state"], LIFECYCLE_STATES),
          Rule("dim_capabilities", "accepted_values", ["lifecycle_state"], LIFECYCLE_STATES),
          Rule("bridge_skill_implies", "accepted_values", ["lifecycle_state"], EDGE_STATES),
          Rule("dim_skill_redirects", "accepted_values", ["reason"], REDIRECT_REASONS),
          Rule("tenant_skill_visibility", "accepted_values", ["visibility_state"],
               VISIBILITY_STATES),
          Rule("tenant_capability_visibility", "accepted_values", ["visibility_state"],
               VISIBILITY_STATES)]
    fks = [("dim_skill_synonyms", "skill_id", "dim_skills", "skill_id"),
           ("dim_skill_redirects", "to_skill_id", "dim_skills", "skill_id"),
           ("bridge_skill_implies", "from_skill_id", "dim_skills", "skill_id"),
           ("bridge_skill_implies", "to_skill_id", "dim_skills", "skill_id"),
           ("bridge_capability_skills", "capability_id", "dim_capabilities", "capability_id"),
           ("bridge_capability_skills", "skill_id", "dim_skills", "skill_id"),
           ("dim_skill_sources", "skill_id", "dim_skills", "skill_id"),
           ("dim_capability_sources", "capability_id", "dim_capabilities", "capability_id"),
           ("tenant_skill_visibility", "skill_id", "dim_skills", "skill_id"),
           ("tenant_capability_visibility", "capability_id", "dim_capabilities", "capability_id")]
    r += [Rule(t, "relationship", [c], parent=(pt, pk)) for t, c, pt, pk in fks]
    r += [Rule("bridge_capability_skills", "range", ["weight"]),
          Rule("bridge_skill_implies", "range", ["strength"]),
          Rule("bridge_skill_implies", "no_self_loop", ["from_skill_id", "to_skill_id"]),
          Rule("dim_skill_redirects", "no_self_loop", ["from_skill_id", "to_skill_id"]),
          Rule("dim_skills", "preferred_synonym", ["dim_skill_synonyms"], label="lifecycle_state")]
    return r


def quality_gate(marts: dict[str, DataFrame], report_path: str | None = None) -> DataFrame:
    """Run every mart rule; the report (with passed = failures == 0) is written to
    report_path first, so it exists even when the gate fails."""
    report = quality_report(marts, mart_rules()).withColumn("passed", F.col("failures") == 0)
    if report_path:
        report = materialize(report, report_path)
    return report


class QualityGateFailed(RuntimeError):
    """Raised when a published table breaks a declared rule."""


def enforce_gate(report: DataFrame) -> None:
    """Raise an error that names every failed rule."""
    failed = report.filter(~F.col("passed")).collect()
    if failed:
        raise QualityGateFailed("; ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.failures}"
                                          for r in failed))


def staged_taxonomy(inputs: Inputs, work: str, snapshot: DataFrame | None = None) -> Taxonomy:
    """The taxonomy with what several tables share, the catalog snapshot and the merged skills, written under `work`."""
    snap = materialize(Taxonomy(inputs, snapshot).snapshot, f"{work}/catalog_snapshot")
    tax = Taxonomy(inputs, snap)
    tax.__dict__["skills"] = materialize(tax.skills, f"{work}/merged_skills")
    return tax


def build_taxonomy(inputs: Inputs, out_root: str, snapshot: DataFrame | None = None,
                   with_report: bool = True) -> dict[str, DataFrame]:
    """Build the ten tables and publish them under out_root, where they replace earlier ones; then the input quality
    report, in a folder of its own for each build."""
    out_root = out_root.rstrip("/")
    run = uuid.uuid4().hex
    tax = staged_taxonomy(inputs, f"{out_root}/_staging/{run}", snapshot)
    marts = publish_marts(tax.marts(), out_root)
    if with_report:
        input_quality_report(inputs).write.parquet(f"{out_root}/_quality_report/{run}")
    return marts


# Of rows that share a key, the first one by these columns is published; a minus stands for descending order.
PREFERRED_ROWS = {
    "dim_skill_redirects": ["to_skill_id"],
    "bridge_skill_implies": ["-strength"],
    "dim_skill_sources": ["imported_at"],
    "dim_capability_sources": ["imported_at"],
    "tenant_skill_visibility": ["-updated_at", "-visibility_state"],
    "tenant_capability_visibility": ["-updated_at", "-visibility_state"],
}


def judge_marts(marts: dict[str, DataFrame], work: str) -> dict[str, DataFrame]:
    """The tables with `outcome`, the first rule that a row breaks or null.

    The order is not_null, accepted_values, range, no_self_loop, unique, preferred_synonym, relationship. Each kind
    sees only rows that broke no rule before, so what is left satisfies all rules together.
    """
    rules = mart_rules()

    def of(table: str, *kinds: str) -> list[Rule]:
        return [r for kind in kinds for r in rules if (r.table, r.kind) == (table, kind)]

    judged = {}
    for table, df in marts.items():
        broken = F.coalesce(*(F.when(row_condition(r), r.kind) for r in of(
            table, "not_null", "accepted_values", "range", "no_self_loop")))
        df = df.select(*MART_COLUMNS[table], broken.alias("outcome"))
        for rule in of(table, "unique", "unique_combination"):
            order = [F.desc(c[1:]) if c.startswith("-") else F.asc_nulls_last(c)
                     for c in PREFERRED_ROWS.get(table, []) + MART_COLUMNS[table]]
            place = F.row_number().over(Window.partitionBy(F.col("outcome").isNull(), *rule.columns).orderBy(*order))
            df = df.withColumn("place", place).withColumn("outcome", F.when(
                F.col("outcome").isNull() & (F.col("place") > 1), "unique").otherwise(F.col("outcome"))).drop("place")
        judged[table] = materialize(df, f"{work}/{table}")

    def left(table: str) -> DataFrame:
        return judged[table].filter("outcome is null").drop("outcome")

    def rejected(table: str, column: str, keys: DataFrame, outcome: str, also=F.lit(True)) -> DataFrame:
        known = keys.select(F.col(keys.columns[0]).alias(column), F.lit(True).alias("known")).distinct()
        return judged[table].join(known, column, "left").withColumn("outcome", F.when(
            F.col("outcome").isNull() & F.col("known").isNull() & also, outcome).otherwise(F.col("outcome"))).select(
            *MART_COLUMNS[table], "outcome")

    judged["dim_skills"] = materialize(rejected(
        "dim_skills", "skill_id", left("dim_skill_synonyms").filter("is_preferred").select("skill_id"),
        "preferred_synonym", F.col("lifecycle_state").isin("published", "deprecated")), f"{work}/served_skills")
    for rule in (r for r in rules if r.kind == "relationship"):
        parent, key = rule.parent
        judged[rule.table] = rejected(rule.table, rule.columns[0], left(parent).select(key), "relationship")
    return judged


def release_valid_rows(inputs: Inputs, root: str) -> DataFrame:
    """Publish the rows that keep every rule under `root`, and quarantine the others with the rule they break.

    Returns table_name, outcome ('published' or the rule) and row_count. Quarantined rows lie under
    root/_quarantine, in a folder for each release.
    """
    root, run = root.rstrip("/"), uuid.uuid4().hex
    work = f"{root}/_staging/{run}"
    judged = judge_marts(staged_taxonomy(inputs, work).marts(), f"{work}/judged")
    counts = []
    for table, df in judged.items():
        judged[table] = df = materialize(df, f"{work}/outcomes/{table}")
        df.filter("outcome is not null").write.parquet(f"{root}/_quarantine/{run}/{table}")
        counts.append(df.groupBy(F.lit(table).alias("table_name"), F.coalesce("outcome", F.lit("published")).alias(
            "outcome")).agg(F.count(F.lit(1)).alias("row_count")))
    publish_marts({table: df.filter("outcome is null") for table, df in judged.items()}, root)
    return reduce(DataFrame.unionByName, counts)


def refresh_taxonomy(inputs: Inputs, old_marts: dict[str, DataFrame], old_snapshot: DataFrame,
                     new_snapshot: DataFrame) -> dict[str, DataFrame]:
    """The ten tables after the catalog moves from old_snapshot to new_snapshot.

    Only keys the catalog touches (skills, capabilities and links present in either
    snapshot) are merged again; every other row is carried over from old_marts.
    Curated and ontology inputs are unchanged, so the result equals a full rebuild.
    """
    new = Taxonomy(inputs, new_snapshot)
    old = Taxonomy(inputs, old_snapshot)
    skill_keys = reuse(old.catalog_skills.select("skill_id")
                       .unionByName(new.catalog_skills.select("skill_id")).distinct())
    cap_keys = reuse(old.catalog_capabilities.select("capability_id")
                     .unionByName(new.catalog_capabilities.select("capability_id")).distinct())
    link_keys = reuse(old.catalog_capability_skills.select("capability_id", "skill_id")
                      .unionByName(new.catalog_capability_skills.select("capability_id", "skill_id"))
                      .distinct())

    def only(df, keys, cols):
        return df.join(keys, cols, "left_semi")

    def keep(df, keys, cols):
        return df.join(keys, cols, "left_anti")

    skills_new = mg.merge_skills([only(f, skill_keys, ["skill_id"]) for f in
                                  (new.curated_skills, new.catalog_skills, new.ontology_skills)])
    dim_skills = keep(old_marts["dim_skills"], skill_keys, ["skill_id"]).unionByName(
        skills_new.select(*MART_COLUMNS["dim_skills"]))
    syn_new = mg.merge_synonyms([only(f, skill_keys, ["skill_id"]) for f in
                                 (new.curated_synonyms, new.catalog_synonyms, new.ontology_synonyms)])
    src_new = mg.merge_skill_sources([only(f, skill_keys, ["skill_id"]) for f in
                                      (new.curated_skill_sources, new.catalog_skill_sources,
                                       new.ontology_skill_sources)])
    caps_new = mg.merge_capabilities([only(f, cap_keys, ["capability_id"]) for f in
                                      (new.curated_capabilities, new.catalog_capabilities,
                                       new.ontology_capabilities)])
    links_new = mg.merge_capability_skills([only(f, link_keys, ["capability_id", "skill_id"])
                                            for f in (new.curated_capability_skills,
                                                      new.catalog_capability_skills,
                                                      new.ontology_capability_skills)])
    capsrc_new = mg.merge_capability_sources([only(f, cap_keys, ["capability_id"]) for f in
                                              (new.curated_capability_sources,
                                               new.catalog_capability_sources,
                                               new.ontology_capability_sources)])
    # Edges touching a catalog skill may gain or lose an end; recheck only those.
    from_keys = skill_keys.withColumnRenamed("skill_id", "from_skill_id")
    to_keys = skill_keys.withColumnRenamed("skill_id", "to_skill_id")
    untouched_edges = keep(keep(new.implies, from_keys, ["from_skill_id"]), to_keys, ["to_skill_id"])
    touched_edges = new.implies.join(untouched_edges.select("from_skill_id", "to_skill_id")
                                     .distinct(), ["from_skill_id", "to_skill_id"], "left_anti")
    edges_new = mg.prune_dangling_edges(touched_edges, dim_skills)
    old_edges = old_marts["bridge_skill_implies"]
    edges_kept = keep(keep(old_edges, from_keys, ["from_skill_id"]), to_keys, ["to_skill_id"])
    return {
        "dim_skills": dim_skills,
        "dim_skill_synonyms": keep(old_marts["dim_skill_synonyms"], skill_keys, ["skill_id"])
        .unionByName(syn_new.select(*MART_COLUMNS["dim_skill_synonyms"])),
        "dim_skill_redirects": old_marts["dim_skill_redirects"],
        "bridge_skill_implies": edges_kept.unionByName(
            edges_new.select(*MART_COLUMNS["bridge_skill_implies"])),
        "dim_capabilities": keep(old_marts["dim_capabilities"], cap_keys, ["capability_id"])
        .unionByName(caps_new.select(*MART_COLUMNS["dim_capabilities"])),
        "bridge_capability_skills": keep(old_marts["bridge_capability_skills"], link_keys,
                                         ["capability_id", "skill_id"])
        .unionByName(links_new.select(*MART_COLUMNS["bridge_capability_skills"])),
        "dim_skill_sources": keep(old_marts["dim_skill_sources"], skill_keys, ["skill_id"])
        .unionByName(src_new.select(*MART_COLUMNS["dim_skill_sources"])),
        "dim_capability_sources": keep(old_marts["dim_capability_sources"], cap_keys,
                                       ["capability_id"])
        .unionByName(capsrc_new.select(*MART_COLUMNS["dim_capability_sources"])),
        "tenant_skill_visibility": old_marts["tenant_skill_visibility"],
        "tenant_capability_visibility": old_marts["tenant_capability_visibility"],
    }
