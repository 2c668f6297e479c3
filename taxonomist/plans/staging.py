"""Staging: each source reshaped into the common taxonomy shapes.

Curated tables are normalised (ids, enums and source names folded; text trimmed);
the current catalog snapshot and the ontology documents are turned into skills,
synonyms, provenance, implication edges, capabilities and capability links. Every
staged row carries its source name: 'manual', 'lightcast' or 'mind'.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonomist.functions.jsonfields import parse_document, string_items
from taxonomist.functions.text import fold, slug_sql, trim_spaces
from taxonomist.operators.survivors import asc_nulls_last, survivors

CURATED_SOURCE = "manual"
CATALOG_SOURCE = "lightcast"
ONTOLOGY_SOURCE = "mind"

# Provenance URI stamped on every ontology skill.
ONTOLOGY_SOURCE_URI = "urn:taxonomy:ontology:skills"
# Group name of capabilities made from ontology technical domains.
DOMAIN_GROUP = "MIND Technical Domains"

# Ontology list fields linking a skill to a capability, with the link weight; all
# but technicalDomains must name a known concept document.
DOMAIN_WEIGHT = "0.50"
CONCEPT_LINK_WEIGHTS = [
    ("solvesApplicationTasks", "1.00"),
    ("associatedToApplicationDomains", "0.80"),
    ("architecturalPatterns", "0.70"),
    ("implementsPatterns", "0.70"),
    ("conceptualAspects", "0.60"),
    ("impliesKnowingConcepts", "0.40"),
]
# Ontology list fields naming implied skills, with the edge strength.
IMPLIES_STRENGTHS = [("impliesKnowingSkills", "0.90"), ("supportedProgrammingLanguages", "0.95")]

DEC32 = "decimal(3,2)"


# ---------------------------------------------------------------------------
# Curated tables
# ---------------------------------------------------------------------------

def normalize(df: DataFrame, columns: Sequence[tuple[str, str]],
              rename: dict[str, str] | None = None,
              stamp: dict[str, str] | None = None) -> DataFrame:
    """One select: each (column, rule) with rule 'fold', 'trim' or 'keep'.

    `rename` maps input to output names; `stamp` adds constant string columns.
    Row count is unchanged.
    """
    rename = rename or {}
    rules = {"fold": fold, "trim": trim_spaces, "keep": F.col}
    cols: list[Column] = [rules[rule](c).alias(rename.get(c, c)) for c, rule in columns]
    cols += [F.lit(v).alias(k) for k, v in (stamp or {}).items()]
    return df.select(*cols)


def curated_skills(raw: DataFrame) -> DataFrame:
    return normalize(raw, [("skill_id", "fold"), ("name", "trim"), ("description", "trim"),
                           ("skill_type", "fold"), ("lifecycle_state", "fold"),
                           ("created_at", "keep"), ("updated_at", "keep")],
                     stamp={"source": CURATED_SOURCE})


def curated_synonyms(raw: DataFrame) -> DataFrame:
    return normalize(raw, [("skill_id", "fold"), ("synonym", "fold"),
                           ("is_preferred", "keep"), ("source", "fold")])


def curated_redirects(raw: DataFrame) -> DataFrame:
    return normalize(raw, [("from_skill_id", "fold"), ("to_skill_id", "fold"),
                           ("reason", "fold"), ("created_at", "keep")])


def curated_implies(raw: DataFrame) -> DataFrame:
    return normalize(raw, [("from_skill_id", "fold"), ("to_skill_id", "fold"),
                           ("strength", "keep"), ("source", "fold"),
                           ("lifecycle_state", "fold"), ("created_at", "keep"),
                           ("updated_at", "keep")])


def curated_capabilities(raw: DataFrame) -> DataFrame:
    return normalize(raw, [("capability_id", "fold"), ("name", "trim"),
                           ("description", "trim"), ("group_name", "trim"),
                           ("lifecycle_state", "fold"), ("created_at", "keep"),
                           ("updated_at", "keep")],
                     stamp={"source": CURATED_SOURCE})


def curated_capability_skills(raw: DataFrame) -> DataFrame:
    return normalize(raw, [("capability_id", "fold"), ("skill_id", "fold"),
                           ("weight", "keep"), ("source", "fold")])


def curated_skill_sources(raw_sources: DataFrame) -> DataFrame:
    rows = raw_sources.filter(F.col("entity_kind") == "skill")
    return normalize(rows, [("entity_id", "fold"), ("source", "fold"), ("source_id", "trim"),
                            ("source_uri", "trim"), ("imported_at", "keep")],
                     rename={"entity_id": "skill_id"})


def curated_capability_sources(raw_sources: DataFrame) -> DataFrame:
    rows = raw_sources.filter(F.col("entity_kind") == "capability")
    return normalize(rows, [("entity_id", "fold"), ("source", "fold"), ("source_id", "trim"),
                            ("imported_at", "keep")],
                     rename={"entity_id": "capability_id"})


def curated_visibility(raw_visibility: DataFrame) -> DataFrame:
    """Tenant overrides of both kinds, normalised, entity_kind kept."""
    return normalize(raw_visibility, [("tenant_id", "fold"), ("entity_kind", "keep"),
                                      ("entity_id", "fold"), ("visibility_state", "fold"),
                                      ("updated_at", "keep"), ("updated_by", "trim")])


def curated_skill_visibility(raw_visibility: DataFrame) -> DataFrame:
    rows = raw_visibility.filter(F.col("entity_kind") == "skill")
    return normalize(rows, [("tenant_id", "fold"), ("entity_id", "fold"),
                            ("visibility_state", "fold"), ("updated_at", "keep"),
                            ("updated_by", "trim")],
                     rename={"entity_id": "skill_id"})


def curated_capability_visibility(raw_visibility: DataFrame) -> DataFrame:
    rows = raw_visibility.filter(F.col("entity_kind") == "capability")
    return normalize(rows, [("tenant_id", "fold"), ("entity_id", "fold"),
                            ("visibility_state", "fold"), ("updated_at", "keep"),
                            ("updated_by", "trim")],
                     rename={"entity_id": "capability_id"})


# ---------------------------------------------------------------------------
# Current catalog snapshot
# ---------------------------------------------------------------------------

def catalog_skills(snapshot: DataFrame, lifecycle_state: str = "published") -> DataFrame:
    """Skills of the snapshot: 'soft' when the type is exactly 'Common Skill', else 'hard'."""
    return snapshot.select(
        "skill_id", "name", "description",
        F.when(F.col("type_name") == "Common Skill", F.lit("soft")).otherwise(F.lit("hard"))
        .alias("skill_type"),
        F.lit(lifecycle_state).alias("lifecycle_state"),
        F.col("imported_at").alias("created_at"), F.col("imported_at").alias("updated_at"),
        F.lit(CATALOG_SOURCE).alias("source"))


def catalog_synonyms(snapshot: DataFrame) -> DataFrame:
    """The folded name as the one preferred synonym of each skill."""
    return snapshot.select("skill_id", fold("name").alias("synonym"),
                           F.lit(True).alias("is_preferred"), F.lit(CATALOG_SOURCE).alias("source"))


def catalog_skill_sources(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("skill_id", F.lit(CATALOG_SOURCE).alias("source"),
                           "source_id", F.col("info_url").alias("source_uri"), "imported_at")


def catalog_capabilities(snapshot: DataFrame) -> DataFrame:
    """One published capability per (subcategory id, its name, category name)."""
    return (snapshot.filter(F.col("subcategory_id").isNotNull())
            .groupBy("subcategory_id", "subcategory_name", "category_name")
            .agg(F.min("imported_at").alias("created_at"), F.max("imported_at").alias("updated_at"))
            .select(slug_sql("subcategory_name").alias("capability_id"), "subcategory_id",
                    F.col("subcategory_name").alias("name"),
                    F.lit(None).cast("string").alias("description"),
                    F.col("category_name").alias("group_name"),
                    F.lit("published").alias("lifecycle_state"), "created_at", "updated_at",
                    F.lit(CATALOG_SOURCE).alias("source")))


def catalog_capability_skills(snapshot: DataFrame) -> DataFrame:
    return (snapshot.filter(F.col("subcategory_id").isNotNull())
            .select(slug_sql("subcategory_name").alias("capability_id"), "skill_id",
                    F.lit("1.00").cast(DEC32).alias("weight"),
                    F.lit(CATALOG_SOURCE).alias("source")))


def catalog_capability_sources(snapshot: DataFrame) -> DataFrame:
    return (snapshot.filter(F.col("subcategory_id").isNotNull())
            .groupBy(slug_sql("subcategory_name").alias("capability_id"), "subcategory_id")
            .agg(F.min("imported_at").alias("imported_at"))
            .select("capability_id", F.lit(CATALOG_SOURCE).alias("source"),
                    F.col("subcategory_id").cast("string").alias("source_id"), "imported_at"))


# ---------------------------------------------------------------------------
# Ontology documents
# ---------------------------------------------------------------------------

def _named_docs(skill_docs: DataFrame) -> DataFrame:
    return (skill_docs.filter(F.col("name").isNotNull())
            .withColumn("doc", parse_document("payload"))
            .withColumn("skill_id", slug_sql("name")))


def ontology_skills(skill_docs: DataFrame) -> DataFrame:
    """One hard, published skill per name slug; the smallest name wins."""
    docs = _named_docs(skill_docs).select(
        "skill_id", "name", F.lit(None).cast("string").alias("description"),
        F.lit("hard").alias("skill_type"), F.lit("published").alias("lifecycle_state"),
        F.col("imported_at").alias("created_at"), F.col("imported_at").alias("updated_at"),
        F.lit(ONTOLOGY_SOURCE).alias("source"))
    return survivors(docs, ["skill_id"], [F.col("name"), *asc_nulls_last("created_at")])


def ontology_skill_sources(skill_docs: DataFrame) -> DataFrame:
    """Provenance per skill slug: the smallest name as source id, a constant URI."""
    docs = _named_docs(skill_docs).select(
        "skill_id", F.lit(ONTOLOGY_SOURCE).alias("source"), F.col("name").alias("source_id"),
        F.lit(ONTOLOGY_SOURCE_URI).alias("source_uri"), "imported_at")
    return survivors(docs, ["skill_id"], [F.col("source_id"), *asc_nulls_last("imported_at")])


def ontology_synonyms(skill_docs: DataFrame) -> DataFrame:
    """Synonyms per skill slug; the folded name is always present and preferred.

    Items are lowercased but not trimmed; null and empty items are dropped. A
    synonym is preferred when it equals the folded name of any document of the slug.
    """
    docs = _named_docs(skill_docs)
    canonical = fold("name")
    items = F.filter(F.transform(string_items("doc", "synonyms"), lambda x: F.lower(x)),
                     lambda x: x != F.lit(""))
    cands = F.concat(
        F.array(F.struct(canonical.alias("synonym"), F.lit(True).alias("canon"))),
        F.transform(F.coalesce(items, F.array().cast("array<string>")),
                    lambda x: F.struct(x.alias("synonym"), F.lit(False).alias("canon"))))
    return (docs.select("skill_id", F.inline(cands))
            .groupBy("skill_id", "synonym").agg(F.bool_or("canon").alias("is_preferred"))
            .withColumn("source", F.lit(ONTOLOGY_SOURCE)))


def _tagged_items(fields: Sequence[tuple[str, str]], check: bool) -> Column:
    """Items of several list fields as structs (item, weight, check), one array."""
    def tag(weight: str):
        return lambda x: F.struct(x.alias("item"), F.lit(weight).cast(DEC32).alias("weight"),
                                  F.lit(check).alias("check"))

    parts = [F.transform(F.coalesce(string_items("doc", f), F.array().cast("array<string>")),
                         tag(w))
             for f, w in fields]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def ontology_implies(skill_docs: DataFrame) -> DataFrame:
    """Published edges to implied skills (0.90) and supported languages (0.95)."""
    docs = _named_docs(skill_docs)
    edges = (docs.select(F.col("skill_id").alias("from_skill_id"), "imported_at",
                         F.inline(_tagged_items(IMPLIES_STRENGTHS, False)))
             .withColumn("to_skill_id", slug_sql("item"))
             .filter(F.col("from_skill_id") != F.col("to_skill_id")))
    return (edges.groupBy("from_skill_id", "to_skill_id")
            .agg(F.max("weight").alias("strength"), F.min("imported_at").alias("created_at"))
            .select("from_skill_id", "to_skill_id", "strength",
                    F.lit(ONTOLOGY_SOURCE).alias("source"),
                    F.lit("published").alias("lifecycle_state"), "created_at",
                    F.col("created_at").alias("updated_at")))


def ontology_domains(skill_docs: DataFrame) -> DataFrame:
    """Distinct non-empty technical domains with the earliest import naming them."""
    docs = skill_docs.withColumn("doc", parse_document("payload"))
    return (docs.select("imported_at", F.explode(string_items("doc", "technicalDomains"))
                        .alias("domain"))
            .filter(F.col("domain") != "")
            .groupBy("domain").agg(F.min("imported_at").alias("imported_at")))


def ontology_concepts(concept_docs: DataFrame) -> DataFrame:
    """Concept documents: name, group (category items joined by ' | ', '' if none), imported_at."""
    docs = concept_docs.filter(F.col("name").isNotNull()).withColumn("doc", parse_document("payload"))
    return docs.select("name", F.coalesce(F.array_join(string_items("doc", "category"), " | "),
                                          F.lit("")).alias("group_name"), "imported_at")


def ontology_capabilities(skill_docs: DataFrame, concept_docs: DataFrame) -> DataFrame:
    """Domains as published capabilities, concepts as drafts; published wins a slug clash."""
    domains = ontology_domains(skill_docs).select(
        F.col("domain").alias("name"), F.lit(DOMAIN_GROUP).alias("group_name"),
        F.lit("published").alias("lifecycle_state"), "imported_at")
    concepts = ontology_concepts(concept_docs).select(
        "name", "group_name", F.lit("draft").alias("lifecycle_state"), "imported_at")
    caps = domains.unionByName(concepts).select(
        slug_sql("name").alias("capability_id"), "name",
        F.lit(None).cast("string").alias("description"), "group_name", "lifecycle_state",
        F.col("imported_at").alias("created_at"), F.col("imported_at").alias("updated_at"),
        F.lit(ONTOLOGY_SOURCE).alias("source"))
    state_rank = F.when(F.col("lifecycle_state") == "published", 1).otherwise(2)
    return survivors(caps, ["capability_id"],
                     [state_rank, F.col("name"), *asc_nulls_last("group_name"),
                      *asc_nulls_last("created_at")])


def ontology_capability_skills(skill_docs: DataFrame, concept_docs: DataFrame) -> DataFrame:
    """Weighted links from skills to domain (0.50) and known-concept capabilities."""
    docs = _named_docs(skill_docs)
    tagged = F.concat(_tagged_items([("technicalDomains", DOMAIN_WEIGHT)], False),
                      _tagged_items(CONCEPT_LINK_WEIGHTS, True))
    links = (docs.select("skill_id", F.inline(tagged))
             .filter(F.col("item").isNotNull() & (F.col("item") != "")))
    concept_names = concept_docs.filter(F.col("name").isNotNull()).select(
        F.col("name").alias("item")).distinct()
    checked = links.filter("check").join(concept_names, "item", "left_semi")
    unchecked = links.filter(~F.col("check"))
    return (unchecked.unionByName(checked)
            .groupBy(slug_sql("item").alias("capability_id"), "skill_id")
            .agg(F.max("weight").alias("weight"))
            .withColumn("source", F.lit(ONTOLOGY_SOURCE)))


def ontology_capability_sources(skill_docs: DataFrame, concept_docs: DataFrame) -> DataFrame:
    """Provenance of ontology capabilities; the smallest source id wins per slug."""
    domains = ontology_domains(skill_docs).select(F.col("domain").alias("source_id"), "imported_at")
    concepts = ontology_concepts(concept_docs).select(F.col("name").alias("source_id"),
                                                      "imported_at")
    cands = domains.unionByName(concepts).select(
        slug_sql("source_id").alias("capability_id"), F.lit(ONTOLOGY_SOURCE).alias("source"),
        "source_id", "imported_at")
    return survivors(cands, ["capability_id"], [F.col("source_id"), *asc_nulls_last("imported_at")])


# ---------------------------------------------------------------------------
# Further sources
# ---------------------------------------------------------------------------

@dataclass
class FurtherSource:
    """Staged tables of a source beside the three built-in ones; in merges it ranks after them."""
    skills: DataFrame
    synonyms: DataFrame
    skill_sources: DataFrame


def further_source(records: DataFrame, source: str) -> FurtherSource:
    """Stage name, source_id, source_uri and imported_at of a new source as hard, published skills.

    There is one skill per slug of the name, with the smallest name; its folded name is the preferred synonym.
    Records without a name are left out.
    """
    named = records.filter("name is not null").select(
        slug_sql("name").alias("skill_id"), "name", "source_id", "source_uri", "imported_at")
    rows = survivors(named, ["skill_id"], [
        F.col("name"), *asc_nulls_last("imported_at"), *asc_nulls_last("source_id"), *asc_nulls_last("source_uri")])
    label = F.lit(source).alias("source")
    return FurtherSource(
        skills=rows.select(
            "skill_id", "name", F.lit(None).cast("string").alias("description"), F.lit("hard").alias("skill_type"),
            F.lit("published").alias("lifecycle_state"), F.col("imported_at").alias("created_at"),
            F.col("imported_at").alias("updated_at"), label),
        synonyms=rows.select("skill_id", fold("name").alias("synonym"), F.lit(True).alias("is_preferred"), label),
        skill_sources=rows.select("skill_id", label, "source_id", "source_uri", "imported_at"))
