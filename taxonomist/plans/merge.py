"""Cross-source merge by source priority: curated ('manual') first, then the
catalog ('lightcast'), then the ontology ('mind').

Winning rows are taken whole (a null description of the winner is not filled from
another source). Ties inside a rank are broken by the remaining columns, nulls last,
so the result never depends on input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonomist.operators.survivors import (
    asc_nulls_last, rank_of, survivors, true_first_nulls_last,
)

SOURCE_PRIORITY = ["manual", "lightcast", "mind"]
STATE_PRIORITY = ["published", "draft"]

SKILL_COLUMNS = ["skill_id", "name", "description", "skill_type", "lifecycle_state",
                 "created_at", "updated_at", "source"]
CAPABILITY_COLUMNS = ["capability_id", "name", "description", "group_name", "lifecycle_state",
                      "created_at", "updated_at", "source"]
SYNONYM_COLUMNS = ["skill_id", "synonym", "is_preferred", "source"]
SKILL_SOURCE_COLUMNS = ["skill_id", "source", "source_id", "source_uri", "imported_at"]
CAPABILITY_SOURCE_COLUMNS = ["capability_id", "source", "source_id", "imported_at"]
LINK_COLUMNS = ["capability_id", "skill_id", "weight", "source"]
EDGE_COLUMNS = ["from_skill_id", "to_skill_id", "strength", "source", "lifecycle_state",
                "created_at", "updated_at"]


def union_sources(frames: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Stack staged frames of several sources with the given columns."""
    it = iter(frames)
    out = next(it).select(*columns)
    for f in it:
        out = out.unionByName(f.select(*columns))
    return out


def _nulls_last(cols: Sequence[str]):
    return [part for c in cols for part in asc_nulls_last(c)]


def merge_skills(frames: Sequence[DataFrame]) -> DataFrame:
    """One row per skill_id, whole from the best-ranked source."""
    rows = union_sources(frames, SKILL_COLUMNS)
    return survivors(rows, ["skill_id"],
                     [rank_of("source", SOURCE_PRIORITY),
                      *_nulls_last(["name", "description", "skill_type", "lifecycle_state",
                                    "created_at", "updated_at", "source"])])


def merge_synonyms(frames: Sequence[DataFrame]) -> DataFrame:
    """One row per (skill_id, synonym): best-ranked source, preferred rows first."""
    rows = union_sources(frames, SYNONYM_COLUMNS)
    return survivors(rows, ["skill_id", "synonym"],
                     [rank_of("source", SOURCE_PRIORITY),
                      *true_first_nulls_last("is_preferred"), *_nulls_last(["source"])])


def merge_skill_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Earliest provenance row per (skill_id, source)."""
    rows = union_sources(frames, SKILL_SOURCE_COLUMNS)
    return survivors(rows, ["skill_id", "source"],
                     _nulls_last(["imported_at", "source_id", "source_uri"]))


def merge_capabilities(frames: Sequence[DataFrame]) -> DataFrame:
    """One row per capability_id: source rank, then published, draft, other states."""
    rows = union_sources(frames, CAPABILITY_COLUMNS)
    return survivors(rows, ["capability_id"],
                     [rank_of("source", SOURCE_PRIORITY), rank_of("lifecycle_state", STATE_PRIORITY),
                      *_nulls_last(["name", "group_name", "description", "created_at",
                                    "updated_at", "lifecycle_state", "source"])])


def merge_capability_skills(frames: Sequence[DataFrame]) -> DataFrame:
    """One link per pair: maximum weight and, independently, the smallest source name."""
    rows = union_sources(frames, LINK_COLUMNS)
    return rows.groupBy("capability_id", "skill_id").agg(
        F.max("weight").alias("weight"), F.min("source").alias("source"))


def merge_capability_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Earliest import per (capability_id, source, source_id); nulls group together."""
    rows = union_sources(frames, CAPABILITY_SOURCE_COLUMNS)
    return rows.groupBy("capability_id", "source", "source_id").agg(
        F.min("imported_at").alias("imported_at"))


def merge_implies(frames: Sequence[DataFrame]) -> DataFrame:
    """All implication edges together, not deduplicated."""
    return union_sources(frames, EDGE_COLUMNS)


def prune_dangling_edges(edges: DataFrame, skills: DataFrame) -> DataFrame:
    """Edges whose two ends are skill ids of `skills`, unchanged, repeats kept."""
    ids = skills.select("skill_id").filter(F.col("skill_id").isNotNull())
    kept = edges.join(ids.withColumnRenamed("skill_id", "from_skill_id"), "from_skill_id",
                      "left_semi")
    return kept.join(ids.withColumnRenamed("skill_id", "to_skill_id"), "to_skill_id",
                     "left_semi").select(*edges.columns)
