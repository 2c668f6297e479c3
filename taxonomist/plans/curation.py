"""Curation reports over merged capabilities and capability-skill links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonomist.operators.graph import connected_components
from taxonomist.operators.minhash import estimated_pairs
from taxonomist.operators.overlap import milli_to_decimal, similar_pairs
from taxonomist.session import reuse

DEDUP_THRESHOLD_MILLI = 300


def _hundredths_avg(total, n):
    """round_half_up(total / n) for integers, half away from zero."""
    mag = F.expr(f"(2 * abs({total}) + {n}) div (2 * {n})")
    return F.when(F.expr(f"{total} < 0"), -mag).otherwise(mag)


def publish_candidates(caps: DataFrame, links: DataFrame) -> DataFrame:
    """Draft capabilities with at least one linked skill, with link weight statistics.

    avg_weight is the mean of non-null weights rounded half up to two places,
    computed exactly in hundredths. Most linked skills first, then capability_id.
    """
    stats = (links.groupBy("capability_id")
             .agg(F.count(F.lit(1)).alias("skill_count"),
                  F.sum((F.col("weight") * 100).cast("long")).alias("_total"),
                  F.count("weight").alias("_n"),
                  F.min("weight").alias("min_weight"), F.max("weight").alias("max_weight")))
    avg = F.when(F.col("_n") > 0, (_hundredths_avg("_total", "_n").cast("decimal(20,0)")
                                   / F.lit(100)).cast("decimal(5,2)"))
    return (caps.filter(F.col("lifecycle_state") == "draft")
            .join(stats, "capability_id")
            .select("capability_id", "name", "group_name", "lifecycle_state", "skill_count",
                    avg.alias("avg_weight"), "min_weight", "max_weight")
            .orderBy(F.col("skill_count").desc(), F.col("capability_id").asc()))


def depublish_candidates(caps: DataFrame, links: DataFrame, provenance: DataFrame) -> DataFrame:
    """Capabilities in any state with no linked skill, one row per provenance row
    (null source when there is none); sorted by lifecycle_state, then name."""
    linked = links.select("capability_id").filter(F.col("capability_id").isNotNull())
    unlinked = caps.drop("source").join(linked, "capability_id", "left_anti")
    prov = provenance.select("capability_id", "source").filter(F.col("capability_id").isNotNull())
    return (unlinked.join(prov, "capability_id", "left")
            .select("capability_id", "name", "group_name", "lifecycle_state", "source")
            .orderBy(F.col("lifecycle_state").asc_nulls_last(), F.col("name").asc_nulls_last()))


def capability_members(caps: DataFrame, links: DataFrame) -> DataFrame:
    """Links of known capabilities as (set_id, element)."""
    known = caps.select("capability_id").filter(F.col("capability_id").isNotNull())
    return (links.join(known, "capability_id", "left_semi")
            .select(F.col("capability_id").alias("set_id"), F.col("skill_id").alias("element")))


def dedup_candidates(caps: DataFrame, links: DataFrame,
                     threshold_milli: int = DEDUP_THRESHOLD_MILLI) -> DataFrame:
    """Pairs a < b of capabilities whose linked skill sets have
    round_half_up(Jaccard, 3) >= threshold; by similarity, then shared count, descending."""
    pairs = similar_pairs(reuse(capability_members(caps, links)), threshold_milli)
    info = caps.select("capability_id", "name", "lifecycle_state")
    a = info.select(F.col("capability_id").alias("set_a"), F.col("name").alias("cap_a_name"),
                    F.col("lifecycle_state").alias("cap_a_state"))
    b = info.select(F.col("capability_id").alias("set_b"), F.col("name").alias("cap_b_name"),
                    F.col("lifecycle_state").alias("cap_b_state"))
    return (pairs.join(a, "set_a").join(b, "set_b")
            .select(F.col("set_a").alias("cap_a_id"), "cap_a_name",
                    F.col("n_a").alias("cap_a_skills"), "cap_a_state",
                    F.col("set_b").alias("cap_b_id"), "cap_b_name",
                    F.col("n_b").alias("cap_b_skills"), "cap_b_state",
                    F.col("shared").alias("shared_skills"),
                    milli_to_decimal(F.col("jaccard_milli")).alias("jaccard_similarity"))
            .orderBy(F.col("jaccard_similarity").desc(), F.col("shared_skills").desc(),
                     "cap_a_id", "cap_b_id"))


def approx_dedup_candidates(caps: DataFrame, links: DataFrame, floor_milli: int = 200) -> DataFrame:
    """Candidate duplicate pairs by MinHash-estimated Jaccard (LSH banding)."""
    pairs = estimated_pairs(reuse(capability_members(caps, links)), floor_milli)
    return pairs.select(F.col("set_a").alias("cap_a_id"), F.col("set_b").alias("cap_b_id"),
                        "est_jaccard", F.col("shared").alias("shared_skills"))


def duplicate_clusters(pairs: DataFrame) -> DataFrame:
    """Connected components of duplicate-candidate pairs: capability_id, cluster_id
    (smallest id of the component), cluster_size."""
    comp = connected_components(reuse(pairs.select(F.col("cap_a_id").alias("a"),
                                                   F.col("cap_b_id").alias("b"))))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("capability_id"), F.col("component").alias("cluster_id"),
        "cluster_size")
