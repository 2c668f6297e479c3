"""Comparing releases and sources: what a release changes, what a merge hides, what a capability covers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonomist.schemas import MART_COLUMNS

# Keys of the published tables that a catalog version can change.
RELEASE_KEYS = {
    "dim_skills": ["skill_id"],
    "dim_skill_synonyms": ["skill_id", "synonym"],
    "dim_skill_sources": ["skill_id", "source"],
    "dim_capabilities": ["capability_id"],
    "bridge_capability_skills": ["capability_id", "skill_id"],
    "dim_capability_sources": ["capability_id", "source", "source_id"],
    "bridge_skill_implies": ["from_skill_id", "to_skill_id", "source"],
}
# An edge can be there several times, so it is only added or removed.
KEY_ONLY = {"bridge_skill_implies"}
TIMES = {"created_at", "updated_at", "imported_at"}

COMPARED_FIELDS = ["name", "description", "skill_type", "lifecycle_state"]


def tagged_rows(tables: dict[str, DataFrame], release: str) -> DataFrame:
    """All tables in one: table_name, key_1 to key_3, digest of the other columns but times, release."""
    parts = []
    for table, keys in RELEASE_KEYS.items():
        others = [c for c in MART_COLUMNS[table] if c not in keys and c not in TIMES and table not in KEY_ONLY]
        cells = [x for c in others for x in (F.col(c).isNull(), F.col(c).cast("string"))]
        padded = [F.col(k) for k in keys] + [F.lit(None).cast("string")] * (3 - len(keys))
        parts.append(tables[table].select(
            F.lit(table).alias("table_name"), *(k.alias(f"key_{i}") for i, k in enumerate(padded, 1)),
            F.xxhash64(F.lit(0), *cells).alias("digest"), F.lit(release).alias("release")))
    return reduce(DataFrame.unionByName, parts)


def release_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Every key that is added, removed or changed from one release to the next, by one aggregation of all tables.

    Times are not compared; nulls are equal, in keys too.
    """
    rows = tagged_rows(old, "old").unionByName(tagged_rows(new, "new"))
    before, after = (F.min(F.when(F.col("release") == r, F.col("digest"))) for r in ("old", "new"))
    found = rows.groupBy("table_name", "key_1", "key_2", "key_3").agg(before.alias("before"), after.alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(
        F.col("before") != F.col("after"), "changed")
    return found.select("table_name", "key_1", "key_2", "key_3", change.alias("change_type")).filter(
        "change_type is not null")


def overruled_values(merged: DataFrame, staged: Sequence[DataFrame]) -> DataFrame:
    """Values that other sources give for a skill and that the merged row hides, each with the winning value.

    merged: the merged skills with their source. staged: the skills of each source.
    """
    fields = ["skill_id", "source", *COMPARED_FIELDS]
    rows = reduce(DataFrame.unionByName, (df.select(*fields) for df in staged))
    won = merged.select("skill_id", F.struct("source", *COMPARED_FIELDS).alias("won"))
    values = F.inline(F.array(*(F.struct(
        F.lit(c).alias("field"), F.col("source"), F.col(c).alias("value"), F.col("won.source").alias("winning_source"),
        F.col(f"won.{c}").alias("winning_value")) for c in COMPARED_FIELDS)))
    return rows.join(won, "skill_id").filter(F.col("source") != F.col("won.source")).select("skill_id", values).filter(
        "value is not null and not value <=> winning_value").distinct()


def capability_coverage(capabilities: DataFrame, links: DataFrame, skills: DataFrame) -> DataFrame:
    """Per capability: its links, those to published skills, their share (null without links) and the summed weight."""
    published = skills.filter("lifecycle_state = 'published'").select("skill_id", F.lit(1).alias("live"))
    totals = links.join(published, "skill_id", "left").groupBy("capability_id").agg(
        F.count(F.lit(1)).alias("linked"), F.count("live").alias("live"), F.sum("weight").alias("weight"))
    count = F.coalesce("linked", F.lit(0))
    return capabilities.select("capability_id", "name").join(totals, "capability_id", "left").select(
        "capability_id", "name", count.alias("linked_skills"), F.coalesce("live", F.lit(0)).alias("published_skills"),
        (F.col("live") / F.col("linked")).alias("published_share"),
        F.coalesce("weight", F.lit(0)).cast("decimal(13,2)").alias("total_weight"))
