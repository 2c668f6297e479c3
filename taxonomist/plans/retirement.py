"""Moving references from retired skills to the skills that replace them.

A skill is retired if its redirects end at a skill of the merged taxonomy. Capability links, synonyms, implications
and tenant overrides that name it then name the replacement. What coincides by this becomes one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonomist.functions.text import fold
from taxonomist.operators.survivors import asc_nulls_last, rank_of, survivors
from taxonomist.plans import merge as mg
from taxonomist.plans.lookups import redirect_resolution

# Each kind of reference: its table, the column that names a skill and the column that says whose reference it is.
REFERENCES = {
    "capability_skills": ("capability_skills", "skill_id", "capability_id"),
    "synonyms": ("synonyms", "skill_id", "synonym"),
    "visibility": ("visibility", "entity_id", "tenant_id"),
    "implies_from": ("implies", "from_skill_id", "to_skill_id"),
    "implies_to": ("implies", "to_skill_id", "from_skill_id"),
}


def retired_skills(redirects: DataFrame, skills: DataFrame) -> DataFrame:
    """old_skill_id and new_skill_id of every redirected skill whose last target is one of `skills`."""
    live = skills.select(F.col("skill_id").alias("final_skill_id")).distinct()
    return redirect_resolution(redirects).join(live, "final_skill_id", "left_semi").select(
        F.col("from_skill_id").alias("old_skill_id"), F.col("final_skill_id").alias("new_skill_id"))


def moved_references(tables: dict[str, DataFrame], retired: DataFrame) -> DataFrame:
    """Every distinct reference to a retired skill, its new skill, and whether it collides with another one there.

    tables: capability_skills, synonyms, visibility and implies. A reference collides if the same owner also refers
    to the new skill itself or to another skill that it replaces. Null owners count as one owner.
    """
    refs = []
    for kind, (table, skill, owner) in REFERENCES.items():
        df = tables[table].filter("entity_kind = 'skill'") if table == "visibility" else tables[table]
        refs.append(df.select(F.lit(kind).alias("table_name"), F.col(owner).alias("owner_id"),
                              F.col(skill).alias("old_skill_id")))
    stays = retired.select(F.col("new_skill_id").alias("old_skill_id"), "new_skill_id").distinct()
    found = reduce(DataFrame.unionByName, refs).join(retired.unionByName(stays), "old_skill_id").distinct()
    at_target = found.groupBy("table_name", "owner_id", "new_skill_id").agg(F.count(F.lit(1)).alias("n"))
    return found.filter("old_skill_id != new_skill_id").alias("f").join(at_target.alias("t"), matching(
        "f", "t", ["table_name", "owner_id", "new_skill_id"])).select(
        "f.table_name", "f.owner_id", "f.old_skill_id", "f.new_skill_id", (F.col("t.n") > 1).alias("collides"))


def matching(left: str, right: str, keys: Sequence[str]) -> Column:
    """Equal keys of two aliased tables, nulls being equal."""
    return reduce(Column.__and__, (F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys))


def moved(df: DataFrame, column: str, retired: DataFrame) -> DataFrame:
    """`df` with the new skill in `column`, and `moved` true where that changed a row, now or in an earlier call."""
    renamed = df.join(retired.withColumnRenamed("old_skill_id", column), column, "left")
    before = F.col("moved") if "moved" in df.columns else F.lit(False)
    return renamed.withColumn(column, F.coalesce("new_skill_id", column)).withColumn(
        "moved", before | F.col("new_skill_id").isNotNull()).drop("new_skill_id")


def one_row_where_moved(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row by `order` of each key that a moved row has; rows of all other keys as they are, repeats too."""
    touched = df.filter("moved").select(*key).distinct().alias("k")
    columns, rows = [c for c in df.columns if c != "moved"], df.alias("d")
    kept = rows.join(touched, matching("d", "k", key), "left_anti").select(*columns)
    best = survivors(rows.join(touched, matching("d", "k", key), "left_semi").select(*columns), key, order)
    return kept.unionByName(best)


def migrated_tables(tables: dict[str, DataFrame], retired: DataFrame) -> dict[str, DataFrame]:
    """The four tables with no reference to a retired skill.

    * capability_skills: of links that coincide, the greatest weight stays, as in the merge of sources.
    * synonyms: a moved synonym stays preferred only if the new skill has no preferred one of its own.
    * implies: of edges that coincide, a published one and then the strongest stays; edges from a skill to itself go.
    * visibility: of overrides that coincide, the latest stays, and of equally late ones the hidden one.
    """
    synonyms = moved(tables["synonyms"], "skill_id", retired)
    named = synonyms.filter("is_preferred and not moved").select("skill_id", F.lit(True).alias("named")).distinct()
    synonyms = synonyms.join(named, "skill_id", "left").withColumn(
        "is_preferred", F.col("is_preferred") & ~(F.col("moved") & F.col("named").isNotNull()))

    edges = moved(moved(tables["implies"], "from_skill_id", retired), "to_skill_id", retired)
    edges = edges.filter("not coalesce(from_skill_id = to_skill_id, false)").select(*mg.EDGE_COLUMNS, "moved")

    visibility = tables["visibility"]
    of_skills = moved(visibility.filter("entity_kind = 'skill'"), "entity_id", retired).select(
        *visibility.columns, "moved")
    latest = [F.col("updated_at").isNull(), -F.unix_micros("updated_at"),
              ~F.col("visibility_state").eqNullSafe("hidden"), *asc_nulls_last("visibility_state"),
              *asc_nulls_last("updated_by")]
    return {
        "capability_skills": mg.merge_capability_skills([moved(tables["capability_skills"], "skill_id", retired)]),
        "synonyms": mg.merge_synonyms([synonyms]),
        "implies": one_row_where_moved(edges, ["from_skill_id", "to_skill_id"], [
            rank_of("lifecycle_state", mg.STATE_PRIORITY), F.col("strength").isNull(), -F.col("strength"),
            rank_of("source", mg.SOURCE_PRIORITY),
            *(part for c in mg.EDGE_COLUMNS[3:] for part in asc_nulls_last(c))]),
        "visibility": one_row_where_moved(of_skills, ["tenant_id", "entity_id"], latest).unionByName(
            visibility.filter("not entity_kind <=> 'skill'")),
    }


def proposed_redirects(skills: DataFrame, issued: DataFrame, redirects: DataFrame) -> DataFrame:
    """Redirects for skills that share a published skill's name, and for ids that `skills` no longer has.

    skills: the merged skills. issued: skill_id and name of every catalog skill that there ever was. Names are equal
    regardless of case and of spaces at the ends. The smallest published id of a name is the target. Ids that
    `redirects` already redirects are neither sources nor targets, so no proposal starts or extends a chain.
    """
    live = skills.select("skill_id", "name", "lifecycle_state", F.lit(False).alias("dropped"))
    dropped = issued.select("skill_id", "name", F.lit(None).cast("string").alias("lifecycle_state"),
                            F.lit(True).alias("dropped")).join(skills.select("skill_id"), "skill_id", "left_anti")
    done = redirects.select(F.col("from_skill_id").alias("skill_id")).distinct()
    candidates = (live.unionByName(dropped).withColumn("folded", fold("name"))
                  .filter("skill_id is not null and folded != ''").join(done, "skill_id", "left_anti"))
    targets = candidates.filter("lifecycle_state = 'published'").groupBy("folded").agg(
        F.min("skill_id").alias("to_skill_id"))
    return candidates.join(targets, "folded").filter("skill_id != to_skill_id").select(
        F.col("skill_id").alias("from_skill_id"), "to_skill_id", "dropped")
