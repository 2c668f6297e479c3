"""Stable skill ids that survive renames and are never issued twice.

A source id that is already mapped keeps its skill id. A new one, taken in load
order, gets the first of s, s-2, s-3, ... (s = loader slug of its name) that no
source id holds yet. Names 'a', 'a', 'a 2' give a, a-2, a-2-2; names 'a 2', 'a', 'a'
give a-2, a, a-3.

Records of one slug take its candidates in load order, each the next one that is still free. So a record's
number follows from its rank within the slug and from the candidates that the slug has to pass over:

* ids issued before;
* ids that are also the name of other records, as `a-2` is for `a 2`, if the first of those is loaded before
  the record whose turn it would be;
* its own name, if a shorter slug took it.

The last point leads from shorter slugs to longer ones, so the slugs are settled in rounds by their number of
numeric suffixes. A round handles only the names in question, never the records. Ranks are counted in blocks of
positions, so that a name that a third of all records share spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructType

from taxonomist.functions.text import slug_loader
from taxonomist.session import reuse

# Positions per block of a running sum.
RANK_BLOCK = 65536

# The number at the end of a candidate id such as s-2, and all such numbers.
SUFFIX = "-([2-9]|[1-9][0-9]{1,17})$"
SUFFIXES = "((?:-(?:[2-9]|[1-9][0-9]{1,17}))*)$"

ISSUED = -1  # stands for the rank that an issued id was taken at: before all records


def _candidate(slug, k):
    return F.when(k == 1, slug).otherwise(F.concat(slug, F.lit("-"), k.cast("string")))


def running_sum(rows: DataFrame, key: str, order: Sequence[str], value: str, name: str,
                ties: Sequence[str] = ()) -> DataFrame:
    """Add the sum of `value` over a row and all earlier rows of the same key.

    The last column of `order` is an integer; `ties` orders rows that are equal in `order`. Each block of RANK_BLOCK
    integers is summed by itself and then raised by what lies before it.
    """
    block = [*order[:-1], "_block"]
    rows = rows.withColumn("_block", F.floor(F.col(order[-1]) / RANK_BLOCK))
    before = Window.partitionBy(key).orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(key, *block).agg(F.sum(value).alias("_sum")).select(
        key, *block, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(key, *block).orderBy(*order, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(blocks, [key, *block]).withColumn(name, F.col("_before") + F.sum(value).over(within)).drop(
        "_block", "_before")


def numbered(name: str) -> list[Column]:
    """The slug that has this name among its candidates, and the candidate's number."""
    return [F.regexp_replace(name, SUFFIX, "").alias("slug"),
            F.nullif(F.regexp_extract(name, SUFFIX, 1), F.lit("")).cast("long").alias("number")]


def issued_numbers(issued: DataFrame, slugs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """slug and `used`, how many candidates are issued from the first one on without a gap; slug and number of others."""
    numbers = reuse(issued.select(F.col("skill_id").alias("slug"), F.lit(1).cast("long").alias("number")).unionByName(
        issued.select(*numbered("skill_id")).filter("number is not null")).join(slugs, "slug", "left_semi"))
    block = F.floor((F.col("number") - 1) / RANK_BLOCK)
    place = F.row_number().over(Window.partitionBy("slug", "block").orderBy("number"))
    starts = numbers.withColumn("block", block).withColumn("place", place).groupBy("slug", "block").agg(
        F.count_if(F.col("number") == F.col("block") * RANK_BLOCK + F.col("place")).alias("run"))
    in_order = Window.partitionBy("slug").orderBy("block")
    whole = (F.col("run") == RANK_BLOCK) & (F.row_number().over(in_order) == F.col("block") + 1)
    reached = F.coalesce(F.min("whole").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    used = starts.withColumn("whole", whole).withColumn("next", F.row_number().over(in_order) == F.col("block") + 1) \
        .withColumn("reached", reached).filter("reached and next").groupBy("slug").agg(F.sum("run").alias("used"))
    used = reuse(used.filter("used > 0"))
    rest = numbers.join(used, "slug", "left").filter("number > coalesce(used, 0)").select("slug", "number")
    return used, rest


@F.arrow_udf(ArrayType(StructType().add("number", LongType()).add("turn", LongType()).add("passed", BooleanType())))
def pass_over(used: pa.Array, rivals: pa.Array) -> pa.Array:
    """Whose turn each contested candidate of a slug is, and whether the slug has to pass it over.

    rivals: number and rank of the contested candidates in order; rank says how many of the slug's records come
    before the first record with that name.
    """
    out = []
    for gone, own in zip(used.to_pylist(), rivals.to_pylist()):
        found = []
        for rival in own:
            turn = rival["number"] - gone
            passed = turn > rival["rank"]
            gone += passed
            found.append({"number": rival["number"], "turn": turn, "passed": passed})
        out.append(found)
    return pa.array(out, pa.list_(pa.struct([("number", pa.int64()), ("turn", pa.int64()), ("passed", pa.bool_())])))


def passed_turns(rivals: DataFrame, used: DataFrame) -> DataFrame:
    """slug and turn for each candidate that a slug passes over: from this rank on, records move on by one number.

    rivals: slug, number and rank of all contested candidates.
    """
    waiting = reuse(rivals.groupBy("slug", "number").agg(F.min("rank").alias("rank")).withColumn(
        "depth", F.length(F.regexp_replace(F.regexp_extract("slug", SUFFIXES, 1), "[^-]", ""))))
    rounds = waiting.agg(F.max("depth")).first()[0]
    taken, settled = None, []
    for depth in range(0 if rounds is None else rounds + 2):
        own = waiting.filter(F.col("depth") == depth).select("slug", "number", "rank")
        if taken is not None:
            own = own.unionByName(taken.select("slug", F.lit(1).cast("long").alias("number"),
                                               F.lit(ISSUED).cast("long").alias("rank")))
        found = reuse(own.groupBy("slug").agg(F.array_sort(F.collect_list(F.struct("number", "rank"))).alias("rivals"))
                      .join(used, "slug", "left").select("slug", F.inline(pass_over(
                          F.coalesce("used", F.lit(0)).cast("long"), F.col("rivals")))))
        taken = found.filter("not passed").select(_candidate(F.col("slug"), F.col("number")).alias("slug"))
        settled.append(found.filter("passed").select("slug", "turn"))
    out = waiting.select("slug", F.col("number").alias("turn")).limit(0)
    for turns in settled:
        out = out.unionByName(turns)
    return out


def allocate_ids(new: DataFrame, issued: DataFrame | None, order: Sequence[str]) -> DataFrame:
    """Issue skill ids to source ids that have none yet.

    new:    one row per unmapped source id with columns source_id, name and the
            integer `order` columns giving load order (e.g. version_rank, record_pos).
    issued: skill_id of every id issued so far (None when nothing was issued).
    Returns source_id, skill_id.
    """
    order = list(order)
    records = reuse(new.select("source_id", *order, slug_loader("name").alias("slug")))
    slugs = records.select("slug").distinct()
    # Other names that are candidates of a slug, each at the place of its first record.
    names = records.filter(F.col("slug").rlike(SUFFIX)).groupBy("slug").agg(F.min(F.struct(*order)).alias("first")).select(
        *numbered("slug"), "first.*").join(slugs, "slug", "left_semi")
    ranked = reuse(running_sum(
        records.select("*", F.lit(None).cast("long").alias("number"), F.lit(1).alias("counts")).unionByName(
            names.select(F.lit(None).cast("string").alias("source_id"), "*", F.lit(0).alias("counts"))),
        "slug", order, "counts", "rank").select("source_id", "slug", "number", "rank"))
    rivals = ranked.filter("number is not null").select("slug", "number", "rank")
    used = ranked.select("slug", F.col("rank").alias("used")).limit(0)
    if issued is not None:
        used, rest = issued_numbers(issued, slugs)
        rivals = rivals.unionByName(rest.withColumn("rank", F.lit(ISSUED).cast("long"))).join(used, "slug", "left").filter(
            "number > coalesce(used, 0)").drop("used")
    turns = passed_turns(rivals, used)
    moved = running_sum(
        ranked.filter("number is null").select("source_id", "slug", "rank", F.lit(0).alias("counts")).unionByName(
            turns.select(F.lit(None).cast("string").alias("source_id"), "slug", F.col("turn").alias("rank"),
                         F.lit(1).alias("counts"))), "slug", ["rank"], "counts", "moved", [F.desc("counts")])
    number = F.col("rank") + F.col("moved") + F.coalesce("used", F.lit(0))
    return moved.filter("counts = 0").join(used, "slug", "left").select(
        "source_id", _candidate(F.col("slug"), number).alias("skill_id"))


def history_ids(kept_all: DataFrame) -> DataFrame:
    """Skill ids for a whole import history replayed from empty state.

    kept_all: kept records of every version with version_rank, record_pos,
    source_id (= id) and name. Each source id is issued an id at its first kept
    occurrence in (version_rank, record_pos) order, which equals importing the
    versions one after another. Returns source_id, skill_id, first_rank.
    """
    first = (kept_all.groupBy(F.col("id").alias("source_id"))
             .agg(F.min(F.struct("version_rank", "record_pos", "name")).alias("f"))
             .select("source_id", F.col("f.version_rank").alias("version_rank"),
                     F.col("f.record_pos").alias("record_pos"), F.col("f.name").alias("name")))
    ids = allocate_ids(first, None, ["version_rank", "record_pos"])
    return ids.join(first.select("source_id", F.col("version_rank").alias("first_rank")),
                    "source_id")


ID_MAP_COLUMNS = ["source_id", "skill_id", "first_seen_at", "last_seen_at", "first_name",
                  "last_name"]


def upsert_id_map(id_map: DataFrame, seen: DataFrame, now) -> DataFrame:
    """Insert new mappings and refresh those seen again; never delete.

    id_map: source_id, skill_id, first_seen_at, last_seen_at, first_name, last_name.
    seen:   source_id, skill_id, name of every record kept by the current load.
    """
    at = F.lit(now).cast("timestamp") if not hasattr(now, "_jc") else now
    m = id_map.alias("m")
    s = seen.alias("s")
    joined = m.join(s, F.col("m.source_id") == F.col("s.source_id"), "full_outer")
    in_map = F.col("m.source_id").isNotNull()
    in_seen = F.col("s.source_id").isNotNull()
    return joined.select(
        F.coalesce("m.source_id", "s.source_id").alias("source_id"),
        F.coalesce("m.skill_id", "s.skill_id").alias("skill_id"),
        F.when(in_map, F.col("m.first_seen_at")).otherwise(at).alias("first_seen_at"),
        F.when(in_seen, at).otherwise(F.col("m.last_seen_at")).alias("last_seen_at"),
        F.when(in_map, F.col("m.first_name")).otherwise(F.col("s.name")).alias("first_name"),
        F.when(in_seen, F.col("s.name")).otherwise(F.col("m.last_name")).alias("last_name"),
    )
