"""Free-text skill profiles: the capabilities that they cover, and the synonyms that a misspelt mention meant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonomist.functions.text import fold
from taxonomist.session import reuse

# A mention with more skills than this is worked out once for all profiles that have it.
WIDE_MENTION = 20


def profile_skills(mentions: DataFrame, synonyms: DataFrame, retired: DataFrame, edges: DataFrame) -> DataFrame:
    """The skills of each profile with a confidence: 1 if mentioned, else the strength of the best direct implication.

    mentions: profile_id, mention. retired: old_skill_id, new_skill_id. edges: implications between known skills; only
    published ones with a strength from 0 to 1 count.
    """
    strength = edges.schema["strength"].dataType
    known = synonyms.select(F.col("synonym").alias("folded"), F.col("skill_id").alias("old_skill_id")).distinct()
    seen = (mentions.select("profile_id", fold("mention").alias("folded")).distinct().join(known, "folded")
            .join(retired, "old_skill_id", "left")
            .select("profile_id", F.coalesce("new_skill_id", "old_skill_id").alias("skill_id")).distinct())
    usable = (edges.filter("lifecycle_state = 'published' and strength between 0 and 1")
              .groupBy(F.col("from_skill_id").alias("skill_id"), "to_skill_id").agg(F.max("strength").alias("confidence")))
    implied = seen.join(usable, "skill_id").select("profile_id", F.col("to_skill_id").alias("skill_id"), "confidence")
    return (seen.withColumn("confidence", F.lit(1).cast(strength)).unionByName(implied)
            .groupBy("profile_id", "skill_id").agg(F.max("confidence").alias("confidence")))


def usable_links(links: DataFrame, capabilities: DataFrame) -> DataFrame:
    """Links of published capabilities with a weight in (0, 1]."""
    published = capabilities.filter("lifecycle_state = 'published'").select("capability_id").distinct()
    return links.filter("weight > 0 and weight <= 1").join(published, "capability_id", "left_semi").select(
        "capability_id", "skill_id", "weight")


def covered_links(skills: DataFrame, usable: DataFrame, profile: str = "profile_id") -> DataFrame:
    """For each profile and capability, the sum of weight times confidence and the sum of `matched`."""
    return skills.join(usable, "skill_id").groupBy(profile, "capability_id").agg(
        F.sum(F.col("weight") * F.col("confidence")).alias("covered"), F.sum("matched").alias("matched_skills"))


def as_scores(covered: DataFrame, usable: DataFrame) -> DataFrame:
    """Covered weights as shares of all weights of a capability."""
    totals = usable.groupBy("capability_id").agg(F.sum("weight").alias("total"))
    return covered.join(totals, "capability_id").select(
        "profile_id", "capability_id", (F.col("covered").cast("double") / F.col("total").cast("double")).alias("score"),
        "matched_skills")


def capability_scores(skills: DataFrame, links: DataFrame, capabilities: DataFrame) -> DataFrame:
    """For each profile, the published capabilities that it covers at least in part.

    skills: profile_id, skill_id, confidence. score is the mean confidence over all links of a capability, by their
    weights; a skill that the profile lacks counts 0. Links with a weight outside (0, 1] don't count.
    """
    usable = usable_links(links, capabilities)
    matched = skills.filter("confidence > 0").withColumn("matched", F.lit(1))
    return as_scores(covered_links(matched, usable), usable)


def mention_scores(mentions: DataFrame, synonyms: DataFrame, retired: DataFrame, edges: DataFrame, links: DataFrame,
                   capabilities: DataFrame, wide: int = WIDE_MENTION) -> DataFrame:
    """The `capability_scores` of the `profile_skills` of all profiles, without a row for each profile and skill.

    Many profiles may share a mention that many skills have as a synonym. Profiles with the same mentions of more than
    `wide` skills share what these cover; each profile adds what its other mentions raise. profile_id is never null.
    """
    said = mentions.select("profile_id", fold("mention").alias("text")).filter("text is not null").distinct()
    texts = said.select(F.col("text").alias("profile_id"), F.col("text").alias("mention")).distinct()
    skills = reuse(profile_skills(texts, synonyms, retired, edges).filter("confidence > 0")
                   .withColumnRenamed("profile_id", "text"))
    usable = reuse(usable_links(links, capabilities))
    sizes = skills.groupBy("text").agg((F.count(F.lit(1)) > wide).alias("wide"))
    known = reuse(said.join(sizes, "text"))

    sets = known.filter("wide").groupBy("profile_id").agg(F.sort_array(F.collect_set("text")).alias("shared"))
    common = (sets.select("shared").distinct().select("shared", F.explode("shared").alias("text")).join(skills, "text")
              .groupBy("shared", "skill_id").agg(F.max("confidence").alias("confidence")))
    by_set = covered_links(common.withColumn("matched", F.lit(1)), usable, "shared")

    own = (known.filter("not wide").join(skills, "text").groupBy("profile_id", "skill_id")
           .agg(F.max("confidence").alias("own")).join(sets, "profile_id", "left")
           .join(common, ["shared", "skill_id"], "left"))
    raised = own.filter("confidence is null or own > confidence").select(
        "profile_id", "skill_id", (F.col("own") - F.coalesce("confidence", F.lit(0))).alias("confidence"),
        F.col("confidence").isNull().cast("int").alias("matched"))
    covered = sets.join(by_set, "shared").drop("shared").unionByName(covered_links(raised, usable))
    return as_scores(covered.groupBy("profile_id", "capability_id").agg(
        F.sum("covered").alias("covered"), F.sum("matched_skills").alias("matched_skills")), usable)


def one_slip_apart(a: str, b: str) -> str:
    """SQL condition: one character inserted, deleted or replaced, or two neighbours swapped, turns `a` into `b`."""
    swapped = (f"exists(sequence(1, length({a}) - 1), i -> concat(substr({a}, 1, i - 1), substr({a}, i + 1, 1), "
               f"substr({a}, i, 1), substr({a}, i + 2)) = {b})")
    return (f"case levenshtein({a}, {b}, 2) when 1 then true "
            f"when 2 then length({a}) = length({b}) and length({a}) > 1 and {swapped} else false end")


def with_deletions(df: DataFrame, text: str) -> DataFrame:
    """A row for each text that `text` becomes by losing one character or none, as a hash `key`.

    Texts one slip apart share such a key.
    """
    shorter = (f"transform(sequence(1, length({text})), "
               f"i -> xxhash64(concat(substr({text}, 1, i - 1), substr({text}, i + 1))))")
    return df.withColumn("key", F.explode(F.expr(f"array_distinct(array_append({shorter}, xxhash64({text})))")))


def corrected_mentions(mentions: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Synonyms that a mention equals (slips 0) or, if it equals none, that are one slip away (slips 1).

    Both sides are compared in lower case and without spaces at the ends; blank and null ones take no part. Returns
    mention as it was written, synonym (folded) and slips.
    """
    written = mentions.select("mention", fold("mention").alias("folded")).filter("folded != ''").distinct()
    known = synonyms.select(fold("synonym").alias("synonym")).filter("synonym != ''").distinct()
    exact = written.join(known, F.col("folded") == F.col("synonym"), "left")
    texts = exact.filter("synonym is null").select("folded").distinct()
    close = (with_deletions(texts, "folded").join(with_deletions(known, "synonym"), "key")
             .filter(one_slip_apart("folded", "synonym")).select("folded", "synonym").distinct())
    return exact.filter("synonym is not null").select("mention", "synonym", F.lit(0).alias("slips")).unionByName(
        written.join(close, "folded").select("mention", "synonym", F.lit(1).alias("slips")))
