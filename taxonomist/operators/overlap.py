"""Exact set-overlap search: all pairs of sets whose Jaccard similarity, rounded
half up to three places, reaches a threshold.

Candidate pairs come from prefix filtering (Bayardo, Ma and Srikant, "Scaling up
all pairs similarity search", WWW 2007): order elements globally from rarest to most
frequent; two sets with Jaccard >= t must share an element among the first
m - ceil(t * n) + 1 elements of each (n = set size, m = its non-null elements).
Frequent elements (a hub skill in many capabilities) sit at the end of the order and
rarely enter a prefix, so the self-join does not emit all pairs around a hub.
Candidates are then verified exactly; a size-ratio filter drops pairs whose sizes
alone rule them out. Elements are ranked in blocks, so no set is sorted in one task. The
threshold is exact rational arithmetic on integers: a rounded value of T thousandths passes when 2000 * shared >= (2T - 1) * union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _passes(shared, union, t_milli: int):
    return F.lit(2000) * shared >= F.lit(2 * t_milli - 1) * union


def milli_to_decimal(milli, precision: int = 4):
    """Thousandths as decimal(precision, 3)."""
    return (milli.cast("decimal(20,0)") / F.lit(1000)).cast(f"decimal({precision},3)")


def set_sizes(members: DataFrame) -> DataFrame:
    """set_id, n (all rows), m (non-null elements)."""
    return members.groupBy("set_id").agg(F.count(F.lit(1)).alias("n"),
                                         F.count("element").alias("m"))


# Elements whose keys differ only in this many low bits are ranked together.
BLOCK_BITS = 21


def _global_key():
    """Element order shared by all sets: rarest first, then a hash, then the text."""
    return (F.col("f") * F.lit(1 << 31)
            + F.xxhash64("element").bitwiseAND(F.lit(0x7FFFFFFF).cast("long")))


def prefix_members(members: DataFrame, t_milli: int) -> DataFrame:
    """The prefix elements of every set: set_id, element, n.

    A set of size n with m non-null elements keeps its m - ceil(t n) + 1 first elements in the
    global order. Elements are ranked in blocks of neighbouring keys: counts per block say how
    many come before it, and only blocks that reach into the prefix are sorted.
    """
    sizes = set_sizes(members)
    present = members.filter(F.col("element").isNotNull())
    freq = present.groupBy("element").agg(F.count(F.lit(1)).alias("f"))
    need = F.expr(f"(({2 * t_milli - 1}) * n + 1999) div 2000")
    keyed = (present.join(sizes, "set_id").join(freq, "element")
             .withColumn("key", _global_key())
             .withColumn("block", F.shiftright("key", BLOCK_BITS))
             .withColumn("plen", F.col("m") - need + 1)
             .filter(F.col("plen") > 0))
    earlier = Window.partitionBy("set_id").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = (keyed.groupBy("set_id", "block", "plen").agg(F.count(F.lit(1)).alias("size"))
              .withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .filter(F.col("before") < F.col("plen")).select("set_id", "block", "before"))
    rank = F.row_number().over(Window.partitionBy("set_id", "block").orderBy("key", "element"))
    return (keyed.join(blocks, ["set_id", "block"]).withColumn("rank", F.col("before") + rank)
            .filter(F.col("rank") <= F.col("plen")).select("set_id", "element", "n"))


def similar_pairs(members: DataFrame, t_milli: int = 300) -> DataFrame:
    """Pairs a < b of sets with round_half_up(Jaccard, 3) >= t_milli / 1000.

    members: set_id, element; one row per membership (an element listed twice in a
    set counts twice in its size, as a row count does). Null elements count in
    the size but are never shared.
    Returns set_a, set_b, n_a, n_b, shared, jaccard_milli.
    """
    present = members.filter(F.col("element").isNotNull())
    prefix = prefix_members(members, t_milli)
    a, b = prefix.alias("a"), prefix.alias("b")
    cand = (a.join(b, (F.col("a.element") == F.col("b.element"))
                   & (F.col("a.set_id") < F.col("b.set_id")))
            .filter(F.lit(2000) * F.least("a.n", "b.n")
                    >= F.lit(2 * t_milli - 1) * F.greatest("a.n", "b.n"))
            .select(F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b"),
                    F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"))
            .distinct())
    return verify_pairs(cand, present, t_milli)


def shared_counts(pairs: DataFrame, present: DataFrame) -> DataFrame:
    """Exact shared element counts of candidate pairs (set_a, set_b, ...)."""
    ea = present.select(F.col("set_id").alias("set_a"), F.col("element"))
    eb = present.select(F.col("set_id").alias("set_b"), F.col("element"))
    per = pairs.select("set_a", "set_b").join(ea, "set_a").join(eb, ["set_b", "element"])
    return per.groupBy("set_a", "set_b").agg(F.count(F.lit(1)).alias("shared"))


def verify_pairs(cand: DataFrame, present: DataFrame, t_milli: int) -> DataFrame:
    shared = shared_counts(cand, present)
    scored = cand.join(shared, ["set_a", "set_b"])
    union = F.col("n_a") + F.col("n_b") - F.col("shared")
    return (scored.filter(_passes(F.col("shared"), union, t_milli))
            .withColumn("jaccard_milli", F.expr(
                "(2000 * shared + (n_a + n_b - shared)) div (2 * (n_a + n_b - shared))")))
