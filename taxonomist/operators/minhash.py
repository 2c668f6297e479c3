"""Approximate set-overlap search with MinHash signatures and LSH banding.

Each set gets NUM_HASHES minimum hash values (one hash function per index, built
from xxhash64 seeded by the index). Pairs that agree on all rows of at least one
band become candidates: with BANDS bands of ROWS rows, a pair with Jaccard J is a
candidate with probability 1 - (1 - J^ROWS)^BANDS (0.996 at J = 0.5, 0.29 at
J = 0.2). The estimate is the share of equal signature values. Candidates are
checked against their exact shared count, so no pair below the floor is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonomist.operators.overlap import set_sizes, shared_counts

NUM_HASHES = 128
BANDS = 42
ROWS = 3


def signatures(members: DataFrame, num_hashes: int = NUM_HASHES) -> DataFrame:
    """set_id, sig (array of num_hashes longs). Sets without elements get none.

    The per-(set, index) minimum is a hash aggregate that combines map-side, so a
    large set is reduced in every task before the shuffle.
    """
    present = members.filter(F.col("element").isNotNull())
    hashed = present.select("set_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(num_hashes - 1)),
        lambda i: F.xxhash64(i, F.col("element")))).alias("i", "h"))
    mins = hashed.groupBy("set_id", "i").agg(F.min("h").alias("h"))
    return (mins.groupBy("set_id")
            .agg(F.array_sort(F.collect_list(F.struct("i", "h"))).alias("s"))
            .select("set_id", F.transform("s", lambda x: x["h"]).alias("sig")))


def estimated_pairs(members: DataFrame, floor_milli: int = 200, bands: int = BANDS,
                    rows: int = ROWS, num_hashes: int = NUM_HASHES) -> DataFrame:
    """Pairs a < b with estimated Jaccard, found by LSH banding.

    Returns set_a, set_b, est_jaccard (double), shared (exact), n_a, n_b; pairs whose
    exact Jaccard is below floor_milli / 1000 are dropped.
    """
    sigs = signatures(members, num_hashes)
    banded = sigs.select("set_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(b, F.slice("sig", b * rows + 1, rows)))).alias("band", "bucket"))
    a, b = banded.alias("a"), banded.alias("b")
    cand = (a.join(b, (F.col("a.band") == F.col("b.band"))
                   & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.set_id") < F.col("b.set_id")))
            .select(F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b"))
            .distinct())
    sa = sigs.select(F.col("set_id").alias("set_a"), F.col("sig").alias("sig_a"))
    sb = sigs.select(F.col("set_id").alias("set_b"), F.col("sig").alias("sig_b"))
    est = F.aggregate(F.zip_with("sig_a", "sig_b", lambda x, y: F.when(x == y, 1).otherwise(0)),
                      F.lit(0), lambda acc, x: acc + x) / F.lit(float(num_hashes))
    scored = cand.join(sa, "set_a").join(sb, "set_b").select("set_a", "set_b",
                                                             est.alias("est_jaccard"))
    sizes = set_sizes(members)
    present = members.filter(F.col("element").isNotNull())
    shared = shared_counts(scored, present)
    out = (scored.join(shared, ["set_a", "set_b"])
           .join(sizes.select(F.col("set_id").alias("set_a"), F.col("n").alias("n_a")), "set_a")
           .join(sizes.select(F.col("set_id").alias("set_b"), F.col("n").alias("n_b")), "set_b"))
    union = F.col("n_a") + F.col("n_b") - F.col("shared")
    return out.filter(F.lit(1000) * F.col("shared") >= F.lit(floor_milli) * union)
