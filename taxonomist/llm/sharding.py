"""Shards that all hold the same mixture of sources.

Rows are shuffled within their source and get their rank there as a fraction of the
source's size. Sorted by that fraction, every stretch of rows has each source in its
overall proportion, so equal cuts make shards that match the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonomist.llm.ordering import with_running_totals
from taxonomist.llm.storage import stored


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id", source: str = "source",
                  seed: int = 0) -> DataFrame:
    """Add `shard` (from 0) and `slot`, the row's place in its shard (gapless from 0).

    Shards differ by one row at most. key: a unique column; the same keys, sources and seed give
    the same shards. Rows without a source are a source of their own. The rows are sorted
    twice, so `rows` should have only the columns that the assignment needs.
    """
    columns = F.struct(*(F.col(c) for c in rows.columns)).alias("row")
    keyed = stored(rows).select(columns, F.col(source).alias("source"), F.col(key).alias("key"),
                        F.xxhash64(F.lit(seed), F.col(key)).alias("shuffled"))
    ranked = stored(with_running_totals(keyed, ["source", "shuffled", "key"], "rank"))
    sizes = stored(ranked.groupBy(F.col("source").alias("of")).agg(
        F.min("rank").alias("first"), F.count(F.lit(1)).alias("size")))
    total = ranked.count()
    spread = ranked.join(sizes, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "key", "source", ((F.col("rank") - F.col("first") + 0.5) / F.col("size"))
        .alias("fraction"))
    placed = with_running_totals(spread, ["fraction", "source", "key"], "place")
    number = F.expr(f"place * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", number).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))
