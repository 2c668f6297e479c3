"""Mixing sources to target weights, with a limit on repetitions, in SQL functions only.

Each source should get a share of the mix in proportion to its weight, but no source may
be repeated more than `max_epochs` times. What a source can't take is shared among the
others by weight. Whole repetitions take every document; the fraction that is left
takes documents in a seeded order until the source's target is reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxonomist.llm.ordering import with_running_totals
from taxonomist.llm.storage import stored


def fill_targets(sources: DataFrame, max_epochs: int) -> DataFrame:
    """Add `target` to one row per source with source_size and a positive weight.

    The targets add up to the sum of all sizes, unless the limits allow less. Filling in the order
    of limit to weight, the level (target per unit of weight) rises as long as the sources
    passed so far are full, and falls after that: the final level is the highest one.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(limit / F.col("weight"), "source")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
    return levels.withColumn("level", F.max("level").over(everything)).select(
        *sources.columns, F.least(limit, F.col("level") * F.col("weight")).alias("target"))


def mix_sources(rows: DataFrame, weights: DataFrame, max_epochs: int = 3, key: str = "doc_id",
                seed: int = 0) -> DataFrame:
    """Add source_size, target and `copies`, how often the mix repeats each row.

    rows: a unique key, `source` and `size`, which is null for no size. weights: `source` and a
    positive `weight`; a source without a weight gets no copies. Rows without a source are a
    source of their own. A source's copies miss its target by half a row's size at most.
    """
    columns = F.struct(*(F.col(c) for c in rows.columns)).alias("row")
    keyed = rows.select(columns, "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                        F.col(key).alias("key"), F.xxhash64(F.lit(seed), F.col(key)).alias("drawn"))
    ranked = stored(with_running_totals(keyed, ["source", "drawn", "key"], "rank",
                                        {"before": "size"}))
    sizes = ranked.groupBy("source").agg(F.sum("size").alias("source_size"),
                                         F.min("before").alias("first"))
    weighted = sizes.join(weights.select(F.col("source").alias("of"), "weight"),
                          F.col("source").eqNullSafe(F.col("of")))
    targets = stored(fill_targets(weighted.select("source", "source_size", "first", F.col("weight")
                                                  .cast("double").alias("weight")), max_epochs)
                     .withColumnRenamed("source", "of"))
    mixed = ranked.join(targets, F.col("source").eqNullSafe(F.col("of")), "left")
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    left = F.col("target") - epochs * F.col("source_size")
    taken = (F.col("before") - F.col("first") + F.col("size") / 2) < left
    return mixed.select("row.*", "source_size", "target", F.coalesce(
        epochs + taken.cast("long"), F.lit(0)).alias("copies"))


def repeated(documents: DataFrame, mixed: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Every document as often as the mix repeats it. mixed: what `mix_sources` returned for the same key and seed.

    The rows that a source repeats once more than its others come first in the seeded order. So the last of them tells
    them all, and one row per source is joined with the documents, which are not shuffled.
    """
    place = F.struct(F.xxhash64(F.lit(seed), F.col(key)).alias("drawn"), F.col(key).alias("key"))
    limits = stored(mixed.groupBy(F.col("source").alias("of")).agg(
        F.min("copies").alias("fewest"), F.max(F.struct("copies", place.alias("place"))).alias("last")))
    copies = F.when(F.col("place") <= F.col("last.place"), F.col("last.copies")).otherwise(F.col("fewest"))
    rows = documents.select(F.struct("*").alias("document"), place.alias("place"))
    return rows.join(limits, F.col("document.source").eqNullSafe(F.col("of"))).select(
        "document", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("document.*")
