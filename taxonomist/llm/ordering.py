"""Positions and running totals over a whole ordered table, without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxonomist.llm.storage import stored


def with_running_totals(df: DataFrame, order: list[str], position: str,
                        totals: dict[str, str] | None = None) -> DataFrame:
    """Add each row's position in the order of `order`, and totals of the rows before it.

    position: name of the new column, long, gapless from 0. totals: new column name to
    the long column that it sums over all earlier rows (a null counts 0). `order` should
    end in a unique column, so that the order is fixed and equal keys spread over tasks.

    The rows are range partitioned and stored with their partition number; one row per
    partition then says what lies before it, and each partition counts on from there. Range
    partitioning reads `df` twice, so store it first if it is costly.
    """
    totals = totals or {}
    block = "_block"
    placed = stored(df.repartitionByRange(*order).withColumn(block, F.spark_partition_id()))
    sums = {position: F.count(F.lit(1))} | {
        new: F.coalesce(F.sum(old), F.lit(0)) for new, old in totals.items()}
    ahead = Window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(block).agg(*(s.alias(f"_{new}") for new, s in sums.items())).select(
        block, *(F.coalesce(F.sum(f"_{new}").over(ahead), F.lit(0)).alias(f"_{new}")
                 for new in sums))
    inside = Window.partitionBy(block).orderBy(*order)
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    counted = placed.select(
        *placed.columns, (F.row_number().over(inside) - 1).cast("long").alias(position),
        *(F.coalesce(F.sum(old).over(earlier), F.lit(0)).alias(new)
          for new, old in totals.items()))
    # One row for each partition: a size that the session's settings bound.
    return counted.join(F.broadcast(starts), block).select(
        *df.columns, *((F.col(new) + F.col(f"_{new}")).cast("long").alias(new) for new in sums))
