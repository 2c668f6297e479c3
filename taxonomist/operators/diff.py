"""Snapshot diff: what changed between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tracked catalog fields, in the order their change labels take precedence.
CATALOG_CHANGES = [
    ("renamed", "name"),
    ("type_changed", "type_name"),
    ("description_changed", "description"),
    ("category_changed", "category_id"),
    ("subcategory_changed", "subcategory_id"),
]


def snapshot_diff(prev: DataFrame, curr: DataFrame, key: Sequence[str] = ("source_id",),
                  changes: Sequence[tuple[str, str]] = CATALOG_CHANGES) -> DataFrame:
    """Changed keys between two snapshots, labelled by the first change that applies.

    change_type is 'added' (only in curr), 'removed' (only in prev), or the first
    label of `changes` whose field differs null-safely (null to value is a change,
    null to null is not). Unchanged keys are left out. prev_ and curr_ columns hold
    both sides of every tracked field, null where a side is absent.
    """
    key = list(key)
    fields = [f for _, f in changes]
    p = prev.select(*key, F.lit(True).alias("_in_prev"), *[F.col(f).alias(f"prev_{f}") for f in fields])
    c = curr.select(*key, F.lit(True).alias("_in_curr"), *[F.col(f).alias(f"curr_{f}") for f in fields])
    joined = p.join(c, key, "full_outer")
    label = (F.when(F.col("_in_prev").isNull(), F.lit("added"))
             .when(F.col("_in_curr").isNull(), F.lit("removed")))
    for name, f in changes:
        label = label.when(~F.col(f"prev_{f}").eqNullSafe(F.col(f"curr_{f}")), F.lit(name))
    sides = [F.col(f"{side}_{f}") for f in fields for side in ("prev", "curr")]
    return (joined.withColumn("change_type", label)
            .filter(F.col("change_type").isNotNull())
            .select(*key, "change_type", *sides))


def diff_summary(diff: DataFrame) -> DataFrame:
    """Number of changed keys per change_type, sorted by change_type."""
    return (diff.groupBy("change_type").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy("change_type"))
