"""Survivorship: pick one whole row per key by an ordered list of sort keys.

Implemented as min(struct(sort keys..., row)) in a hash aggregate rather than a
row_number window: the aggregate combines map-side, so a key holding a third of all
rows never lands whole in one task, and no sort of the input is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asc_nulls_last(c: Column | str) -> list[Column]:
    """Sort-key parts ordering `c` ascending with nulls after every value."""
    col = _c(c)
    return [col.isNull(), col]


def true_first_nulls_last(c: Column | str) -> list[Column]:
    """Sort-key parts ordering a boolean true, then false, then null."""
    col = _c(c)
    return [col.isNull(), ~col]


def survivors(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One whole row of `df` per `key`: the row with the smallest `order` tuple.

    `order` lists sort-key expressions, smallest first; add every remaining column
    as a final tie-breaker so the winner does not depend on input order. Null key
    values form their own group.
    """
    cols = list(df.columns)
    keyed = df.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)],
        F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                 F.struct(*[F.col(c) for c in cols]).alias("_row")).alias("_best"),
    )
    best = keyed.groupBy(*[f"_k{i}" for i in range(len(key))]).agg(F.min("_best").alias("_best"))
    return best.select(*[F.col(f"_best._row.{c}").alias(c) for c in cols])


def rank_of(col: Column | str, ranking: Sequence[str], other: int | None = None) -> Column:
    """Position (1-based) of the value in `ranking`; `other` (default len+1) otherwise."""
    c = _c(col)
    expr = F.lit(len(ranking) + 1 if other is None else other)
    for i, value in reversed(list(enumerate(ranking, start=1))):
        expr = F.when(c == F.lit(value), F.lit(i)).otherwise(expr)
    return expr
