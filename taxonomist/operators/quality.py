"""Data-quality rules. Each check returns the violating rows; empty means pass.

quality_report runs a list of declared rules and returns one failure count per rule:
row rules count violating rows, key rules count repeated key values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a null in any of `cols`, with column_name naming the null column
    (one output row per null cell)."""
    parts = [df.filter(F.col(c).isNull()).withColumn("column_name", F.lit(c)) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values found in more than one row, with their count n; null keys group."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))


check_unique_combination = check_unique


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-null `col` is outside `values`."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null `col` has no parent row with `key` equal to it."""
    keys = parent.select(F.col(key).alias(col)).filter(F.col(col).isNotNull())
    return child.filter(F.col(col).isNotNull()).join(keys, col, "left_anti")


def check_range(df: DataFrame, col: str, lo: float = 0, hi: float = 1) -> DataFrame:
    """Rows whose non-null `col` lies outside [lo, hi]."""
    return df.filter(F.col(col).isNotNull() & ((F.col(col) < lo) | (F.col(col) > hi)))


def check_no_self_loop(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Edges pointing to themselves (both ends non-null and equal)."""
    return edges.filter(F.col(src).isNotNull() & (F.col(src) == F.col(dst)))


def check_preferred_synonym(skills: DataFrame, synonyms: DataFrame,
                            states: Sequence[str] = ("published", "deprecated")) -> DataFrame:
    """Skills in `states` with no synonym row marked preferred."""
    preferred = synonyms.filter(F.col("is_preferred")).select("skill_id")
    return (skills.filter(F.col("lifecycle_state").isin(list(states)))
            .join(preferred, "skill_id", "left_anti"))


@dataclass
class Rule:
    """One declared rule on one table.

    kind: not_null, unique, unique_combination, accepted_values, range, no_self_loop,
    relationship or preferred_synonym. `columns` are the checked columns; `values`
    the accepted enum; `parent` (table, key) for relationships.
    """
    table: str
    kind: str
    columns: Sequence[str]
    values: Sequence[str] = field(default_factory=tuple)
    parent: tuple[str, str] | None = None
    label: str | None = None

    @property
    def column_name(self) -> str:
        return self.label or ",".join(self.columns)


ROW_KINDS = {"not_null", "accepted_values", "range", "no_self_loop"}


def row_condition(rule: Rule):
    """Whether a row breaks a rule of ROW_KINDS."""
    c = [F.col(x) for x in rule.columns]
    if rule.kind == "not_null":
        return c[0].isNull()
    if rule.kind == "accepted_values":
        return c[0].isNotNull() & ~c[0].isin(list(rule.values))
    if rule.kind == "range":
        return c[0].isNotNull() & ((c[0] < 0) | (c[0] > 1))
    if rule.kind == "no_self_loop":
        return c[0].isNotNull() & (c[0] == c[1])
    raise ValueError(rule.kind)


def quality_report(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """table_name, rule, column_name, failures: one row per declared rule.

    Row rules of one table share a single scan (one count_if each); key rules are
    one aggregation each; relationship and preferred-synonym rules are anti joins.
    """
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.kind in ROW_KINDS:
            by_table.setdefault(r.table, []).append(r)
    for table, rs in by_table.items():
        counts = tables[table].agg(*[F.count_if(row_condition(r)).alias(f"r{i}")
                                     for i, r in enumerate(rs)])
        stack = F.inline(F.array(*[F.struct(F.lit(r.table).alias("table_name"),
                                            F.lit(r.kind).alias("rule"),
                                            F.lit(r.column_name).alias("column_name"),
                                            F.col(f"r{i}").cast("long").alias("failures"))
                                   for i, r in enumerate(rs)]))
        parts.append(counts.select(stack))
    for r in rules:
        if r.kind in ROW_KINDS:
            continue
        df = tables[r.table]
        if r.kind in ("unique", "unique_combination"):
            bad = check_unique(df, r.columns)
        elif r.kind == "relationship":
            ptable, pkey = r.parent
            bad = check_relationship(df, r.columns[0], tables[ptable], pkey)
        elif r.kind == "preferred_synonym":
            bad = check_preferred_synonym(df, tables[r.columns[0]])
        else:
            raise ValueError(r.kind)
        parts.append(bad.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(r.table).alias("table_name"), F.lit(r.kind).alias("rule"),
            F.lit(r.column_name).alias("column_name"), F.col("failures").cast("long")))
    if not parts:
        return spark.createDataFrame([], "table_name string, rule string, column_name string, "
                                         "failures bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
