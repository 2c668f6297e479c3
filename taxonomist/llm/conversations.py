"""Repair of conversations whose turns are missing, repeated, empty or out of order.

A repaired conversation is an optional system turn followed by user and assistant in turn, or nothing. Turns
are kept, given another role, deleted or inserted. The cheapest repair wins; among equally cheap ones it is the
one whose audit, the initials of its edits, comes first in ASCII order.

The turns are aligned by the Wagner-Fischer algorithm to the grammar's string of each length that can still
win. These strings all end alike, so one table of distances to their ends serves all of them. Ukkonen's rule
limits the table to a band around its diagonal; the band grows until the cheapest cost found fits in.

Long conversations are cut into segments, which are aligned for each state of the grammar at both ends. The
best chain of segments is the best repair of the whole, so no task needs all turns of a conversation.
"""

from __future__ import annotations

from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType, DataType, IntegerType, LongType, StringType, StructField, StructType)

from taxonomist.llm.ordering import with_running_totals
from taxonomist.llm.storage import stored

SEGMENT = 512  # turns
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NEVER = 1 << 30
FIRST_BAND = 8

# What a repaired conversation holds so far: nothing, a system turn only, or a user or assistant turn last.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
COMPLETE = START, ASSISTANT


def role_from_end(r: int, last: str) -> str:
    """The r-th role from the end of alternating roles that end in `last`."""
    return last if r % 2 else {"u": "a", "a": "u"}[last]


def distances(turns: str, last: str, band: int) -> np.ndarray:
    """[i, r]: cost of aligning turns[i:] to the last r of alternating roles that end in `last`.

    Where the difference in length alone costs more than `band`, or nothing is possible, it is NEVER or more.
    """
    n, wide = len(turns), len(turns) + band // INSERT + 1
    table = np.full((n + 1, wide), NEVER, np.int64)
    inserts = INSERT * np.arange(wide)
    table[n, :band // INSERT + 1] = inserts[:band // INSERT + 1]
    for i in range(n - 1, -1, -1):
        turn, left = turns[i], n - i
        low, high = max(0, left - band // DELETE), left + band // INSERT + 1
        row = table[i + 1, low:high] + DELETE
        if turn != "-":
            renamed = np.full(wide, RENAME)
            if turn.lower() in "ua":
                renamed[1 if turn.lower() == last else 2::2] = 0
            from_r = max(low, 1)
            kept = table[i + 1, from_r - 1:high - 1] + renamed[from_r:high] + TRUNCATED * turn.isupper()
            row[from_r - low:] = np.minimum(row[from_r - low:], kept)
        table[i, low:high] = np.minimum.accumulate(row - inserts[low:high]) + inserts[low:high]
    return table


def backtrace(turns: str, table: np.ndarray, last: str, at: int, r: int) -> str:
    """The first audit in ASCII order of the cheapest alignments of turns[at:] to the last r roles."""
    audit = []
    while at < len(turns) or r:
        if at < len(turns) and table[at + 1, r] + DELETE == table[at, r]:
            audit.append("D")
            at += 1
        elif r and table[at, r - 1] + INSERT == table[at, r]:
            audit.append("I")
            r -= 1
        else:
            audit.append("K" if turns[at].lower() == role_from_end(r, last) else "R")
            at, r = at + 1, r - 1
    return "".join(audit)


@lru_cache(1 << 15)
def align(turns: str, start: int, end: int) -> tuple[int, str] | None:
    """Cost and audit of the best repair of these turns between two states; None if there is none.

    A turn is the initial of its role, or x for a role outside the grammar; it is a capital if the turn is
    truncated, and - if it must be deleted.
    """
    n = len(turns)
    systems = [i for i in range(n) if turns[i] in "sS"] if start == START else []
    if end in (START, SYSTEM):
        if start == end:
            return DELETE * n, "D" * n
        return min(((DELETE * (n - 1) + TRUNCATED * turns[i].isupper(), "D" * i + "K" + "D" * (n - 1 - i))
                    for i in systems if end == SYSTEM), default=None)
    last = "u" if end == USER else "a"
    odd = int((start == USER) == (end == ASSISTANT))
    least = 0 if start == end else 2 - odd
    band = FIRST_BAND
    while True:
        table = distances(turns, last, band)
        # What comes before the alternating roles: nothing, or a system turn and deletions.
        heads = [(0, 0, "")] + [(DELETE * i + TRUNCATED * turns[i].isupper(), i + 1, "D" * i + "K") for i in systems]
        lengths = np.arange(least, table.shape[1], 2)
        found = [(table[at, lengths] + cost, at, audit) for cost, at, audit in heads]
        cheapest = min(int(costs.min(initial=NEVER)) for costs, _, _ in found)
        if cheapest <= band:  # all that lies outside the band costs more
            return cheapest, min(audit + backtrace(turns, table, last, at, int(r))
                                 for costs, at, audit in found for r in lengths[costs == cheapest])
        band *= 2


def array_of(**fields: DataType) -> ArrayType:
    return ArrayType(StructType([StructField(name, kind) for name, kind in fields.items()]))


OPTIONS = array_of(start=IntegerType(), end=IntegerType(), cost=LongType(), audit=StringType())
CHAIN = StructType().add("cost", LongType()).add("steps", array_of(start=IntegerType(), audit=StringType()))
TURNS_LEFT = array_of(turn=IntegerType(), role=StringType())


@F.arrow_udf(OPTIONS)
def transitions(turns: pa.Array, first: pa.Array, final: pa.Array) -> pa.Array:
    """The best repairs of a segment between all states that can stand before and after it."""
    out = []
    for own, opens, closes in zip(turns.to_pylist(), first.to_pylist(), final.to_pylist()):
        found = [(a, b, align(own, a, b)) for a in ([START] if opens else STATES)
                 for b in (COMPLETE if closes else STATES)]
        out.append([{"start": a, "end": b, "cost": best[0], "audit": best[1]} for a, b, best in found if best])
    return pa.array(out, to_arrow_type(OPTIONS))


def cheapest_chain(segments: list[list[dict]]) -> dict:
    """The cheapest way through a conversation's segments: its cost, and each segment's first state and audit."""
    best = {START: (0, "", None)}
    for options in segments:
        # Equally cheap audits of the same turns are never each other's beginning, so the first one in ASCII order
        # stays the first one, whatever follows. What all audits begin with is not kept for comparison.
        after = {}
        for step in options:
            if step["start"] in best:
                cost, audit, link = best[step["start"]]
                new = (cost + step["cost"], audit + step["audit"], (link, step))
                if step["end"] not in after or new[:2] < after[step["end"]][:2]:
                    after[step["end"]] = new
        common = len(commonprefix([audit for _, audit, _ in after.values()]))
        best = {state: (cost, audit[common:], link) for state, (cost, audit, link) in after.items()}
    cost, _, link = min((best[s] for s in COMPLETE if s in best), key=lambda x: x[:2])
    steps = []
    while link:
        link, step = link
        steps.append({"start": step["start"], "audit": step["audit"]})
    return {"cost": cost, "steps": steps[::-1]}


@F.arrow_udf(CHAIN)
def best_chain(segments: pa.Array) -> pa.Array:
    """`cheapest_chain` of each conversation."""
    return pa.array([cheapest_chain(own) for own in segments.to_pylist()], to_arrow_type(CHAIN))


@F.arrow_udf(TURNS_LEFT)
def turns_left(turns: pa.Array, start: pa.Array, audit: pa.Array) -> pa.Array:
    """The turns that an audit leaves: each one's number in the segment, null if inserted, and its new role if any."""
    out = []
    for own, state, edits in zip(turns.to_pylist(), start.to_pylist(), audit.to_pylist()):
        left, at = [], 0
        for edit in edits:
            if edit != "D":
                system = edit == "K" and own[at] in "sS"
                state = SYSTEM if system else ASSISTANT if state == USER else USER
                role = None if edit == "K" else "user" if state == USER else "assistant"
                left.append({"turn": None if edit == "I" else at, "role": role})
            at += edit != "I"
        out.append(left)
    return pa.array(out, to_arrow_type(TURNS_LEFT))


def repair(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation, and its repaired turns.

    The turns of a conversation are taken in the order of their number, nulls first, then role and text. A turn's
    first fault counts: blank (no text), duplicate (role and text occurred before), truncated (no `.`, `!` or `?`
    at the end). Blank and duplicate turns are always deleted. Null texts and roles are empty. Rows without a
    conversation are left out.

    The first result has conv_id, gaps (missing numbers between the first and the last turn), blank, duplicate,
    truncated, illegal (neighbours that the grammar forbids), cost and audit; the second one has conv_id, place
    (rising in the order of the turns), role and text. A conversation of which nothing is left has no rows there.
    """
    own = rows.filter(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"))
    placed = stored(with_running_totals(own, ["conv_id", "turn", "role", "text"], "at"))
    first = placed.groupBy("conv_id", "role", "text").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("new").isNull(), "duplicate").when(
        ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    initial = F.rpad(F.substring("role", 1, 1), 1, " ")
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    judged = stored(placed.join(first, "at", "left").select(
        "conv_id", "turn", "at", fault.alias("fault"), initial.alias("initial")).withColumn("letter", F.when(
            F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter))
            .otherwise(letter)))

    def text_of(column: str):
        return F.array_join(F.array_sort(F.collect_list(F.struct("at", column)))[column], "")

    # Any cut will do, so segments are cut by the position in the whole table.
    segments = judged.groupBy("conv_id", F.floor(F.col("at") / SEGMENT).alias("segment")).agg(
        F.min("at").alias("begin"), F.max("at").alias("end"), text_of("letter").alias("turns"),
        text_of("initial").alias("initials"))
    spans = judged.groupBy("conv_id").agg(
        F.min("at").alias("first"), F.max("at").alias("final"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)).alias("numbers"))
    numbers = judged.filter("turn is not null").select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("present"))
    aligned = stored(segments.join(spans.select("conv_id", "first", "final"), "conv_id").select(
        "conv_id", "segment", "begin", "turns", "initials",
        transitions("turns", F.col("begin") == F.col("first"), F.col("end") == F.col("final")).alias("options")))
    in_order = F.array_sort(F.collect_list(F.struct("segment", "begin", "turns", "initials", "options")))
    chained = stored(aligned.groupBy("conv_id").agg(in_order.alias("s")).withColumn("best", best_chain("s.options")))
    pairs = F.array_join("s.initials", "")
    illegal = F.length(pairs) - 1 - F.regexp_count(pairs, F.lit("(?=su|ua|au)"))
    report = chained.select(
        "conv_id", illegal.cast("long").alias("illegal"), "best.cost", F.array_join("best.steps.audit", "").alias("audit"))
    steps = chained.select("conv_id", F.explode(F.arrays_zip("s", "best.steps")).alias("x")).select(
        "conv_id", "x.s.segment", "x.s.begin", "x.s.turns", "x.steps.start", "x.steps.audit")
    left = steps.select("conv_id", "segment", "begin", F.posexplode(turns_left("turns", "start", "audit")).alias("i", "e"))
    texts = placed.select("at", F.col("role").alias("old_role"), "text")
    repaired = left.select(
        "conv_id", F.struct("segment", "i").alias("place"), (F.col("begin") + F.col("e.turn")).alias("at"),
        F.col("e.role").alias("new_role")).join(texts, "at", "left").select(
        "conv_id", "place", F.coalesce("new_role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return spans.join(report, "conv_id").join(numbers, "conv_id", "left").select(
        "conv_id", (F.col("numbers") - F.coalesce("present", F.lit(0))).cast("long").alias("gaps"), "blank", "duplicate",
        "truncated", "illegal", "cost", "audit"), repaired
