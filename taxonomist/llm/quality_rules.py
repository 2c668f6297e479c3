"""Quality rules whose limits follow from the documents themselves.

Each text gets a few measures (word length, symbols, repeated lines, words and windows). For each
measure a KLL quantile sketch per language and source summarises all documents; sketches
merge, so they are built where the rows are and only sketches are shuffled. A document
fails if a measure lies far beyond the upper or lower quartile of its group. The fewer documents
a group has, the more the quartiles of its whole language count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonomist.llm.storage import stored
from taxonomist.llm.textarrays import blocks, per_row, text_bytes, windows, words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_echo_words")
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)

# Ratios compared with their group's quartiles, and the least spread between quartiles
# that counts, so that groups of nearly equal documents keep normal variation.
RATIOS = {
    "word_length": ("word_chars", "n_words", 0.5),
    "symbols": ("n_symbols", "n_words", 0.02),
    "duplicate_lines": ("n_dup_lines", "n_words", 0.02),
    "repeated_words": ("n_repeat_words", "n_words", 0.06),
    "echoed_words": ("n_echo_words", "n_words", 0.03),
}
FENCE = 5.0
HALF_WEIGHT = 100  # a group with so many documents counts as much as its language


def repeated_words(found, count: int) -> np.ndarray:
    """Words of each row that lie in a window of REPEAT_WINDOW words found more than once."""
    hashes, whole = windows(found, REPEAT_WINDOW)
    at = np.flatnonzero(whole)
    if not len(at):
        return np.zeros(count, np.int64)
    keys = hashes[at] ^ (found.row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    equal = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:]] |= equal
    twice[order[:-1]] |= equal
    change = np.zeros(len(found.row) + 1, np.int64)
    change[at[twice]] += 1
    np.subtract.at(change, at[twice] + REPEAT_WINDOW, 1)
    return per_row(found.row[np.cumsum(change[:-1]) > 0], count)


def _measure_block(texts: pa.Array) -> list[np.ndarray]:
    data, bounds = text_bytes(texts)
    found, count = words(data, bounds), len(texts)
    symbols = np.flatnonzero(np.isin(data, SYMBOLS))
    duplicates = np.zeros(count, np.int64)
    for i in np.unique(np.searchsorted(bounds, np.flatnonzero(data == 10), "right") - 1):
        lines = [x for x in data[bounds[i]:bounds[i + 1]].tobytes().split(b"\n") if x.strip()]
        duplicates[i] = len(lines) - len(set(lines))
    echo = (found.row[1:] == found.row[:-1]) & (found.hash[1:] == found.hash[:-1])
    return [per_row(found.row, count),
            np.bincount(found.row, found.chars, count).astype(np.int64),
            per_row(np.searchsorted(bounds, symbols, "right") - 1, count),
            duplicates, repeated_words(found, count), per_row(found.row[1:][echo], count)]


def measure(text: Column) -> Column:
    """Struct of the measures of a text, all long; a null text has no words.

    n_words and word_chars count words and their characters, n_symbols the characters of SYMBOLS,
    n_dup_lines lines with a word that equal an earlier line, n_repeat_words words in windows of
    REPEAT_WINDOW words found more than once, and n_echo_words words that equal the one before.
    """

    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def measured(texts: pa.Array) -> pa.Array:
        parts = [_measure_block(x) for x in blocks(texts)] or [[np.zeros(0, np.int64)] * len(MEASURES)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(column)) for column in zip(*parts)], list(MEASURES))

    # Else a later filter on a measure would compute all measures a second time.
    return measured.asNondeterministic()(text)


def measured(documents: DataFrame, text: str = "text",
             groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row per document: all its columns as the struct `document`, groups and measures.

    The first of the groups is the language. A null or empty text has no words.
    """
    rows = documents.select(F.struct("*").alias("document"), measure(F.col(text)).alias("m"),
                            F.array(*(F.col(g).cast("string") for g in groups)).alias("group"))
    return rows.select("document", "group", "m.*")


def with_ratios(rows: DataFrame) -> DataFrame:
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.select(
        "*", base_failed.alias("base_failed"),
        *((F.col(a) / F.greatest(F.col(b), F.lit(1))).alias(r) for r, (a, b, _) in RATIOS.items()))


def group_limits(rows: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each ratio, for each group.

    Documents that fail the fixed base rules don't shape the limits. The limits lie between those
    of the group and those of its language, nearer to the group's the more documents it has.
    """
    sketches = stored(with_ratios(rows).filter(~F.col("base_failed")).groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(r).alias(r) for r in RATIOS)))
    # An array, as the group is, so that a null language equals itself.
    language = F.slice("group", 1, 1)

    def limits(sketch: str, spread: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        room = FENCE * F.greatest(high - low, F.lit(spread))
        return F.struct((low - room).alias("low"), (high + room).alias("high"))

    own = sketches.select("group", language.alias("language"), "n", *(
        limits(r, spread).alias(r) for r, (_, _, spread) in RATIOS.items()))
    whole = sketches.groupBy(language.alias("language")).agg(
        *(F.kll_merge_agg_double(r).alias(r) for r in RATIOS)).select("language", *(
            limits(r, spread).alias(f"all_{r}") for r, (_, _, spread) in RATIOS.items()))
    weight = F.col("n") / (F.col("n") + HALF_WEIGHT)
    return own.join(whole, "language").select(F.col("group").alias("limited_group"), *(
        (weight * F.col(f"{r}.{end}") + (1 - weight) * F.col(f"all_{r}.{end}")).alias(f"{end}_{r}")
        for r in RATIOS for end in ("low", "high")))


def apply_quality_rules(rows: DataFrame) -> DataFrame:
    """Add base_failed and kept to the rows of `measured`.

    base_failed: fewer than MIN_WORDS words, or more than MAX_REPEATED_PERCENT percent of
    the words repeated. kept: not so, and each ratio within the limits for the row's group.
    A group with a null language or source is a group like any other, and repeated rows are
    judged alike. The rows are read twice, for the limits and for the verdicts.
    """
    # Stored, so that Spark knows their size when it decides whether to broadcast them.
    limits = stored(group_limits(rows))
    within = F.lit(True)
    for r in RATIOS:
        within &= F.col(r).between(F.col(f"low_{r}"), F.col(f"high_{r}"))
    return with_ratios(rows).join(limits, F.col("group") == F.col("limited_group"), "left").select(
        *rows.columns, "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))
