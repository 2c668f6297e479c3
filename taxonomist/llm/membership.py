"""Leaving out rows by their ids without shuffling the rows that stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of 64 bits that say which hashes of ids are to go: at most 2 MB. With many millions of ids the bits fill up,
# and more rows than needed take the way through the exact join.
MARK_WORDS = 1 << 17


def without(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose `key` is not among `ids`, a stored table with that column alone. Rows with a null key stay."""
    spot = F.xxhash64(key)
    word = F.pmod(spot, F.lit(MARK_WORDS)).alias("word")
    bit = F.pmod(F.shiftright(spot, 32), F.lit(64)).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = ids.select(word, mark.alias("mark")).groupBy("word").agg(F.bit_or("mark").alias("marks"))
    marked = F.coalesce(F.col("marks").bitwiseAND(F.col("mark")) != 0, F.lit(False))
    found = rows.select(F.struct("*").alias("row"), word, mark.alias("mark")).join(F.broadcast(marks), "word", "left")
    return found.filter(~marked).select("row.*").unionByName(
        found.filter(marked).select("row.*").join(ids, key, "left_anti"))
