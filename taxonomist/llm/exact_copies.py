"""Exact deduplication of a growing folder of documents by a stream with keyed state.

Texts are equal if they are the same without white space. The state has an entry for each digest of a text:
the number of documents, and the identifier and place of the one that stays. It is kept on disk by RocksDB
and never expires, so a document that arrives years later still meets its earlier copies.

A digest only proposes copies. Texts whose digest occurs more than once are read again from their places
and compared byte for byte; if different texts share a digest, they are told apart by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from taxonomist.llm.storage import stored

# RocksDB would reserve some megabytes of disk for each partition of the state, however small it is.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
WHITE_SPACE = " \t\n\v\f\r"

# Texts to compare are found by the hash of their place: so many words of 64 bits say which hashes are in
# question, at most 2 MB. With many millions of copies the bits fill up and more texts are read again than needed.
MARK_WORDS = 1 << 17

MEMBERS = "doc_id {key}, digest string, n_chars int, file string, row long"
GROUPS = "digest string, size long, keep struct<fewer: int, doc_id: {key}, file: string, row: long>"


def body(text: Column) -> Column:
    """A text without white space; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    for mark in WHITE_SPACE:
        text = F.replace(text, F.lit(mark), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def place() -> list[Column]:
    """Where a row's content lies: its file and its number there."""
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


def _finish(query: DataStreamWriter, checkpoint: str) -> None:
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def take_in(spark: SparkSession, documents: str, folder: str, key: str = "doc_id", text: str = "text",
            digest: Callable[[Column], Column] = sha256) -> None:
    """Add what is new in the Parquet file or folder `documents` to the state in `folder`.

    Each file is taken in once, also if the job stops and is run again. The files must stay where they are.
    """
    schema = spark.read.parquet(documents).schema
    documents = documents.rstrip("/")
    pattern = f"{documents[:-1]}[{documents[-1]}]"  # a stream reads a single file only by a pattern
    arriving = spark.readStream.schema(schema).parquet(pattern).select(
        F.col(key).alias("doc_id"), digest(body(F.col(text))).alias("digest"),
        F.coalesce(F.length(text), F.lit(0)).alias("n_chars"), *place())
    _finish(arriving.writeStream.format("parquet").option("path", f"{folder}/members"), f"{folder}/arrivals")

    members = spark.readStream.schema(MEMBERS.format(key=schema[key].dataType.simpleString())).parquet(
        f"{folder}/members")
    groups = members.groupBy("digest").agg(
        F.count(F.lit(1)).alias("size"),
        F.min(F.struct((-F.col("n_chars")).alias("fewer"), "doc_id", "file", "row")).alias("keep"))

    def changed(rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{folder}/groups/batch={batch}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        _finish(groups.writeStream.outputMode("update").foreachBatch(changed), f"{folder}/state")
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def texts_at(documents: DataFrame, places: DataFrame, key: str, text: str) -> DataFrame:
    """doc_id, body and n_chars of the rows at these places, and of a few others.

    Only they are shuffled afterwards, not all texts.
    """
    spot = F.xxhash64("file", "row")
    word, bit = F.pmod(spot, F.lit(MARK_WORDS)), F.pmod(F.shiftright(spot, 32), F.lit(64)).cast("int")
    marks = places.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mark")) \
        .groupBy("word").agg(F.bit_or("mark").alias("marks"))
    found = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), *place()).select(
        "doc_id", "text", word.alias("word"), bit.alias("bit"))
    return found.join(F.broadcast(marks), "word").filter(
        F.call_function("shiftright", F.col("marks"), F.col("bit")).bitwiseAND(F.lit(1)) == 1).select(
        "doc_id", body(F.col("text")).alias("body"), F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"))


def copies(spark: SparkSession, documents: str, folder: str, key: str = "doc_id", text: str = "text",
           digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row for each document taken in: doc_id, keep_id, group_size, kept and digest.

    Of equal texts, the one with the most characters stays, white space included, then the one with the
    smallest id. keep_id: its id. Null texts and texts of white space are equal to the empty text.
    The ids must be unique.
    """
    kind = spark.read.parquet(documents).schema[key].dataType.simpleString()
    members = spark.read.schema(MEMBERS.format(key=kind)).parquet(f"{folder}/members")
    # A group only grows, so its largest size is its latest state.
    groups = stored(spark.read.schema(GROUPS.format(key=kind)).parquet(f"{folder}/groups").filter("size > 1")
                    .groupBy("digest").agg(F.max_by("keep", "size").alias("keep"), F.max("size").alias("size")))
    hits = members.join(groups.select("digest"), "digest", "left_semi")
    texts = texts_at(spark.read.parquet(documents), hits, key, text).withColumn("digest", digest(F.col("body")))
    unequal = stored(texts.groupBy("digest").agg(F.min("body").alias("low"), F.max("body").alias("high"))
                     .filter("low != high").select("digest"))
    found = members.join(groups, "digest", "left").select(
        "doc_id", F.coalesce("keep.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"), "digest")
    if not unequal.isEmpty():
        apart = texts.join(unequal, "digest", "left_semi")
        by_bytes = apart.groupBy("digest", "body").agg(
            F.count(F.lit(1)).alias("group_size"),
            F.min(F.struct((-F.col("n_chars")).alias("fewer"), "doc_id")).alias("keep"))
        found = found.join(unequal, "digest", "left_anti").unionByName(
            apart.join(by_bytes, ["digest", "body"]).select(
                "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", "digest"))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        "digest")
