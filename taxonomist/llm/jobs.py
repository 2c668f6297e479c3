"""Jobs that apply each operator to the documents of a folder.

Each takes a session and the folder of the tables, and returns one row per document, or per
piece of one. They reduce texts, ids and files to sizes and checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonomist.llm import (
    exact_copies, fingerprints, language, language_model, mixing, near_duplicates, packing, quality_classifier,
    quality_rules, sharding, token_files,
)
from taxonomist.llm.ordering import with_running_totals
from taxonomist.llm.storage import new_folder, stored
from taxonomist.llm.tokens import token_ids

SHARDS = 16
WORDS = r"[^\x20\x09-\x0D]+"
BATCH_ROWS = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Let the session read rows, and pass them to Python workers, BATCH_ROWS at a time.

    Texts are long: with Spark's usual 4,096 and 10,000 rows, executors and their workers would hold much more
    than they work on.
    """
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(doc_id: str = "doc_id") -> Column:
    """A number from 0 to 4 that splits documents into five parts."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four of five of those with a language."""
    documents = table(spark, folder, "documents")
    model = language.learn_languages(documents.filter(fold() != 0))
    found = language.identify(F.col("text"), model, spark)
    return documents.select("doc_id", (fold() == 0).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edited text ends in the start of the next document, by descending id, instead of its own last
    third. The result has how alike the fingerprints of both texts and of both documents are.
    """
    documents = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = stored(with_running_totals(documents.select("doc_id", F.length("text").cast("long").alias("n_chars")),
                                     ["doc_id"], "place"))
    count = max(ids.count(), 1)
    following = ids.select(F.col("doc_id").alias("next_id"), F.pmod(F.col("place") + 1, F.lit(count)).alias("place"))
    pairs = stored(ids.join(following, "place").select(
        "doc_id", "next_id", "n_chars", F.expr("n_chars div 3").alias("cut")))
    heads = pairs.select(F.col("doc_id").alias("for_id"), F.col("next_id").alias("doc_id"), "cut").join(
        documents, "doc_id").select(F.col("for_id").alias("doc_id"),
                                    F.substring("text", F.lit(1), F.col("cut").cast("int")).alias("head"))
    edited = documents.join(pairs, "doc_id").join(heads, "doc_id").select(
        "doc_id", "next_id", "n_chars", "text", F.concat(F.substring(
            "text", F.lit(1), (F.col("n_chars") - F.col("cut")).cast("int")), "head").alias("edited"))
    marked = stored(edited.select(
        "doc_id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("text")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited")).alias("edited_fingerprint")))
    others = marked.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return marked.join(others, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document to files, and index what the files hold."""
    path = new_folder(spark, "tokens")
    ids = token_ids(F.col("text"), tokenizer_file("word_bpe_49k.json"), 1, spark)
    token_files.write_token_files(table(spark, folder, "documents"), ids, path)
    return token_files.token_index(token_files.read_token_files(spark, path))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document, and whether the quality rules keep it."""
    documents = table(spark, folder, "documents")
    rows = quality_rules.measured(documents).withColumn("document", F.struct("document.doc_id"))
    return quality_rules.apply_quality_rules(stored(rows)).select("document.doc_id", "*").drop(
        "document", "group")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document by its words and its source, and the source's part in its language.

    A labelled document is good if its quality is 1 and it isn't toxic.
    """
    documents = table(spark, folder, "documents").select(
        "doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return quality_classifier.classify(documents, table(spark, folder, "labels").select(
        "doc_id", good.alias("good")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document; shards differ by one document at most."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a model of four of five documents."""
    documents = table(spark, folder, "documents")
    return language_model.score(documents, fold() != 1).select(
        "doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        (-F.col("score") * F.log2(F.lit(10.0)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    from pyspark.sql import Window

    rows = stored(table(spark, folder, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = rows.select("source").distinct().withColumn("weight", number % 3 + 1)
    return mixing.mix_sources(rows, weights).select(
        "doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
        (F.col("copies") * F.col("size")).alias("taken"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every tokenised document in sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"), end_id=0)


def document_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays of every group of equal texts."""
    documents, state = f"{folder.rstrip('/')}/documents.parquet", new_folder(spark, "exact-copies")
    exact_copies.take_in(spark, documents, state)
    return exact_copies.copies(spark, documents, state).withColumnRenamed("digest", "text_sha256")
