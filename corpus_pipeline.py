"""From raw documents to packed training sequences.

Five stages, each over all documents that the one before kept. Every stage takes a session, the documents
and the folder of the tables; all but the last return documents with the columns they came with.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonomist.llm import language, mixing, near_duplicates, packing, quality_rules
from taxonomist.llm.jobs import WORDS, table, tokenizer_file, use_small_batches
from taxonomist.llm.membership import without
from taxonomist.llm.storage import new_folder, stored

# Below this part of known n-grams, a text is in none of the corpus's languages.
LEAST_KNOWN = 0.4

# Sources share the mix by size to this power: large ones lead, small ones are heard. No
# source is repeated more than MAX_EPOCHS times.
SIZE_POWER = 0.7
MAX_EPOCHS = 3

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage with the session set for long texts, wherever its documents were read."""

    @wraps(stage)
    def prepared(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
        use_small_batches(spark)
        return stage(spark, documents, folder)

    return prepared


@in_small_batches
def keep_by_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality_rules.apply_quality_rules(quality_rules.measured(documents))
    return judged.filter("kept").select("document.*")


@in_small_batches
def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the corpus's languages; a missing language is filled in."""
    model = language.learn_languages(documents)
    found = documents.select(F.struct("*").alias("document"), language.identify(
        F.col("text"), model, spark).alias("found"))
    lang = F.coalesce("document.lang", "found.lang_pred")
    return found.filter((F.col("found.lang_pred") != language.UNKNOWN)
                        & (F.col("found.known") >= LEAST_KNOWN)).select(
        F.col("document").withField("lang", lang).alias("document")).select("document.*")


@in_small_batches
def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(documents)
    return without(documents, stored(groups.filter("doc_id != class_id").select("doc_id")))


@in_small_batches
def mix_to_weights(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix repeats them."""
    rows = stored(documents.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")))
    weights = rows.groupBy("source").agg(F.pow(F.sum("size") + 1, F.lit(SIZE_POWER)).alias("weight"))
    return mixing.repeated(documents, mixing.mix_sources(rows, weights, MAX_EPOCHS))


@in_small_batches
def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", keep_by_quality),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    documents = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, documents, folder).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
