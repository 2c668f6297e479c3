"""Joins that leave texts where they are give what plain joins give."""

from collections import Counter

from pyspark.sql import functions as F

from taxonomist.llm import membership
from taxonomist.llm.mixing import mix_sources, repeated


def test_documents_are_repeated_as_the_mix_says(spark, odd_documents):
    rows = odd_documents.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).alias("size"))
    weights = spark.createDataFrame([(None, 5.0), ("s1", 1.0), ("s2", 0.3)], "source string, weight double")
    mixed = mix_sources(rows, weights)
    copies = {r.doc_id: r.copies for r in mixed.collect()}
    result = repeated(odd_documents, mixed)
    assert result.columns == odd_documents.columns
    assert Counter(r.doc_id for r in result.collect()) == Counter({k: n for k, n in copies.items() if n})
    assert len(set(copies.values())) > 2
    assert repeated(odd_documents.limit(0), mixed.limit(0)).count() == 0


def test_rows_are_left_out_by_id(spark, monkeypatch):
    rows = spark.range(5000).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.lit("x").alias("word"))
    gone = spark.range(0, 5000, 7).select(F.col("id").alias("doc_id"))
    expected = {None} | {i for i in range(1, 5000) if i % 7}
    for words in (membership.MARK_WORDS, 2):  # with two words, all bits are set
        monkeypatch.setattr(membership, "MARK_WORDS", words)
        kept = [r.doc_id for r in membership.without(rows, gone).collect()]
        assert len(kept) == len(expected) and set(kept) == expected
    assert membership.without(rows, gone.limit(0)).count() == 5000
