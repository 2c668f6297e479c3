"""Language identification with more languages than one mask holds."""

import random

from pyspark.sql import functions as F

from taxonomist.llm import language


def test_more_languages_than_bits(spark):
    rng = random.Random(2)
    rows = []
    for i in range(130):
        # Made-up words stand for the vocabulary of a made-up language.
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(20)]
        rows += [(f"l{i:03}", " ".join(rng.choices(words, k=40))) for _ in range(3)]
    documents = spark.createDataFrame(rows, "lang string, text string")
    model = language.learn_languages(documents)
    found = documents.select("lang", language.identify(F.col("text"), model, spark).alias("found"))
    assert len(model.languages) == 130
    assert found.filter("lang != found.lang_pred").count() == 0
