"""Limits of the quality rules for languages and sources with few documents."""

import random

from taxonomist.llm import quality_rules


def text(rng, letters, length, count=40):
    """Made-up words for the tests."""
    return " ".join("".join(rng.choices(letters, k=length + rng.randrange(3))) for _ in range(count))


def test_a_small_group_is_judged_by_its_language(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, "abcdefgh", 4), "en", "s1") for i in range(300)]
    rows += [(i, text(rng, "กขคงจฉชซ", 25), "th", "s1") for i in range(300, 399)]
    rows += [(i, text(rng, "กขคงจฉชซ", 25), "th", "s2") for i in range(399, 402)]
    rows += [(i, text(rng, "กขคงจฉชซ", 25), None, "s1") for i in range(402, 405)]
    rows += [(i, text(rng, "abcdefgh", 4), "en", "s2") for i in range(405, 407)]
    odd = (407, text(rng, "abcdefgh", 90), "en", "s2")
    documents = spark.createDataFrame([*rows, odd], "doc_id long, text string, lang string, source string")
    judged = quality_rules.apply_quality_rules(quality_rules.measured(documents))
    kept = {r.doc_id for r in judged.filter("kept").select("document.doc_id").collect()}
    assert kept == {r[0] for r in rows}
