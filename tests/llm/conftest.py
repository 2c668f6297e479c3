import random

import pytest

WORDS = ["the", "of", "and", "stone", "river", "über", "naïve", "light", "to", "a", "moss", "it's", "cold"]


def prose(rng: random.Random, count: int) -> str:
    """Made-up text for the tests."""
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", ". ", "\n", "  ", ",\t"])
                   for _ in range(count))


@pytest.fixture(scope="session")
def odd_rows():
    """Rows (doc_id, text, lang, source, part) with nulls, empty, very long and repeated texts."""
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "One", "a b c d", "日本語 の 文", "x\x1cy \x85z\xa0q", "é" * 3000]
    texts += [prose(rng, n) for n in (3, 25, 60, 200, 200, 30_000)]
    texts += [texts[-2], texts[-2], "spam " * 300, "#$% & | " * 30, "\n".join(["same line here"] * 9)]
    texts += [prose(rng, rng.randrange(400)) for _ in range(80)]
    sources = [None, "s1", "s2", "s2", "s2", "s3"]
    return [(i * 7, t, rng.choice([None, "en", "fr"]), rng.choice(sources), i % 3)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """With a column named like one of the operators' own."""
    return spark.createDataFrame(
        odd_rows, "doc_id long, text string, lang string, source string, size int").withColumnRenamed(
        "size", "_block").repartition(3)
