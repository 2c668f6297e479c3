from pyspark.sql import functions as F

from taxonomist.functions.text import fold, slug_family, slug_loader, slug_sql

CASES = [
    # name, loader slug, sql slug
    ("C++", "c-plus-plus", "c-plus-plus"),
    ("C#", "c-sharp", "c-sharp"),
    (".NET", "net", "net"),
    ("C++11", "c-plus-plus11", "c-plus-plus11"),
    ("Café Operations", "caf-operations", "caf-operations"),
    ("---", "unnamed", ""),
    ("  Data  Ops ", "data-ops", "data-ops"),
    ("Data-Ops", "data-ops", "data-ops"),
    ("a 2", "a-2", "a-2"),
    ("ÉCLAIR Tooling", "clair-tooling", "clair-tooling"),
    (None, None, None),
]


def test_slug_rules(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in CASES], "name string")
    got = {r.name: (r.slug, r.sql) for r in df.select(
        "name", slug_loader("name").alias("slug"), slug_sql("name").alias("sql")).collect()}
    for name, loader, sql in CASES:
        assert got[name] == (loader, sql), name


def test_family_and_fold(spark):
    df = spark.createDataFrame([("a-2-3",), ("a",), ("2-3",), ("x-y",)], "s string")
    fam = [r[0] for r in df.select(slug_family("s")).collect()]
    assert fam == ["a", "a", "2", "x-y"]
    folded = spark.createDataFrame([("  MiXed ",), (None,)], "s string").select(fold("s")).collect()
    assert [r[0] for r in folded] == ["mixed", None]
    assert spark.range(1).select(F.trim(F.lit("\tx "))).first()[0] == "\tx"


def test_loader_slug_matches_python_rule_on_random_text(spark):
    import random
    import re
    rng = random.Random(17)
    alphabet = "abcXYZ019 -_.+#/éÉüßÆ&()'"
    names = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(400)]

    def rule(text):
        text = text.replace("++", "-plus-plus").replace("#", "-sharp")
        s = re.sub(r"[^a-z0-9]+", "-", text.lower()).strip("-")
        return s or "unnamed"

    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.slug for r in df.select("name", slug_loader("name").alias("slug")).collect()}
    assert all(got[n] == rule(n) for n in names)
