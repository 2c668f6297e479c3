"""Ontology reload: replace the raw skill and concept document tables.

Each kind loads on its own. Identical repeated rows count once. A document with a
null name or a payload that is not a JSON object is quarantined. A name (exact,
case-sensitive) left in several rows either fails the load of that kind, keeping
the previous table (mode 'strict'), or sends every row of that name to quarantine
(mode 'quarantine').

Layout under the root: <kind>/load=<n>/ holds each load and _loads/ the load
events; readers take the newest load of each kind, so a replacement becomes visible
only when its event is written, after the data.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonomist.functions.jsonfields import is_json_object

KINDS = ("skill", "concept")
LOADS_SCHEMA = "kind string, load long"
DOC_COLUMNS = ["name", "payload", "import_ref", "imported_at"]


class DuplicateDocumentNames(ValueError):
    """A strict load found a document name in several rows."""


def validate_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into (loadable, quarantined with reason), repeated names kept
    in loadable and flagged with column `repeated`."""
    rows = docs.select(*DOC_COLUMNS).distinct()
    bad = F.when(F.col("name").isNull(), F.lit("null_name")).when(
        ~is_json_object("payload"), F.lit("not_an_object"))
    checked = rows.withColumn("reason", bad)
    good = checked.filter(F.col("reason").isNull()).drop("reason")
    repeated = good.groupBy("name").agg((F.count(F.lit(1)) > 1).alias("repeated"))
    loadable = good.join(repeated, "name").select(*DOC_COLUMNS, "repeated")
    return loadable, checked.filter(F.col("reason").isNotNull())


def read_documents(spark: SparkSession, path: str, imported_at, import_ref: str | None = None) -> DataFrame:
    """The documents of a JSON file in the columns of the raw tables; payload is the whole document.

    A `.jsonl` file has a document on each line and is read in parallel. Any other file is one JSON array,
    which a single task parses before its documents are spread over all tasks.
    """
    if path.endswith(".jsonl"):
        payloads = spark.read.text(path).filter(F.trim("value") != "").select(F.col("value").alias("payload"))
    else:
        documents = F.from_json("value", "array<string>", {"mode": "FAILFAST"})
        payloads = spark.read.text(path, wholetext=True).select(F.explode(documents).alias("payload")).repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")))
    return payloads.select(F.get_json_object("payload", "$.name").alias("name"), "payload",
                           F.lit(import_ref).cast("string").alias("import_ref"),
                           F.lit(imported_at).cast("timestamp").alias("imported_at"))


def read_import_ref(spark: SparkSession, path: str) -> str | None:
    """The `ref` of an import's JSON description, or None if there is no such file."""
    try:
        row = spark.read.schema("ref string").json(path, multiLine=True).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row.ref if row else None


class OntologyStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _loads(self) -> list:
        try:
            return self.spark.read.schema(LOADS_SCHEMA).parquet(f"{self.root}/_loads").collect()
        except AnalysisException:
            return []

    def current(self, kind: str) -> DataFrame | None:
        loads = [r.load for r in self._loads() if r.kind == kind]
        if not loads:
            return None
        return self.spark.read.parquet(f"{self.root}/{kind}/load={max(loads)}")

    def replace(self, kind: str, docs: DataFrame, mode: str = "strict") -> DataFrame:
        """Validate and load one kind; returns the loaded table."""
        if mode not in ("strict", "quarantine"):
            raise ValueError(mode)
        loadable, quarantined = validate_documents(docs)
        loads = [r.load for r in self._loads()]
        load = (max(loads) if loads else 0) + 1
        if mode == "strict":
            dup = loadable.filter("repeated").select("name").limit(5).collect()
            if dup:
                raise DuplicateDocumentNames(
                    f"{kind} documents repeat names: {[r.name for r in dup]}")
        else:
            quarantined = quarantined.unionByName(
                loadable.filter("repeated").drop("repeated")
                .withColumn("reason", F.lit("repeated_name")))
        kept = loadable.filter(~F.col("repeated")).drop("repeated")
        quarantined.write.mode("overwrite").parquet(f"{self.root}/_quarantine/{kind}/load={load}")
        kept.write.mode("overwrite").parquet(f"{self.root}/{kind}/load={load}")
        self.spark.createDataFrame([(kind, load)], LOADS_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{self.root}/_loads")
        return self.current(kind)


def reload_ontology(spark: SparkSession, root: str, skill_docs: DataFrame,
                    concept_docs: DataFrame, mode: str = "strict") -> DataFrame:
    """Replace both raw tables; returns kind, name, payload, import_ref, imported_at of
    every loaded document."""
    store = OntologyStore(spark, root)
    skills = store.replace("skill", skill_docs, mode)
    concepts = store.replace("concept", concept_docs, mode)
    return (skills.select(F.lit("skill").alias("kind"), *DOC_COLUMNS)
            .unionByName(concepts.select(F.lit("concept").alias("kind"), *DOC_COLUMNS)))
