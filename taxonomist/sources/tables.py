"""Reading the raw input tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from taxonomist.schemas import INPUT_TABLES
from taxonomist.session import apply_session_defaults


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw input table `name` stored as Parquet under `base_dir`."""
    if name not in INPUT_TABLES:
        raise KeyError(f"unknown input table {name!r}")
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazily opened raw input tables of one data folder, by table name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        # Batch ids and diffs format and compare timestamps; pin UTC and ANSI.
        apply_session_defaults(spark)
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.base_dir, name)

    @cached_property
    def catalog_records(self) -> DataFrame:
        return self.table("catalog_records")

    @cached_property
    def catalog_manifests(self) -> DataFrame:
        return self.table("catalog_manifests")

    @cached_property
    def ontology_skill_docs(self) -> DataFrame:
        return self.table("ontology_skill_docs")

    @cached_property
    def ontology_concept_docs(self) -> DataFrame:
        return self.table("ontology_concept_docs")

    @cached_property
    def curated_skills(self) -> DataFrame:
        return self.table("curated_skills")

    @cached_property
    def curated_synonyms(self) -> DataFrame:
        return self.table("curated_synonyms")

    @cached_property
    def curated_redirects(self) -> DataFrame:
        return self.table("curated_redirects")

    @cached_property
    def curated_implies(self) -> DataFrame:
        return self.table("curated_implies")

    @cached_property
    def curated_capabilities(self) -> DataFrame:
        return self.table("curated_capabilities")

    @cached_property
    def curated_capability_skills(self) -> DataFrame:
        return self.table("curated_capability_skills")

    @cached_property
    def curated_sources(self) -> DataFrame:
        return self.table("curated_sources")

    @cached_property
    def tenant_visibility(self) -> DataFrame:
        return self.table("tenant_visibility")
