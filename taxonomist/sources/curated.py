"""Hand-curated tables: CSV files with declared types, normalised and staged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taxonomist import schemas
from taxonomist.plans import staging as st

# Curated CSV files by table name, with their declared schemas.
CSV_SCHEMAS = {
    "skills": schemas.CURATED_SKILLS,
    "skill_synonyms": schemas.CURATED_SYNONYMS,
    "skill_redirects": schemas.CURATED_REDIRECTS,
    "skill_implies": schemas.CURATED_IMPLIES,
    "capabilities": schemas.CURATED_CAPABILITIES,
    "capability_skills": schemas.CURATED_CAPABILITY_SKILLS,
    "sources": schemas.CURATED_SOURCES,
    "tenant_visibility": schemas.TENANT_VISIBILITY,
}


# Files that hold one kind of entity: the kind and the combined table that they are part of. Their id
# column is named for the kind.
ONE_KIND_FILES = {
    "skill_sources": ("skill", "sources"),
    "capability_sources": ("capability", "sources"),
    "tenant_skill_visibility": ("skill", "tenant_visibility"),
    "tenant_capability_visibility": ("capability", "tenant_visibility"),
}


def curated_file_schema(table: str) -> StructType:
    """The columns of a curated file with their declared types."""
    kind, combined = ONE_KIND_FILES.get(table, (None, table))
    if kind is None:
        return CSV_SCHEMAS[combined]
    return StructType([
        StructField(f"{kind}_id" if f.name == "entity_id" else f.name, f.dataType) for f in CSV_SCHEMAS[combined]
        if f.name != "entity_kind" and (table, f.name) != ("capability_sources", "source_uri")])


def read_curated_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headed curated CSV with its declared types; an empty cell, quoted or not, is null and a
    malformed row fails the read. Quoted cells can hold commas, line breaks and doubled quotes.

    A file of ONE_KIND_FILES is returned in the columns of its combined table, so that the files of both
    kinds can be united. Source files of capabilities have no source_uri; it is null.
    """
    kind, combined = ONE_KIND_FILES.get(table, (None, table))
    columns = CSV_SCHEMAS[combined]
    in_file = curated_file_schema(table)
    rows = (spark.read.schema(in_file)
            .option("header", True).option("mode", "FAILFAST")
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("emptyValue", "")
            .csv(path))
    rows = rows.select(*(F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType == StringType() else f.name
                         for f in in_file))
    if kind is None:
        return rows
    rows = rows.withColumnRenamed(f"{kind}_id", "entity_id").withColumn("entity_kind", F.lit(kind))
    return rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in columns))


def staged_curated(skills, synonyms, redirects, implies, capabilities, capability_skills,
                   sources, visibility) -> dict[str, DataFrame]:
    """The ten normalised curated tables; normalisation drops no rows."""
    return {
        "curated_skills": st.curated_skills(skills),
        "curated_synonyms": st.curated_synonyms(synonyms),
        "curated_redirects": st.curated_redirects(redirects),
        "curated_implies": st.curated_implies(implies),
        "curated_skill_sources": st.curated_skill_sources(sources),
        "curated_capabilities": st.curated_capabilities(capabilities),
        "curated_capability_skills": st.curated_capability_skills(capability_skills),
        "curated_capability_sources": st.curated_capability_sources(sources),
        "curated_skill_visibility": st.curated_skill_visibility(visibility),
        "curated_capability_visibility": st.curated_capability_visibility(visibility),
    }


def load_curated(spark: SparkSession, out_root: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Write each staged curated table under out_root/<table>; returns table_name,
    row_count of what was written."""
    counts = []
    for name, df in tables.items():
        path = f"{out_root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).select(F.lit(name).alias("table_name"),
                                                      F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
