"""A delivery folder: catalog exports with their manifests, ontology arrays and curated CSV files.

Everything is loaded into the raw tables with declared types, and each JSON record is also kept whole, so fields
that the tables don't have aren't lost. The report says what arrived, field by field as found in the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonomist.sources.catalog import fingerprint_files, joint_fingerprint, read_export, read_manifest_files
from taxonomist.sources.curated import CSV_SCHEMAS, ONE_KIND_FILES, curated_file_schema, read_curated_csv
from taxonomist.sources.ontology import read_documents, read_import_ref

EXPORT_MANIFESTS = "manifest_*.json"
ONTOLOGY_MANIFEST = "ontology_manifest.json"
ONTOLOGY_FILES = {"ontology_skill_docs": "__aggregated_skills.json", "ontology_concept_docs": "__aggregated_concepts.json"}

# Curated files by the table of `read_curated_csv` that they hold.
CURATED_FILES = {
    "skills": "skills.csv", "skill_synonyms": "skill_synonyms.csv", "skill_redirects": "skill_redirects.csv",
    "skill_implies": "skill_implies.csv", "capabilities": "capabilities.csv",
    "capability_skills": "capability_skills.csv", "skill_sources": "skill_sources.csv",
    "capability_sources": "capability_sources.csv",
    "tenant_skill_visibility": "seed_tenant_skill_visibility.csv",
    "tenant_capability_visibility": "seed_tenant_capability_visibility.csv",
}
RAW_NAMES = {name: f"curated_{name}" for name in CSV_SCHEMAS} | {
    "skill_synonyms": "curated_synonyms", "skill_redirects": "curated_redirects", "skill_implies": "curated_implies",
    "tenant_visibility": "tenant_visibility"}


def readable_path(spark: SparkSession, folder: str, name: str, copies: str) -> str:
    """The path of a file that Spark can read. It skips files whose names begin with an underscore, so these are
    copied to the folder `copies` under a plain name, as a stream of bytes."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    settings = spark._jsc.hadoopConfiguration()
    if not name.startswith("_") or not path.getFileSystem(settings).isFile(path):
        return f"{folder}/{name}"
    copy = f"{copies}/{name.lstrip('_')}"
    target = spark._jvm.org.apache.hadoop.fs.Path(copy)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        path.getFileSystem(settings), path, target.getFileSystem(settings), target, False, settings)
    return copy


def json_fields(rows: DataFrame, file_name: Column) -> DataFrame:
    """file_name, field, record_count and filled for each field that has a value in some record. rows: payload."""
    fields = F.map_filter(F.from_json("payload", "map<string,string>"), lambda _, value: value.isNotNull())
    rows = rows.select(file_name.alias("file_name"), F.map_keys(fields).alias("fields"))
    sizes = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("record_count"))
    filled = rows.select("file_name", F.explode("fields").alias("field")).groupBy("file_name", "field").agg(
        F.count(F.lit(1)).alias("filled"))
    # One row for each file.
    return filled.join(F.broadcast(sizes), "file_name").select("file_name", "field", "record_count", "filled")


def csv_fields(rows: DataFrame, file_name: str, columns: dict[str, str]) -> DataFrame:
    """The same for the columns of a CSV file, also empty ones. columns: name in the file to name in `rows`."""
    counts = rows.agg(F.count(F.lit(1)).alias("n"), *(F.count(own).alias(own) for own in columns.values()))
    return counts.select(F.inline(F.array(*(F.struct(
        F.lit(file_name).alias("file_name"), F.lit(name).alias("field"), F.col("n").alias("record_count"),
        F.col(own).alias("filled")) for name, own in columns.items()))))


def load_delivery(spark: SparkSession, folder: str, out_root: str, received_at) -> DataFrame:
    """Write the raw tables of a delivery under out_root/<table>, and return what arrived in each file.

    The result has file_name, field (a CSV column or a top-level field of the records), record_count and filled, the
    number of records where it isn't null. Empty CSV cells are null. Nothing is reported or returned if a file is
    missing or malformed: the load fails. catalog_manifests also has the SHA-256 of each export.
    """
    folder, out_root = folder.rstrip("/"), out_root.rstrip("/")

    def write(rows: DataFrame, table: str) -> DataFrame:
        rows.write.parquet(f"{out_root}/{table}")
        return spark.read.schema(rows.schema).parquet(f"{out_root}/{table}")

    exports = [read_export(spark, folder, entry, received_at)
               for entry in read_manifest_files(spark, f"{folder}/{EXPORT_MANIFESTS}")]
    records = write(reduce(DataFrame.unionByName, (rows for rows, _ in exports)), "catalog_records")
    entries = reduce(DataFrame.unionByName, (entry for _, entry in exports))
    names = [r.file_name for r in entries.select("file_name").collect()]
    digests = fingerprint_files(spark, [f"{folder}/{name}" for name in names])
    name_in_path = F.element_at(F.filter(F.array(*(F.lit(n) for n in names)), lambda n: F.contains(
        F.url_decode("path"), F.concat(F.lit("/"), n))), 1)
    digests = digests.groupBy(name_in_path.alias("file_name")).agg(joint_fingerprint().alias("sha256"))
    write(entries.join(F.broadcast(digests), "file_name"), "catalog_manifests")
    report = [json_fields(records, F.col("file_name"))]

    import_ref = read_import_ref(spark, f"{folder}/{ONTOLOGY_MANIFEST}")
    for table, name in ONTOLOGY_FILES.items():
        path = readable_path(spark, folder, name, f"{out_root}/_files")
        documents = write(read_documents(spark, path, received_at, import_ref), table)
        report.append(json_fields(documents, F.lit(name)))

    parts: dict[str, list[DataFrame]] = {}
    for table, name in CURATED_FILES.items():
        rows = write(read_curated_csv(spark, f"{folder}/{name}", table), f"_files/{table}")
        kind, combined = ONE_KIND_FILES.get(table, (None, table))
        parts.setdefault(combined, []).append(rows)
        report.append(csv_fields(rows, name, {
            c: "entity_id" if kind and c == f"{kind}_id" else c for c in curated_file_schema(table).names}))
    for combined, frames in parts.items():
        write(reduce(DataFrame.unionByName, frames), RAW_NAMES[combined])
    return reduce(DataFrame.unionByName, report)
