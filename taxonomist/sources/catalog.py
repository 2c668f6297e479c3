"""The versioned vendor catalog: manifests, export records, flattening, attributions.

Export records arrive as one row per element of an export file's data[] array. The
rules below decide which records an import keeps:

* identical re-deliveries of a record (same version and record_pos) count once;
* a record with a null id or a null name is quarantined;
* an id found at several positions keeps its lowest position; later ones are
  quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from taxonomist import schemas
from taxonomist.session import reuse

CATALOG_SOURCE = "lightcast"
BATCH_PREFIX = "lightcast_"

# So many ids are sent to every task rather than shuffling whole records to them.
FEW_IDS = 200_000


def batch_id(version: Column | str, at: Column | str) -> Column:
    """Import batch id: 'lightcast_' + version + '_' + time as yyyyMMddHHmmss (UTC)."""
    v = F.col(version) if isinstance(version, str) else version
    t = F.col(at) if isinstance(at, str) else at
    return F.concat(F.lit(BATCH_PREFIX), v, F.lit("_"), F.date_format(t, "yyyyMMddHHmmss"))


def batch_id_text(version: str, at) -> str:
    """The same id computed in Python for one known version and load time.

    Spark returns timestamps without a zone, in the local time of the driver's machine.
    """
    return f"{BATCH_PREFIX}{version}_{at.astimezone(timezone.utc).strftime('%Y%m%d%H%M%S')}"


def catalog_versions(manifests: DataFrame) -> DataFrame:
    """Manifest rows in release order with their rank and neighbours.

    Columns: version, file_name, released_at, version_rank (1 = oldest),
    prev_version, next_version, next_released_at, attribution_count.
    The manifest has one row per export, so the unpartitioned window is tiny.
    """
    w = Window.orderBy(F.col("released_at").asc(), F.col("version").asc())
    return manifests.select(
        "version", "file_name", "released_at",
        F.row_number().over(w).alias("version_rank"),
        F.lag("version").over(w).alias("prev_version"),
        F.lead("version").over(w).alias("next_version"),
        F.lead("released_at").over(w).alias("next_released_at"),
        F.coalesce(F.size("attributions"), F.lit(0)).cast("int").alias("attribution_count"),
    )


def unique_records(records: DataFrame) -> DataFrame:
    """Records with identical re-deliveries counted once (one row per version, record_pos)."""
    return records.dropDuplicates(["version", "record_pos"])


def kept_records(records: DataFrame, key: Sequence[str] = ("version", "id")) -> DataFrame:
    """The records an import keeps: non-null id and name, lowest position per id.

    One shuffle on `key`; copies of the kept record collapse because they
    share its position. For records of one version, the key `id` is enough, and spares a
    later join by id the next shuffle.
    """
    valid = records.filter(F.col("id").isNotNull() & F.col("name").isNotNull())
    first = Window.partitionBy(*key).orderBy(F.col("record_pos").asc())
    return (valid.withColumn("_n", F.row_number().over(first))
            .filter(F.col("_n") == 1).drop("_n"))


def quarantined_records(records: DataFrame) -> DataFrame:
    """The rejected records with a reason: null_id, null_name or repeated_id.

    Repeated ids are found from ids and positions alone. If they are few, as they should be, the records are
    filtered where they are read and only rejected ones are shuffled.
    """
    invalid = records.filter(F.col("id").isNull() | F.col("name").isNull()).withColumn(
        "reason", F.when(F.col("id").isNull(), F.lit("null_id")).otherwise(F.lit("null_name")))
    valid = records.filter(F.col("id").isNotNull() & F.col("name").isNotNull())
    repeated = reuse(valid.groupBy("version", "id").agg(
        F.min("record_pos").alias("_first"), F.max("record_pos").alias("_last")).filter("_first < _last").drop("_last"))
    if repeated.count() <= FEW_IDS:
        repeated = F.broadcast(repeated)
    later = (valid.join(repeated, ["version", "id"]).filter("record_pos > _first")
             .select(*records.columns, F.lit("repeated_id").alias("reason")))
    return unique_records(invalid.unionByName(later))


def record_fields(records: DataFrame) -> DataFrame:
    """Flatten the struct fields of export records null-safely."""
    return records.select(
        "*",
        F.col("type.id").alias("type_id"), F.col("type.name").alias("type_name"),
        F.col("category.id").alias("category_id"), F.col("category.name").alias("category_name"),
        F.col("subcategory.id").alias("subcategory_id"),
        F.col("subcategory.name").alias("subcategory_name"),
    )


def require_manifest(manifests: DataFrame, version: str):
    """The manifest row of `version`; raises when the version has none."""
    rows = manifests.filter(F.col("version") == F.lit(version)).limit(2).collect()
    if not rows:
        raise ValueError(f"catalog version {version!r} has no manifest entry")
    if len(rows) > 1:
        raise ValueError(f"catalog version {version!r} has several manifest entries")
    return rows[0]


EXPORT_COLUMNS = ["record_pos", "id", "name", "type_id", "type_name", "info_url",
                  "description", "description_source", "category_id", "category_name",
                  "subcategory_id", "subcategory_name", "is_software", "is_language"]


def read_catalog_export(records: DataFrame, manifests: DataFrame, version: str) -> DataFrame:
    """The records of one export version in file order, following its manifest entry.

    Every field is returned as given (nulls kept); identical re-deliveries count
    once; records sharing an id but differing are all kept.
    """
    entry = require_manifest(manifests, version)
    rows = records.filter((F.col("version") == F.lit(version))
                          & (F.col("file_name") == F.lit(entry["file_name"])))
    return record_fields(unique_records(rows)).select(*EXPORT_COLUMNS).orderBy("record_pos")


def record_payload(prefix: str = "") -> Column:
    """The whole export record as JSON text with its original field names."""
    c = (lambda n: F.col(prefix + n))
    return F.to_json(F.struct(
        c("id").alias("id"), c("name").alias("name"), c("type").alias("type"),
        c("info_url").alias("infoUrl"), c("description").alias("description"),
        c("description_source").alias("descriptionSource"), c("category").alias("category"),
        c("subcategory").alias("subcategory"), c("is_software").alias("isSoftware"),
        c("is_language").alias("isLanguage"),
    ))


RAW_ROW_COLUMNS = ["import_batch_id", "source_id", "skill_id", "name", "type_id", "type_name",
                   "info_url", "description", "description_source", "category_id",
                   "category_name", "subcategory_id", "subcategory_name", "is_software",
                   "is_language", "payload", "imported_at"]


def flatten_catalog(records: DataFrame, import_batch_id: Column | str, now: Column) -> DataFrame:
    """Raw catalog rows: the seventeen-column row plus record_pos, skill_id left null.

    `records` must already hold only kept records (see kept_records).
    """
    bid = F.lit(import_batch_id) if isinstance(import_batch_id, str) else import_batch_id
    return record_fields(records).select(
        bid.alias("import_batch_id"), F.col("id").alias("source_id"),
        F.lit(None).cast("string").alias("skill_id"), "name", "type_id", "type_name",
        "info_url", "description", "description_source", "category_id", "category_name",
        "subcategory_id", "subcategory_name", "is_software", "is_language",
        (F.col("payload") if "payload" in records.columns else record_payload()).alias("payload"), now.cast("timestamp").alias("imported_at"),
        "record_pos",
    )


def extract_attributions(manifests: DataFrame, at: Column | None = None) -> DataFrame:
    """One row per attribution entry of each export; a null name or text becomes ''.

    `at` is the load time of each export; by default its release time.
    """
    loaded = F.col("released_at") if at is None else at
    return (manifests
            .select("version", loaded.alias("_at"),
                    F.posexplode("attributions").alias("ordinal", "a"))
            .select(batch_id("version", "_at").alias("import_batch_id"),
                    F.col("ordinal").cast("int").alias("ordinal"),
                    F.coalesce(F.col("a.name"), F.lit("")).alias("name"),
                    F.coalesce(F.col("a.text"), F.lit("")).alias("text"),
                    F.col("_at").alias("imported_at")))


def fingerprint_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """SHA-256 of each import file: path, sha256. Recorded, never used to skip a load."""
    return (spark.read.format("binaryFile").load(paths)
            .select("path", F.sha2("content", 256).alias("sha256")))


def joint_fingerprint() -> Column:
    """Aggregate of `fingerprint_files` for the parts of one export: the SHA-256 of their digests in order of path.

    An export in one file keeps the digest of that file.
    """
    digests = F.transform(F.array_sort(F.collect_list(F.struct("path", "sha256"))), lambda part: part["sha256"])
    return F.when(F.count(F.lit(1)) == 1, F.max("sha256")).otherwise(F.sha2(F.concat_ws("", digests), 256))


def fingerprint_records(records: DataFrame, block_rows: int = 65536) -> DataFrame:
    """SHA-256 content fingerprint of an export held as rows, in file order.

    Two levels, so that no task concatenates more than `block_rows` row hashes:
    each block of consecutive positions is hashed from its ordered row hashes, then
    the ordered block hashes are hashed once. Identical re-deliveries count once. Rows are
    hashed where they are read, so only hashes are shuffled. One row: sha256.
    """
    row_hash = F.sha2(F.concat_ws("|", F.col("record_pos").cast("string"), record_payload()), 256)
    blocks = (records.select("record_pos", F.unhex(row_hash).alias("h"))
              .groupBy("record_pos").agg(F.min("h").alias("h"))
              .groupBy(F.floor(F.col("record_pos") / block_rows).alias("block"))
              .agg(F.sha2(F.concat_ws("", F.transform(
                  F.array_sort(F.collect_list(F.struct("record_pos", "h"))),
                  lambda s: F.lower(F.hex(s["h"])))), 256).alias("h")))
    return blocks.agg(F.sha2(F.concat_ws("", F.transform(
        F.array_sort(F.collect_list(F.struct("block", "h"))), lambda s: s["h"])), 256)
        .alias("sha256"))


# Field names of one element of an export's data[] array.
EXPORT_RECORD_SCHEMA = StructType([
    StructField("id", StringType()), StructField("name", StringType()),
    StructField("type", schemas.ID_NAME), StructField("infoUrl", StringType()),
    StructField("description", StringType()), StructField("descriptionSource", StringType()),
    StructField("category", schemas.INT_ID_NAME), StructField("subcategory", schemas.INT_ID_NAME),
    StructField("isSoftware", BooleanType()), StructField("isLanguage", BooleanType()),
])
# Records are read as text first, so that their other fields stay in the payload.
EXPORT_FILE_SCHEMA = StructType([
    StructField("attributions", schemas.CATALOG_MANIFESTS["attributions"].dataType),
    StructField("data", ArrayType(StringType())),
])
MANIFEST_FILE_SCHEMA = "version string, filename string, source string, notes string"


def read_manifest_files(spark: SparkSession, pattern: str) -> list[Row]:
    """The manifests of exports: JSON objects with version and filename (required). One for each export."""
    rows = spark.read.schema(MANIFEST_FILE_SCHEMA).option("multiLine", True).json(pattern).orderBy("version").collect()
    if not rows or not all(r.version and r.filename for r in rows):
        raise ValueError(f"{pattern} is not a manifest with version and filename")
    return rows


def read_export_files(spark: SparkSession, manifest_path: str, received_at,
                      partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """`read_export` of the export that a manifest file names."""
    entries = read_manifest_files(spark, manifest_path)
    if len(entries) > 1:
        raise ValueError(f"{manifest_path} has several manifests")
    return read_export(spark, manifest_path.rsplit("/", 1)[0], entries[0], received_at, partitions)


def read_export(spark: SparkSession, folder: str, entry: Row, received_at,
                partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Read an export as (records, manifest row) in the shape of the raw input tables.

    The manifest names the version and the export file beside it; every element of
    the export's data[] array becomes one record with its 1-based file position. A
    JSON document is read whole by one task, so the records are spread over
    `partitions` tasks (default: the shuffle partition count) right after. A large export can be a folder of
    such documents, which are read in parallel; positions then run on from one to the next, by file name. `payload`
    is the whole record, unknown fields included. A missing or malformed file fails the read.
    """
    # As a JSON source, the file would be opened anew for the text of each record.
    document = F.from_json(F.ltrim("value", F.lit("\ufeff")), EXPORT_FILE_SCHEMA, {"mode": "FAILFAST"})
    export = (spark.read.text(f"{folder}/{entry.filename}", wholetext=True)
              .select(document.alias("document"), F.col("_metadata.file_path").alias("part"))
              .select("document.*", "part"))
    # One row for each document.
    parts = reuse(export.select("part", "attributions", F.coalesce(F.size("data"), F.lit(0)).cast("long").alias("size")))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = F.lit(received_at).cast("timestamp")
    records = (export.join(F.broadcast(starts), "part")
               .select("start", F.posexplode("data").alias("pos", "payload"))
               .repartition(n)
               .withColumn("r", F.from_json("payload", EXPORT_RECORD_SCHEMA))
               .select(F.lit(entry.version).alias("version"), F.lit(entry.filename).alias("file_name"),
                       (F.col("start") + F.col("pos") + 1).alias("record_pos"),
                       F.col("r.id").alias("id"), F.col("r.name").alias("name"),
                       F.col("r.type").alias("type"), F.col("r.infoUrl").alias("info_url"),
                       F.col("r.description").alias("description"),
                       F.col("r.descriptionSource").alias("description_source"),
                       F.col("r.category").alias("category"),
                       F.col("r.subcategory").alias("subcategory"),
                       F.col("r.isSoftware").alias("is_software"),
                       F.col("r.isLanguage").alias("is_language"), at.alias("received_at"), "payload"))
    manifest = parts.agg(F.min_by("attributions", F.when(F.col("attributions").isNotNull(), F.col("part"))).alias(
        "attributions")).select(
        F.lit(entry.version).alias("version"), F.lit(entry.filename).alias("file_name"),
        F.lit(entry.source).alias("source"), F.lit(entry.notes).alias("notes"),
        at.alias("released_at"), F.col("attributions"))
    return records, manifest
