"""The catalog as it stands after importing every version in release order.

Importing versions one after another from empty state is a fold over the history,
but its outcome has a closed form that Spark can compute in one pass: a record's
skill id is issued at its source id's first kept occurrence, in (release order,
file position) order, and the current batch is the newest version. Queries that only
read the resulting state use this pass; the import jobs in catalog_import write the
same state to files version by version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonomist.operators.stable_ids import history_ids
from taxonomist.session import reuse
from taxonomist.sources.catalog import batch_id, catalog_versions, kept_records, record_fields


@dataclass
class VersionInfo:
    version: str
    file_name: str
    released_at: object
    version_rank: int
    attribution_count: int


def release_order(manifests: DataFrame) -> list[VersionInfo]:
    """The exports in release order. The manifest holds one row per export."""
    rows = catalog_versions(manifests).orderBy("version_rank").collect()
    return [VersionInfo(r.version, r.file_name, r.released_at, r.version_rank,
                        r.attribution_count) for r in rows]


def versioned_kept(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Kept records of every version with release metadata.

    Rows are selected through the manifest (version and its file_name). Adds
    version_rank, released_at, next_released_at, import_batch_id and imported_at
    (the release time, the load time of a replayed history).
    """
    versions = F.broadcast(catalog_versions(manifests).select(
        "version", "file_name", "version_rank", "released_at", "next_released_at"))
    rows = records.join(versions, ["version", "file_name"], "left_semi")
    kept = kept_records(rows).join(versions, ["version", "file_name"])
    return (record_fields(kept)
            .withColumn("import_batch_id", batch_id("version", "released_at"))
            .withColumn("imported_at", F.col("released_at")))


def history_with_ids(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Kept records of every version with their stable skill_id and source_id.

    Ids are allocated once, from a stored table of names and positions. The records themselves
    stay a plain scan, so each use of the result reads only the columns and versions it needs.
    """
    kept = versioned_kept(records, manifests)
    ids = reuse(history_ids(reuse(kept.select("id", "name", "version_rank", "record_pos"))))
    return (kept.join(ids.select("source_id", "skill_id"), kept["id"] == ids["source_id"])
            .drop(ids["source_id"]).withColumn("source_id", F.col("id")))


def snapshot_of(records: DataFrame, manifests: DataFrame, version: str | None = None) -> DataFrame:
    """Kept records of one version (default: the newest, i.e. the current batch)."""
    order = release_order(manifests)
    if not order:
        return history_with_ids(records, manifests).limit(0)
    chosen = order[-1].version if version is None else version
    return history_with_ids(records, manifests).filter(F.col("version") == F.lit(chosen))


def unkeyed_snapshot(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Kept records of the newest version without skill ids, for what doesn't need them."""
    order = release_order(manifests)
    kept = versioned_kept(records, manifests)
    return kept.filter(F.col("version") == F.lit(order[-1].version)) if order else kept.limit(0)


LEDGER_COLUMNS = ["import_batch_id", "version_label", "file_path", "skill_count",
                  "attribution_count", "is_current", "previous_batch_id", "imported_at"]


def history_ledger(records: DataFrame, manifests: DataFrame, promote_last: bool = True) -> DataFrame:
    """The batch ledger after importing every version in release order (load time =
    release time): one row per version, the newest current when `promote_last`."""
    versions = catalog_versions(manifests)
    counts = (versioned_kept(records, manifests).groupBy("version")
              .agg(F.count(F.lit(1)).cast("int").alias("skill_count")))
    prev = F.broadcast(versions.select(F.col("version").alias("prev_version"),
                                       batch_id("version", "released_at").alias("previous_batch_id")))
    return (versions.join(counts, "version", "left")
            .join(prev, "prev_version", "left")
            .select(batch_id("version", "released_at").alias("import_batch_id"),
                    F.col("version").alias("version_label"), F.col("file_name").alias("file_path"),
                    F.coalesce("skill_count", F.lit(0)).alias("skill_count"),
                    F.col("attribution_count"),
                    (F.col("next_version").isNull() & F.lit(promote_last))
                    .alias("is_current"),
                    "previous_batch_id", F.col("released_at").alias("imported_at")))
