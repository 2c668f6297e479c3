"""The stored history of skills: which name, description, type and state each had in which period.

Every release adds two sets of files, the periods that it ends and those that are open after it, and then a line
in the list of releases. Files are never changed, so closed periods stay as they are, and a release that stopped
halfway leaves nothing visible.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY_FIELDS = ["name", "description", "skill_type", "lifecycle_state"]
HISTORY_SCHEMA = ("skill_id string, valid_from timestamp, valid_to timestamp, "
                  + ", ".join(f"{c} string" for c in HISTORY_FIELDS))
RELEASES_SCHEMA = "released_at timestamp, folder string"


def stored_releases(spark: SparkSession, root: str) -> list:
    """released_at and folder of every release in the history, oldest first."""
    try:
        found = spark.read.schema(RELEASES_SCHEMA).parquet(f"{root}/_releases").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(found, key=lambda r: r.released_at)


def continued(periods: DataFrame, skills: DataFrame, at: Column) -> DataFrame:
    """The periods that are open once a release has these skills: those where nothing changed, else new ones from `at`."""
    same = reduce(Column.__and__, (F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ["skill_id", *HISTORY_FIELDS]))
    return skills.alias("s").join(periods.alias("o"), F.col("o.skill_id").eqNullSafe(F.col("s.skill_id")), "left").select(
        "s.skill_id", F.when(same, F.col("o.valid_from")).otherwise(at).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), *(f"s.{c}" for c in HISTORY_FIELDS))


def add_release(spark: SparkSession, root: str, skills: DataFrame, released_at: datetime) -> None:
    """Extend the history under `root` by a release with these skills, one row per skill_id.

    A release that the history has already changes nothing; an older one that it lacks raises ValueError.
    """
    root = root.rstrip("/")
    releases = stored_releases(spark, root)
    if released_at in {r.released_at for r in releases}:
        return
    if releases and released_at < releases[-1].released_at:
        raise ValueError(f"the history already goes to {releases[-1].released_at}")
    before = (spark.read.schema(HISTORY_SCHEMA).parquet(f"{releases[-1].folder}/open") if releases
              else spark.createDataFrame([], HISTORY_SCHEMA))
    folder, at = f"{root}/{uuid.uuid4().hex}", F.lit(released_at)
    continued(before, skills, at).write.parquet(f"{folder}/open")
    # A period that goes on keeps its start, so the ended ones follow from what was written; skills are worked out once.
    still = spark.read.schema(HISTORY_SCHEMA).parquet(f"{folder}/open").filter(F.col("valid_from") < at).alias("s")
    before.alias("o").join(still, F.col("o.skill_id").eqNullSafe(F.col("s.skill_id")), "left_anti").select(
        "skill_id", "valid_from", at.alias("valid_to"), *HISTORY_FIELDS).write.parquet(f"{folder}/closed")
    spark.createDataFrame([(released_at, folder)], RELEASES_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root}/_releases")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All periods: skill_id, valid_from, valid_to (null while it lasts), name, description, skill_type, lifecycle_state."""
    releases = stored_releases(spark, root.rstrip("/"))
    if not releases:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    folders = [f"{r.folder}/closed" for r in releases] + [f"{releases[-1].folder}/open"]
    return spark.read.schema(HISTORY_SCHEMA).parquet(*folders)
