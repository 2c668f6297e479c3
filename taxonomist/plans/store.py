"""Published tables in place: readers see one complete build, and a new build writes only what changed.

Each table is split into buckets by the first column of its key. A build writes the buckets whose rows differ
from the current ones to new files, and then records in one step which files are current for every bucket.
Earlier files stay, so running readers are not disturbed. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taxonomist.schemas import MART_COLUMNS
from taxonomist.session import reuse

BUILDS_SCHEMA = ("number long, table_name string, schema string, "
                 "buckets array<struct<bucket:int,folder:string,row_count:long,digest:string>>")


def bucket_of(df: DataFrame, buckets: int) -> Column:
    return F.pmod(F.xxhash64(df.columns[0]), F.lit(buckets)).cast("int")


def row_digests(df: DataFrame) -> list[Column]:
    """Aggregates that are equal for equal rows in any order, and else differ but for once in 2 ** 100 times."""
    cells = [c for name in df.columns for c in (F.col(name).isNull(), F.col(name))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")).cast("string") for seed in (1, 2)]
    return [F.count(F.lit(1)).alias("row_count"), F.concat_ws("/", *sums).alias("digest")]


def latest_build(spark: SparkSession, root: str) -> dict[str, dict]:
    """Number, schema and buckets of each table in the current build; empty if there is none."""
    try:
        builds = spark.read.schema(BUILDS_SCHEMA).parquet(f"{root}/_builds")
        last = builds.agg(F.max("number")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r.table_name: r.asDict(recursive=True) for r in builds.filter(F.col("number") == last).collect()}


def publish_marts(marts: dict[str, DataFrame], root: str, buckets: int | None = None) -> dict[str, DataFrame]:
    """Make these tables the published ones under `root`, all at once; if a write fails, the earlier build stays.

    buckets: how many each table has, by default as many as the session's shuffle partitions. With another number
    than before, everything is written anew.
    """
    spark = next(iter(marts.values())).sparkSession
    root = root.rstrip("/")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    current, name, rows = latest_build(spark, root), uuid.uuid4().hex, []
    number = max((b["number"] for b in current.values()), default=0) + 1
    for table, df in marts.items():
        df = df.select(*MART_COLUMNS[table])
        split = df.withColumn("bucket", bucket_of(df, buckets))
        folder = f"{root}/{table}/{buckets}-{name}"
        before = {b["bucket"]: b for b in current[table]["buckets"]} if table in current else {}
        if before:
            split = reuse(split)
            found = split.groupBy("bucket").agg(*row_digests(df)).collect()
            own = f"{root}/{table}/{buckets}-"
            same = [r.bucket for r in found if r.bucket in before and before[r.bucket]["folder"].startswith(own)
                    and (r.row_count, r.digest) == (before[r.bucket]["row_count"], before[r.bucket]["digest"])]
            changed = split.filter(~F.col("bucket").isin(same)) if same else split
        else:
            found, same, changed = None, [], split
        if found is None or len(same) < len(found):
            changed.repartition("bucket").write.partitionBy("bucket").parquet(folder)
        if found is None:
            written = spark.read.schema(split.schema).parquet(folder)
            found = written.groupBy("bucket").agg(*row_digests(written.drop("bucket"))).collect()
        rows.append((number, table, df.schema.json(), [
            (r.bucket, before[r.bucket]["folder"] if r.bucket in same else f"{folder}/bucket={r.bucket}", r.row_count,
             r.digest) for r in found]))
    spark.createDataFrame(rows, BUILDS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_builds")
    return published_marts(spark, root)


def published_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the current build under `root`."""
    found = latest_build(spark, root.rstrip("/"))
    if not found:
        raise FileNotFoundError(f"nothing is published under {root}")
    tables = {}
    for table, build in found.items():
        schema, folders = StructType.fromJson(json.loads(build["schema"])), [
            b["folder"] for b in build["buckets"]]
        tables[table] = (spark.read.schema(schema).parquet(*folders) if folders
                         else spark.createDataFrame([], schema))
    return tables
