"""Streaming catalog ingest with late-row quarantine.

Records arrive in received_at order in micro-batches. A version's batch closes when
the next version has been released and no row of the version has arrived for a quiet
period (30 days of received_at); rows of a closed version are quarantined as late.

When a version closes follows from its first and last arrival on each day, since no quiet period
fits into a day. Each micro-batch reduces its rows to these few, continues the state of the batch before, and
marks its own rows by a join; so no task gathers a version, however many of its rows arrive together. Rows and
state of a micro-batch lie in folders named by its batch id and are overwritten if it is repeated, so every row
lands once, also after a restart.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxonomist.schemas import CATALOG_RECORDS
from taxonomist.sources.catalog import catalog_versions, kept_records

QUIET_DAYS = 30

STATE_SCHEMA = "version string, last timestamp, closed timestamp"


def closing_times(state: DataFrame, records: DataFrame, manifests: DataFrame) -> DataFrame:
    """The state after some more records: each version's last arrival, and from when on its rows are late, or null.

    state: version, last, closed. The records arrived after those that the state knows.
    """
    days = records.groupBy("version", F.date_trunc("day", "received_at").alias("day")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    known = state.select("version", F.lit(None).cast("timestamp").alias("first"), "last", "closed")
    rows = days.select("version", "first", "last", F.lit(None).cast("timestamp").alias("closed")).unionByName(known)
    before = F.max("last").over(Window.partitionBy("version").orderBy("last").rowsBetween(Window.unboundedPreceding, -1))
    # One row for each export.
    releases = F.broadcast(catalog_versions(manifests).select("version", "next_released_at"))
    quiet_from = F.greatest("next_released_at", F.col("before") + F.expr(f"interval {QUIET_DAYS} days"))
    closes = F.when(F.col("next_released_at").isNotNull() & (F.col("first") >= quiet_from), quiet_from)
    return rows.withColumn("before", before).join(releases, "version", "left").groupBy("version").agg(
        F.max("last").alias("last"), F.coalesce(F.min("closed"), F.min(closes)).alias("closed"))


def start_ingest(spark: SparkSession, landing_dir: str, manifests: DataFrame, sink_root: str,
                 checkpoint: str, available_now: bool = True, files_per_batch: int | None = 1) -> StreamingQuery:
    """Start the ingest; in-time rows go to sink_root/in_time/batch=<id>, late rows to
    sink_root/late/batch=<id>.

    The files of a micro-batch can hold their rows in any order, but later batches must hold later rows.
    files_per_batch: None takes all files that have landed into one batch.
    """
    root = sink_root.rstrip("/")

    def write_batch(df: DataFrame, batch_id: int) -> None:
        before = _read(spark, f"{root}/state/batch={batch_id - 1}", STATE_SCHEMA)
        path = f"{root}/state/batch={batch_id}"
        closing_times(before, df, manifests).write.mode("overwrite").parquet(path)
        closed = F.broadcast(spark.read.schema(STATE_SCHEMA).parquet(path).select("version", "closed"))
        marked = df.join(closed, "version", "left").withColumn(
            "late", F.coalesce(F.col("received_at") >= F.col("closed"), F.lit(False)))
        for name, rows in (("in_time", marked.filter("not late")), ("late", marked.filter("late"))):
            rows.select(*CATALOG_RECORDS.names).write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")

    stream = spark.readStream.schema(CATALOG_RECORDS)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    writer = stream.parquet(landing_dir).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at a path, empty if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ingested_batches(spark: SparkSession, sink_root: str) -> DataFrame:
    """Final per-version content: kept records among in-time rows
    (version, source_id, name, record_pos)."""
    rows = _read(spark, f"{sink_root.rstrip('/')}/in_time", CATALOG_RECORDS)
    return kept_records(rows).select("version", F.col("id").alias("source_id"), "name",
                                     "record_pos")


def quarantined_late(spark: SparkSession, sink_root: str) -> DataFrame:
    """Late rows with their version."""
    return _read(spark, f"{sink_root.rstrip('/')}/late", CATALOG_RECORDS)
