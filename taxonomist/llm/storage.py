"""Tables that a job writes for its own later steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from taxonomist.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path in the session's shared checkpoint folder.

    What is written there is deleted when the session's JVM ends.
    """
    base = ensure_checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return path


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once as Parquet and read back.

    Several later steps can then read them without computing them again, each only the
    columns it needs, and a lost executor costs no recomputation of earlier steps.
    """
    path = new_folder(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
