"""Token ids of a corpus as ORC files, in the order of the document ids.

ORC stores integers run-length encoded in stripes that are read in parallel. Row indexes
and Bloom filters on the document id let a reader skip all stripes without its documents.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from taxonomist.llm.ordering import with_running_totals
from taxonomist.llm.storage import stored

SCHEMA = "doc_id long, ids array<int>"
OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(documents: DataFrame, ids: Column, path: str) -> None:
    """Write doc_id and `ids` of every document to new files under `path`.

    The files hold ascending ranges of ids, and each file is sorted. ids: an array column
    computed from the documents' columns, after they have been sorted.
    """
    (documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .select("doc_id", ids.alias("ids")).write.options(**OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id and ids. A filter on doc_id reads only the stripes that may hold it."""
    return spark.read.schema(SCHEMA).orc(path)


@F.arrow_udf(StructType().add("n_tokens", LongType()).add("ids_crc32", LongType()))
def digest(ids: pa.Array) -> pa.Array:
    """Number and CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    bounds = np.asarray(ids.offsets)
    values = np.ascontiguousarray(np.asarray(ids.values), "<u4")
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(bounds).astype(np.int64)),
         pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64())],
        ["n_tokens", "ids_crc32"])


def token_index(tokens: DataFrame) -> DataFrame:
    """Where each document's ids lie when all ids are put in a row by ascending doc_id.

    Returns doc_id, start, n_tokens and ids_crc32 for the rows of `read_token_files`.
    """
    counted = stored(tokens.select("doc_id", digest("ids").alias("d")).select("doc_id", "d.*"))
    return with_running_totals(counted, ["doc_id"], "position", {"start": "n_tokens"}).select(
        "doc_id", "start", "n_tokens", "ids_crc32")
