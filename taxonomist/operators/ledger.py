"""The batch ledger: one row per catalog import, at most one of them current."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def promote_batch(ledger: DataFrame, import_batch_id: str) -> DataFrame:
    """The same ledger with exactly `import_batch_id` current; idempotent."""
    return ledger.withColumn("is_current", F.col("import_batch_id") == F.lit(import_batch_id))


def batch_pair(ledger: DataFrame) -> DataFrame:
    """import_batch_id and previous_batch_id of the current batch; no row if none."""
    return ledger.filter(F.col("is_current")).select("import_batch_id", "previous_batch_id")


def current_snapshot(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Raw rows of the current batch; empty when no batch is current.

    The ledger holds one row per import, so broadcasting its current row is safe;
    on batch-partitioned rows the semi join prunes every other partition.
    """
    current = ledger.filter(F.col("is_current")).select("import_batch_id")
    return rows.join(F.broadcast(current), "import_batch_id", "left_semi")
