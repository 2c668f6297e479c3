"""Versioned catalog import into a folder of raw tables.

Layout under the warehouse root (one writer at a time):

    catalog_rows/import_batch_id=<b>/          kept rows of batch b, with skill ids
    catalog_quarantine/import_batch_id=<b>/    rejected records of batch b, with reason
    catalog_attributions/import_batch_id=<b>/  attribution entries of batch b
    catalog_id_map/import_batch_id=<b>/        the whole source-id map after batch b
    catalog_ledger/                            append-only ledger events

A batch becomes visible only through its ledger event, which is written last; rows,
quarantine, attributions and map of a batch without one are ignored and rewritten
when the import is redone, so a stop at any step leaves no partial batch behind. The
current batch is the most recently promoted one. Batch ids are deterministic
(version and load time), so redoing a step overwrites exactly what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from taxonomist.operators.ledger import current_snapshot
from taxonomist.operators.stable_ids import ID_MAP_COLUMNS, allocate_ids, upsert_id_map
from taxonomist.plans.catalog_state import release_order
from taxonomist.schemas import CATALOG_RAW_ROW
from taxonomist.session import reuse
from taxonomist.sources.catalog import (
    batch_id_text, extract_attributions, fingerprint_records, flatten_catalog, kept_records,
    quarantined_records, require_manifest,
)

LEDGER_SCHEMA = ("seq long, event string, import_batch_id string, version_label string, "
                 "file_path string, file_sha256 string, imported_at timestamp, skill_count int, "
                 "attribution_count int, previous_batch_id string")
ID_MAP_SCHEMA = ("source_id string, skill_id string, first_seen_at timestamp, "
                 "last_seen_at timestamp, first_name string, last_name string")

StepHook = Callable[[str, str], None]


class ImportStopped(RuntimeError):
    """Raised by a step hook to stop an import between two steps."""


@dataclass
class Warehouse:
    """The raw catalog tables under one root folder."""

    spark: SparkSession
    root: str

    def path(self, table: str, batch: str | None = None) -> str:
        base = f"{self.root.rstrip('/')}/{table}"
        return base if batch is None else f"{base}/import_batch_id={batch}"

    def _read(self, table: str, schema) -> DataFrame:
        try:
            return (self.spark.read.schema(schema).option("basePath", self.path(table))
                    .parquet(self.path(table)))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    # -- ledger --------------------------------------------------------------
    def ledger_events(self) -> list:
        """All ledger events, oldest first. The ledger has one row per import, so it is
        read once per Warehouse and kept current by append_event (one writer)."""
        cached = self.__dict__.get("_events")
        if cached is None:
            cached = sorted(self._read("catalog_ledger", LEDGER_SCHEMA).collect(),
                            key=lambda r: r.seq)
            self.__dict__["_events"] = cached
        return list(cached)

    def append_event(self, event: dict) -> None:
        events = self.ledger_events()
        seq = (events[-1].seq if events else 0) + 1
        row = {"seq": seq, **event}
        df = self.spark.createDataFrame([row], LEDGER_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.path("catalog_ledger"))
        self.__dict__["_events"] = events + df.collect()

    def ledger(self) -> DataFrame:
        """import_batch_id, version_label, file_path, file_sha256, skill_count,
        attribution_count, is_current, previous_batch_id, imported_at."""
        events = self.ledger_events()
        current = None
        for e in events:
            if e.event == "promote":
                current = e.import_batch_id
        regs = [e.asDict() for e in events if e.event == "register"]
        for r in regs:
            r["is_current"] = r["import_batch_id"] == current
        schema = (LEDGER_SCHEMA + ", is_current boolean")
        df = self.spark.createDataFrame(regs, schema) if regs else self.spark.createDataFrame([], schema)
        return df.select("import_batch_id", "version_label", "file_path", "file_sha256",
                         "skill_count", "attribution_count", "is_current", "previous_batch_id",
                         "imported_at")

    # -- tables --------------------------------------------------------------
    def rows(self) -> DataFrame:
        """Rows of every registered batch (unregistered partitions are ignored)."""
        schema = StructType(CATALOG_RAW_ROW.fields + [StructField("record_pos", LongType())])
        rows = self._read("catalog_rows", schema)
        registered = [e.import_batch_id for e in self.ledger_events() if e.event == "register"]
        return rows.filter(F.col("import_batch_id").isin(registered))

    def id_map(self) -> DataFrame:
        """The id map written with the most recently registered batch (empty if none)."""
        regs = [e for e in self.ledger_events() if e.event == "register"]
        if not regs:
            return self.spark.createDataFrame([], ID_MAP_SCHEMA)
        return self.spark.read.schema(ID_MAP_SCHEMA).parquet(
            self.path("catalog_id_map", regs[-1].import_batch_id))

    def current_rows(self) -> DataFrame:
        return current_snapshot(self.rows(), self.ledger())


def _noop(step: str, batch: str) -> None:
    return None


def import_version(wh: Warehouse, records: DataFrame, manifests: DataFrame, version: str, now,
                   staged: bool = False, on_step: StepHook = _noop,
                   file_sha256: str | None = None) -> str:
    """Import one export version as a new batch; returns its import_batch_id.

    Steps, each followed by on_step(step, batch): rows (validated, flattened, with
    stable skill ids), quarantine, attributions, id_map (upserted), register (ledger
    event with counts, file fingerprint and the previously current batch) and, unless
    staged, promote. `file_sha256` is the SHA-256 of the export file when it was read
    from one (see fingerprint_files); otherwise the rows are fingerprinted.
    """
    entry = require_manifest(manifests, version)
    bid = batch_id_text(version, now)
    at = F.lit(now).cast("timestamp")
    rows_v = records.filter((F.col("version") == F.lit(version))
                            & (F.col("file_name") == F.lit(entry.file_name)))
    events = wh.ledger_events()
    previous = None
    for e in events:
        if e.event == "promote":
            previous = e.import_batch_id

    id_map = wh.id_map()
    kept = reuse(kept_records(rows_v.select("id", "name", "record_pos"), ["id"])
                 .select(F.col("id").alias("source_id"), "name", "record_pos"))
    mapped = id_map.select("source_id", "skill_id")
    issued = allocate_ids(kept.join(mapped, "source_id", "left_anti"), id_map.select("skill_id"), ["record_pos"])
    ids = mapped.join(kept.select("source_id"), "source_id", "left_semi").unionByName(issued)
    flat = flatten_catalog(kept_records(rows_v, ["id"]), bid, at).drop("skill_id").join(ids, "source_id")
    flat.select(*[c for c in CATALOG_RAW_ROW.fieldNames() if c != "import_batch_id"],
                "record_pos").write.mode("overwrite").parquet(wh.path("catalog_rows", bid))
    on_step("rows", bid)

    quarantined_records(rows_v).write.mode("overwrite").parquet(wh.path("catalog_quarantine", bid))
    on_step("quarantine", bid)

    attributions = extract_attributions(
        manifests.filter(F.col("version") == F.lit(version)), at)
    attributions.drop("import_batch_id").write.mode("overwrite").parquet(
        wh.path("catalog_attributions", bid))
    on_step("attributions", bid)

    written = wh.spark.read.parquet(wh.path("catalog_rows", bid))
    new_map = upsert_id_map(id_map, written.select("source_id", "skill_id", "name"), at)
    new_map.select(*ID_MAP_COLUMNS).write.mode("overwrite").parquet(wh.path("catalog_id_map", bid))
    on_step("id_map", bid)

    skill_count = written.count()
    attribution_count = len(entry.attributions or [])
    sha = file_sha256 or fingerprint_records(rows_v).first().sha256
    wh.append_event({"event": "register", "import_batch_id": bid, "version_label": version,
                     "file_path": entry.file_name, "file_sha256": sha, "imported_at": now,
                     "skill_count": skill_count, "attribution_count": attribution_count,
                     "previous_batch_id": previous})
    on_step("register", bid)

    if not staged:
        promote(wh, bid)
        on_step("promote", bid)
    return bid


def promote(wh: Warehouse, import_batch_id: str) -> None:
    """Make one registered batch the only current one (a ledger event)."""
    registered = {e.import_batch_id for e in wh.ledger_events() if e.event == "register"}
    if import_batch_id not in registered:
        raise ValueError(f"batch {import_batch_id!r} is not registered")
    wh.append_event({"event": "promote", "import_batch_id": import_batch_id})


def replay_history(wh: Warehouse, records: DataFrame, manifests: DataFrame,
                   stage_last: bool = False, on_step: StepHook = _noop) -> list[str]:
    """Import every version in release order with load time = release time.

    Safe to rerun after a stop: a version whose ledger event exists is not imported
    again (a registered but not yet promoted batch is promoted), and a half-written
    batch is redone. With stage_last the newest version is imported staged.
    Returns the batch ids in release order.
    """
    order = release_order(manifests)
    out = []
    for i, v in enumerate(order):
        bid = batch_id_text(v.version, v.released_at)
        last = i == len(order) - 1
        staged = stage_last and last
        events = wh.ledger_events()
        registered = [e.import_batch_id for e in events if e.event == "register"]
        promoted = {e.import_batch_id for e in events if e.event == "promote"}
        if bid in registered:
            later = registered[registered.index(bid) + 1:]
            if not staged and bid not in promoted and not later:
                promote(wh, bid)
                on_step("promote", bid)
        else:
            import_version(wh, records, manifests, v.version, v.released_at, staged=staged,
                           on_step=on_step)
        out.append(bid)
    return out


def replay_summary(wh: Warehouse) -> DataFrame:
    """Final skill id of every source id ever kept, with first/last sighting and the
    number of versions that kept it."""
    seen = (wh.rows().groupBy("source_id")
            .agg(F.count_distinct("import_batch_id").alias("versions_seen")))
    return wh.id_map().join(seen, "source_id").select(
        "source_id", "skill_id", "first_seen_at", "last_seen_at", "first_name", "last_name",
        "versions_seen")


__all__ = ["Warehouse", "ImportStopped", "import_version", "promote", "replay_history",
           "replay_summary"]
