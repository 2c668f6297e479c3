"""Ontology reload, curated CSV reading, and the streaming ingest on made-up files."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from taxonomist.schemas import CATALOG_MANIFESTS, CATALOG_RECORDS
from taxonomist.sources.curated import CSV_SCHEMAS, ONE_KIND_FILES, read_curated_csv
from taxonomist.sources.ontology import (
    DuplicateDocumentNames, OntologyStore, read_documents, read_import_ref, reload_ontology,
)
from taxonomist.streaming.catalog_stream import QUIET_DAYS, ingested_batches, quarantined_late, start_ingest

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def docs(spark, rows):
    return spark.createDataFrame(rows, "name string, payload string, import_ref string, imported_at timestamp")


def test_ontology_reload_modes(spark):
    root = tempfile.mkdtemp(prefix="onto-", dir="/tmp")
    good = docs(spark, [("a", '{"name": "a"}', "r1", T0), ("A", '{"name": "A"}', "r1", T0)])
    loaded = reload_ontology(spark, root, good, good, mode="strict")
    assert loaded.count() == 4
    bad = docs(spark, [("a", '{"name": "a"}', "r2", T0), ("a", '{"name": "a", "x": 1}', "r2", T0),
                       ("b", "[1, 2]", "r2", T0), (None, '{"name": null}', "r2", T0),
                       ("c", '{"name": "c"}', None, T0), ("c", '{"name": "c"}', None, T0)])
    with pytest.raises(DuplicateDocumentNames):
        OntologyStore(spark, root).replace("skill", bad, mode="strict")
    assert sorted(r.name for r in OntologyStore(spark, root).current("skill").collect()) == ["A", "a"]
    kept = OntologyStore(spark, root).replace("skill", bad, mode="quarantine")
    assert [(r.name, r.import_ref) for r in kept.collect()] == [("c", None)]


def test_curated_csv_types(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "capability_skills.csv")
    with open(path, "w") as f:
        f.write("capability_id,skill_id,weight,source\n Cap ,Skill,0.50,manual\ncap,,,\n")
    rows = read_curated_csv(spark, path, "capability_skills").collect()
    assert str(rows[0].weight) == "0.50" and rows[1].skill_id is None and rows[1].weight is None


def test_curated_csv_cells_arrive_unchanged(spark, tmp_path):
    cells = ['say "hi", ok', "two\nlines", "a\\, \"b\"", " edge ", "é\r\n漢", "", None]
    with open(tmp_path / "skills.csv", "w", newline="", encoding="utf-8") as f:
        f.write("skill_id,name,description,skill_type,lifecycle_state,created_at,updated_at\n")
        for i, cell in enumerate(cells):
            quoted = "" if cell is None else '"' + cell.replace('"', '""') + '"'
            f.write(f"s{i},n,{quoted},hard,published,2025-01-01 00:00:00.123456,\n")
    rows = read_curated_csv(spark, str(tmp_path / "skills.csv"), "skills").orderBy("skill_id").collect()
    assert [r.description for r in rows] == [c or None for c in cells]
    assert rows[0].created_at.microsecond == 123456 and rows[0].updated_at is None


@pytest.mark.parametrize("table, header, row, expected", [
    ("skill_sources", "skill_id,source,source_id,source_uri,imported_at", "a,manual,X1,,2024-01-01 00:00:00",
     ("skill", "a", "manual", "X1", None, dt.datetime(2024, 1, 1))),
    ("capability_sources", "capability_id,source,source_id,imported_at", "c,manual,X2,2024-01-01 00:00:00",
     ("capability", "c", "manual", "X2", None, dt.datetime(2024, 1, 1))),
    ("tenant_skill_visibility", "tenant_id,skill_id,visibility_state,updated_at,updated_by",
     "t,a,hidden,2024-02-01 00:00:00,", ("t", "skill", "a", "hidden", dt.datetime(2024, 2, 1), None)),
    ("tenant_capability_visibility", "tenant_id,capability_id,visibility_state,updated_at,updated_by",
     "t,c,hidden,2024-02-01 00:00:00,me", ("t", "capability", "c", "hidden", dt.datetime(2024, 2, 1), "me")),
])
def test_files_of_one_kind_have_the_combined_columns(spark, tmp_path, table, header, row, expected):
    (tmp_path / "rows.csv").write_text(f"{header}\n{row}\n")
    got = read_curated_csv(spark, str(tmp_path / "rows.csv"), table)
    assert got.columns == CSV_SCHEMAS[ONE_KIND_FILES[table][1]].names
    text = [str(x) if isinstance(x, dt.datetime) else x for x in expected]
    moments = [c for c, kind in got.dtypes if kind == "timestamp"]
    assert [*got.withColumns({c: F.date_format(c, "yyyy-MM-dd HH:mm:ss") for c in moments}).first()] == text


def test_ontology_files_keep_whole_documents(spark, tmp_path):
    documents = [{"name": "a", "unknown": {"x": [1, None, "\u00e9\n"]}}, {"name": None}, {"other": 1}]
    (tmp_path / "all.json").write_text(json.dumps(documents, indent=2))
    (tmp_path / "all.jsonl").write_text("\n".join(json.dumps(d) for d in documents) + "\n\n")
    (tmp_path / "meta.json").write_text('{\n "ref": "r7"\n}')
    ref = read_import_ref(spark, str(tmp_path / "meta.json"))
    assert (ref, read_import_ref(spark, str(tmp_path / "none.json"))) == ("r7", None)
    for name in ("all.json", "all.jsonl"):
        rows = read_documents(spark, str(tmp_path / name), T0, ref).collect()
        assert sorted(json.dumps(json.loads(r.payload)) for r in rows) == sorted(map(json.dumps, documents))
        assert sorted((r.name or "", r.import_ref) for r in rows) == [("", "r7"), ("", "r7"), ("a", "r7")]


def test_stream_ingest_quarantines_late_rows_once(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = f"{base}/landing"
    day = dt.timedelta(days=1)
    rel1, rel2 = T0, T0 + 100 * day
    manifests = spark.createDataFrame(
        [("v1", "f1", "vendor", None, rel1, []), ("v2", "f2", "vendor", None, rel2, [])],
        CATALOG_MANIFESTS)

    def rec(version, pos, rid, name, at):
        return (version, "f1" if version == "v1" else "f2", pos, rid, name, None, None, None, None,
                None, None, None, None, at)

    rows = [rec("v1", 1, "x1", "a", rel1 + day), rec("v1", 2, "x2", "b", rel1 + 2 * day),
            rec("v1", 6, "x6", "f", rel2 - 5 * day),
            rec("v2", 1, "x1", "a", rel2 + day),
            rec("v1", 3, "x3", "c", rel2 + 10 * day),   # v1 had a row 15 days ago: in time
            rec("v1", 3, "x3", "c", rel2 + 10 * day),   # identical re-delivery
            rec("v1", 4, "x4", "d", rel2 + (10 + QUIET_DAYS) * day),   # quiet period over: late
            rec("v1", 5, "x5", "e", rel2 + (11 + QUIET_DAYS) * day)]   # version closed: late
    chunks = [rows[:2], rows[2:6], rows[6:]]
    sink, chk = f"{base}/sink", f"{base}/chk"
    for n, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, CATALOG_RECORDS).coalesce(1).write.parquet(f"{landing}/s{n}")
        # Each run resumes from the checkpoint of the previous one.
        start_ingest(spark, f"{landing}/*", manifests, sink, chk).awaitTermination()
    got = sorted((r.version, r.source_id) for r in ingested_batches(spark, sink).collect())
    assert got == [("v1", "x1"), ("v1", "x2"), ("v1", "x3"), ("v1", "x6"), ("v2", "x1")]
    assert sorted(r.id for r in quarantined_late(spark, sink).collect()) == ["x4", "x5"]
