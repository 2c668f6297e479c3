"""Two imports through real export files: manifest, JSON export, ledger, ids, diff."""

import datetime as dt
import json
import os
import tempfile

from taxonomist.operators.diff import diff_summary, snapshot_diff
from taxonomist.plans import catalog_import as ci
from taxonomist.sources.catalog import fingerprint_files, read_export_files


def write_export(folder, version, records, attributions):
    name = f"skills_{version}.json"
    with open(os.path.join(folder, name), "w") as f:
        json.dump({"attributions": attributions, "data": records}, f)
    manifest = os.path.join(folder, f"manifest_{version}.json")
    with open(manifest, "w") as f:
        json.dump({"version": version, "filename": name, "source": "vendor", "notes": None}, f)
    return manifest


def test_two_imports_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="exports-", dir="/tmp")
    sub = {"id": 7, "name": "General Tooling"}
    v1 = [{"id": "S1", "name": "C++", "type": {"id": "T2", "name": "Common Skill"}, "subcategory": sub},
          {"id": "S2", "name": "a"}, {"id": "S3", "name": "a 2", "description": None},
          {"id": None, "name": "no id"}]
    v2 = [{"id": "S1", "name": "C++ Programming", "type": {"id": "T2", "name": "Common Skill"},
           "subcategory": sub},
          {"id": "S3", "name": "a 2", "description": "now described"}, {"id": "S4", "name": "a"}]
    m1 = write_export(folder, "2024.01", v1, [{"name": "Desk", "text": None}])
    m2 = write_export(folder, "2024.06", v2, [])
    wh = ci.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    t1, t2 = dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 6, 1)
    r1, man1 = read_export_files(spark, m1, t1)
    b1 = ci.import_version(wh, r1, man1, "2024.01", t1)
    r2, man2 = read_export_files(spark, m2, t2)
    b2 = ci.import_version(wh, r2, man2, "2024.06", t2)
    assert b1 == "lightcast_2024.01_20240102030405"
    ledger = {r.import_batch_id: r for r in wh.ledger().collect()}
    assert (ledger[b1].skill_count, ledger[b1].attribution_count, ledger[b1].is_current) == (3, 1, False)
    assert (ledger[b2].previous_batch_id, ledger[b2].is_current) == (b1, True)
    ids = {r.source_id: r.skill_id for r in wh.id_map().collect()}
    assert ids == {"S1": "c-plus-plus", "S2": "a", "S3": "a-2", "S4": "a-3"}
    rows = wh.rows()
    prev = rows.filter(f"import_batch_id = '{b1}'")
    curr = rows.filter(f"import_batch_id = '{b2}'")
    summary = {r.change_type: r.cnt for r in diff_summary(snapshot_diff(prev, curr)).collect()}
    assert summary == {"renamed": 1, "description_changed": 1, "removed": 1, "added": 1}
    attributions = spark.read.parquet(wh.path("catalog_attributions", b1)).collect()
    assert [(a.name, a.text) for a in attributions] == [("Desk", "")]
    sha = fingerprint_files(spark, [os.path.join(folder, "skills_2024.01.json")]).first().sha256
    assert len(sha) == 64
