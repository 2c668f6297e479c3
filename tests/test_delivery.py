"""A made-up delivery folder with fields and cells that a careless reader would lose."""

import datetime as dt
import hashlib
import json

import pytest

from taxonomist.sources.curated import curated_file_schema
from taxonomist.sources.delivery import CURATED_FILES, load_delivery

AT = dt.datetime(2025, 3, 1)


@pytest.fixture
def folder(tmp_path):
    records = [{"id": "S1", "name": "a", "extra": {"deep": [1, None]}, "description": None}, {"id": "S2", "extra": 1.50}]
    (tmp_path / "export 1.json").write_text(json.dumps({"attributions": None, "data": records}))
    (tmp_path / "manifest_1.json").write_text(json.dumps({"version": "2025.01", "filename": "export 1.json", "source": "v"}))
    (tmp_path / "ontology_manifest.json").write_text('{"ref": "r9"}')
    (tmp_path / "__aggregated_skills.json").write_text('[{"name": "x", "new": ""}, {"name": "x"}]')
    (tmp_path / "__aggregated_concepts.json").write_text("[]")
    for table, name in CURATED_FILES.items():
        (tmp_path / name).write_text(",".join(curated_file_schema(table).names) + "\n")
    with open(tmp_path / "skill_synonyms.csv", "a") as f:
        f.write('s," Two\nlines, ""quoted"" ",true,manual\ns,"",,manual\n')
    return tmp_path


def test_a_delivery_is_loaded_whole(spark, folder):
    report = load_delivery(spark, str(folder), f"{folder}/raw", AT)
    found = {(r.file_name, r.field): (r.record_count, r.filled) for r in report.collect()}
    assert {k: v for k, v in found.items() if v[0]} == {
        ("export 1.json", "id"): (2, 2), ("export 1.json", "name"): (2, 1), ("export 1.json", "extra"): (2, 2),
        ("__aggregated_skills.json", "name"): (2, 2), ("__aggregated_skills.json", "new"): (2, 1),
        ("skill_synonyms.csv", "skill_id"): (2, 2), ("skill_synonyms.csv", "synonym"): (2, 1),
        ("skill_synonyms.csv", "is_preferred"): (2, 1), ("skill_synonyms.csv", "source"): (2, 2)}
    assert sum(v == (0, 0) for v in found.values()) == sum(
        len(curated_file_schema(t)) for t in CURATED_FILES if t != "skill_synonyms")
    records = spark.read.parquet(f"{folder}/raw/catalog_records").orderBy("record_pos").collect()
    assert [json.loads(r.payload)["extra"] for r in records] == [{"deep": [1, None]}, 1.5]
    assert spark.read.parquet(f"{folder}/raw/catalog_manifests").first().sha256 == hashlib.sha256(
        (folder / "export 1.json").read_bytes()).hexdigest()
    assert {r.import_ref for r in spark.read.parquet(f"{folder}/raw/ontology_skill_docs").collect()} == {"r9"}
    synonyms = spark.read.parquet(f"{folder}/raw/curated_synonyms").collect()
    assert {r.synonym for r in synonyms} == {' Two\nlines, "quoted" ', None}


def test_an_export_in_several_documents_is_one_export(spark, folder):
    (folder / "export 1.json").rename(folder / "whole")
    (folder / "export 1.json").mkdir()
    parts = [{"attributions": [{"name": "Desk", "text": "t"}], "data": []}, {"data": [{"id": "S1"}, {"id": "S2"}]},
             {"data": [{"id": "S3"}]}]
    for i, part in enumerate(parts):
        (folder / "export 1.json" / f"part-{i}.json").write_text(json.dumps(part))
    load_delivery(spark, str(folder), f"{folder}/raw", AT)
    records = spark.read.parquet(f"{folder}/raw/catalog_records")
    assert {(r.record_pos, r.id) for r in records.collect()} == {(1, "S1"), (2, "S2"), (3, "S3")}
    manifest, = spark.read.parquet(f"{folder}/raw/catalog_manifests").collect()
    digests = "".join(hashlib.sha256(json.dumps(part).encode()).hexdigest() for part in parts)
    assert manifest.sha256 == hashlib.sha256(digests.encode()).hexdigest()
    assert [(a.name, a.text) for a in manifest.attributions] == [("Desk", "t")]


@pytest.mark.parametrize("name", ["export 1.json", "skills.csv"])
def test_a_missing_file_fails_the_load(spark, folder, name):
    (folder / name).rename(folder / "elsewhere")
    with pytest.raises(Exception, match="does not exist"):
        load_delivery(spark, str(folder), f"{folder}/raw", AT)
