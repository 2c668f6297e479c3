"""Publishing, the quality gate and the incremental refresh."""

import tempfile

import pytest
from pyspark.sql import functions as F

from taxonomist.plans import publish as pb
from taxonomist.plans import queries
from taxonomist.plans.catalog_state import history_with_ids, release_order
from taxonomist.plans.store import latest_build, publish_marts, published_marts
from taxonomist.schemas import MART_COLUMNS
from taxonomist.sources.tables import Inputs


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_equals_full_rebuild(spark, small_dir):
    i = Inputs(spark, small_dir)
    root = tempfile.mkdtemp(prefix="pub-", dir="/tmp")
    order = release_order(i.catalog_manifests)
    hist = history_with_ids(i.catalog_records, i.catalog_manifests)
    old_snap = hist.filter(F.col("version") == order[-2].version)
    new_snap = hist.filter(F.col("version") == order[-1].version)
    old = pb.build_taxonomy(i, f"{root}/old", snapshot=old_snap, with_report=False)
    refreshed = publish_marts(pb.refresh_taxonomy(i, old, old_snap, new_snap), f"{root}/old")
    full = pb.build_taxonomy(i, f"{root}/full", snapshot=new_snap, with_report=False)
    for name in MART_COLUMNS:
        assert rows_of(refreshed[name].select(*MART_COLUMNS[name])) == rows_of(full[name]), name


def test_gate_reports_every_rule_and_fails(spark, small_dir):
    i = Inputs(spark, small_dir)
    root = tempfile.mkdtemp(prefix="gate-", dir="/tmp")
    marts = pb.build_taxonomy(i, root, with_report=False)
    report = pb.quality_gate(marts, f"{root}/_gate")
    assert report.count() == len(pb.mart_rules())
    assert spark.read.parquet(f"{root}/_gate").count() == len(pb.mart_rules())
    planted = marts | {"dim_skills": marts["dim_skills"].withColumn("skill_id", F.lit(None).cast("string"))}
    broken = pb.quality_gate(planted)
    failures = {(r.table_name, r.column_name, r.rule): r.failures for r in broken.collect()}
    assert failures["dim_skills", "skill_id", "not_null"] == marts["dim_skills"].count() > 0
    with pytest.raises(pb.QualityGateFailed, match="dim_skills.skill_id not_null"):
        pb.enforce_gate(broken)


def test_a_complete_build_replaces_the_published_one(spark, tmp_path):
    def tables(value):
        return {name: spark.range(1).select(*(F.lit(value).alias(c) for c in columns))
                for name, columns in MART_COLUMNS.items()}

    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        published_marts(spark, root)
    for value in ("first", "second"):
        publish_marts(tables(value), root)
        assert {df.first()[0] for df in published_marts(spark, root).values()} == {value}
    stopped = tables("third")
    last = [*stopped][-1]
    stopped[last] = stopped[last].filter(F.raise_error(F.lit("stopped")).isNull())
    with pytest.raises(Exception, match="stopped"):
        publish_marts(stopped, root)
    assert {df.first()[0] for df in published_marts(spark, root).values()} == {"second"}


def test_only_changed_buckets_are_written(spark, tmp_path):
    def tables(names):
        return {table: spark.createDataFrame([(n,) for n in names], "k string").select(*(F.col("k").alias(c) for c in columns))
                for table, columns in MART_COLUMNS.items()}

    def files():
        return {t: {b["bucket"]: b["folder"] for b in build["buckets"]} for t, build in latest_build(spark, str(tmp_path)).items()}

    names = [f"n{i}" for i in range(200)]
    publish_marts(tables(names), str(tmp_path), 16)
    before = files()
    earlier = published_marts(spark, str(tmp_path))["dim_skills"]
    publish_marts(tables(names[1:]) | {"dim_skills": tables(names)["dim_skills"]}, str(tmp_path), 16)
    after = files()
    assert after["dim_skills"] == before["dim_skills"] and len(before["dim_skills"]) == 16
    for table in after.keys() - {"dim_skills"}:
        assert sum(after[table][b] != before[table][b] for b in before[table]) == 1
        assert published_marts(spark, str(tmp_path))[table].count() == 199
    publish_marts(tables([]), str(tmp_path), 16)
    assert published_marts(spark, str(tmp_path))["dim_skills"].count() == 0 and earlier.count() == 200


def test_a_release_holds_only_valid_rows(spark, odd_dir, tmp_path):
    i = Inputs(spark, odd_dir)
    counts = {(r.table_name, r.outcome): r.row_count for r in pb.release_valid_rows(i, str(tmp_path)).collect()}
    marts = published_marts(spark, str(tmp_path))
    assert pb.quality_gate(marts).filter("not passed").count() == 0
    full = pb.build_taxonomy(i, str(tmp_path / "all"), with_report=False)
    assert len({outcome for _, outcome in counts}) > 5
    for table, df in full.items():
        assert sum(n for (t, _), n in counts.items() if t == table) == df.count()
        assert marts[table].count() == counts.get((table, "published"), 0)


def test_refresh_stores_only_the_versions_that_it_compares(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "work_root", lambda spark, name: str(tmp_path))
    queries.incremental_taxonomy_refresh(spark, small_dir)
    stored = spark.read.parquet(f"{tmp_path}/_staging/history")
    assert stored.select("version").distinct().count() == 2
