"""The stored history of skills, proposed redirects and further sources, on made-up rows and small tables."""

from datetime import datetime

import pytest

from taxonomist.plans import queries
from taxonomist.plans.catalog_state import history_with_ids, release_order
from taxonomist.plans.retirement import proposed_redirects
from taxonomist.plans.skill_history import HISTORY_FIELDS, add_release, read_history
from taxonomist.plans.staging import further_source
from taxonomist.plans.taxonomy import Taxonomy
from taxonomist.sources.tables import Inputs

SKILLS = "skill_id string, name string, description string, skill_type string, lifecycle_state string"


def test_periods_end_and_begin_with_changes(spark, tmp_path):
    root = str(tmp_path)
    days = [datetime(2025, 1, d) for d in (1, 2, 3, 4)]
    releases = [[("a", "A"), ("b", "B"), (None, "N")], [("a", "A2"), ("b", "B"), (None, "N")],
                [("a", "A2"), (None, None)], [("a", "A2"), ("b", "B"), (None, None)]]
    for day, rows in zip(days, releases):
        skills = spark.createDataFrame([(i, n, None, "hard", "published") for i, n in rows], SKILLS)
        add_release(spark, root, skills, day)
        add_release(spark, root, skills.limit(0), day)
    one, two, three, four = days
    rows = [(r.skill_id, r.name, r.valid_from, r.valid_to) for r in read_history(spark, root).collect()]
    assert len(rows) == 6 and set(rows) == {
        ("a", "A", one, two), ("a", "A2", two, None), ("b", "B", one, three), ("b", "B", four, None),
        (None, "N", one, three), (None, None, three, None)}
    with pytest.raises(ValueError):
        add_release(spark, root, spark.createDataFrame([], SKILLS), datetime(2024, 1, 1))


def test_history_gives_the_skills_of_every_release(spark, odd_dir):
    i = Inputs(spark, odd_dir)
    history = history_with_ids(i.catalog_records, i.catalog_manifests)
    periods = queries.skill_history(spark, odd_dir).cache()
    for v in release_order(i.catalog_manifests):
        then = periods.filter(periods.valid_from <= v.released_at).filter(
            periods.valid_to.isNull() | (periods.valid_to > v.released_at))
        skills = Taxonomy(i, history.filter(history.version == v.version)).skills
        fields = ["skill_id", *HISTORY_FIELDS]
        assert sorted(then.select(*fields).collect(), key=repr) == sorted(skills.select(*fields).collect(), key=repr)


def test_proposed_redirects(spark):
    skills = spark.createDataFrame([
        ("b", "Java", "published"), ("c", " java ", "published"), ("a", "JAVA", "draft"), ("0", "java", "published"),
        ("n", None, "published"), ("m", " ", "published"), (None, "java", "published"), ("k", "Go", "draft"),
        ("l", "go", "draft")], "skill_id string, name string, lifecycle_state string")
    issued = spark.createDataFrame([("b", "Java"), ("gone", "Java"), ("lost", "Cobol"), ("led", "java")],
                                   "skill_id string, name string")
    redirects = spark.createDataFrame([("0", "x"), ("led", "y"), (None, "z")], "from_skill_id string, to_skill_id string")
    assert {tuple(r) for r in proposed_redirects(skills, issued, redirects).collect()} == {
        ("c", "b", False), ("a", "b", False), ("gone", "b", True)}


def test_a_further_source_has_one_skill_per_slug(spark):
    day = datetime(2025, 1, 1)
    records = spark.createDataFrame([("C++", "1", "u", day), ("c++", "2", "u", day), ("Go", "3", None, None),
                                     ("Go", "3", None, None), (None, "4", "u", day)],
                                    "name string, source_id string, source_uri string, imported_at timestamp")
    staged = further_source(records, "esco")
    assert {(r.skill_id, r.name, r.source) for r in staged.skills.collect()} == {
        ("c-plus-plus", "C++", "esco"), ("go", "Go", "esco")}
    assert {tuple(r) for r in staged.synonyms.collect()} == {
        ("c-plus-plus", "c++", True, "esco"), ("go", "go", True, "esco")}
    assert {tuple(r) for r in staged.skill_sources.collect()} == {
        ("c-plus-plus", "esco", "1", "u", day), ("go", "esco", "3", None, None)}


def test_a_further_source_leaves_known_skills_as_they_are(spark, odd_dir):
    known = {r.skill_id: r for r in queries.merge_skills(spark, odd_dir).collect()}
    rows = queries.source_onboarding(spark, odd_dir).collect()
    assert rows and len(rows) == len({r.skill_id for r in rows})
    for r in rows:
        old = known.get(r.skill_id)
        assert (r.known_source, r.published_name) == ((old.source, old.name) if old else (None, r.name))


def test_import_of_one_version(spark, small_dir, tmp_path):
    versions = [v.version for v in release_order(Inputs(spark, small_dir).catalog_manifests)]
    first, second = (queries.catalog_version_import(
        spark, small_dir, v, datetime(2026, 1, n), staged=n == 2, warehouse=str(tmp_path / "w"))
        for n, v in enumerate(versions[:2], 1))
    assert {r[0] for r in first.select("import_batch_id").distinct().collect()} == {
        f"lightcast_{versions[0]}_20260101000000"}
    ids = {r.source_id: r.skill_id for r in first.collect()}
    shared = [r for r in second.collect() if r.source_id in ids]
    assert shared and all(r.skill_id == ids[r.source_id] for r in shared)


def test_a_release_works_out_its_skills_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(f"s{i}", "n", None, "hard", "published") for i in range(20)]
    skills = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted),
                                   "skill_id string, name string, description string, skill_type string, lifecycle_state string")
    for month in (1, 2):
        add_release(spark, str(tmp_path), skills, datetime(2025, month, 1))
    assert read.value == 2 * len(rows)
    assert read_history(spark, str(tmp_path)).count() == len(rows)
