"""Which catalog records are kept, rejected and fingerprinted, and what has to be shuffled for it."""

import pytest
from pyspark.sql import functions as F

from taxonomist.schemas import INPUT_TABLES
from taxonomist.sources.catalog import fingerprint_records, kept_records, quarantined_records


@pytest.fixture
def records(spark):
    rows = [(1, "a", "A"), (2, "b", "B"), (2, "b", "B"), (3, "a", "A 2"), (3, "a", "A 2"), (4, None, "C"), (5, "d", None)]
    known = spark.createDataFrame(rows, "record_pos long, id string, name string").withColumn("version", F.lit("1"))
    return known.select(*(F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in INPUT_TABLES["catalog_records"]))


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_only_rejected_records_are_shuffled(records):
    rejected = quarantined_records(records)
    assert sorted((r.record_pos, r.reason) for r in rejected.collect()) == [
        (3, "repeated_id"), (4, "null_id"), (5, "null_name")]
    assert shuffles(quarantined_records(records)) == 1


def test_kept_records_of_a_version_are_shuffled_once_for_their_ids(spark, records):
    ids = spark.createDataFrame([("a", "x"), ("b", "y")], "id string, skill_id string").hint("merge")
    found = kept_records(records, ["id"]).join(ids, "id")
    assert shuffles(found) == 2  # the records, and the ids
    assert sorted((r.record_pos, r.skill_id) for r in found.collect()) == [(1, "x"), (2, "y")]


def test_copies_leave_the_fingerprint_as_it_is(records):
    once = records.dropDuplicates(["record_pos"])
    assert fingerprint_records(records).first() == fingerprint_records(once).first()
