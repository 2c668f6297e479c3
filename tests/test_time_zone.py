"""Batch ids are in UTC wherever the driver's machine is."""

import time

import pytest

from taxonomist.plans import queries as q


@pytest.fixture
def new_york(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_ids_outside_utc(spark, small_dir, new_york):
    current = [r for r in q.promote_batch(spark, small_dir).collect() if r.is_current]
    assert len(current) == 1
    ids = {r.import_batch_id for r in q.flatten_catalog(spark, small_dir).select("import_batch_id").distinct()
           .collect()}
    known = {r.import_batch_id for r in q.register_batch(spark, small_dir).collect()}
    assert len(ids) == 1 and ids <= known
