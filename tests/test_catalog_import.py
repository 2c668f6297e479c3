"""The file-based import matches the closed-form history, and survives stops."""

import datetime as dt
import tempfile

import pytest

from taxonomist.plans import catalog_import as ci
from taxonomist.plans.catalog_state import LEDGER_COLUMNS, history_ledger, history_with_ids
from taxonomist.sources.tables import Inputs


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def replayed(spark, small_dir):
    i = Inputs(spark, small_dir)
    wh = ci.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    ci.replay_history(wh, i.catalog_records, i.catalog_manifests)
    return i, wh


def test_replay_equals_closed_form(replayed):
    i, wh = replayed
    hist = history_with_ids(i.catalog_records, i.catalog_manifests)
    cols = ["import_batch_id", "source_id", "skill_id", "name", "subcategory_id"]
    assert rows_of(wh.rows(), cols) == rows_of(hist, cols)
    assert rows_of(wh.ledger(), LEDGER_COLUMNS) == rows_of(
        history_ledger(i.catalog_records, i.catalog_manifests), LEDGER_COLUMNS)
    assert wh.ledger().filter("is_current").count() == 1
    m = wh.id_map()
    assert m.count() == m.select("skill_id").distinct().count()


def test_restart_after_any_step_equals_uninterrupted(spark, small_dir, replayed):
    i, full = replayed
    want_ledger = rows_of(full.ledger(), LEDGER_COLUMNS)
    want_map = rows_of(full.id_map(), ["source_id", "skill_id", "first_name", "last_name"])
    for step, nth in [("rows", 1), ("id_map", 2), ("register", 3), ("attributions", 4),
                      ("promote", 2)]:
        wh = ci.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
        seen = []

        def stop(s, batch):
            if batch not in seen:
                seen.append(batch)
            if s == step and len(seen) == nth:
                raise ci.ImportStopped(s)

        with pytest.raises(ci.ImportStopped):
            ci.replay_history(wh, i.catalog_records, i.catalog_manifests, on_step=stop)
        ci.replay_history(wh, i.catalog_records, i.catalog_manifests)
        assert rows_of(wh.ledger(), LEDGER_COLUMNS) == want_ledger, step
        assert rows_of(wh.id_map(), ["source_id", "skill_id", "first_name", "last_name"]) == want_map


def test_staged_import_is_invisible_until_promoted(spark, small_dir):
    i = Inputs(spark, small_dir)
    wh = ci.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    batches = ci.replay_history(wh, i.catalog_records, i.catalog_manifests, stage_last=True)
    ledger = {r.import_batch_id: r for r in wh.ledger().collect()}
    assert not ledger[batches[-1]].is_current
    assert ledger[batches[-1]].previous_batch_id == batches[-2]
    assert {r.import_batch_id for r in wh.current_rows().select("import_batch_id").distinct().collect()} == {batches[-2]}
    ci.promote(wh, batches[-1])
    assert [r.import_batch_id for r in wh.ledger().filter("is_current").collect()] == [batches[-1]]


def test_missing_manifest_entry_fails(spark, small_dir):
    i = Inputs(spark, small_dir)
    wh = ci.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    with pytest.raises(ValueError):
        ci.import_version(wh, i.catalog_records, i.catalog_manifests, "1999.01", dt.datetime(2020, 1, 1))
