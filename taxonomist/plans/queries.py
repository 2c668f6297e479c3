"""Runnable jobs: each takes a SparkSession and the folder holding the raw input
tables, and returns the job's result as a DataFrame.

Jobs that write raw or published tables do so under a fresh folder inside the
session's checkpoint folder (`spark.checkpoint.dir`), which on a cluster is shared
storage every executor can reach.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonomist.functions.jsonfields import parse_document, string_items
from taxonomist.functions.text import slug_loader, slug_sql
from taxonomist.operators import ledger as ld
from taxonomist.operators import quality as qc
from taxonomist.operators.diff import diff_summary as summarize_diff
from taxonomist.operators.diff import snapshot_diff as diff_snapshots
from taxonomist.operators.stable_ids import upsert_id_map as upsert_map
from taxonomist.plans import catalog_import as ci
from taxonomist.plans import curation as cu
from taxonomist.plans import profiles as pf
from taxonomist.plans import publish as pb
from taxonomist.plans import releases as rl
from taxonomist.plans import retirement as rt
from taxonomist.plans import skill_history as sh
from taxonomist.plans import staging as st
from taxonomist.plans.catalog_state import (
    LEDGER_COLUMNS, history_ledger, history_with_ids, release_order, versioned_kept,
)
from taxonomist.plans.store import publish_marts
from taxonomist.plans.taxonomy import Taxonomy
from taxonomist.session import ensure_checkpoint_dir
from taxonomist.sources import catalog as cat
from taxonomist.sources.curated import load_curated, staged_curated
from taxonomist.sources.ontology import reload_ontology
from taxonomist.sources.tables import Inputs

# The ledger entry promoted by the promote_batch job.
PROMOTE_VERSION = "2025.06"


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run inside the session's checkpoint folder.

    A local-mode session without a checkpoint folder gets a new private one; on a
    cluster the folder must be configured, since executors need shared storage.
    """
    base = ensure_checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running "
                           "jobs that write tables")
    return f"{base.rstrip('/')}/taxonomist/{name}-{uuid.uuid4().hex[:12]}"


def _tax(spark: SparkSession, base_dir: str) -> Taxonomy:
    return Taxonomy(Inputs(spark, base_dir))


# -- curated staging ---------------------------------------------------------

def curated_skills(spark, base_dir):
    return _tax(spark, base_dir).curated_skills


def curated_synonyms(spark, base_dir):
    return _tax(spark, base_dir).curated_synonyms


def curated_redirects(spark, base_dir):
    return _tax(spark, base_dir).curated_redirects


def curated_implies(spark, base_dir):
    return _tax(spark, base_dir).curated_implies


def curated_skill_sources(spark, base_dir):
    return _tax(spark, base_dir).curated_skill_sources


def curated_capabilities(spark, base_dir):
    return _tax(spark, base_dir).curated_capabilities


def curated_capability_skills(spark, base_dir):
    return _tax(spark, base_dir).curated_capability_skills


def curated_capability_sources(spark, base_dir):
    return _tax(spark, base_dir).curated_capability_sources


def curated_skill_visibility(spark, base_dir):
    return _tax(spark, base_dir).curated_skill_visibility


def curated_capability_visibility(spark, base_dir):
    return _tax(spark, base_dir).curated_capability_visibility


# -- catalog staging ---------------------------------------------------------

def catalog_skills(spark, base_dir):
    return _tax(spark, base_dir).catalog_skills


def catalog_synonyms(spark, base_dir):
    return _tax(spark, base_dir).catalog_synonyms


def catalog_skill_sources(spark, base_dir):
    return _tax(spark, base_dir).catalog_skill_sources


def catalog_capabilities(spark, base_dir):
    return _tax(spark, base_dir).catalog_capabilities


def catalog_capability_skills(spark, base_dir):
    return _tax(spark, base_dir).catalog_capability_skills


def catalog_capability_sources(spark, base_dir):
    return _tax(spark, base_dir).catalog_capability_sources


# -- ontology staging --------------------------------------------------------

def ontology_skills(spark, base_dir):
    return _tax(spark, base_dir).ontology_skills


def ontology_synonyms(spark, base_dir):
    return _tax(spark, base_dir).ontology_synonyms


def ontology_skill_sources(spark, base_dir):
    return _tax(spark, base_dir).ontology_skill_sources


def ontology_implies(spark, base_dir):
    return _tax(spark, base_dir).ontology_implies


def ontology_capabilities(spark, base_dir):
    return _tax(spark, base_dir).ontology_capabilities


def ontology_capability_skills(spark, base_dir):
    return _tax(spark, base_dir).ontology_capability_skills


def ontology_capability_sources(spark, base_dir):
    return _tax(spark, base_dir).ontology_capability_sources


# -- merge -------------------------------------------------------------------

def merge_skills(spark, base_dir):
    return _tax(spark, base_dir).skills


def merge_synonyms(spark, base_dir):
    return _tax(spark, base_dir).synonyms


def merge_skill_sources(spark, base_dir):
    return _tax(spark, base_dir).skill_sources


def merge_capabilities(spark, base_dir):
    return _tax(spark, base_dir).capabilities


def merge_capability_skills(spark, base_dir):
    return _tax(spark, base_dir).capability_skills


def merge_capability_sources(spark, base_dir):
    return _tax(spark, base_dir).capability_sources


def merge_implies(spark, base_dir):
    return _tax(spark, base_dir).implies


def prune_dangling_edges(spark, base_dir):
    return _tax(spark, base_dir).implies_pruned


def merge_redirects(spark, base_dir):
    return _tax(spark, base_dir).redirects


def merge_visibility(spark, base_dir):
    return _tax(spark, base_dir).visibility


# -- curation ----------------------------------------------------------------

def publish_candidates(spark, base_dir):
    t = _tax(spark, base_dir)
    return cu.publish_candidates(t.capabilities, t.capability_skills)


def depublish_candidates(spark, base_dir):
    t = _tax(spark, base_dir)
    return cu.depublish_candidates(t.capabilities, t.capability_skills, t.capability_sources)


def dedup_candidates(spark, base_dir):
    t = _tax(spark, base_dir)
    return cu.dedup_candidates(t.capabilities, t.capability_skills)


def approx_dedup_candidates(spark, base_dir):
    t = _tax(spark, base_dir)
    return cu.approx_dedup_candidates(t.capabilities, t.capability_skills)


def capability_duplicate_clusters(spark, base_dir):
    t = _tax(spark, base_dir)
    return cu.duplicate_clusters(cu.dedup_candidates(t.capabilities, t.capability_skills))


# -- lookups -----------------------------------------------------------------


def overruled_source_values(spark, base_dir):
    """Where sources disagree about a skill, the values that the merge hides."""
    t = _tax(spark, base_dir)
    return rl.overruled_values(t.skills, [t.curated_skills, t.catalog_skills, t.ontology_skills])


def capability_scoring(spark, base_dir):
    """Capabilities covered by profiles of free-text skills; skill documents and what they imply stand in for profiles."""
    t = _tax(spark, base_dir)
    docs = t.inputs.ontology_skill_docs.filter("name is not null").withColumn("doc", parse_document("payload"))
    mentions = docs.select(F.col("name").alias("profile_id"),
                           F.explode(string_items("doc", "impliesKnowingSkills")).alias("mention"))
    return pf.mention_scores(mentions, t.synonyms, rt.retired_skills(t.redirects, t.skills), t.implies_pruned,
                             t.capability_skills, t.capabilities)


def mention_correction(spark, base_dir):
    """Known synonyms meant by misspelt mentions; names that lost their second character stand in for those."""
    t = _tax(spark, base_dir)
    slipped = F.expr("if(length(name) < 3, name, concat(substr(name, 1, 1), substr(name, 3)))")
    names = t.inputs.ontology_skill_docs.filter("name is not null")
    return pf.corrected_mentions(names.select(slipped.alias("mention")), t.synonyms)


def redirect_proposals(spark, base_dir):
    """Redirects to propose for duplicate skills and for ids that the catalog dropped."""
    i = _inputs(spark, base_dir)
    history = history_with_ids(i.catalog_records, i.catalog_manifests)
    newest = release_order(i.catalog_manifests)[-1:]
    t = Taxonomy(i, history.filter(F.col("version") == newest[0].version) if newest else history.limit(0))
    issued = history.groupBy("skill_id").agg(F.max_by("name", "version_rank").alias("name"))
    return rt.proposed_redirects(t.skills, issued, t.redirects)


def capability_coverage(spark, base_dir):
    t = _tax(spark, base_dir)
    return rl.capability_coverage(t.capabilities, t.capability_skills, t.skills)


def taxonomy_release_changes(spark, base_dir):
    """What the newest catalog version adds, removes and changes in the published tables."""
    i = _inputs(spark, base_dir)
    history = history_with_ids(i.catalog_records, i.catalog_manifests)
    versions = [v.version for v in release_order(i.catalog_manifests)]
    old, new = (Taxonomy(i, history.filter(F.col("version") == F.lit(v)) if v else history.limit(0)).marts()
                for v in ([None, None, *versions][-2:]))
    return rl.release_changes(old, new)


# -- catalog history -----------------------------------------------------------

def _inputs(spark, base_dir) -> Inputs:
    return Inputs(spark, base_dir)


def _pair_versions(i: Inputs, older: str | None = None, newer: str | None = None):
    order = [v.version for v in release_order(i.catalog_manifests)]
    newer = newer or (order[-1] if order else None)
    if older is None:
        idx = order.index(newer) if newer in order else -1
        older = order[idx - 1] if idx > 0 else None
    return older, newer


def _diff_between(i: Inputs, older: str | None, newer: str) -> DataFrame:
    kept = versioned_kept(i.catalog_records, i.catalog_manifests).withColumn(
        "source_id", F.col("id"))
    curr = kept.filter(F.col("version") == F.lit(newer))
    prev = kept.filter(F.col("version") == F.lit(older)) if older else curr.limit(0)
    return diff_snapshots(prev, curr)


def snapshot_diff(spark, base_dir):
    i = _inputs(spark, base_dir)
    older, newer = _pair_versions(i)
    return _diff_between(i, older, newer)


def diff_summary(spark, base_dir, older: str | None = None, newer: str | None = None):
    i = _inputs(spark, base_dir)
    older, newer = _pair_versions(i, older, newer)
    return summarize_diff(_diff_between(i, older, newer))


def batch_pair(spark, base_dir):
    i = _inputs(spark, base_dir)
    return ld.batch_pair(history_ledger(i.catalog_records, i.catalog_manifests))


def register_batch(spark, base_dir):
    i = _inputs(spark, base_dir)
    return history_ledger(i.catalog_records, i.catalog_manifests, promote_last=False).select(
        *LEDGER_COLUMNS)


def promote_batch(spark, base_dir):
    i = _inputs(spark, base_dir)
    ledger = history_ledger(i.catalog_records, i.catalog_manifests, promote_last=False)
    entry = cat.require_manifest(i.catalog_manifests, PROMOTE_VERSION)
    bid = cat.batch_id_text(PROMOTE_VERSION, entry.released_at)
    return ld.promote_batch(ledger, bid).select("import_batch_id", "version_label", "is_current")


def current_snapshot(spark, base_dir):
    i = _inputs(spark, base_dir)
    rows = history_with_ids(i.catalog_records, i.catalog_manifests)
    ledger = history_ledger(i.catalog_records, i.catalog_manifests)
    return ld.current_snapshot(rows, ledger).select(
        "import_batch_id", "source_id", "skill_id", "name", "subcategory_id")


def add_slug(spark, base_dir):
    i = _inputs(spark, base_dir)
    names = (i.catalog_records.select("name")
             .unionByName(i.ontology_skill_docs.select("name"))
             .filter(F.col("name").isNotNull()).distinct())
    return names.select("name", slug_loader("name").alias("slug"), slug_sql("name").alias("sql_slug"))


def assign_stable_ids(spark, base_dir):
    i = _inputs(spark, base_dir)
    from taxonomist.operators.stable_ids import history_ids
    kept = versioned_kept(i.catalog_records, i.catalog_manifests)
    ids = history_ids(kept.select("id", "name", "version_rank", "record_pos"))
    return (kept.join(ids, kept["id"] == ids["source_id"])
            .select("version", "source_id", "skill_id",
                    (F.col("version_rank") == F.col("first_rank")).alias("is_new")))


def upsert_id_map(spark, base_dir):
    i = _inputs(spark, base_dir)
    order = release_order(i.catalog_manifests)
    hist = history_with_ids(i.catalog_records, i.catalog_manifests)
    newest = order[-1]
    before = hist.filter(F.col("version_rank") < newest.version_rank)
    firsts = before.groupBy("source_id", "skill_id").agg(
        F.min(F.struct("version_rank", "released_at", "name")).alias("f"),
        F.max(F.struct("version_rank", "released_at", "name")).alias("l"))
    id_map = firsts.select("source_id", "skill_id",
                           F.col("f.released_at").alias("first_seen_at"),
                           F.col("l.released_at").alias("last_seen_at"),
                           F.col("f.name").alias("first_name"), F.col("l.name").alias("last_name"))
    seen = hist.filter(F.col("version_rank") == newest.version_rank).select(
        "source_id", "skill_id", "name")
    return upsert_map(id_map, seen, newest.released_at)


def read_catalog_export(spark, base_dir, version: str | None = None):
    i = _inputs(spark, base_dir)
    version = version or release_order(i.catalog_manifests)[-1].version
    return cat.read_catalog_export(i.catalog_records, i.catalog_manifests, version)


def flatten_catalog(spark, base_dir, version: str | None = None):
    i = _inputs(spark, base_dir)
    v = next(x for x in release_order(i.catalog_manifests)
             if x.version == (version or release_order(i.catalog_manifests)[-1].version))
    rows = cat.unique_records(i.catalog_records.filter(
        (F.col("version") == F.lit(v.version)) & (F.col("file_name") == F.lit(v.file_name))))
    valid = rows.filter(F.col("id").isNotNull() & F.col("name").isNotNull())
    bid = cat.batch_id_text(v.version, v.released_at)
    return cat.flatten_catalog(valid, bid, F.lit(v.released_at)).drop("skill_id")


def extract_attributions(spark, base_dir):
    return cat.extract_attributions(_inputs(spark, base_dir).catalog_manifests)


# -- data-quality checks -------------------------------------------------------

def check_not_null(spark, base_dir):
    records = _inputs(spark, base_dir).catalog_records.filter("id is null or name is null")
    return qc.check_not_null(cat.unique_records(records), ["id", "name"]).select(
        "version", "record_pos", "column_name")


def check_unique(spark, base_dir):
    rows = cat.unique_records(_inputs(spark, base_dir).catalog_records)
    return qc.check_unique(rows.select("version", "id"), ["version", "id"])


def check_unique_combination(spark, base_dir):
    links = _tax(spark, base_dir).curated_capability_skills
    return qc.check_unique_combination(links, ["capability_id", "skill_id"])


def check_accepted_values(spark, base_dir):
    sk = _tax(spark, base_dir).curated_skills
    parts = [qc.check_accepted_values(sk, "skill_type", pb.SKILL_TYPES)
             .select(F.lit("skill_type").alias("column_name"), F.col("skill_type").alias("value")),
             qc.check_accepted_values(sk, "lifecycle_state", pb.LIFECYCLE_STATES)
             .select(F.lit("lifecycle_state").alias("column_name"),
                     F.col("lifecycle_state").alias("value"))]
    return parts[0].unionByName(parts[1]).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))


def check_relationship(spark, base_dir):
    t = _tax(spark, base_dir)
    orphans = qc.check_relationship(t.curated_capability_skills, "skill_id", t.skills, "skill_id")
    return orphans.groupBy("skill_id").agg(F.count(F.lit(1)).alias("n"))


def check_range(spark, base_dir):
    i = _inputs(spark, base_dir)
    implies = qc.check_range(i.curated_implies, "strength").select(
        F.lit("implies").alias("table_name"), F.col("from_skill_id").alias("from_id"),
        F.col("to_skill_id").alias("to_id"), F.col("strength").alias("value"))
    links = qc.check_range(i.curated_capability_skills, "weight").select(
        F.lit("capability_skills").alias("table_name"), F.col("capability_id").alias("from_id"),
        F.col("skill_id").alias("to_id"), F.col("weight").alias("value"))
    return implies.unionByName(links)


def check_no_self_loop(spark, base_dir):
    t = _tax(spark, base_dir)
    implies = qc.check_no_self_loop(t.curated_implies, "from_skill_id", "to_skill_id").select(
        F.lit("implies").alias("table_name"), F.col("from_skill_id").alias("skill_id"))
    redirects = qc.check_no_self_loop(t.curated_redirects, "from_skill_id", "to_skill_id").select(
        F.lit("redirects").alias("table_name"), F.col("from_skill_id").alias("skill_id"))
    return implies.unionByName(redirects)


def check_preferred_synonym(spark, base_dir):
    t = _tax(spark, base_dir)
    return qc.check_preferred_synonym(t.skills, t.synonyms).select("skill_id", "lifecycle_state")


def quality_report(spark, base_dir):
    return pb.input_quality_report(_inputs(spark, base_dir))


# -- jobs that write tables ----------------------------------------------------

def _replayed(spark, base_dir, name: str, **kwargs) -> ci.Warehouse:
    i = _inputs(spark, base_dir)
    wh = ci.Warehouse(spark, work_root(spark, name))
    ci.replay_history(wh, i.catalog_records, i.catalog_manifests, **kwargs)
    return wh


def catalog_version_import(spark, base_dir, version: str | None = None, loaded_at: datetime | None = None,
                           staged: bool = False, warehouse: str | None = None):
    """Import one catalog version as a new batch into the folder `warehouse` and return the batch's rows.

    loaded_at: by default now, in UTC. A staged batch isn't made the current one. Without a version, every version is
    imported in release order into a fresh folder, each loaded at its release, and the rows of all are returned.
    """
    if version is None:
        return _replayed(spark, base_dir, "catalog-import").rows().select(*cat.RAW_ROW_COLUMNS)
    i = _inputs(spark, base_dir)
    wh = ci.Warehouse(spark, warehouse or work_root(spark, "catalog-import"))
    batch = ci.import_version(wh, i.catalog_records, i.catalog_manifests, version,
                              loaded_at or datetime.now(timezone.utc), staged=staged)
    return wh.rows().filter(F.col("import_batch_id") == batch).select(*cat.RAW_ROW_COLUMNS)


def catalog_history_replay(spark, base_dir):
    return ci.replay_summary(_replayed(spark, base_dir, "catalog-replay"))


def catalog_import_restart(spark, base_dir, stop_at: tuple[str, int] = ("id_map", 3)):
    """Replay stopped after step `stop_at` = (step, n-th batch), then resumed."""
    i = _inputs(spark, base_dir)
    root = work_root(spark, "catalog-restart")
    step, nth = stop_at
    batches: list[str] = []

    def stop(s: str, batch: str) -> None:
        if batch not in batches:
            batches.append(batch)
        if s == step and len(batches) == nth:
            raise ci.ImportStopped(f"stopped after {s} of {batch}")

    try:
        ci.replay_history(ci.Warehouse(spark, root), i.catalog_records, i.catalog_manifests, on_step=stop)
    except ci.ImportStopped:
        pass
    wh = ci.Warehouse(spark, root)
    ci.replay_history(wh, i.catalog_records, i.catalog_manifests)
    return wh.ledger().select(*LEDGER_COLUMNS)


def catalog_staged_import(spark, base_dir):
    wh = _replayed(spark, base_dir, "catalog-staged", stage_last=True)
    return wh.current_rows().select("import_batch_id", "source_id", "skill_id", "name")


def catalog_change_report(spark, base_dir):
    wh = _replayed(spark, base_dir, "catalog-report")
    return change_report(wh)


def change_report(wh: ci.Warehouse) -> DataFrame:
    """Changes of the current batch against the batch current before it, by type."""
    pair = ld.batch_pair(wh.ledger()).collect()
    rows = wh.rows()
    if not pair:
        return summarize_diff(diff_snapshots(rows.limit(0), rows.limit(0)))
    curr_id, prev_id = pair[0].import_batch_id, pair[0].previous_batch_id
    curr = rows.filter(F.col("import_batch_id") == F.lit(curr_id))
    prev = (rows.filter(F.col("import_batch_id") == F.lit(prev_id)) if prev_id
            else curr.limit(0))
    return summarize_diff(diff_snapshots(prev, curr))


def ontology_reload(spark, base_dir):
    i = _inputs(spark, base_dir)
    return reload_ontology(spark, work_root(spark, "ontology"), i.ontology_skill_docs,
                           i.ontology_concept_docs, mode="quarantine")


def curated_load(spark, base_dir):
    i = _inputs(spark, base_dir)
    tables = staged_curated(i.curated_skills, i.curated_synonyms, i.curated_redirects,
                            i.curated_implies, i.curated_capabilities,
                            i.curated_capability_skills, i.curated_sources, i.tenant_visibility)
    return load_curated(spark, work_root(spark, "curated"), tables)


def published_root(spark: SparkSession) -> str:
    """Where the build jobs publish if they are not told another place; each build replaces the one before."""
    base = ensure_checkpoint_dir(spark)
    if not base:
        raise RuntimeError("name a place to publish to, or set spark.checkpoint.dir to a shared folder")
    return f"{base.rstrip('/')}/taxonomist/published"


def taxonomy_build(spark, base_dir, published: str | None = None):
    marts = pb.build_taxonomy(_inputs(spark, base_dir), published or published_root(spark))
    return marts["dim_skills"]


def taxonomy_quality_gate(spark, base_dir):
    root = work_root(spark, "taxonomy-gate")
    marts = pb.build_taxonomy(_inputs(spark, base_dir), root, with_report=False)
    return pb.quality_gate(marts, f"{root}/_quality_gate")


def enforce_taxonomy_quality(spark, base_dir):
    """Build the tables and write the report of the gate; then raise an error if a rule fails."""
    report = taxonomy_quality_gate(spark, base_dir)
    pb.enforce_gate(report)
    return report


def validated_release(spark, base_dir, published: str | None = None):
    """Publish only rows that keep every declared rule, and count what each rule held back."""
    return pb.release_valid_rows(_inputs(spark, base_dir), published or f"{published_root(spark)}-valid")


def redirect_migration(spark, base_dir):
    """Write links, synonyms, implications and overrides with new skills for retired ones; return what moved."""
    root = work_root(spark, "redirect-migration")
    t = pb.staged_taxonomy(_inputs(spark, base_dir), f"{root}/_staging")
    merged = {"capability_skills": t.capability_skills, "synonyms": t.synonyms, "implies": t.implies,
              "visibility": t.visibility}
    tables = {name: pb.materialize(df, f"{root}/_staging/{name}") for name, df in merged.items()}
    retired = pb.materialize(rt.retired_skills(t.redirects, t.skills), f"{root}/_staging/retired")
    for name, df in rt.migrated_tables(tables, retired).items():
        df.write.parquet(f"{root}/{name}")
    return rt.moved_references(tables, retired)


def skill_history(spark, base_dir, stored: str | None = None):
    """Bring the stored history of skills up to date, release by release, and return it."""
    i = _inputs(spark, base_dir)
    stored = stored or work_root(spark, "skill-history")
    history = history_with_ids(i.catalog_records, i.catalog_manifests)
    for v in release_order(i.catalog_manifests):
        sh.add_release(spark, stored, Taxonomy(i, history.filter(F.col("version") == v.version)).skills, v.released_at)
    return sh.read_history(spark, stored)


def source_onboarding(spark, base_dir, source: str = "esco"):
    """Publish the taxonomy with a further source, and return which of its skills were known, by what source.

    The records of the oldest catalog version stand in for the new source.
    """
    i = _inputs(spark, base_dir)
    root = work_root(spark, "source-onboarding")
    records = versioned_kept(i.catalog_records, i.catalog_manifests).filter("version_rank = 1").select(
        "name", F.col("id").alias("source_id"), F.col("info_url").alias("source_uri"), "imported_at")
    new = st.further_source(records, source)
    before = pb.staged_taxonomy(i, f"{root}/_staging")
    marts = publish_marts(Taxonomy(i, before.snapshot, [new]).marts(), root)
    known = before.skills.select("skill_id", F.col("source").alias("known_source"))
    published = marts["dim_skills"].select("skill_id", F.col("name").alias("published_name"))
    return new.skills.select("skill_id", "name").join(known, "skill_id", "left").join(published, "skill_id").select(
        "skill_id", "name", "known_source", "published_name")


def incremental_taxonomy_refresh(spark, base_dir):
    """Publish the taxonomy without the newest catalog version, then bring the published tables up to date."""
    i = _inputs(spark, base_dir)
    order = release_order(i.catalog_manifests)
    root = work_root(spark, "taxonomy-refresh")
    compared = history_with_ids(i.catalog_records, i.catalog_manifests).filter(
        F.col("version").isin([v.version for v in order[-2:]]))
    hist = pb.materialize(compared, f"{root}/_staging/history")
    new_snap = hist.filter(F.col("version") == F.lit(order[-1].version))
    old_snap = (hist.filter(F.col("version") == F.lit(order[-2].version)) if len(order) > 1
                else new_snap.limit(0))
    old = pb.build_taxonomy(i, root, snapshot=old_snap, with_report=False)
    return publish_marts(pb.refresh_taxonomy(i, old, old_snap, new_snap), root)["dim_skills"]
