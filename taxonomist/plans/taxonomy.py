"""Wiring of one taxonomy build: raw inputs -> staged sources -> merged tables -> marts.

Every attribute is a lazy DataFrame; nothing runs until a caller writes or collects.
Stages used by several marts (the merged skills, the merged capability links) are
shared plan fragments, so one write job plans them once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonomist.plans import merge as mg
from taxonomist.plans import staging as st
from taxonomist.plans.catalog_state import snapshot_of, unkeyed_snapshot
from taxonomist.schemas import MART_COLUMNS
from taxonomist.sources.tables import Inputs


class Taxonomy:
    """Staged and merged taxonomy tables over one set of raw inputs.

    `snapshot` is the current catalog snapshot (kept records with skill_id,
    source_id and imported_at); by default the newest version after replaying the
    whole catalog history. `further` sources rank after the three built-in ones.
    """

    def __init__(self, inputs: Inputs, snapshot: DataFrame | None = None,
                 further: Sequence[st.FurtherSource] = ()):
        self.inputs = inputs
        self._snapshot = snapshot
        self.further = further

    @cached_property
    def snapshot(self) -> DataFrame:
        if self._snapshot is not None:
            return self._snapshot
        return snapshot_of(self.inputs.catalog_records, self.inputs.catalog_manifests)

    @cached_property
    def unkeyed_snapshot(self) -> DataFrame:
        """The snapshot for tables without skills: issuing skill ids would be wasted on them."""
        if self._snapshot is not None:
            return self._snapshot
        return unkeyed_snapshot(self.inputs.catalog_records, self.inputs.catalog_manifests)

    # -- curated -----------------------------------------------------------
    @cached_property
    def curated_skills(self):
        return st.curated_skills(self.inputs.curated_skills)

    @cached_property
    def curated_synonyms(self):
        return st.curated_synonyms(self.inputs.curated_synonyms)

    @cached_property
    def curated_redirects(self):
        return st.curated_redirects(self.inputs.curated_redirects)

    @cached_property
    def curated_implies(self):
        return st.curated_implies(self.inputs.curated_implies)

    @cached_property
    def curated_capabilities(self):
        return st.curated_capabilities(self.inputs.curated_capabilities)

    @cached_property
    def curated_capability_skills(self):
        return st.curated_capability_skills(self.inputs.curated_capability_skills)

    @cached_property
    def curated_skill_sources(self):
        return st.curated_skill_sources(self.inputs.curated_sources)

    @cached_property
    def curated_capability_sources(self):
        return st.curated_capability_sources(self.inputs.curated_sources)

    @cached_property
    def curated_skill_visibility(self):
        return st.curated_skill_visibility(self.inputs.tenant_visibility)

    @cached_property
    def curated_capability_visibility(self):
        return st.curated_capability_visibility(self.inputs.tenant_visibility)

    # -- catalog -----------------------------------------------------------
    @cached_property
    def catalog_skills(self):
        return st.catalog_skills(self.snapshot)

    @cached_property
    def catalog_synonyms(self):
        return st.catalog_synonyms(self.snapshot)

    @cached_property
    def catalog_skill_sources(self):
        return st.catalog_skill_sources(self.snapshot)

    @cached_property
    def catalog_capabilities(self):
        return st.catalog_capabilities(self.unkeyed_snapshot)

    @cached_property
    def catalog_capability_skills(self):
        return st.catalog_capability_skills(self.snapshot)

    @cached_property
    def catalog_capability_sources(self):
        return st.catalog_capability_sources(self.unkeyed_snapshot)

    # -- ontology ----------------------------------------------------------
    @cached_property
    def ontology_skills(self):
        return st.ontology_skills(self.inputs.ontology_skill_docs)

    @cached_property
    def ontology_synonyms(self):
        return st.ontology_synonyms(self.inputs.ontology_skill_docs)

    @cached_property
    def ontology_skill_sources(self):
        return st.ontology_skill_sources(self.inputs.ontology_skill_docs)

    @cached_property
    def ontology_implies(self):
        return st.ontology_implies(self.inputs.ontology_skill_docs)

    @cached_property
    def ontology_capabilities(self):
        return st.ontology_capabilities(self.inputs.ontology_skill_docs,
                                        self.inputs.ontology_concept_docs)

    @cached_property
    def ontology_capability_skills(self):
        return st.ontology_capability_skills(self.inputs.ontology_skill_docs,
                                             self.inputs.ontology_concept_docs)

    @cached_property
    def ontology_capability_sources(self):
        return st.ontology_capability_sources(self.inputs.ontology_skill_docs,
                                              self.inputs.ontology_concept_docs)

    # -- merged ------------------------------------------------------------
    @cached_property
    def skills(self):
        return mg.merge_skills([self.curated_skills, self.catalog_skills, self.ontology_skills,
                                *(f.skills for f in self.further)])

    @cached_property
    def synonyms(self):
        return mg.merge_synonyms([self.curated_synonyms, self.catalog_synonyms,
                                  self.ontology_synonyms, *(f.synonyms for f in self.further)])

    @cached_property
    def skill_sources(self):
        return mg.merge_skill_sources([self.curated_skill_sources, self.catalog_skill_sources,
                                       self.ontology_skill_sources,
                                       *(f.skill_sources for f in self.further)])

    @cached_property
    def capabilities(self):
        return mg.merge_capabilities([self.curated_capabilities, self.catalog_capabilities,
                                      self.ontology_capabilities])

    @cached_property
    def capability_skills(self):
        return mg.merge_capability_skills([self.curated_capability_skills,
                                           self.catalog_capability_skills,
                                           self.ontology_capability_skills])

    @cached_property
    def capability_sources(self):
        return mg.merge_capability_sources([self.curated_capability_sources,
                                            self.catalog_capability_sources,
                                            self.ontology_capability_sources])

    @cached_property
    def implies(self):
        return mg.merge_implies([self.curated_implies, self.ontology_implies])

    @cached_property
    def implies_pruned(self):
        return mg.prune_dangling_edges(self.implies, self.skills)

    @cached_property
    def redirects(self):
        return self.curated_redirects

    @cached_property
    def visibility(self):
        return st.curated_visibility(self.inputs.tenant_visibility)

    # -- published tables --------------------------------------------------
    def marts(self) -> dict[str, DataFrame]:
        """The ten published tables in their published column order."""
        frames = {
            "dim_skills": self.skills,
            "dim_skill_synonyms": self.synonyms,
            "dim_skill_redirects": self.redirects,
            "bridge_skill_implies": self.implies_pruned,
            "dim_capabilities": self.capabilities,
            "bridge_capability_skills": self.capability_skills,
            "dim_skill_sources": self.skill_sources,
            "dim_capability_sources": self.capability_sources,
            "tenant_skill_visibility": self.curated_skill_visibility,
            "tenant_capability_visibility": self.curated_capability_visibility,
        }
        return {name: df.select(*[F.col(c) for c in MART_COLUMNS[name]])
                for name, df in frames.items()}
