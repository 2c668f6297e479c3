"""Declared schemas of the raw inputs, the raw catalog tables and the published marts.

Inputs are always read with these schemas, never inferred.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

S, TS, B, I, L = StringType(), TimestampType(), BooleanType(), IntegerType(), LongType()
DEC32 = DecimalType(3, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ID_NAME = _schema(("id", S), ("name", S))
INT_ID_NAME = _schema(("id", I), ("name", S))

# One row per element of an export file's data[] array, for every released version.
CATALOG_RECORDS = _schema(
    ("version", S), ("file_name", S), ("record_pos", L), ("id", S), ("name", S),
    ("type", ID_NAME), ("info_url", S), ("description", S), ("description_source", S),
    ("category", INT_ID_NAME), ("subcategory", INT_ID_NAME), ("is_software", B),
    ("is_language", B), ("received_at", TS),
)

CATALOG_MANIFESTS = _schema(
    ("version", S), ("file_name", S), ("source", S), ("notes", S), ("released_at", TS),
    ("attributions", ArrayType(_schema(("name", S), ("text", S)))),
)

ONTOLOGY_DOCS = _schema(("name", S), ("payload", S), ("import_ref", S), ("imported_at", TS))

CURATED_SKILLS = _schema(
    ("skill_id", S), ("name", S), ("description", S), ("skill_type", S),
    ("lifecycle_state", S), ("created_at", TS), ("updated_at", TS),
)
CURATED_SYNONYMS = _schema(("skill_id", S), ("synonym", S), ("is_preferred", B), ("source", S))
CURATED_REDIRECTS = _schema(("from_skill_id", S), ("to_skill_id", S), ("reason", S), ("created_at", TS))
CURATED_IMPLIES = _schema(
    ("from_skill_id", S), ("to_skill_id", S), ("strength", DEC32), ("source", S),
    ("lifecycle_state", S), ("created_at", TS), ("updated_at", TS),
)
CURATED_CAPABILITIES = _schema(
    ("capability_id", S), ("name", S), ("description", S), ("group_name", S),
    ("lifecycle_state", S), ("created_at", TS), ("updated_at", TS),
)
CURATED_CAPABILITY_SKILLS = _schema(
    ("capability_id", S), ("skill_id", S), ("weight", DEC32), ("source", S))
CURATED_SOURCES = _schema(
    ("entity_kind", S), ("entity_id", S), ("source", S), ("source_id", S),
    ("source_uri", S), ("imported_at", TS),
)
TENANT_VISIBILITY = _schema(
    ("tenant_id", S), ("entity_kind", S), ("entity_id", S), ("visibility_state", S),
    ("updated_at", TS), ("updated_by", S),
)

INPUT_TABLES = {
    "catalog_records": CATALOG_RECORDS,
    "catalog_manifests": CATALOG_MANIFESTS,
    "ontology_skill_docs": ONTOLOGY_DOCS,
    "ontology_concept_docs": ONTOLOGY_DOCS,
    "curated_skills": CURATED_SKILLS,
    "curated_synonyms": CURATED_SYNONYMS,
    "curated_redirects": CURATED_REDIRECTS,
    "curated_implies": CURATED_IMPLIES,
    "curated_capabilities": CURATED_CAPABILITIES,
    "curated_capability_skills": CURATED_CAPABILITY_SKILLS,
    "curated_sources": CURATED_SOURCES,
    "tenant_visibility": TENANT_VISIBILITY,
}

# The seventeen-column raw catalog row written per import batch.
CATALOG_RAW_ROW = _schema(
    ("import_batch_id", S), ("source_id", S), ("skill_id", S), ("name", S), ("type_id", S),
    ("type_name", S), ("info_url", S), ("description", S), ("description_source", S),
    ("category_id", I), ("category_name", S), ("subcategory_id", I), ("subcategory_name", S),
    ("is_software", B), ("is_language", B), ("payload", S), ("imported_at", TS),
)

# Column order of the ten published tables.
MART_COLUMNS = {
    "dim_skills": ["skill_id", "name", "description", "skill_type", "lifecycle_state",
                   "created_at", "updated_at"],
    "dim_skill_synonyms": ["skill_id", "synonym", "is_preferred", "source"],
    "dim_skill_redirects": ["from_skill_id", "to_skill_id", "reason", "created_at"],
    "bridge_skill_implies": ["from_skill_id", "to_skill_id", "strength", "source",
                             "lifecycle_state", "created_at", "updated_at"],
    "dim_capabilities": ["capability_id", "name", "description", "group_name",
                         "lifecycle_state", "created_at", "updated_at"],
    "bridge_capability_skills": ["capability_id", "skill_id", "weight", "source"],
    "dim_skill_sources": ["skill_id", "source", "source_id", "source_uri", "imported_at"],
    "dim_capability_sources": ["capability_id", "source", "source_id", "imported_at"],
    "tenant_skill_visibility": ["tenant_id", "skill_id", "visibility_state", "updated_at",
                                "updated_by"],
    "tenant_capability_visibility": ["tenant_id", "capability_id", "visibility_state",
                                     "updated_at", "updated_by"],
}
