"""Reference SQL (DuckDB dialect) stating what the jobs return, over the raw input
tables registered as views under their names. Tests compare the jobs with it.

The SQL is written independently of the Spark plans: stable ids are issued by a
recursive walk over each slug family in load order, the way a sequential loader
would, rather than by the ranking the Spark job uses.
"""

from __future__ import annotations


def _loader_slug(x: str) -> str:
    return (f"case when {x} is null then null else coalesce(nullif(trim(regexp_replace("
            f"lower(replace(replace({x}, '++', '-plus-plus'), '#', '-sharp')), "
            f"'[^a-z0-9]+', '-', 'g'), '-'), ''), 'unnamed') end")


def _sql_slug(x: str) -> str:
    return (f"lower(trim(regexp_replace(regexp_replace(replace(replace({x}, '++', '-plus-plus'), "
            f"'#', '-sharp'), '[^a-zA-Z0-9]+', '-', 'g'), '-+', '-', 'g'), '-'))")


def _fold(x: str) -> str:
    return f"lower(trim({x}))"


def _items(field: str, doc: str = "payload") -> str:
    """String items of a JSON list field (empty list when missing or not a list)."""
    return (f"list_transform(list_filter(case when json_type({doc}, '$.{field}') = 'ARRAY' "
            f"then json_extract({doc}, '$.{field}[*]') else [] end, "
            f"lambda e: json_type(e) = 'VARCHAR'), lambda e: e->>'$')")


# Release order, unique records, kept records (lowest position per id).
CATALOG_KEPT_CTE = """
versions as (
    select version, file_name, released_at,
           row_number() over (order by released_at, version) as version_rank,
           lead(released_at) over (order by released_at, version) as next_released_at,
           lag(version) over (order by released_at, version) as prev_version
    from catalog_manifests
),
uniq as (
    select distinct on (r.version, r.record_pos) r.*
    from catalog_records r join versions v on r.version = v.version and r.file_name = v.file_name
),
kept as (
    select k.*, v.version_rank, v.released_at,
           k.type.id as type_id, k.type.name as type_name,
           k.category.id as category_id, k.category.name as category_name,
           k.subcategory.id as subcategory_id, k.subcategory.name as subcategory_name,
           'lightcast_' || k.version || '_' || strftime(v.released_at at time zone 'UTC', '%Y%m%d%H%M%S')
               as import_batch_id
    from (select u.*, row_number() over (partition by version, id order by record_pos) as rn
          from uniq u where id is not null and name is not null) k
    join versions v using (version)
    where rn = 1
)"""

# Stable ids: each family of slugs walked in load order with the ids taken so far.
STABLE_IDS_CTE = CATALOG_KEPT_CTE + f""",
firsts as (
    select id as source_id,
           arg_min(name, version_rank * 1000000000000 + record_pos) as name,
           min(version_rank * 1000000000000 + record_pos) as ord
    from kept group by id
),
fam as (
    select source_id, slug, regexp_replace(slug, '(-[0-9]+)+$', '') as family,
           row_number() over (partition by regexp_replace(slug, '(-[0-9]+)+$', '') order by ord) as i
    from (select source_id, ord, {_loader_slug('name')} as slug from firsts)
),
alloc as (
    select family, i, source_id, slug as skill_id, [slug] as taken from fam where i = 1
    union all
    select f.family, f.i, f.source_id, c.skill_id, list_append(a.taken, c.skill_id)
    from alloc a
    join fam f on f.family = a.family and f.i = a.i + 1
    cross join lateral (
        select list_filter(list_transform(range(1, len(a.taken) + 2),
                   lambda k: case when k = 1 then f.slug else f.slug || '-' || k end),
               lambda c: not list_contains(a.taken, c))[1] as skill_id
    ) c
),
ids as (select source_id, skill_id from alloc),
history as (
    select k.*, k.id as source_id, ids.skill_id from kept k join ids on ids.source_id = k.id
),
snapshot as (
    select * from history where version_rank = (select max(version_rank) from versions)
)"""

ASSIGN_STABLE_IDS = f"""
with recursive {STABLE_IDS_CTE}
select h.version, h.source_id, h.skill_id,
       h.version_rank = min(h.version_rank) over (partition by h.source_id) as is_new
from history h
"""

CATALOG_SKILLS = f"""
with recursive {STABLE_IDS_CTE}
select skill_id, name, description,
       case when type_name = 'Common Skill' then 'soft' else 'hard' end as skill_type,
       'published' as lifecycle_state, released_at as created_at, released_at as updated_at,
       'lightcast' as source
from snapshot
"""

CATALOG_SYNONYMS = f"""
with recursive {STABLE_IDS_CTE}
select skill_id, lower(trim(name)) as synonym, true as is_preferred, 'lightcast' as source
from snapshot
"""

CATALOG_SKILL_SOURCES = f"""
with recursive {STABLE_IDS_CTE}
select skill_id, 'lightcast' as source, source_id, info_url as source_uri,
       released_at as imported_at
from snapshot
"""

CATALOG_CAPABILITIES = f"""
with {CATALOG_KEPT_CTE},
snap as (select * from kept where version_rank = (select max(version_rank) from versions))
select {_sql_slug('subcategory_name')} as capability_id, subcategory_id,
       subcategory_name as name, null::varchar as description, category_name as group_name,
       'published' as lifecycle_state, min(released_at) as created_at,
       max(released_at) as updated_at, 'lightcast' as source
from snap where subcategory_id is not null
group by subcategory_id, subcategory_name, category_name
"""

CATALOG_CAPABILITY_SKILLS = f"""
with recursive {STABLE_IDS_CTE}
select {_sql_slug('subcategory_name')} as capability_id, skill_id, 1.00::decimal(3,2) as weight,
       'lightcast' as source
from snapshot where subcategory_id is not null
"""

CATALOG_CAPABILITY_SOURCES = f"""
with {CATALOG_KEPT_CTE},
snap as (select * from kept where version_rank = (select max(version_rank) from versions))
select {_sql_slug('subcategory_name')} as capability_id, 'lightcast' as source,
       subcategory_id::varchar as source_id, min(released_at) as imported_at
from snap where subcategory_id is not null
group by 1, subcategory_id
"""

CURATED_SKILLS = f"""
select {_fold('skill_id')} as skill_id, trim(name) as name, trim(description) as description,
       {_fold('skill_type')} as skill_type, {_fold('lifecycle_state')} as lifecycle_state,
       created_at, updated_at, 'manual' as source
from curated_skills
"""

CURATED_SYNONYMS = f"""
select {_fold('skill_id')} as skill_id, {_fold('synonym')} as synonym, is_preferred,
       {_fold('source')} as source
from curated_synonyms
"""

CURATED_REDIRECTS = f"""
select {_fold('from_skill_id')} as from_skill_id, {_fold('to_skill_id')} as to_skill_id,
       {_fold('reason')} as reason, created_at
from curated_redirects
"""

CURATED_IMPLIES = f"""
select {_fold('from_skill_id')} as from_skill_id, {_fold('to_skill_id')} as to_skill_id, strength,
       {_fold('source')} as source, {_fold('lifecycle_state')} as lifecycle_state,
       created_at, updated_at
from curated_implies
"""

CURATED_SKILL_SOURCES = f"""
select {_fold('entity_id')} as skill_id, {_fold('source')} as source, trim(source_id) as source_id,
       trim(source_uri) as source_uri, imported_at
from curated_sources where entity_kind = 'skill'
"""

CURATED_CAPABILITIES = f"""
select {_fold('capability_id')} as capability_id, trim(name) as name,
       trim(description) as description, trim(group_name) as group_name,
       {_fold('lifecycle_state')} as lifecycle_state, created_at, updated_at, 'manual' as source
from curated_capabilities
"""

CURATED_CAPABILITY_SKILLS = f"""
select {_fold('capability_id')} as capability_id, {_fold('skill_id')} as skill_id, weight,
       {_fold('source')} as source
from curated_capability_skills
"""

CURATED_CAPABILITY_SOURCES = f"""
select {_fold('entity_id')} as capability_id, {_fold('source')} as source,
       trim(source_id) as source_id, imported_at
from curated_sources where entity_kind = 'capability'
"""

CURATED_SKILL_VISIBILITY = f"""
select {_fold('tenant_id')} as tenant_id, {_fold('entity_id')} as skill_id,
       {_fold('visibility_state')} as visibility_state, updated_at, trim(updated_by) as updated_by
from tenant_visibility where entity_kind = 'skill'
"""

CURATED_CAPABILITY_VISIBILITY = f"""
select {_fold('tenant_id')} as tenant_id, {_fold('entity_id')} as capability_id,
       {_fold('visibility_state')} as visibility_state, updated_at, trim(updated_by) as updated_by
from tenant_visibility where entity_kind = 'capability'
"""

MERGE_VISIBILITY = f"""
select {_fold('tenant_id')} as tenant_id, entity_kind, {_fold('entity_id')} as entity_id,
       {_fold('visibility_state')} as visibility_state, updated_at, trim(updated_by) as updated_by
from tenant_visibility
"""

ONTOLOGY_SKILLS = f"""
select skill_id, name, null::varchar as description, 'hard' as skill_type,
       'published' as lifecycle_state, imported_at as created_at, imported_at as updated_at,
       'mind' as source
from (select {_sql_slug('name')} as skill_id, name, imported_at,
             row_number() over (partition by {_sql_slug('name')} order by name, imported_at) as rn
      from ontology_skill_docs where name is not null)
where rn = 1
"""

ONTOLOGY_SYNONYMS = f"""
with docs as (
    select {_sql_slug('name')} as skill_id, lower(trim(name)) as canonical, payload
    from ontology_skill_docs where name is not null
),
cands as (
    select skill_id, canonical as synonym from docs
    union all
    select skill_id, lower(item) from (select skill_id, unnest({_items('synonyms')}) as item from docs)
    where item is not null and item <> ''
)
select c.skill_id, c.synonym,
       exists (select 1 from docs d where d.skill_id = c.skill_id and d.canonical = c.synonym)
           as is_preferred,
       'mind' as source
from (select distinct skill_id, synonym from cands) c
"""

ONTOLOGY_IMPLIES = f"""
with docs as (select {_sql_slug('name')} as from_skill_id, payload, imported_at
              from ontology_skill_docs where name is not null),
edges as (
    select from_skill_id, {_sql_slug('item')} as to_skill_id, 0.90 as strength, imported_at
    from (select *, unnest({_items('impliesKnowingSkills')}) as item from docs)
    union all
    select from_skill_id, {_sql_slug('item')}, 0.95, imported_at
    from (select *, unnest({_items('supportedProgrammingLanguages')}) as item from docs)
)
select from_skill_id, to_skill_id, max(strength)::decimal(3,2) as strength, 'mind' as source,
       'published' as lifecycle_state, min(imported_at) as created_at, min(imported_at) as updated_at
from edges where from_skill_id <> to_skill_id
group by 1, 2
"""

_ONTOLOGY_CAPS_CTE = f"""
domains as (
    select item as name, min(imported_at) as imported_at
    from (select imported_at, unnest({_items('technicalDomains')}) as item from ontology_skill_docs)
    where item <> '' group by 1
),
concepts as (
    select name, coalesce(array_to_string({_items('category')}, ' | '), '') as group_name,
           imported_at
    from ontology_concept_docs where name is not null
)"""

ONTOLOGY_CAPABILITIES = f"""
with {_ONTOLOGY_CAPS_CTE},
cands as (
    select name, 'MIND Technical Domains' as group_name, 'published' as lifecycle_state,
           imported_at from domains
    union all
    select name, group_name, 'draft', imported_at from concepts
)
select capability_id, name, null::varchar as description, group_name, lifecycle_state,
       imported_at as created_at, imported_at as updated_at, 'mind' as source
from (select {_sql_slug('name')} as capability_id, *,
             row_number() over (partition by {_sql_slug('name')}
                                order by case when lifecycle_state = 'published' then 1 else 2 end,
                                         name, group_name, imported_at) as rn
      from cands)
where rn = 1
"""

ONTOLOGY_CAPABILITY_SOURCES = f"""
with {_ONTOLOGY_CAPS_CTE},
cands as (select name as source_id, imported_at from domains
          union all select name, imported_at from concepts)
select capability_id, 'mind' as source, source_id, imported_at
from (select {_sql_slug('source_id')} as capability_id, *,
             row_number() over (partition by {_sql_slug('source_id')}
                                order by source_id, imported_at) as rn from cands)
where rn = 1
"""

_LINK_FIELDS = [("technicalDomains", "0.50", False), ("solvesApplicationTasks", "1.00", True),
                ("associatedToApplicationDomains", "0.80", True), ("architecturalPatterns", "0.70", True),
                ("implementsPatterns", "0.70", True), ("conceptualAspects", "0.60", True),
                ("impliesKnowingConcepts", "0.40", True)]

ONTOLOGY_CAPABILITY_SKILLS = f"""
with docs as (select {_sql_slug('name')} as skill_id, payload from ontology_skill_docs
              where name is not null),
links as (
""" + "\n    union all\n".join(
    f"    select skill_id, item, {w} as weight, {str(chk).lower()} as checked "
    f"from (select skill_id, unnest({_items(f)}) as item from docs)"
    for f, w, chk in _LINK_FIELDS) + f"""
)
select {_sql_slug('item')} as capability_id, skill_id, max(weight)::decimal(3,2) as weight,
       'mind' as source
from links
where item is not null and item <> ''
  and (not checked or item in (select name from ontology_concept_docs where name is not null))
group by 1, 2
"""

ONTOLOGY_SKILL_SOURCES = f"""
select skill_id, 'mind' as source, name as source_id, 'urn:taxonomy:ontology:skills' as source_uri,
       imported_at
from (select {_sql_slug('name')} as skill_id, name, imported_at,
             row_number() over (partition by {_sql_slug('name')} order by name, imported_at) as rn
      from ontology_skill_docs where name is not null)
where rn = 1
"""

ADD_SLUG = f"""
select name, {_loader_slug('name')} as slug, {_sql_slug('name')} as sql_slug
from (select name from catalog_records union select name from ontology_skill_docs)
where name is not null
"""

EXTRACT_ATTRIBUTIONS = """
select 'lightcast_' || version || '_' || strftime(released_at at time zone 'UTC', '%Y%m%d%H%M%S')
           as import_batch_id,
       (o - 1)::integer as ordinal, coalesce(a.name, '') as name, coalesce(a.text, '') as text,
       released_at as imported_at
from (select version, released_at, unnest(attributions) as a,
             generate_subscripts(attributions, 1) as o from catalog_manifests)
"""

READ_CATALOG_EXPORT = f"""
with {CATALOG_KEPT_CTE}
select record_pos, id, name, type.id as type_id, type.name as type_name, info_url, description,
       description_source, category.id as category_id, category.name as category_name,
       subcategory.id as subcategory_id, subcategory.name as subcategory_name, is_software,
       is_language
from uniq where version = (select version from versions order by version_rank desc limit 1)
order by record_pos
"""

REGISTER_BATCH = f"""
with {CATALOG_KEPT_CTE},
counts as (select version, count(*) as n from kept group by 1),
ledger as (
    select 'lightcast_' || v.version || '_' || strftime(v.released_at at time zone 'UTC', '%Y%m%d%H%M%S')
               as import_batch_id,
           v.version as version_label, v.file_name as file_path,
           coalesce(c.n, 0)::integer as skill_count,
           coalesce(len(m.attributions), 0)::integer as attribution_count,
           v.version_rank, v.released_at as imported_at
    from versions v left join counts c using (version)
    join catalog_manifests m on m.version = v.version
)
select l.import_batch_id, l.version_label, l.file_path, l.skill_count, l.attribution_count,
       false as is_current, p.import_batch_id as previous_batch_id, l.imported_at
from ledger l left join ledger p on p.version_rank = l.version_rank - 1
"""

BATCH_PAIR = f"""
with {CATALOG_KEPT_CTE},
b as (select 'lightcast_' || version || '_' || strftime(released_at at time zone 'UTC', '%Y%m%d%H%M%S') as id,
             version_rank from versions)
select c.id as import_batch_id, p.id as previous_batch_id
from b c left join b p on p.version_rank = c.version_rank - 1
where c.version_rank = (select max(version_rank) from versions)
"""

CATALOG_LATE_ROWS = f"""
with {CATALOG_KEPT_CTE}
select u.version, count(*) as late_rows, max(u.received_at) as latest_received_at
from (select distinct on (version, record_pos) * from catalog_records) u
join versions v using (version)
where v.next_released_at is not null and u.received_at >= v.next_released_at
group by 1
"""

CHECK_NOT_NULL = """
with u as (select distinct on (version, record_pos) * from catalog_records)
select version, record_pos, 'id' as column_name from u where id is null
union all
select version, record_pos, 'name' from u where name is null
"""

CHECK_UNIQUE = """
select version, id, count(*) as n
from (select distinct on (version, record_pos) * from catalog_records)
group by 1, 2 having count(*) > 1
"""

CHECK_UNIQUE_COMBINATION = f"""
select {_fold('capability_id')} as capability_id, {_fold('skill_id')} as skill_id, count(*) as n
from curated_capability_skills group by 1, 2 having count(*) > 1
"""

CHECK_ACCEPTED_VALUES = f"""
select column_name, value, count(*) as n from (
    select 'skill_type' as column_name, {_fold('skill_type')} as value from curated_skills
    where {_fold('skill_type')} not in ('hard', 'soft')
    union all
    select 'lifecycle_state', {_fold('lifecycle_state')} from curated_skills
    where {_fold('lifecycle_state')} not in ('draft', 'published', 'deprecated', 'suppressed')
) group by 1, 2
"""

CHECK_RANGE = """
select 'implies' as table_name, from_skill_id as from_id, to_skill_id as to_id, strength as value
from curated_implies where strength < 0 or strength > 1
union all
select 'capability_skills', capability_id, skill_id, weight
from curated_capability_skills where weight < 0 or weight > 1
"""

CHECK_NO_SELF_LOOP = f"""
select 'implies' as table_name, {_fold('from_skill_id')} as skill_id from curated_implies
where {_fold('from_skill_id')} = {_fold('to_skill_id')}
union all
select 'redirects', {_fold('from_skill_id')} from curated_redirects
where {_fold('from_skill_id')} = {_fold('to_skill_id')}
"""

MERGE_IMPLIES = f"""
select * from ({CURATED_IMPLIES})
union all
select * from ({ONTOLOGY_IMPLIES})
"""

MERGE_CAPABILITIES = f"""
with cands as (
    select * from ({CURATED_CAPABILITIES})
    union all
    select capability_id, name, description, group_name, lifecycle_state, created_at, updated_at,
           source from ({CATALOG_CAPABILITIES})
    union all
    select * from ({ONTOLOGY_CAPABILITIES})
)
select capability_id, name, description, group_name, lifecycle_state, created_at, updated_at, source
from (select *, row_number() over (
          partition by capability_id
          order by case source when 'manual' then 1 when 'lightcast' then 2 when 'mind' then 3 else 4 end,
                   case lifecycle_state when 'published' then 1 when 'draft' then 2 else 3 end,
                   name nulls last, group_name nulls last, description nulls last,
                   created_at nulls last, updated_at nulls last, lifecycle_state nulls last) as rn
      from cands)
where rn = 1
"""

MERGE_CAPABILITY_SOURCES = f"""
select capability_id, source, source_id, min(imported_at) as imported_at from (
    select * from ({CURATED_CAPABILITY_SOURCES})
    union all
    select * from ({CATALOG_CAPABILITY_SOURCES})
    union all
    select * from ({ONTOLOGY_CAPABILITY_SOURCES})
) group by 1, 2, 3
"""

REDIRECT_RESOLUTION = f"""
with recursive edges as (
    select from_skill_id as src, min(to_skill_id) as dst
    from ({CURATED_REDIRECTS})
    where from_skill_id is not null and to_skill_id is not null and from_skill_id <> to_skill_id
    group by 1
),
walk as (
    select src, dst as cur, [src, dst] as seen, 1 as hops, false as stop from edges
    union all
    select w.src, e.dst, list_append(w.seen, e.dst), w.hops + 1, list_contains(w.seen, e.dst)
    from walk w join edges e on e.src = w.cur
    where not w.stop
),
ends as (
    select w.*, e.dst as nxt from walk w left join edges e on e.src = w.cur
    where not w.stop and (e.dst is null or list_contains(w.seen, e.dst))
)
select src as from_skill_id,
       case when nxt is null then cur end as final_skill_id,
       (case when nxt is null then hops else len(seen) - 1 end)::integer as hops,
       nxt is not null as cycle
from ends
"""

REFERENCE_SQL: dict[str, str] = {
    "assign_stable_ids": ASSIGN_STABLE_IDS,
    "catalog_skills": CATALOG_SKILLS,
    "catalog_synonyms": CATALOG_SYNONYMS,
    "catalog_skill_sources": CATALOG_SKILL_SOURCES,
    "catalog_capabilities": CATALOG_CAPABILITIES,
    "catalog_capability_skills": CATALOG_CAPABILITY_SKILLS,
    "catalog_capability_sources": CATALOG_CAPABILITY_SOURCES,
    "curated_skills": CURATED_SKILLS,
    "curated_synonyms": CURATED_SYNONYMS,
    "curated_redirects": CURATED_REDIRECTS,
    "curated_implies": CURATED_IMPLIES,
    "curated_skill_sources": CURATED_SKILL_SOURCES,
    "curated_capabilities": CURATED_CAPABILITIES,
    "curated_capability_skills": CURATED_CAPABILITY_SKILLS,
    "curated_capability_sources": CURATED_CAPABILITY_SOURCES,
    "curated_skill_visibility": CURATED_SKILL_VISIBILITY,
    "curated_capability_visibility": CURATED_CAPABILITY_VISIBILITY,
    "merge_visibility": MERGE_VISIBILITY,
    "merge_redirects": CURATED_REDIRECTS,
    "merge_implies": MERGE_IMPLIES,
    "merge_capabilities": MERGE_CAPABILITIES,
    "merge_capability_sources": MERGE_CAPABILITY_SOURCES,
    "ontology_skills": ONTOLOGY_SKILLS,
    "ontology_synonyms": ONTOLOGY_SYNONYMS,
    "ontology_implies": ONTOLOGY_IMPLIES,
    "ontology_capabilities": ONTOLOGY_CAPABILITIES,
    "ontology_capability_sources": ONTOLOGY_CAPABILITY_SOURCES,
    "ontology_capability_skills": ONTOLOGY_CAPABILITY_SKILLS,
    "ontology_skill_sources": ONTOLOGY_SKILL_SOURCES,
    "add_slug": ADD_SLUG,
    "extract_attributions": EXTRACT_ATTRIBUTIONS,
    "read_catalog_export": READ_CATALOG_EXPORT,
    "register_batch": REGISTER_BATCH,
    "batch_pair": BATCH_PAIR,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_unique_combination": CHECK_UNIQUE_COMBINATION,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_range": CHECK_RANGE,
    "check_no_self_loop": CHECK_NO_SELF_LOOP,
}

EFFECTIVE_CAPABILITY_VISIBILITY = f"""
with caps as ({MERGE_CAPABILITIES}),
vis as ({MERGE_VISIBILITY}),
tenants as (select distinct tenant_id from vis where tenant_id is not null),
ov as (
    select tenant_id, entity_id as capability_id, visibility_state
    from (select *, row_number() over (
              partition by tenant_id, entity_id
              order by updated_at desc nulls last,
                       case when visibility_state = 'hidden' then 0 else 1 end) as rn
          from vis where entity_kind = 'capability' and visibility_state in ('enabled', 'hidden'))
    where rn = 1
)
select t.tenant_id, c.capability_id, coalesce(o.visibility_state, 'enabled') as visibility_state,
       o.visibility_state is not null as overridden
from tenants t cross join (select capability_id from caps where lifecycle_state = 'published') c
left join ov o on o.tenant_id = t.tenant_id and o.capability_id = c.capability_id
"""

_RANK = "case source when 'manual' then 1 when 'lightcast' then 2 when 'mind' then 3 else 4 end"

# Merged tables over the three staged sources (requires STABLE_IDS_CTE).
MERGED_CTE = STABLE_IDS_CTE + f""",
cat_skills as (
    select skill_id, name, description,
           case when type_name = 'Common Skill' then 'soft' else 'hard' end as skill_type,
           'published' as lifecycle_state, released_at as created_at, released_at as updated_at,
           'lightcast' as source
    from snapshot
),
all_skills as (
    select * from ({CURATED_SKILLS}) union all select * from cat_skills
    union all select * from ({ONTOLOGY_SKILLS})
),
m_skills as (
    select skill_id, name, description, skill_type, lifecycle_state, created_at, updated_at, source
    from (select *, row_number() over (
              partition by skill_id
              order by {_RANK}, name nulls last, description nulls last, skill_type nulls last,
                       lifecycle_state nulls last, created_at nulls last, updated_at nulls last,
                       source nulls last) as rn
          from all_skills)
    where rn = 1
),
all_synonyms as (
    select * from ({CURATED_SYNONYMS})
    union all
    select skill_id, lower(trim(name)), true, 'lightcast' from snapshot
    union all
    select * from ({ONTOLOGY_SYNONYMS})
),
m_synonyms as (
    select skill_id, synonym, is_preferred, source
    from (select *, row_number() over (
              partition by skill_id, synonym
              order by {_RANK}, is_preferred is null, not is_preferred, source nulls last) as rn
          from all_synonyms)
    where rn = 1
),
all_links as (
    select * from ({CURATED_CAPABILITY_SKILLS})
    union all
    select {_sql_slug('subcategory_name')}, skill_id, 1.00::decimal(3,2), 'lightcast'
    from snapshot where subcategory_id is not null
    union all
    select * from ({ONTOLOGY_CAPABILITY_SKILLS})
),
m_links as (
    select capability_id, skill_id, max(weight) as weight, min(source) as source
    from all_links group by 1, 2
),
m_caps as ({MERGE_CAPABILITIES}),
m_vis as ({MERGE_VISIBILITY})"""

MERGE_SKILLS = f"with recursive {MERGED_CTE} select * from m_skills"
MERGE_SYNONYMS = f"with recursive {MERGED_CTE} select * from m_synonyms"
MERGE_CAPABILITY_SKILLS = f"with recursive {MERGED_CTE} select * from m_links"
TAXONOMY_BUILD = f"""with recursive {MERGED_CTE}
select skill_id, name, description, skill_type, lifecycle_state, created_at, updated_at
from m_skills"""

MERGE_SKILL_SOURCES = f"""
with recursive {MERGED_CTE},
all_sources as (
    select * from ({CURATED_SKILL_SOURCES})
    union all
    select skill_id, 'lightcast', source_id, info_url, released_at from snapshot
    union all
    select * from ({ONTOLOGY_SKILL_SOURCES})
)
select skill_id, source, source_id, source_uri, imported_at
from (select *, row_number() over (
          partition by skill_id, source
          order by imported_at nulls last, source_id nulls last, source_uri nulls last) as rn
      from all_sources)
where rn = 1
"""

PRUNE_DANGLING_EDGES = f"""
with recursive {MERGED_CTE}
select * from ({MERGE_IMPLIES})
where from_skill_id in (select skill_id from m_skills where skill_id is not null)
  and to_skill_id in (select skill_id from m_skills where skill_id is not null)
"""

CHECK_RELATIONSHIP = f"""
with recursive {MERGED_CTE}
select skill_id, count(*) as n from ({CURATED_CAPABILITY_SKILLS})
where skill_id is not null
  and skill_id not in (select skill_id from m_skills where skill_id is not null)
group by 1
"""

CHECK_PREFERRED_SYNONYM = f"""
with recursive {MERGED_CTE}
select s.skill_id, s.lifecycle_state from m_skills s
where s.lifecycle_state in ('published', 'deprecated')
  and not exists (select 1 from m_synonyms y where y.skill_id = s.skill_id and y.is_preferred)
"""

PUBLISH_CANDIDATES = f"""
with recursive {MERGED_CTE},
stats as (
    select capability_id, count(*) as skill_count,
           sum((weight * 100)::bigint) as total, count(weight) as n,
           min(weight) as min_weight, max(weight) as max_weight
    from m_links group by 1
)
select c.capability_id, c.name, c.group_name, c.lifecycle_state, s.skill_count,
       case when s.n > 0 then
           (sign(s.total) * ((2 * abs(s.total) + s.n) // (2 * s.n)))::decimal(20,0) / 100
       end::decimal(5,2) as avg_weight,
       s.min_weight, s.max_weight
from m_caps c join stats s using (capability_id)
where c.lifecycle_state = 'draft'
"""

DEPUBLISH_CANDIDATES = f"""
with recursive {MERGED_CTE},
prov as ({MERGE_CAPABILITY_SOURCES})
select c.capability_id, c.name, c.group_name, c.lifecycle_state, p.source
from m_caps c
left join prov p on p.capability_id = c.capability_id
where c.capability_id is null
   or c.capability_id not in (select capability_id from m_links where capability_id is not null)
"""

DEDUP_CANDIDATES = f"""
with recursive {MERGED_CTE},
members as (
    select l.capability_id, l.skill_id from m_links l
    where l.capability_id in (select capability_id from m_caps where capability_id is not null)
),
sizes as (select capability_id, count(*) as n from members group by 1),
shared as (
    select a.capability_id as cap_a_id, b.capability_id as cap_b_id, count(*) as shared_skills
    from members a join members b on a.skill_id = b.skill_id and a.capability_id < b.capability_id
    group by 1, 2
),
scored as (
    select s.*, sa.n as cap_a_skills, sb.n as cap_b_skills,
           sa.n + sb.n - s.shared_skills as u
    from shared s join sizes sa on sa.capability_id = s.cap_a_id
    join sizes sb on sb.capability_id = s.cap_b_id
)
select s.cap_a_id, ca.name as cap_a_name, s.cap_a_skills, ca.lifecycle_state as cap_a_state,
       s.cap_b_id, cb.name as cap_b_name, s.cap_b_skills, cb.lifecycle_state as cap_b_state,
       s.shared_skills,
       (((2000 * s.shared_skills + s.u) // (2 * s.u))::decimal(10,0) / 1000)::decimal(4,3)
           as jaccard_similarity
from scored s
join m_caps ca on ca.capability_id = s.cap_a_id
join m_caps cb on cb.capability_id = s.cap_b_id
where 2000 * s.shared_skills >= 599 * s.u
"""

SYNONYM_LOOKUP = f"""
with recursive {MERGED_CTE}
select m.mention, y.skill_id, y.is_preferred
from (select distinct name as mention from ontology_skill_docs where name is not null) m
join m_synonyms y on y.synonym = lower(trim(m.mention))
"""

SYNONYM_CONFLICTS = f"""
with recursive {MERGED_CTE},
c as (select synonym, count(distinct skill_id) as n_skills from m_synonyms
      where synonym is not null and skill_id is not null group by 1 having count(distinct skill_id) > 1)
select y.synonym, y.skill_id, y.is_preferred, y.source, c.n_skills
from m_synonyms y join c using (synonym)
"""

EFFECTIVE_TENANT_VISIBILITY = f"""
with recursive {MERGED_CTE},
tenants as (select distinct tenant_id from m_vis where tenant_id is not null),
ov as (
    select tenant_id, entity_id as skill_id, visibility_state
    from (select *, row_number() over (
              partition by tenant_id, entity_id
              order by updated_at desc nulls last,
                       case when visibility_state = 'hidden' then 0 else 1 end) as rn
          from m_vis where entity_kind = 'skill' and visibility_state in ('enabled', 'hidden'))
    where rn = 1
)
select t.tenant_id, s.skill_id, coalesce(o.visibility_state, 'enabled') as visibility_state,
       o.visibility_state is not null as overridden
from tenants t cross join (select skill_id from m_skills where lifecycle_state = 'published') s
left join ov o on o.tenant_id = t.tenant_id and o.skill_id = s.skill_id
"""

CURRENT_SNAPSHOT = f"""
with recursive {STABLE_IDS_CTE}
select import_batch_id, source_id, skill_id, name, subcategory_id from snapshot
"""

CATALOG_STAGED_IMPORT = f"""
with recursive {STABLE_IDS_CTE}
select import_batch_id, source_id, skill_id, name from history
where version_rank = (select max(version_rank) - 1 from versions)
"""

SKILL_ID_LINEAGE = f"""
with recursive {STABLE_IDS_CTE}
select skill_id, version, source_id, name,
       coalesce(lag(name) over (partition by skill_id order by version_rank) <> name, false)
           as name_changed
from history
"""

CATALOG_HISTORY_REPLAY = f"""
with recursive {STABLE_IDS_CTE}
select source_id, skill_id,
       min(released_at) as first_seen_at, max(released_at) as last_seen_at,
       arg_min(name, version_rank) as first_name, arg_max(name, version_rank) as last_name,
       count(*) as versions_seen
from history group by source_id, skill_id
"""

UPSERT_ID_MAP = f"""
with recursive {STABLE_IDS_CTE}
select source_id, skill_id,
       min(released_at) as first_seen_at, max(released_at) as last_seen_at,
       arg_min(name, version_rank) as first_name, arg_max(name, version_rank) as last_name
from history group by source_id, skill_id
"""

CATALOG_IMPORT_RESTART = f"""
select import_batch_id, version_label, file_path, skill_count, attribution_count,
       import_batch_id = (select max_by(import_batch_id, imported_at) from ({REGISTER_BATCH}))
           as is_current,
       previous_batch_id, imported_at
from ({REGISTER_BATCH})
"""

PROMOTE_BATCH = f"""
select import_batch_id, version_label, version_label = '2025.06' as is_current
from ({REGISTER_BATCH})
"""

REFERENCE_SQL.update({
    "merge_skills": MERGE_SKILLS,
    "merge_synonyms": MERGE_SYNONYMS,
    "merge_skill_sources": MERGE_SKILL_SOURCES,
    "merge_capability_skills": MERGE_CAPABILITY_SKILLS,
    "prune_dangling_edges": PRUNE_DANGLING_EDGES,
    "check_relationship": CHECK_RELATIONSHIP,
    "check_preferred_synonym": CHECK_PREFERRED_SYNONYM,
    "publish_candidates": PUBLISH_CANDIDATES,
    "depublish_candidates": DEPUBLISH_CANDIDATES,
    "dedup_candidates": DEDUP_CANDIDATES,
    "current_snapshot": CURRENT_SNAPSHOT,
    "catalog_staged_import": CATALOG_STAGED_IMPORT,
    "catalog_history_replay": CATALOG_HISTORY_REPLAY,
    "upsert_id_map": UPSERT_ID_MAP,
    "catalog_import_restart": CATALOG_IMPORT_RESTART,
    "promote_batch": PROMOTE_BATCH,
    "taxonomy_build": TAXONOMY_BUILD,
    "incremental_taxonomy_refresh": TAXONOMY_BUILD,
})
