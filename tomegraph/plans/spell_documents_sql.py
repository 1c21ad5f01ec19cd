"""DuckDB reference SQL defining the expected results of the ``spell_documents`` queries."""

from tomegraph.plans.inputs_sql import SPELLS

SPELL_SEARCH_DOCUMENTS = (
    f"WITH {SPELLS} SELECT doc_id, title FROM flagged WHERE by_documents"
)

SPELL_SEARCH_SQL = f"WITH {SPELLS} SELECT doc_id, title FROM flagged WHERE by_sql"

SPELL_SEARCH_IGNORE_CASE = (
    f"WITH {SPELLS} SELECT doc_id, title FROM flagged WHERE by_ignore_case"
)

SPELL_SEARCH_DISAGREEMENTS = f"""
WITH {SPELLS} SELECT * FROM flagged WHERE by_documents <> by_sql OR by_sql <> by_ignore_case"""

SPELL_SEARCH_FACETS = f"""
WITH {SPELLS}
SELECT class, bound::INT AS max_level, component, count(DISTINCT doc_id) AS n_documents
FROM search_keys JOIN range(10) bounds(bound) ON level <= bound
WHERE class <> '' AND component <> ''
GROUP BY ALL"""

SAVED_SEARCH_COUNTS = f"""
WITH {SPELLS}
SELECT search_id, count(DISTINCT doc_id) AS n_documents, count(DISTINCT title) AS n_titles, min(title) AS first_title
FROM saved_searches s
LEFT JOIN search_keys k ON k.component = s.component AND k.level <= s.max_level AND list_contains(s.classes, k.class)
GROUP BY search_id"""

SPELL_TAGS_VIEW = f"""
WITH {SPELLS}
SELECT doc_id, title,
    coalesce([e.class || ' ' || e.level FOR e IN classes IF e.class <> '' AND e.level IS NOT NULL], []) AS levels,
    coalesce(casting[2].value, to_json(casting[2].items)::VARCHAR, '[]') AS components
FROM spells"""

SPELL_DOCUMENTS_TYPED = f"WITH {SPELLS} SELECT * EXCLUDE (stored_at) FROM spells"

SPELL_COLLECTION_UPSERT = f"""
WITH {SPELLS}
SELECT title, doc_id, school.value AS school, count(*) OVER (PARTITION BY title) AS n_versions
FROM spells WHERE title <> ''
QUALIFY row_number() OVER (PARTITION BY title ORDER BY stored_at DESC, doc_id DESC) = 1"""

CLASS_SPELL_LISTS = f"""
WITH {SPELLS}
SELECT class, level, count(*) AS n_titles, string_agg(title, ' | ' ORDER BY title) AS titles
FROM (
    SELECT DISTINCT lower(class) AS class, level, title FROM spells JOIN class_entries USING (doc_id)
    WHERE title <> '' AND class <> '' AND level IS NOT NULL
)
GROUP BY class, level"""

_WORD_OCCURRENCE_CTES = rf"""
WITH {SPELLS},
paragraphs AS (
    SELECT doc_id, regexp_replace(unnest(description), '<[^>]*>|&[A-Za-z0-9#]+;', ' ', 'g') AS text FROM spells
),
uses AS (SELECT doc_id, lower(unnest(regexp_extract_all(text, '[\p{{L}}\p{{Nd}}]+'))) AS word FROM paragraphs)"""

DESCRIPTION_WORD_INDEX = f"""{_WORD_OCCURRENCE_CTES}
SELECT word, list_sort(list(DISTINCT doc_id)) AS doc_ids, count(DISTINCT doc_id) AS n_documents,
    count(*) AS n_occurrences
FROM uses GROUP BY word"""

DESCRIPTION_WORD_POSTINGS = f"""{_WORD_OCCURRENCE_CTES}
SELECT word, doc_id >> 16 AS block, list_sort(list(DISTINCT doc_id)) AS doc_ids, count(*) AS n_occurrences
FROM uses GROUP BY word, block"""
