"""DuckDB batch queries defining each stream's expected output after all rows are processed."""

from tomegraph.plans.inputs_sql import CREATURES, EDGES, SPELLS

STREAM_SPELL_INDEX = f"""
WITH {CREATURES}
SELECT spell, list_sort(list(DISTINCT name)) AS creatures, count(DISTINCT name) AS n_creatures,
    min(scraped_at) AS first_seen
FROM mentions WHERE name <> '' GROUP BY spell"""

STREAM_SEARCH_ALERTS = f"""
WITH {SPELLS}
SELECT DISTINCT search_id, doc_id, title FROM saved_searches s
JOIN search_keys k ON k.component = s.component AND k.level <= s.max_level AND list_contains(s.classes, k.class)"""

STREAM_DISTINCT_EDGES = f"""
WITH {EDGES}
SELECT src, dst, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS n_lines
FROM sightings GROUP BY ALL"""

STREAM_DAILY_INLINKS = f"""
WITH {EDGES}
SELECT seen_at::DATE AS day, dst AS target, count(*) AS n_lines, count(DISTINCT src) AS n_sources
FROM sightings GROUP BY ALL"""
