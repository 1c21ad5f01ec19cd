"""DuckDB reference SQL for the ``pages`` queries that do not need an HTML parser."""

PAGE_CORPUS_SNAPSHOT = """
WITH fetches AS (
    SELECT 'spell_pages' AS corpus, * FROM spell_pages UNION SELECT 'bestiary_pages', * FROM bestiary_pages
)
SELECT corpus, url,
    last(fetch_id ORDER BY fetched_at, fetch_id) FILTER (html IS NOT NULL) AS current_fetch_id,
    last(length(html) ORDER BY fetched_at, fetch_id) FILTER (html IS NOT NULL) AS n_chars,
    count(*) AS n_fetches, count(*) - count(html) AS n_failed, count(DISTINCT html) AS n_versions
FROM fetches GROUP BY corpus, url"""

PAGE_FILES_INGEST = (
    "SELECT page_id, html, strlen(html) AS n_bytes FROM pages WHERE html <> ''"
)
