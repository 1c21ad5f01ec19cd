"""DuckDB reference SQL defining the expected results of the ``spell_index`` queries."""

from tomegraph.plans.inputs import REFRESH_CUTOFF
from tomegraph.plans.inputs_sql import CREATURES, INDEX

SPELL_CREATURE_INDEX = f"""
WITH {CREATURES}
SELECT spell, list(creature ORDER BY creature) AS creatures, count(*) AS n_creatures FROM pairs GROUP BY spell"""

SPELL_CREATURE_PAIRS = f"""
WITH {CREATURES}
SELECT spell, name AS creature, count(*) AS n_mentions, count(DISTINCT link) AS n_links
FROM mentions WHERE name <> '' GROUP BY spell, name"""

TOP_SPELLS_BY_CASTERS = f"""
WITH {CREATURES}
SELECT (row_number() OVER (ORDER BY count(*) DESC, spell))::INT AS position, spell, count(*) AS n_creatures,
    count(*) / (SELECT count(DISTINCT creature) FROM pairs) AS share
FROM pairs GROUP BY spell QUALIFY position <= 20"""

CREATURE_NAME_COLLISIONS = f"""
WITH {CREATURES}
SELECT * FROM (
    SELECT name, count(DISTINCT link) AS n_links, name IN (SELECT spell FROM mentions) AS is_spell,
        (SELECT count(*) FROM pairs WHERE creature = name) AS n_spells, min(link) AS first_link
    FROM creatures WHERE name <> '' GROUP BY name
) WHERE n_links > 1 OR is_spell"""

CREATURE_SPELLBOOKS = f"""
WITH {INDEX}
SELECT creature, list(spell ORDER BY spell) AS spells, count(*) AS n_spells FROM published_pairs GROUP BY creature"""

_PAIR_COMPARISON_CTES = f"""
WITH {INDEX}, {CREATURES},
sides AS (
    SELECT * FROM (SELECT *, true AS is_old FROM published_pairs)
    FULL JOIN (SELECT *, true AS is_new FROM pairs) USING (spell, creature)
)"""

SPELL_INDEX_DRIFT = f"""{_PAIR_COMPARISON_CTES}
SELECT spell,
    CASE WHEN count(is_old) = 0 THEN 'new' WHEN count(is_new) = 0 THEN 'gone'
         WHEN count(is_old AND is_new) = count(*) THEN 'same' ELSE 'changed' END AS status,
    count(is_old AND is_new) AS n_kept, count(*) - count(is_old) AS n_added, count(*) - count(is_new) AS n_removed
FROM sides GROUP BY spell"""

SPELL_INDEX_MERGE = f"""{_PAIR_COMPARISON_CTES}
SELECT spell, list(creature ORDER BY creature) AS creatures, count(*) - count(is_old) AS n_added
FROM sides GROUP BY spell"""


def _latest_pairs_sql(condition: str) -> str:
    return f"""SELECT DISTINCT spell, name FROM mentions WHERE name <> '' AND record_id IN (
    SELECT last(record_id ORDER BY scraped_at, record_id) FROM creatures WHERE {condition} GROUP BY link)"""


SPELL_INDEX_REFRESH = f"""
WITH {CREATURES}, earlier AS ({_latest_pairs_sql(f"scraped_at < '{REFRESH_CUTOFF}'")}), later AS ({_latest_pairs_sql("true")})
SELECT spell, coalesce(list(later.name ORDER BY later.name) FILTER (later.name IS NOT NULL), []) AS creatures,
    count(*) - count(earlier.name) AS n_added, count(*) - count(later.name) AS n_removed
FROM earlier FULL JOIN later USING (spell, name) GROUP BY spell"""

INDEX_LINES_TO_JSON_ARRAYS = f"""
WITH {INDEX} SELECT row_number() OVER (ORDER BY line_id) - 1 AS position, spell, creatures FROM index_objects"""

CREATURE_FILES_INGEST = """
SELECT unnest(['lines', 'array', 'multiline_array']) AS layout, name, spells, link FROM creatures"""
