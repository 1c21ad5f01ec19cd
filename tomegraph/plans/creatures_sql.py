"""DuckDB reference SQL for the ``creatures`` queries. Uses naive pairwise joins, so it only suits small tables."""

from tomegraph.plans.inputs_sql import CREATURES, SPELLS, match_key

_MATCH_KEY_CTES = f"""
WITH {SPELLS}, {CREATURES},
keyed_pairs AS (SELECT *, {match_key("spell")} AS match_key FROM pairs),
titles AS (SELECT * FROM (SELECT *, {match_key("title")} AS match_key FROM spells) WHERE match_key <> ''),
unresolved AS (SELECT * FROM keyed_pairs WHERE match_key NOT IN (SELECT match_key FROM titles))"""

SEARCHED_SPELL_CASTERS = f"""{_MATCH_KEY_CTES}
SELECT title, list_sort(list_distinct(list(creature))) AS creatures, count(DISTINCT creature) AS n_creatures
FROM flagged LEFT JOIN keyed_pairs ON match_key = nullif({match_key("title")}, '')
WHERE by_documents AND title IS NOT NULL GROUP BY title"""

UNRESOLVED_SPELL_REFERENCES = f"""{_MATCH_KEY_CTES}
SELECT spell, match_key, count(*) AS n_creatures, min(creature) AS first_creature FROM unresolved GROUP BY ALL"""

SPELL_REFERENCE_REPAIRS = f"""{_MATCH_KEY_CTES}
SELECT spell, min(title) AS title, first(doc_id ORDER BY title, doc_id) AS doc_id,
    count(DISTINCT titles.match_key) AS n_candidates
FROM (SELECT DISTINCT spell, match_key FROM unresolved WHERE match_key <> '') missed
JOIN titles ON levenshtein(missed.match_key, titles.match_key) = 1
GROUP BY spell"""

CREATURE_SCHOOL_PROFILES = f"""{_MATCH_KEY_CTES},
schools AS (
    SELECT match_key, last(titles.school.value ORDER BY stored_at, doc_id) AS school
    FROM titles WHERE titles.school.value <> '' GROUP BY match_key
)
SELECT link, school, count(*) AS n_spells, count(*) / sum(count(*)) OVER (PARTITION BY link) AS share
FROM (SELECT DISTINCT link, {match_key("spell")} AS match_key FROM holdings) JOIN schools USING (match_key)
GROUP BY link, school"""

_ITEMSET_CTES = f"""
WITH {CREATURES},
singles AS (SELECT spell, count(*) AS n FROM holdings GROUP BY spell),
couples AS (
    SELECT link, x.spell AS spell_a, y.spell AS spell_b, count(*) OVER (PARTITION BY x.spell, y.spell) AS n_both
    FROM holdings x JOIN holdings y USING (link) WHERE x.spell < y.spell
)"""

SPELL_COOCCURRENCE = f"""{_ITEMSET_CTES}
SELECT DISTINCT spell_a, spell_b, n_both, a.n AS n_a, b.n AS n_b, n_both / (a.n + b.n - n_both) AS jaccard
FROM couples JOIN singles a ON a.spell = spell_a JOIN singles b ON b.spell = spell_b WHERE n_both >= 3"""

SPELL_ASSOCIATION_RULES = f"""{_ITEMSET_CTES},
antecedents AS (
    SELECT link, [spell] AS antecedent, n AS n_base FROM holdings JOIN singles USING (spell) WHERE n >= 5
    UNION ALL SELECT link, [spell_a, spell_b], n_both FROM couples WHERE n_both >= 5
),
rules AS (
    SELECT antecedent, spell, n_base, count(*) AS n_creatures, (SELECT count(DISTINCT link) FROM holdings) AS total
    FROM antecedents JOIN holdings USING (link) WHERE NOT list_contains(antecedent, spell)
    GROUP BY antecedent, spell, n_base
)
SELECT antecedent, spell AS consequent, n_creatures, n_creatures / n_base AS confidence,
    n_creatures / n_base * total / n AS lift
FROM rules JOIN singles USING (spell)
WHERE n_creatures >= 5 AND 500 * n_creatures >= total AND 2 * n_creatures >= n_base"""

SIMILAR_CREATURES = f"""
WITH {CREATURES},
sized AS (SELECT *, count(*) OVER (PARTITION BY link) AS size FROM holdings),
couples AS (
    SELECT a.link AS link_a, b.link AS link_b, count(*) AS n_shared, max(a.size + b.size) - count(*) AS n_either
    FROM sized a JOIN sized b USING (spell) WHERE a.link < b.link GROUP BY a.link, b.link
)
SELECT *, n_shared / n_either AS jaccard FROM couples WHERE n_shared >= 5 AND 10 * n_shared >= 7 * n_either"""
