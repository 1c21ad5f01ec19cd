"""DuckDB reference SQL defining the expected results of the ``spell_graph`` queries."""

from tomegraph.plans.inputs_sql import CREATURES, INDEX, rank_history

_GRAPH_CTES = f"""
WITH {INDEX},
edges AS (SELECT DISTINCT spell AS src, creature AS dst FROM members),
nodes AS (
    SELECT id, last(kind ORDER BY line_id, kind = 'creature') AS kind FROM (
        SELECT line_id, spell AS id, 'spell' AS kind FROM index_objects WHERE spell IS NOT NULL
        UNION ALL SELECT line_id, creature, 'creature' FROM members
    ) GROUP BY id
)"""

SPELL_GRAPH_GEXF_EXPORT = f"""{_GRAPH_CTES}
SELECT id, if(kind = 'creature', 255, 0) AS r, if(kind = 'spell', 255, 0) AS g, 0 AS b, 0 AS a,
    (SELECT count(*) FROM edges WHERE src = id) AS out_degree, (SELECT count(*) FROM edges WHERE dst = id) AS in_degree
FROM nodes"""

SPELL_GRAPH_TABLES = f"""{_GRAPH_CTES}
SELECT src, dst, s.kind AS src_kind, d.kind AS dst_kind
FROM edges JOIN nodes s ON s.id = src JOIN nodes d ON d.id = dst"""

SPELL_GRAPH_PAGERANK = f"""
WITH RECURSIVE {CREATURES},
edges AS MATERIALIZED (SELECT DISTINCT unnest([spell, creature]) AS src, unnest([creature, spell]) AS dst FROM pairs),
{rank_history()}
SELECT id,
    CASE WHEN id NOT IN (SELECT creature FROM pairs) THEN 'spell'
         WHEN id NOT IN (SELECT spell FROM pairs) THEN 'creature' ELSE 'both' END AS kind,
    degree, rank
FROM ranks"""
