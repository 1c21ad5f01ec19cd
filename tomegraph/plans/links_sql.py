"""DuckDB reference SQL for the ``links`` queries."""

from tomegraph.plans.inputs_sql import EDGES, rank_history

EDGE_LIST_VALIDATION = f"""
WITH {EDGES},
marked AS (SELECT *, line_id = min(line_id) OVER (PARTITION BY src, dst) AS is_first FROM tokenized)
SELECT coalesce(site, '') AS site, count(*) AS n_lines,
    count(*) FILTER (len(tokens) = 0) AS n_blank,
    count(*) FILTER (len(tokens) = 1) AS n_one_token,
    count(dst) FILTER (is_first) AS n_first,
    count(dst) FILTER (NOT is_first) AS n_repeats,
    count(*) FILTER (src = dst) AS n_self_loops,
    count(*) FILTER (len(tokens) > 2) AS n_extra_tokens
FROM marked GROUP BY 1"""

LINK_ADJACENCY_LISTS = f"""
WITH {EDGES} SELECT src, list(dst ORDER BY dst) AS targets, count(*) AS out_degree FROM edges GROUP BY src"""

LINK_VERTEX_DEGREES = f"""
WITH {EDGES},
leaving AS (SELECT src AS id, count(*) AS n_out, bool_or(src = dst) AS has_loop FROM edges GROUP BY src),
arriving AS (SELECT dst AS id, count(*) AS n_in FROM edges GROUP BY dst)
SELECT id, coalesce(n_in, 0) AS in_degree, coalesce(n_out, 0) AS out_degree,
    coalesce(has_loop, false) AS has_self_loop,
    CASE WHEN n_out IS NULL THEN 'sink' WHEN n_in IS NULL THEN 'entry' ELSE 'inner' END AS role
FROM leaving FULL JOIN arriving USING (id)"""

_RANK_CTES = f"WITH RECURSIVE {EDGES}, {rank_history()}"

PAGERANK_EDGE_LIST = f"{_RANK_CTES} SELECT id, rank FROM ranks"

PAGERANK_TOP_PAGES = f"""{_RANK_CTES}
SELECT (row_number() OVER (ORDER BY round(ln(rank), 9) DESC, id))::INT AS position, id, rank
FROM ranks QUALIFY position <= 20"""

_TRACE_CTES = f"""{_RANK_CTES},
tenths AS (SELECT iteration, list_min(max(rank, 10)) AS tenth FROM history GROUP BY iteration),
trace AS (
    SELECT iteration, id, rank FROM history JOIN tenths USING (iteration) WHERE iteration > 0
    QUALIFY row_number() OVER (
        PARTITION BY iteration ORDER BY if(abs(rank - tenth) <= 1e-9 * tenth, tenth, rank) DESC, id
    ) <= 10
)"""

PAGERANK_TRACE = f"{_TRACE_CTES} SELECT * FROM trace"

EDGE_FILES_TO_RANKS = f"""{_TRACE_CTES}
SELECT id, rank, coalesce(iterations, []) AS top_rounds
FROM ranks LEFT JOIN (SELECT id, list(iteration ORDER BY iteration) AS iterations FROM trace GROUP BY id) USING (id)"""

PAGERANK_ITERATION_AUDIT = f"""{_RANK_CTES},
leaks AS (SELECT src AS id, count(*) AS n_sinks FROM edges WHERE dst NOT IN (SELECT id FROM sources) GROUP BY src)
SELECT later.iteration, sum(later.rank) AS total_rank,
    sum(earlier.rank / earlier.degree * coalesce(n_sinks, 0)) AS lost_rank,
    sum(abs(later.rank - earlier.rank)) AS total_change, max(abs(later.rank - earlier.rank)) AS max_change
FROM history later
JOIN history earlier ON earlier.id = later.id AND earlier.iteration + 1 = later.iteration
LEFT JOIN leaks ON leaks.id = later.id
GROUP BY later.iteration"""

PAGERANK_TOP_PER_HOST = f"""{_RANK_CTES}
SELECT host, (row_number() OVER (PARTITION BY host ORDER BY round(ln(rank), 9) DESC, id))::INT AS position,
    id, rank, rank / sum(rank) OVER (PARTITION BY host) AS host_share
FROM (SELECT split_part(id, '/', 3) AS host, * FROM ranks) QUALIFY position <= 10"""

PAGERANK_TOP_CONTRIBUTORS = f"""{_RANK_CTES}
SELECT dst AS id, src AS contributor, rank / degree AS share,
    sum(rank / degree) OVER (PARTITION BY dst) AS total_share, count(*) OVER (PARTITION BY dst) AS n_contributors
FROM edges JOIN ranks ON ranks.id = src
QUALIFY row_number() OVER (PARTITION BY dst ORDER BY round(ln(rank / degree), 9) DESC, src) = 1"""

_ON_MAIN_SITE = """src IN (
    SELECT src FROM sightings WHERE site = (
        SELECT site FROM edge_lines WHERE site IS NOT NULL GROUP BY site ORDER BY count(*) DESC, site LIMIT 1
    )
)"""

PAGERANK_FROM_MAIN_SITE = f"""
WITH RECURSIVE {EDGES}, {rank_history(_ON_MAIN_SITE)}
SELECT id, weight = 1 AS is_trusted, rank FROM ranks JOIN sources USING (id)"""
