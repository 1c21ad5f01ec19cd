"""DuckDB common table expressions (CTEs) for the inputs shared by several queries.

The ``*_sql`` modules provide reference implementations in plain SQL over views named after the input tables.
The tests compare each query with the constant of the same name. Nothing here runs on Spark.
"""


def _json_string_sql(json_expr: str, path: str = "$") -> str:
    return f"CASE WHEN json_type({json_expr}, '{path}') = 'VARCHAR' THEN json_extract_string({json_expr}, '{path}') END"


def _json_array_sql(
    json_expr: str, path: str, lambda_var: str, element_expr: str
) -> str:
    return f"""CASE WHEN json_type({json_expr}, '{path}') = 'ARRAY'
        THEN list_transform(json_extract({json_expr}, '{path}[*]'), lambda {lambda_var}: {element_expr}) END"""


def _json_object_sql(json_expr: str, *string_fields: str, **field_exprs: str) -> str:
    fields = {
        name: _json_string_sql(json_expr, f"$.{name}") for name in string_fields
    } | field_exprs
    members = ", ".join(f"'{name}': {field}" for name, field in fields.items())
    return f"CASE WHEN json_type({json_expr}) = 'OBJECT' THEN {{{members}}} END"


def match_key(text: str) -> str:
    """Return SQL that normalises a name to a join key of lowercase ASCII letters and digits."""
    return f"lower(regexp_replace({text}, '[^A-Za-z0-9]', '', 'g'))"


_LEVEL = "CASE WHEN json_type(e, '$.level') LIKE '%BIGINT' THEN try_cast(json_extract_string(e, '$.level') AS INT) END"

DOCUMENTS = "documents AS (SELECT doc_id, stored_at, CASE WHEN json_valid(doc) THEN doc::JSON END AS j FROM spell_docs)"

SPELLS = f"""{DOCUMENTS},
spells AS (
    SELECT doc_id, stored_at,
        {_json_string_sql("j", "$.title")} AS title,
        {_json_object_sql("json_extract(j, '$.school')", "type", "value", "link", "speciality")} AS school,
        {_json_array_sql("j", "$.classes", "e", _json_object_sql("e", "class", level=_LEVEL))} AS classes,
        {_json_array_sql("j", "$.casting", "e", _json_object_sql("e", "type", "value", items=_json_array_sql("e", "$.value", "i", _json_string_sql("i"))))}
            AS casting,
        {_json_array_sql("j", "$.effects", "e", _json_object_sql("e", "type", "value", "link"))} AS effects,
        {_json_array_sql("j", "$.description", "e", _json_string_sql("e"))} AS description
    FROM documents WHERE json_type(j) = 'OBJECT'
),
class_entries AS (SELECT doc_id, e.class, e.level FROM (SELECT doc_id, unnest(classes) AS e FROM spells)),
casting_entries AS (SELECT doc_id, e.value, e.items FROM (SELECT doc_id, unnest(casting) AS e FROM spells)),
search_keys AS (
    SELECT doc_id, title, class, level, value AS component
    FROM spells JOIN class_entries USING (doc_id) JOIN casting_entries USING (doc_id)
    WHERE doc_id NOT IN (SELECT doc_id FROM casting_entries WHERE items IS NOT NULL)
),
flagged AS (
    SELECT doc_id, title,
        doc_id IN (
            SELECT doc_id FROM search_keys WHERE class IN ('wizard', 'sorcerer') AND level <= 4 AND component = 'V'
        ) AS by_documents,
        doc_id IN (SELECT doc_id FROM class_entries WHERE class = 'sorcerer' AND level BETWEEN 0 AND 4)
            AND coalesce(casting[2].value = 'V', false) AS by_sql,
        doc_id IN (SELECT doc_id FROM class_entries WHERE lower(class) = 'sorcerer' AND level <= 4)
            AND coalesce(casting[2].value IN ('V', 'v'), false) AS by_ignore_case
    FROM spells
)"""

INDEX = f"""index_objects AS (
    SELECT line_id, {_json_string_sql("j", "$.Sort")} AS spell,
        {_json_array_sql("j", '$."Liste des créatures"', "e", _json_string_sql("e"))} AS creatures
    FROM (SELECT line_id, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM index_lines)
    WHERE json_type(j) = 'OBJECT'
),
members AS (
    SELECT * FROM (SELECT line_id, spell, unnest(creatures) AS creature FROM index_objects)
    WHERE spell IS NOT NULL AND creature IS NOT NULL
),
published_pairs AS (SELECT DISTINCT spell, creature FROM members WHERE spell <> '' AND creature <> '')"""

CREATURES = """mentions AS (
    SELECT * FROM (SELECT * EXCLUDE (spells), unnest(spells) AS spell FROM (SELECT DISTINCT * FROM creatures))
    WHERE spell <> ''
),
pairs AS (SELECT DISTINCT spell, name AS creature FROM mentions WHERE name <> ''),
holdings AS (SELECT DISTINCT link, spell FROM mentions)"""

EDGES = r"""tokenized AS (
    SELECT *, tokens[1] AS src, tokens[2] AS dst
    FROM (SELECT *, regexp_extract_all(coalesce(line, ''), '[^ \t\r\n\f\v]+') AS tokens FROM edge_lines)
),
sightings AS (SELECT * FROM tokenized WHERE dst IS NOT NULL),
edges AS MATERIALIZED (SELECT DISTINCT src, dst FROM sightings)"""


def rank_history(weight: str = "1") -> str:
    """Return CTEs defining ``history``: the PageRank of each source vertex in ``edges`` for iterations 0 to 20."""
    return f"""sources AS MATERIALIZED (
    SELECT src AS id, count(*) AS degree, ({weight})::DOUBLE AS weight FROM edges GROUP BY src
),
history(iteration, id, degree, rank) AS (
    SELECT 0, id, degree, weight FROM sources
    UNION ALL
    SELECT iteration + 1, id, degree, 0.15 * weight + 0.85 * coalesce(inflow, 0)
    FROM history JOIN sources USING (id, degree) LEFT JOIN (
        SELECT dst AS id, sum(rank / degree) AS inflow FROM edges JOIN history ON history.id = src GROUP BY dst
    ) USING (id)
    WHERE iteration < 20
),
ranks AS (SELECT id, degree, rank FROM history WHERE iteration = 20)"""
