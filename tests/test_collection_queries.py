"""Test document and creature queries with no SQL equivalent using brute force, bounds or held-out accuracy."""

import json
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from tests.plain_graphs import spell_pairs
from tests.support import assert_same_rows, parametrize_queries
from tomegraph.plans import (
    creatures,
    creatures_sql,
    spell_documents,
    spell_documents_sql,
    spell_index,
)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def _parse_json_object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@parametrize_queries(spell_documents.spell_schema_profile)
def test_schema_profile(result, tables):
    def visit(value, path):
        yield path, _JSON_TYPES.get(type(value), "null")
        for key, child in value.items() if isinstance(value, dict) else []:
            yield from visit(child, f"{path}.{key}")
        for child in value if isinstance(value, list) else []:
            yield from visit(child, f"{path}[]")

    doc_ids_by_path_type = defaultdict(list)
    for row in tables.rows("spell_docs"):
        doc = _parse_json_object(row["doc"])
        for key in [("$", "invalid")] if doc is None else visit(doc, "$"):
            doc_ids_by_path_type[key].append(row["doc_id"])
    expected = [
        (*key, len(doc_ids), len(set(doc_ids)))
        for key, doc_ids in doc_ids_by_path_type.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(spell_documents.spell_documents_inferred)
def test_inferred_schema_includes_all_fields(result, tables):
    docs = {
        row["doc_id"]: doc
        for row in tables.rows("spell_docs")
        if (doc := _parse_json_object(row["doc"])) is not None
    }
    assert set(result.select("doc.*").columns) == set().union(*docs.values())
    titles = {doc_id: doc.get("title") for doc_id, doc in docs.items()}
    expected = [
        (doc_id, title if isinstance(title, str | None) else json.dumps(title))
        for doc_id, title in titles.items()
    ]
    assert_same_rows(result.select("doc_id", "doc.title"), expected)


@parametrize_queries(spell_documents.spell_search_titles)
def test_search_concatenates_matching_titles(result, tables):
    matches = sorted(tables.sql(spell_documents_sql.SPELL_SEARCH_DOCUMENTS)[1])
    expected = [(0, " | ".join(title or "" for _, title in matches))]
    assert_same_rows(result, expected)


@parametrize_queries(spell_documents.spell_search_funnel)
def test_final_funnel_counts_match_search_results(result, tables):
    steps = defaultdict(list)
    for row in result.orderBy("step").collect():
        steps[row.search].append(row)
    statements = {
        "documents": spell_documents_sql.SPELL_SEARCH_DOCUMENTS,
        "sql": spell_documents_sql.SPELL_SEARCH_SQL,
        "ignore_case": spell_documents_sql.SPELL_SEARCH_IGNORE_CASE,
    }
    for search, statement in statements.items():
        first_step, *later_steps = steps[search]
        assert first_step.n_remaining == first_step.n_passing
        assert all(
            row.n_remaining <= min(row.n_passing, first_step.n_remaining)
            for row in later_steps
        )
        assert later_steps[-1].n_remaining == len(tables.sql(statement)[1])


def test_index_pages_contain_each_pair_once(spark, tables):
    rows = spell_index.spell_creature_index_pages(
        spark, tables.folder, page_size=10
    ).collect()
    indexed_pairs = [
        (row.spell, name) for row in sorted(rows) for name in row.creatures
    ]
    assert indexed_pairs == sorted(spell_pairs(tables.rows("creatures")))
    assert all(0 <= row.page < row.n_pages and len(row.creatures) <= 10 for row in rows)


@parametrize_queries(spell_index.approx_caster_counts)
def test_approx_caster_counts_within_tolerance(result, tables):
    exact_counts = Counter(spell for spell, _ in spell_pairs(tables.rows("creatures")))
    assert dict(result.collect()) == pytest.approx(exact_counts, rel=0.05)


@parametrize_queries(spell_documents.spell_school_classifier)
def test_school_classifier(result, tables):
    rows = result.collect()
    typed_rows = tables.sql(spell_documents_sql.SPELL_DOCUMENTS_TYPED)[1]
    schools = [(row[0], row[2] and row[2]["value"] or None) for row in typed_rows]
    expected = [
        (
            doc_id,
            ("train" if doc_id % 5 else "test") if school else "unlabelled",
            school,
        )
        for doc_id, school in schools
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    train_labels = [row.school for row in rows if row.role == "train"]
    assert {row.predicted for row in rows} <= set(train_labels)
    assert (
        len(train_labels) < 500
        or mean(row.predicted == row.school for row in rows if row.role == "test")
        >= 0.75
    )


@parametrize_queries(creatures.creature_spell_suggestions)
def test_spell_suggestions(result, tables):
    spells_by_link = defaultdict(set)
    record_ids = defaultdict(list)
    for row in tables.rows("creatures"):
        spells_by_link[row["link"]] |= set(filter(None, row["spells"] or []))
        record_ids[row["link"]].append(row["record_id"])
    held_out = {
        link: sorted(spells)[max(record_ids[link]) % len(spells)]
        for link, spells in spells_by_link.items()
        if len(spells) > 3
    }
    train_spells = {
        link: spells - {held_out.get(link)}
        for link, spells in spells_by_link.items()
        if spells
    }
    candidate_spells = set().union(*train_spells.values())

    suggestions = defaultdict(list)
    for row in result.orderBy("position").collect():
        suggestions[row.link].append(row.spell)
        assert (row.position, row.hidden_spell) == (
            len(suggestions[row.link]),
            held_out.get(row.link),
        )
    assert suggestions.keys() == train_spells.keys()
    for link, spells in suggestions.items():
        assert (
            len(spells)
            == len(set(spells))
            == min(10, len(candidate_spells) - len(train_spells[link]))
        )
        assert candidate_spells.issuperset(spells) and train_spells[link].isdisjoint(
            spells
        )
    assert (
        len(held_out) < 500
        or mean(spell in suggestions[link] for link, spell in held_out.items()) >= 0.7
    )


@parametrize_queries(creatures.creature_archetypes)
def test_archetypes(result, tables):
    shares = tables.sql(creatures_sql.CREATURE_SCHOOL_PROFILES)[1]
    schools = sorted({school for _, school, _, _ in shares})
    profiles = defaultdict(lambda: np.zeros(len(schools)))
    n_spells = Counter()
    for link, school, count, share in shares:
        profiles[link][schools.index(school)] = share
        n_spells[link] += count

    rows = result.collect()
    assert sorted(row[:2] for row in rows) == sorted(n_spells.items())
    points = np.array([profiles[row.link] for row in rows])
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) <= set(range(8))
    assert len({(*point, cluster) for point, cluster in zip(points, clusters)}) == len(
        set(map(tuple, points))
    )
    cluster_ids, centroid_indices = np.unique(clusters, return_inverse=True)
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in cluster_ids]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), centroid_indices]
    assert [row.distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-10
    )
    if len(rows) >= 1000:
        assert (assigned_distances**2).sum() <= 0.35 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()
        assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.99
