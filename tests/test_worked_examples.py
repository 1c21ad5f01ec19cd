"""Tests comparing query output on a small synthetic dataset with hand-computed results."""

import pytest

from tests.odd_tables import day, spell_document
from tests.support import assert_same_rows, write_tables
from tomegraph.plans import creatures, links, spell_documents, spell_index


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    docs = [
        spell_document("Plain", [("sorcerer", 8), ("sorcerer", 9)], ["V", "V"]),
        spell_document("High", [("sorcerer", 9)], ["V"]),
        spell_document("Listed", [("sorcerer", 1)], ["x", ["V", "S"]]),
        spell_document("Silent", [("wizard", 2)], [["S"], "v"]),
    ]
    records = [
        *[("Imp", ["Fly", "Zap", "Hex"], f"/imp-{n}") for n in range(5)],
        *[("Hex", ["Fly"], "/hex")] * 2,
        *[(f"Bat {n}", ["Fly"], f"/bat-{n}") for n in range(5)],
        ("Ogre", ["Roar"], "/ogre"),
        ("Rock", [], "/rock"),
    ]
    index = {"Fly": '["Imp", "Owl"]', "Zap": '["Imp", "Imp"]', "Wish": '["Imp"]'}
    # x/a and y/c have no inlinks, so they converge to 0.15. x/b receives half of x/a's rank and all of y/c's.
    edges = [
        "h://x/a h://x/b",
        "h://x/a h://z/",
        "h://y/c h://x/b",
        "h://x/b h://z/",
        "h://x/b h://z/",
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        spell_docs=[(n, doc, day(1)) for n, doc in enumerate(docs)],
        creatures=[(n, *record, day(1)) for n, record in enumerate(records)],
        index_lines=enumerate(
            f'{{"Sort": "{spell}", "Liste des créatures": {index[spell]}}}'
            for spell in index
        ),
        edge_lines=[(n, "x", line, day(1)) for n, line in enumerate(edges)],
    )


_EXPECTED = {
    spell_documents.spell_search_facets: [
        ("sorcerer", 8, "V", 1),
        ("sorcerer", 9, "V", 2),
    ],
    spell_documents.spell_search_funnel: [
        ("documents", 1, "class_level", 2, 2),
        ("documents", 2, "value_or_member", 3, 1),
        ("documents", 3, "no_list_values", 2, 0),
        ("sql", 1, "any_tag", 1, 1),
        ("sql", 2, "components", 1, 0),
        ("ignore_case", 1, "class_level", 1, 1),
        ("ignore_case", 2, "second_value", 2, 0),
    ],
    spell_index.spell_index_drift: [
        ("Fly", "changed", 1, 6, 1),
        ("Zap", "same", 1, 0, 0),
        ("Hex", "new", 0, 1, 0),
        ("Roar", "new", 0, 1, 0),
        ("Wish", "gone", 0, 0, 1),
    ],
    spell_index.creature_name_collisions: [
        ("Imp", 5, False, 3, "/imp-0"),
        ("Hex", 1, True, 1, "/hex"),
    ],
    creatures.spell_association_rules: [
        *[
            (antecedent, "Fly", 5, 1.0, 12 / 11)
            for antecedent in (["Hex"], ["Zap"], ["Hex", "Zap"])
        ],
        *[(antecedent, "Hex", 5, 1.0, 2.4) for antecedent in (["Zap"], ["Fly", "Zap"])],
        *[(antecedent, "Zap", 5, 1.0, 2.4) for antecedent in (["Hex"], ["Fly", "Hex"])],
    ],
    links.pagerank_top_per_host: [
        ("x", 1, "h://x/b", 0.34125, 0.34125 / 0.49125),
        ("x", 2, "h://x/a", 0.15, 0.15 / 0.49125),
        ("y", 1, "h://y/c", 0.15, 1.0),
    ],
    links.pagerank_top_contributors: [
        ("h://x/b", "h://y/c", 0.15, 0.225, 2),
        ("h://z/", "h://x/b", 0.34125, 0.41625, 2),
    ],
    links.pagerank_iteration_audit: [
        (1, 1.725, 1.5, 2.125, 0.85),
        (2, 0.64125, 1.5, 1.08375, 1.08375),
        *[(iteration, 0.64125, 0.41625, 0.0, 0.0) for iteration in range(3, 21)],
    ],
}


@pytest.mark.parametrize("query", _EXPECTED)
def test_query_matches_hand_computed_results(spark, folder, query):
    assert_same_rows(query(spark, folder), _EXPECTED[query])
