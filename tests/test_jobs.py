"""Test job output files, reports and crash recovery."""

import csv
import io
import json
from contextlib import contextmanager
from xml.etree import ElementTree

import pytest

from tests import plain_graphs, plain_pages
from tests.odd_tables import day
from tests.support import assert_same_rows, read_part_files
from tomegraph.jobs import (
    bestiary,
    collection,
    corpus,
    graph,
    index,
    links,
    search,
    sites,
)
from tomegraph.plans import spell_documents_sql, spell_graph_sql, spell_index_sql
from tomegraph.plans.inputs import REFRESH_CUTOFF, split_at_cutoff
from tomegraph.scratch import save
from tomegraph.site_rules import SiteRules
from tomegraph.sources import filesystem
from tomegraph.sources.edge_lists import scan_edge_lines
from tomegraph.sources.tables import SCHEMAS, read_table


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that crashes a job just before it writes to a path containing a given substring."""
    require_absent = filesystem.require_absent

    @contextmanager
    def crash_before_write(path_substring):
        def require_absent_or_crash(spark, path):
            if path_substring in path:
                raise SimulatedCrash(path)
            require_absent(spark, path)

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(filesystem, "require_absent", require_absent_or_crash)
            yield

    return crash_before_write


def _read_json_lines(folder):
    return [
        json.loads(line)
        for part in read_part_files(folder)
        for line in part.split("\n")
        if line
    ]


def _read_published_index(folder):
    return {
        entry["Sort"]: entry["Liste des créatures"]
        for entry in _read_json_lines(folder)
    }


def _read_gexf(folder):
    root = ElementTree.fromstring("".join(read_part_files(folder)).encode())
    assert root.find("{*}graph").get("defaultedgetype") == "directed"
    nodes = [
        (
            node.get("label"),
            *(int(node.find("{*}color").get(channel)) for channel in "rgba"),
        )
        for node in root.iterfind(".//{*}node")
    ]
    edges = {
        edge.get("id"): (edge.get("source"), edge.get("target"))
        for edge in root.iterfind(".//{*}edge")
    }
    return sorted(nodes), sorted(edges.values())


def test_builds_single_file_index_from_json_records(spark, tmp_path):
    records = [
        {"link": "/imp/", "spells": ["Fly", "Fly", "Shadow", ""], "name": "Imp"},
        {"name": "Imp", "spells": ["Light"], "link": "/imp-2/"},
        {"name": "Shadow", "spells": ["Fly"], "link": "/shadow/"},
        {"name": "Ogre", "spells": [], "link": "/ogre/"},
        {"name": "", "spells": ["Wish"], "link": "/blank/"},
    ]
    (tmp_path / "beasts.json").write_text(json.dumps(records))
    args = spark, str(tmp_path / "beasts.json"), str(tmp_path / "index")
    assert index.build_index(*args, single_file=True).report["n_records"] == 5
    with pytest.raises(FileExistsError):
        index.build_index(*args)
    assert len(read_part_files(tmp_path / "index")) == 1
    assert _read_published_index(tmp_path / "index") == {
        "Fly": ["Imp", "Shadow"],
        "Light": ["Imp"],
        "Shadow": ["Imp"],
    }


def test_detects_json_format_per_file(spark, tmp_path):
    records = [
        {"name": f"c{n}", "spells": ["Fly"], "link": f"/{n}/"} for n in range(300)
    ]
    (folder := tmp_path / "records").mkdir()
    (folder / "a.json").write_text(json.dumps(records[:200], indent=1))
    (folder / "b.json").write_text("\n".join(map(json.dumps, records[200:])))
    assert (
        index.build_index(
            spark, str(folder), str(tmp_path / "index"), page_size=200
        ).report["n_records"]
        == 300
    )
    lines = _read_json_lines(tmp_path / "index")
    pages = sorted(
        (line["page"], line["n_pages"], len(line["Liste des créatures"]))
        for line in lines
    )
    assert pages == [(0, 2, 200), (1, 2, 100)]


def test_leading_array_and_malformed_line_do_not_affect_valid_records(spark, tmp_path):
    # The two invalid lines are synthetic test data.
    entries = [{"Sort": f"s{n}", "Liste des créatures": ["Imp"]} for n in range(50)]
    lines = ["[1,2]", *map(json.dumps, entries)]
    lines.insert(21, '{"Sort":"b"}],"more":[{"Sort":"q"}')
    (folder := tmp_path / "index").mkdir()
    for name, file_lines in {
        "a": lines[:10],
        "b": lines[10:15],
        "c": lines[15:],
    }.items():
        (folder / name).write_text("\n".join(file_lines))
    report = index.convert_index_to_arrays(
        spark, str(folder), str(tmp_path / "arrays")
    ).report
    assert report == {"n_records": 50, "n_unreadable": 2}
    assert [
        record
        for part in read_part_files(tmp_path / "arrays")
        for record in json.loads(part)
    ] == entries


def test_converts_index_to_json_arrays_then_gexf(spark, odd, tmp_path):
    report = index.convert_index_to_arrays(
        spark, odd.path("index_lines"), str(tmp_path / "arrays")
    ).report
    lines = [row["line"] for row in reversed(odd.rows("index_lines"))]
    records = [
        record
        for part in read_part_files(tmp_path / "arrays")
        for record in json.loads(part)
    ]
    assert records == list(map(json.loads, lines[:11]))
    assert (report["n_records"], report["n_unreadable"]) == (11, 4)

    graph.export_gexf(spark, str(tmp_path / "arrays"), str(tmp_path / "gexf"))
    nodes, edges = _read_gexf(tmp_path / "gexf")
    assert nodes == sorted(
        row[:5] for row in odd.sql(spell_graph_sql.SPELL_GRAPH_GEXF_EXPORT)[1]
    )
    assert edges == sorted(
        row[:2] for row in odd.sql(spell_graph_sql.SPELL_GRAPH_TABLES)[1]
    )


def test_graph_csv_export_preserves_special_characters(spark, odd, tmp_path):
    edges_df = graph.export_graph_tables(
        spark, odd.path("index_lines"), str(tmp_path / "graph"), "csv"
    ).rows
    assert_same_rows(edges_df, odd.sql(spell_graph_sql.SPELL_GRAPH_TABLES)[1])
    rows = [
        row
        for part in read_part_files(tmp_path / "graph" / "nodes")
        for row in csv.DictReader(io.StringIO(part))
    ]
    nodes = [(row["id"], *(int(row[channel]) for channel in "rgba")) for row in rows]
    assert sorted(nodes) == sorted(
        row[:5] for row in odd.sql(spell_graph_sql.SPELL_GRAPH_GEXF_EXPORT)[1]
    )


def test_index_merge_is_idempotent(spark, odd, tmp_path):
    first_path, second_path, quarantine_path = (
        str(tmp_path / name) for name in ("once", "twice", "quarantine")
    )
    index.merge_index(
        spark,
        odd.path("index_lines"),
        odd.path("creatures"),
        first_path,
        quarantine_path,
    )
    quarantined_rows = (
        index.line_quarantine_table(spark, quarantine_path).read().collect()
    )
    assert {row.line_id for row in quarantined_rows} == {90, 110, 120, 130, 140}
    report = index.merge_index(
        spark, first_path, odd.path("creatures"), second_path, quarantine_path
    ).report
    assert (report["n_added"], report["n_quarantined"]) == (0, 0)
    assert _read_published_index(first_path) == _read_published_index(second_path)


def test_index_refresh_resumes_after_crash_and_ignores_duplicates(
    spark, odd, tmp_path, stopping_at
):
    earlier_df, later_df = split_at_cutoff(
        read_table(spark, odd.folder, "creatures"), "scraped_at", REFRESH_CUTOFF
    )
    index.refresh_index(earlier_df, str(tmp_path))
    with stopping_at("/pairs/"):
        index.refresh_index(later_df.filter("link <= '/imp/'"), str(tmp_path))
    index.refresh_index(later_df.union(earlier_df), str(tmp_path))
    _, index_rows = odd.sql(spell_index_sql.SPELL_INDEX_REFRESH)
    expected = [(spell, name) for spell, names, _, _ in index_rows for name in names]
    assert_same_rows(
        index.index_pairs_table(spark, str(tmp_path)).read().drop("n_links"), expected
    )


def test_bestiary_job_skips_completed_stages_on_restart(
    spark, odd, tmp_path, stopping_at
):
    with stopping_at("/index"):
        bestiary.bestiary_to_graph(spark, odd.path("bestiary_pages"), str(tmp_path))
    records = [
        tuple(record.values())
        for part in read_part_files(tmp_path / "creatures")
        for record in json.loads(part)
    ]
    assert sorted(records) == sorted(
        plain_pages.creatures(
            plain_pages.parse_latest_pages(odd.rows("bestiary_pages"))
        )
    )

    result_df, report = bestiary.bestiary_to_graph(
        spark, "the pages are not needed again", str(tmp_path)
    )
    assert report["written"] == [f"{tmp_path}/index", f"{tmp_path}/graph"]
    assert_same_rows(
        result_df.select("spell", "creature"), _read_gexf(tmp_path / "graph")[1]
    )


def test_collection_refresh_recovers_from_crash_without_data_loss(
    spark, odd, tmp_path, stopping_at
):
    collection_path = str(tmp_path / "spells")
    state_path = str(tmp_path / "state")
    earlier_df, later_df = split_at_cutoff(
        read_table(spark, odd.folder, "spell_pages"), "fetched_at", REFRESH_CUTOFF
    )
    collection.refresh_collection(earlier_df, collection_path, state_path)
    rows_before_crash = collection.read_collection(spark, collection_path).collect()
    with stopping_at(collection_path):
        collection.refresh_collection(later_df, collection_path, state_path)
    assert_same_rows(
        collection.read_collection(spark, collection_path), rows_before_crash
    )

    report = collection.refresh_collection(later_df, collection_path, state_path).report
    assert report == {"n_inserted": 3, "n_updated": 1, "n_deleted": 1}
    assert not any(
        collection.refresh_collection(
            later_df.union(earlier_df), collection_path, state_path
        ).report.values()
    )
    expected = [
        (url, *record.values())
        for url, record in plain_pages.collection(odd.rows("spell_pages")).items()
    ]
    assert_same_rows(collection.read_collection(spark, collection_path), expected)


def test_load_from_corpus_snapshot_overwrites_collection_and_is_searchable(
    spark, odd, delivered, tmp_path
):
    corpus_path = str(tmp_path / "corpus")
    collection_path = str(tmp_path / "spells")
    collection.load_collection(spark, delivered.path("spell_pages"), collection_path)
    corpus.snapshot_corpus(spark, odd.path("spell_pages"), corpus_path)
    loaded_df = collection.load_collection(spark, corpus_path, collection_path).rows
    assert {row.url for row in loaded_df.collect()} == set(
        plain_pages.collection(odd.rows("spell_pages"))
    )
    assert spark.read.parquet(f"{collection_path}/*").count() == loaded_df.count()

    report = search.search_documents(
        spark, collection_path, str(tmp_path / "titles"), ["wizard"], 3, "V"
    ).report
    assert report["n_matches"] == 3
    assert (
        "".join(read_part_files(tmp_path / "titles"))
        == "Quiet &amp; Step | Same | Deep\n"
    )


def test_stored_documents_preserve_string_and_list_values(spark, odd, tmp_path):
    report = search.pages_to_search(
        spark, odd.path("spell_pages"), str(tmp_path)
    ).report
    assert report == {"n_by_documents": 3, "n_by_sql": 3, "n_by_ignore_case": 4}
    (updated_doc,) = (
        doc
        for doc in _read_json_lines(next(tmp_path.iterdir()))
        if doc.get("title") == "New"
    )
    assert [entry["value"] for entry in updated_doc["casting"]] == [
        "1 standard",
        ["V", "M (salt", "ash)", ""],
    ]
    assert updated_doc["classes"] == [{"class": "bard", "level": ""}]
    assert search.search_ignore_case(spark, str(tmp_path)).report == {"n_matches": 4}


def test_write_titles_preserves_order_across_part_files(spark, tmp_path):
    matches = save(spark.range(91).selectExpr("id AS doc_id", "string(id) AS title"))
    search.write_titles(matches, str(tmp_path / "out"), 30)
    parts = read_part_files(tmp_path / "out")
    assert len(parts) == 4 and "".join(parts) == " | ".join(map(str, range(91))) + "\n"


def test_search_reads_json_lines_directly(spark, odd, tmp_path):
    (tmp_path / "spells.json").write_text(
        "\n".join(row["doc"] or "" for row in odd.rows("spell_docs"))
    )
    matches_df = search.search_ignore_case(spark, str(tmp_path / "spells.json")).rows
    _, expected = odd.sql(spell_documents_sql.SPELL_SEARCH_IGNORE_CASE)
    assert_same_rows(matches_df.select("title"), [(title,) for _, title in expected])


def test_spells_view_remains_queryable_after_search(spark, odd):
    assert search.search_sql(
        spark, odd.path("spell_docs"), "bard", [12], "V"
    ).report == {"n_matches": 1}
    assert (
        spark.sql("SELECT components FROM spells WHERE title = 'First'")
        .first()
        .components
        == "[]"
    )


def test_each_document_is_either_loaded_or_quarantined(spark, odd, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    typed_df, report = collection.load_typed_documents(
        spark, odd.path("spell_docs"), str(tmp_path / "typed"), quarantine_path
    )
    output_ids_df = typed_df.select("doc_id").union(
        collection.quarantine_table(spark, quarantine_path).read().select("doc_id")
    )
    assert_same_rows(
        output_ids_df, [(row["doc_id"],) for row in odd.rows("spell_docs")]
    )
    assert report == {"n_loaded": 18, "n_quarantined": 7}
    matches_df = search.search_sql(spark, str(tmp_path / "typed")).rows
    assert_same_rows(matches_df, odd.sql(spell_documents_sql.SPELL_SEARCH_SQL)[1])
    with pytest.raises(ValueError, match="another kind of table"):
        search.search_sql(spark, quarantine_path)


def test_upsert_merges_late_arriving_lower_ids_once(spark, tmp_path):
    for doc_ids in ([10, 20, 30], [15, 20, 25, 40]):
        docs = [
            (doc_id, '{"title": "Fly"}', day(28 if doc_id == 15 else 1))
            for doc_id in doc_ids
        ]
        docs_df = spark.createDataFrame(docs, SCHEMAS["spell_docs"]).coalesce(1)
        merged_df = collection.upsert_documents(
            docs_df, f"{tmp_path}/titles", f"{tmp_path}/quarantine", batches=1
        ).rows
    assert_same_rows(merged_df, [("Fly", 15, None, 6)])


def test_upsert_resumes_with_different_batch_boundaries(
    spark, odd, tmp_path, stopping_at
):
    args = (
        read_table(spark, odd.folder, "spell_docs"),
        str(tmp_path / "titles"),
        str(tmp_path / "quarantine"),
    )
    with stopping_at("titles/commits_00000001"):
        collection.upsert_documents(*args, batches=3)
    merged_df = collection.upsert_documents(*args, batches=2).rows
    expected = odd.sql(spell_documents_sql.SPELL_COLLECTION_UPSERT)[1]
    assert_same_rows(merged_df, expected)
    n_rejected = collection.quarantine_table(spark, args[2]).read().count()
    assert n_rejected + sum(row[3] for row in expected) == len(odd.rows("spell_docs"))


def test_edge_list_ranks_are_written_in_descending_order(spark, tmp_path):
    (tmp_path / "links.txt").write_text("a c\na\tb\n\nlonely\nb c\n c a \nd c")
    links.rank_edge_list(
        spark, str(tmp_path / "links.txt"), str(tmp_path / "ranks"), iterations=1
    )
    assert (
        "".join(read_part_files(tmp_path / "ranks"))
        == "c->2.275\na->1.0\nb->0.575\nd->0.15\n"
    )


def test_rank_edge_files_validates_traces_and_supports_refresh(spark, tmp_path):
    (tmp_path / "links.txt").write_text("a c\na\tb\n\nlonely\nb c\n c a \nd c\nd c")
    edge_list_path = str(tmp_path / "links.txt")
    output_path = str(tmp_path / "out")
    ranks_df, report = links.rank_edge_files(
        spark, edge_list_path, output_path, iterations=1, top=1
    )
    assert report == {"n_edges": 5, "n_quarantined": 2}
    assert_same_rows(
        ranks_df, [("a", 1.0, []), ("b", 0.575, []), ("c", 2.275, [1]), ("d", 0.15, [])]
    )
    refreshed_df = links.refresh_ranks(
        scan_edge_lines(spark, edge_list_path),
        f"{output_path}/ranks",
        f"{output_path}/progress",
        1,
    ).rows
    assert_same_rows(
        refreshed_df.drop("old_rank"),
        [("a", 2.08375), ("b", 0.575), ("c", 1.19125), ("d", 0.15)],
    )


def test_extracts_records_from_mirrored_site_with_custom_rules(spark, tmp_path):
    files = {
        "magie/index.html": '<div class="liste"><ul><li><a href="vol é.html">x</a><li><a href="../vide/">x</a>',
        "magie/vol é.html": '<h1>Vol</h1><div class="texte"><p>TEXTE<p>Envol',
        "vide/index.html": "",
        "betes/index.html": '<a href="https://m.example/f/nid/">x</a><a href="https://m.example/f/modele/">x</a>',
        "f/nid/index.html": '<b>Voir</b><li class="fille"><a href="https://m.example/lutin.html">x</a>',
        "f/modele/index.html": "",
        "lutin.html": '<p>Lutin<span class="fp">1</span><a class="sort" href="/magie/vol">x</a>',
    }
    for name, html in files.items():
        (tmp_path / "site" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "site" / name).write_text(html, "utf-8")
    spell_rules = "/magie/", "liste", "texte", "TEXTE"
    rules = SiteRules(
        *spell_rules, "/betes/", "/f/", "modele", "Voir", "fille", "nom", "fp", "sort"
    )
    folders = (str(tmp_path / name) for name in ("site", "site", "spells", "creatures"))
    records_df = sites.extract_saved_sites(
        spark, *folders, "https://m.example", "https://m.example/", rules
    ).rows
    expected = [
        ("https://m.example/magie/vol é.html", "Vol", ["Envol"]),
        ("https://m.example/vide/", None, []),
    ]
    expected.append(("https://m.example/lutin.html", "Lutin", ["Vol"]))
    assert_same_rows(
        records_df.selectExpr("url", "name", "coalesce(description, spells)"), expected
    )


def test_validation_stores_valid_edges_and_quarantines_invalid_lines(
    spark, odd, tmp_path
):
    edges_path = str(tmp_path / "edges")
    quarantine_path = str(tmp_path / "quarantine")
    links.validate_edge_list(spark, odd.path("edge_lines"), edges_path, quarantine_path)
    assert_same_rows(
        links.edges_table(spark, edges_path).read(),
        set(plain_graphs.parse_edges(odd.rows("edge_lines"))),
    )
    assert {
        row.line
        for row in index.line_quarantine_table(spark, quarantine_path).read().collect()
    } == {"one", "  ", "", None}


def test_rank_refresh_resumes_and_overwrites_ranks_only_on_completion(
    spark, odd, tmp_path, stopping_at
):
    ranks_table = links.ranks_table(spark, str(tmp_path / "ranks"))
    ranks_table.replace(spark.range(1).selectExpr("'a' AS id", "7D AS rank"))
    args = (
        read_table(spark, odd.folder, "edge_lines"),
        ranks_table.path,
        str(tmp_path / "progress"),
    )
    with stopping_at("iteration_3"):
        links.refresh_ranks(*args)
    assert_same_rows(ranks_table.read(), [("a", 7.0)])

    targets = plain_graphs.adjacency(plain_graphs.parse_edges(odd.rows("edge_lines")))
    expected = plain_graphs.pagerank(targets, 5, {"a": 7})
    for _ in range(2):
        links.refresh_ranks(*args)
        assert_same_rows(ranks_table.read(), expected.items())
