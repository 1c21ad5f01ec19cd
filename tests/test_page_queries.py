"""Tests comparing the HTML queries with a pure-Python reference implementation."""

from collections import Counter, defaultdict

import pytest

from tests import plain_graphs
from tests import plain_pages as plain
from tests.odd_tables import day
from tests.support import assert_same_rows, parametrize_queries
from tomegraph.plans import bestiary, pages, sites, spell_pages, streams


@pytest.fixture
def spell_site(tables):
    return plain.parse_latest_pages(tables.rows("spell_pages"))


@pytest.fixture
def creature_site(tables):
    return plain.parse_latest_pages(tables.rows("bestiary_pages"))


@pytest.fixture
def both_sites(tables):
    return plain.parse_latest_pages(
        tables.rows("spell_pages"), tables.rows("bestiary_pages")
    )


def _is_below_index(url):
    return "/monster-listings/" in url and not url.endswith("/monster-listings/")


@parametrize_queries(spell_pages.spell_listing_links)
def test_listing_links(result, spell_site):
    expected = [
        (*link, link[2] in spell_site) for link in plain.listing_links(spell_site)
    ]
    assert_same_rows(result, expected)


@parametrize_queries(spell_pages.spell_page_paragraphs)
def test_paragraphs(result, spell_site):
    expected = [(url, *plain.content(page)) for url, page in spell_site.items()]
    assert_same_rows(result, expected)


@parametrize_queries(spell_pages.spell_page_descriptions)
def test_descriptions(result, spell_site):
    expected = [
        (
            url,
            "DESCRIPTION" in " ".join(plain.content(page)[1]),
            plain.spell(page)["description"],
        )
        for url, page in spell_site.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(spell_pages.spell_page_schools)
def test_schools(result, spell_site):
    expected = [(url, *plain.spell(page)["school"]) for url, page in spell_site.items()]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("query", "field"),
    [
        (spell_pages.spell_page_class_levels, "classes"),
        (spell_pages.spell_page_casting, "casting"),
        (spell_pages.spell_page_effects, "effects"),
    ],
)
def test_entries(result, spell_site, query, field):
    expected = [
        (url, position, *entry)
        for url, page in spell_site.items()
        for position, entry in enumerate(plain.spell(page)[field] or [])
    ]
    assert_same_rows(result, expected)


@parametrize_queries(spell_pages.spell_collection_load)
def test_collection_load(result, tables):
    expected = [
        (url, *record.values())
        for url, record in plain.collection(tables.rows("spell_pages")).items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(spell_pages.spell_collection_refresh)
def test_collection_refresh(result, tables):
    new = plain.collection(tables.rows("spell_pages"))
    old = plain.collection(
        [row for row in tables.rows("spell_pages") if row["fetched_at"] < day(22)]
    )
    expected = [(url, "deleted", old[url]["title"]) for url in old.keys() - new.keys()]
    expected += [
        (url, "inserted", new[url]["title"]) for url in new.keys() - old.keys()
    ]
    for url in old.keys() & new.keys():
        expected.append(
            (url, "unchanged" if old[url] == new[url] else "updated", new[url]["title"])
        )
    assert_same_rows(result, expected)


@parametrize_queries(spell_pages.spell_extraction_gaps)
def test_extraction_gaps(result, spell_site):
    targets_by_listing = defaultdict(set)
    for url, _, target in plain.listing_links(spell_site):
        targets_by_listing[url].add(target)

    def count_gaps(target):
        if target not in spell_site:
            return [1, 1, 0, 0, 0, 0, 0, 0]
        spell = plain.spell(spell_site[target])
        invalid = [
            not spell[f] or any(entry[0] == "" for entry in spell[f])
            for f in ("classes", "casting", "effects")
        ]
        return [
            1,
            0,
            spell["title"] is None,
            spell["school"][1] == "",
            *invalid,
            not spell["description"],
        ]

    expected = [
        (url, *map(sum, zip(*map(count_gaps, targets))))
        for url, targets in targets_by_listing.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(spell_pages.spell_pages_to_search)
def test_pages_to_search(result, tables):
    expected = []
    for url, spell in plain.collection(tables.rows("spell_pages")).items():
        low_level_classes = {
            name for name, level in spell["classes"] if level is not None and level <= 4
        }
        values = [value for _, value, _ in spell["casting"] or []]
        flags = (
            bool(low_level_classes & {"wizard", "sorcerer"})
            and "V" in values
            and None not in values,
            "sorcerer" in low_level_classes and values[1:2] == ["V"],
            "sorcerer" in map(str.lower, low_level_classes)
            and values[1:2] in (["V"], ["v"]),
        )
        expected += [(url, spell["title"], *flags)] * any(flags)
    assert_same_rows(result, expected)


@parametrize_queries(pages.page_links)
def test_page_links(result, both_sites):
    assert_same_rows(result, plain.links(both_sites))


@parametrize_queries(pages.broken_links)
def test_broken_links(result, tables, both_sites):
    attempted_urls = {
        row["url"] for row in tables.rows("spell_pages") + tables.rows("bestiary_pages")
    }
    referrers = defaultdict(list)
    for url, _, _, target in plain.links(both_sites):
        if target.startswith(("http://", "https://")) and target not in both_sites:
            referrers[target].append(url)
    expected = [
        (
            target,
            "failed" if target in attempted_urls else "unfetched",
            len(urls),
            len(set(urls)),
            min(urls),
        )
        for target, urls in referrers.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(pages.site_pagerank)
def test_site_pagerank(result, both_sites):
    adjacency = plain_graphs.adjacency(
        [(url, target) for url, _, _, target in plain.links(both_sites)]
    )
    expected = [
        (url, len(adjacency[url]), rank)
        for url, rank in plain_graphs.pagerank(adjacency, 20).items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(pages.web_page_articles)
def test_articles(result, tables):
    expected = []
    for row in tables.rows("pages"):
        root = plain.parse(row["html"] or "").root
        paragraphs = [
            p.text()
            for p in root.find("p")
            if "article" in [node.tag for node in p.above()]
        ]
        title = next((h1.text() for h1 in root.find("h1")), None)
        expected.append(
            (row["page_id"], title, plain.hrefs(root.find("a")), paragraphs)
        )
    assert_same_rows(result, expected)


@parametrize_queries(bestiary.bestiary_seed_audit)
def test_seed_audit(result, creature_site):
    anchors = Counter(
        (url, href)
        for url, page in creature_site.items()
        for href in plain.index_hrefs(url, page)
    )
    expected = [
        (url, href, plain.verdict(href), count)
        for (url, href), count in anchors.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(bestiary.bestiary_hub_pages)
def test_hub_pages(result, creature_site):
    expected = [
        (url, plain.is_hub(page), plain.children(page))
        for url, page in creature_site.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(bestiary.creature_page_names)
def test_creature_names(result, creature_site):
    expected = [(url, *plain.name(url, page)) for url, page in creature_site.items()]
    assert_same_rows(result, expected)


@parametrize_queries(bestiary.creature_spell_references)
def test_spell_references(result, creature_site):
    expected = [
        (url, position, href, plain.slug_title(href))
        for url, page in creature_site.items()
        for position, href in enumerate(plain.spell_hrefs(page))
    ]
    assert_same_rows(result, expected)


@parametrize_queries(bestiary.crawl_frontier_depths)
def test_frontier_depths(result, creature_site):
    page_types = {
        url: "hub" if plain.is_hub(page) else "creature"
        for url, page in creature_site.items()
    }
    expected = [
        (url, depth, page_types.get(url, "missing"))
        for url, depth in plain.crawl(creature_site).items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(bestiary.unreached_creature_pages)
def test_unreached_pages(result, creature_site):
    reasons = {
        child: "behind_hub"
        for page in creature_site.values()
        for child in plain.children(page)
    }
    reasons |= {
        href: "filtered"
        for url, page in creature_site.items()
        for href in plain.index_hrefs(url, page)
    }
    unreached_urls = filter(
        _is_below_index, creature_site.keys() - plain.crawl(creature_site)
    )
    expected = [
        (url, plain.is_hub(creature_site[url]), reasons.get(url, "unlinked"))
        for url in unreached_urls
    ]
    assert_same_rows(result, expected)


@parametrize_queries(bestiary.hub_cycles)
def test_hub_cycles(result, creature_site):
    edges = [
        (url, child)
        for url, page in creature_site.items()
        for child in plain.children(page)
    ]
    expected = plain_graphs.component_rows(
        plain_graphs.cyclic_components(plain_graphs.adjacency(edges))
    )
    assert_same_rows(result, expected)


@parametrize_queries(bestiary.creature_crawl_export)
def test_crawl_export(result, creature_site):
    assert_same_rows(result, plain.creatures(creature_site))


@parametrize_queries(bestiary.bestiary_to_spell_graph)
def test_bestiary_to_graph(result, creature_site):
    edges = {
        (spell, name)
        for name, spells, _ in plain.creatures(creature_site)
        for spell in spells
        if spell and name
    }
    colors = {}
    for spell, names in sorted(plain_graphs.adjacency(edges).items()):
        if names:
            colors |= {spell: "green", **dict.fromkeys(names, "red")}
    expected = [(spell, name, colors[spell], colors[name]) for spell, name in edges]
    assert_same_rows(result, expected)


@parametrize_queries(streams.stream_creature_records)
def test_streamed_creature_records(result, tables, creature_site):
    fetches = plain.get_latest_fetches(tables.rows("bestiary_pages"))
    expected = [
        (
            url,
            fetches[url]["fetch_id"],
            plain.name(url, page)[0],
            list(map(plain.slug_title, plain.spell_hrefs(page))),
        )
        for url, page in creature_site.items()
        if _is_below_index(url) and not plain.is_hub(page)
    ]
    assert_same_rows(result, expected)


@parametrize_queries(streams.stream_crawl_frontier)
def test_streamed_crawl_frontier(result, tables, creature_site):
    seen_at = defaultdict(list)
    failures = defaultdict(set)
    for row in tables.rows("bestiary_pages"):
        if row["html"] is None:
            failures[row["url"]].add(row["fetch_id"])
            continue
        page = plain.parse(row["html"])
        seeds = [
            href
            for href in plain.index_hrefs(row["url"], page)
            if plain.verdict(href) == "seed"
        ]
        for url in seeds + plain.children(page):
            seen_at[url].append(row["fetched_at"])
    expected = [
        (url, min(times), len(failures[url]))
        for url, times in seen_at.items()
        if url not in creature_site
    ]
    assert_same_rows(result, expected)


def _expected_records(tables, creature_site, lenient=False):
    spells = plain.collection(tables.rows("spell_pages"), lenient)
    records = {
        ("spell", url): (*record.values(), None) for url, record in spells.items()
    }
    creatures = plain.creatures(creature_site, lenient)
    return records | {
        ("creature", url): (name, *[None] * 5, spell_names)
        for name, spell_names, url in creatures
    }


@parametrize_queries(sites.saved_site_to_records)
def test_saved_site_to_records(result, tables, creature_site):
    assert result.columns == [
        "kind",
        "url",
        "name",
        "school",
        "classes",
        "casting",
        "effects",
        "description",
        "spells",
    ]
    assert_same_rows(
        result,
        [
            (*key, *record)
            for key, record in _expected_records(tables, creature_site).items()
        ],
    )


@parametrize_queries(sites.site_rules_trial)
def test_rules_trial(result, tables, creature_site):
    baseline = _expected_records(tables, creature_site)
    trial = _expected_records(tables, creature_site, lenient=True)
    expected = []
    for key, (name, *_, description, spells) in (baseline | trial).items():
        change = (
            "gained"
            if key not in baseline
            else "lost" if key not in trial else "changed"
        )
        change = "same" if baseline.get(key) == trial.get(key) else change
        expected.append((*key, change, name, description or spells or []))
    assert_same_rows(result, expected)


@parametrize_queries(sites.spell_compendium_export)
def test_compendium(result, tables, creature_site):
    casters = defaultdict(list)
    for name, _, link in sorted(
        plain.creatures(creature_site), key=lambda creature: creature[2]
    ):
        for target in {
            plain.resolve_url(link, href).rstrip("/")
            for href in plain.spell_hrefs(creature_site[link])
        }:
            casters[target].append((name, link))
    spells = plain.collection(tables.rows("spell_pages"))
    spell_rows = [
        (url, spell["title"], casters[url.rstrip("/")]) for url, spell in spells.items()
    ]
    assert_same_rows(result, [(*row, len(row[2])) for row in spell_rows])
