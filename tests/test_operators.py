"""Stress tests for operators: hot keys, long paths, hash collisions and very large spell sets."""

import random
from collections import Counter
from itertools import batched, combinations, pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import plain_graphs as plain
from tests.support import assert_same_rows
from tomegraph.operators import (
    connectivity,
    cooccurrence,
    index,
    link_stats,
    linking,
    similarity,
)
from tomegraph.operators.archetypes import cluster_profiles
from tomegraph.operators.communities import detect_communities
from tomegraph.operators.graph import encode_graph, partitioned_links
from tomegraph.operators.grouping import collect_sorted_lists
from tomegraph.operators.ordering import number_rows
from tomegraph.operators.repertoires import Repertoires
from tomegraph.operators.skew import skew_join
from tomegraph.operators.suggestions import suggest_spells
from tomegraph.scratch import save
from tomegraph.session import HOT_KEY_ROWS, temporary_settings

_SMALL_GRAPH_EDGES = ["AC", "AB", "BC", "CA", "DC"]


def _create_edges_df(spark, edges):
    return spark.createDataFrame(
        [(str(src), str(dst)) for src, dst in edges], "src string, dst string"
    ).coalesce(2)


def _max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_on_large_data, how):
    left_df = spark.range(60).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 20), 7) AS key", "id"
    )
    right_df = spark.range(24).selectExpr("id % 12 AS key", "id AS value")
    assert_same_rows(
        skew_join(left_df, right_df, "key", how),
        left_df.join(right_df, "key", how).collect(),
    )


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(180_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS src", "id AS dst"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
        HOT_KEY_ROWS: 1000,
    }
    with temporary_settings(spark, settings):
        assert (
            _max_partition_fraction(
                skew_join(skewed_df, spark.range(180_000).toDF("src"), "src")
            )
            < 0.2
        )
        with partitioned_links(skewed_df, 180_000) as links:
            assert (
                links.rows.filter("vertex = 0").select("_slice").distinct().count() > 1
            )
            assert links.send(spark.range(1).toDF("vertex")).count() == 60_000


def test_rows_are_numbered_across_uneven_partitions(spark):
    numbered = number_rows(
        spark.range(0, 50, 1, 5).filter("id BETWEEN 13 AND 21 OR id > 45")
    )
    assert numbered.partition_sizes == [0, 7, 2, 0, 4]
    assert_same_rows(
        numbered.rows.select("position", "id"),
        enumerate([*range(13, 22), *range(46, 50)]),
    )


def test_encode_graph_resolves_hash_collisions(spark):
    edges = {(str(n), str(n * n % 61)) for n in range(61)}
    graph = encode_graph(_create_edges_df(spark, edges), hash_bits=4)
    id_by_vertex = {row.vertex: row.id for row in graph.vertices.rows.collect()}
    assert len(id_by_vertex) == 61
    assert {
        (id_by_vertex[src], id_by_vertex[dst])
        for src, dst in graph.edges.rows.collect()
    } == edges
    with pytest.raises(ValueError, match="share one hash"):
        encode_graph(_create_edges_df(spark, edges), hash_bits=1)


def test_connected_components_on_long_path(spark):
    path_edges = list(pairwise(f"{n:04d}" for n in range(3000)))
    components_df = (
        connectivity.connected_components(_create_edges_df(spark, [*path_edges, "xy"]))
        .groupBy("component", "size")
        .count()
    )
    assert_same_rows(components_df, [("0000", 3000, 3000), ("x", 2, 2)])


def test_long_cycle_is_sink_component_only_without_outgoing_edges(spark):
    cycle_edges = [
        (f"{name}{n}", f"{name}{(n + 1) % 150}")
        for name in ("closed", "leaky")
        for n in range(150)
    ]
    exit_path_edges = list(pairwise(["leaky7", *range(12)]))
    sink_components_df = connectivity.find_sink_components(
        _create_edges_df(spark, cycle_edges + exit_path_edges)
    )
    assert_same_rows(
        sink_components_df, [(f"closed{n}", "closed0", 150) for n in range(150)]
    )


def test_cyclic_components_on_random_graph(spark):
    rng = random.Random(3)
    edges = [
        (str(n), str(n + rng.randint(-3, 5)))
        for n in range(80)
        for _ in range(rng.randint(1, 2))
    ]
    expected = plain.component_rows(plain.cyclic_components(plain.adjacency(edges)))
    assert_same_rows(
        connectivity.find_cyclic_components(_create_edges_df(spark, edges)), expected
    )


def test_sink_components_on_small_random_graphs(spark):
    rng = random.Random(4)
    edges = [
        (f"{n}.{rng.randrange(6)}", f"{n}.{rng.randrange(6)}")
        for n in range(400)
        for _ in range(2 + n % 9)
    ]
    expected = plain.component_rows(plain.spider_traps(plain.adjacency(edges)))
    assert_same_rows(
        connectivity.find_sink_components(_create_edges_df(spark, edges)), expected
    )


def test_k_core_prunes_long_dangling_path(spark):
    edges = [*combinations("abcd", 2), *pairwise(["a", *map(str, range(15))])]
    expected = plain.core(plain.adjacency(edges, undirected=True), 2)
    assert_same_rows(connectivity.k_core(_create_edges_df(spark, edges), 2), expected)


@pytest.mark.parametrize("max_depth", [0, 2])
def test_bfs_stops_at_max_depth(spark, max_depth):
    seeds_df = spark.range(1).selectExpr("'0' AS vertex")
    visited_df = connectivity.breadth_first_search(
        save(_create_edges_df(spark, pairwise(range(9)))), seeds_df, max_depth
    )
    assert_same_rows(visited_df, [(str(n), n) for n in range(max_depth + 1)])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_bfs_finds_shortest_distances_with_shortcuts_and_cycles(spark, broadcast_limit):
    edges = save(
        _create_edges_df(
            spark, [*pairwise(range(10)), (0, 2), (7, 1), (8, 0), (9, 9), (10, 0)]
        )
    )
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        visited_df = connectivity.breadth_first_search(
            edges, spark.range(1).selectExpr("'0' AS vertex")
        )
        assert_same_rows(visited_df, [(str(n), n - (n > 1)) for n in range(10)])


@pytest.fixture(scope="module")
def repertoires(spark):
    rng = random.Random(11)
    spells = [f"s{n}" for n in range(40)]
    spells_by_link = {
        f"c{n}": set(rng.sample(spells[: 9 + n % 2 * 12], rng.randint(1, 9)))
        for n in range(130)
    }
    spells_by_link |= {f"giant{n}": set(rng.sample(spells, 34)) for n in range(4)}
    rows = [(link, spell) for link in spells_by_link for spell in spells_by_link[link]]
    return spells_by_link, Repertoires.of(
        spark.createDataFrame(rows, "link string, spell string")
    )


@pytest.mark.parametrize("tile_side", [2, 20])
def test_pair_counts_are_exact_with_masking_and_tiling(repertoires, tile_side):
    spells_by_link, encoded_sets = repertoires
    tokens = {row.spell: row.token for row in encoded_sets.spells.rows.collect()}
    counts = Counter(
        pair
        for spells in spells_by_link.values()
        for pair in combinations(sorted(map(tokens.get, spells)), 2)
    )
    expected = [(*pair, count) for pair, count in counts.items() if count >= 3]
    assert_same_rows(
        cooccurrence.frequent_pairs(encoded_sets, 3, tile_side).rows, expected
    )


@pytest.mark.parametrize("longest_list", [0, 7])
def test_jaccard_similarity_is_exact_above_and_below_list_limit(
    repertoires, longest_list
):
    spells_by_link, encoded_sets = repertoires
    overlaps = [
        (
            a,
            b,
            len(spells_by_link[a] & spells_by_link[b]),
            len(spells_by_link[a] | spells_by_link[b]),
        )
        for a, b in combinations(sorted(spells_by_link), 2)
    ]
    expected = [
        (a, b, n_shared, n_union, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if n_shared >= 5 and 10 * n_shared >= 7 * n_union
    ]
    assert_same_rows(
        similarity.similar_creatures(encoded_sets, longest_list=longest_list), expected
    )


def test_matches_keys_at_edit_distance_one(spark):
    rng = random.Random(2)
    keys, candidates = (
        {"".join(rng.choices("ab1", k=rng.randint(1, 5))) for _ in range(90)}
        for _ in range(2)
    )

    def generate_single_edits(key):
        splits = [(key[:n], key[n:]) for n in range(len(key) + 1)]
        return {
            prefix + char + suffix[skip:]
            for prefix, suffix in splits
            for char in ["", *"ab1"]
            for skip in (0, 1)
        } - {key}

    key_dfs = (
        spark.createDataFrame([(key,) for key in key_set], "match_key string")
        for key_set in (keys, candidates)
    )
    expected = [
        (key, candidate)
        for key in keys
        for candidate in generate_single_edits(key) & candidates
    ]
    assert_same_rows(linking.keys_one_edit_apart(*key_dfs), expected)


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    links_df = spark.range(400_000).selectExpr(
        "string(if(id % 1000 = 0, -1, if(id % 2100 = 1, -2, id))) AS dst"
    )
    (heavy_hitter,) = link_stats.heavy_hitter_targets(links_df).collect()
    assert (heavy_hitter.target, heavy_hitter.total_lines) == ("-1", 400_000) and abs(
        heavy_hitter.estimate - 400
    ) <= 100

    def estimate_caster_count(n_rows, n_partitions):
        records_df = spark.range(0, n_rows, 1, n_partitions).selectExpr(
            "string(id % 90000) AS name", "array('a') AS spells"
        )
        return index.estimate_casters(records_df).first().estimate

    assert (
        estimate_caster_count(90_000, 1)
        == estimate_caster_count(250_000, 5)
        == pytest.approx(90_000, rel=0.03)
    )


def test_pagination_limits_page_size_and_preserves_lists_with_hot_key(spark):
    pairs_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, id % 59) AS key", "string(id * 7 % 900) AS value"
    )
    pages = (
        collect_sorted_lists(pairs_df, ["key"], "value", "items", "n", page_size=10)
        .orderBy("page")
        .collect()
    )
    for unpaginated_row in collect_sorted_lists(
        pairs_df, ["key"], "value", "items", "n"
    ).collect():
        expected = list(batched(unpaginated_row.items, 10))
        actual = [
            (row.page, row.n_pages, tuple(row.items))
            for row in pages
            if row.key == unpaginated_row.key
        ]
        assert actual == [
            (page, len(expected), items) for page, items in enumerate(expected)
        ]


def test_community_detection_reports_convergence(spark):
    result = detect_communities(
        _create_edges_df(
            spark,
            [
                (f"{n}s{a}", f"{n}c{b}")
                for n in range(3)
                for a in range(4)
                for b in range(4)
            ],
        )
    )
    assert (result.has_settled, result.n_moved) == (True, 0) and result.members.select(
        "community"
    ).distinct().count() == 3


def test_clusters_high_dimensional_school_profiles(spark):
    school_expr = "explode(array(string(id % 2), concat('own', id))) AS school"
    profiles_df = spark.range(0, 1500, 1, 1).selectExpr(
        "string(id) AS link", school_expr, "1L AS n_spells", "0.5D AS share"
    )
    result = cluster_profiles(profiles_df, k=2)
    assert (
        result.iterations > 0
        and sum(row.size for row in result.clusters.collect())
        == result.members.count()
        == 1500
    )


def test_top_suggestion_is_spell_missing_from_large_shared_set(spark):
    members = [(size, n) for size in (100, 400) for n in range(20)]
    creature_spells = [
        (f"{size}/{n}", f"{size}:{spell}")
        for size, n in members
        for spell in range(size)
        if spell != n
    ]
    creature_spells += [
        (f"other/{n}", f"popular:{spell}") for n in range(30) for spell in range(12)
    ]
    encoded_sets = Repertoires.of(
        save(spark.createDataFrame(creature_spells, "link string, spell string")).rows
    )
    top_suggestions_df = (
        suggest_spells(encoded_sets)
        .filter("position = 1 AND link NOT LIKE 'other/%'")
        .select("link", "spell")
    )
    assert_same_rows(
        top_suggestions_df, [(f"{size}/{n}", f"{size}:{n}") for size, n in members]
    )
