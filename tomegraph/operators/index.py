"""Inverted index from spells to the creatures that cast them, and its graph representation.

Names are matched exactly, and creatures with the same name are treated as one. Operations use exploded
pairs to avoid skew from popular spells; lists are collected last, and only when the output requires them.
Functions that return lists accept a ``page_size`` for ordered pagination; see ``collect_sorted_lists``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from tomegraph.operators.grouping import collect_sorted_lists
from tomegraph.operators.ordering import take_first
from tomegraph.operators.skew import lookup_join
from tomegraph.scratch import save

# RGBA colour for each vertex kind.
COLORS = {"spell": (0, 255, 0, 0), "creature": (255, 0, 0, 0)}


def creature_pairs(creatures: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode to ``spell``, ``creature`` and ``extra_cols`` rows, dropping null or empty names. Keeps duplicates."""
    named = creatures.filter("name != ''")
    return named.selectExpr(
        "explode(spells) AS spell", "name AS creature", *extra_cols
    ).filter("spell != ''")


def index_pairs(index: DataFrame) -> DataFrame:
    """Explode an index to ``spell`` and ``creature`` rows, dropping null or empty names. Keeps duplicates."""
    return (
        index.filter("spell != ''")
        .selectExpr("spell", "explode(creatures) AS creature")
        .filter("creature != ''")
    )


def build_inverted_index(creatures: DataFrame, page_size: int = 0) -> DataFrame:
    """Return each ``spell`` with the sorted distinct ``creatures`` that cast it, and their count."""
    pairs = creature_pairs(creatures).distinct()
    return collect_sorted_lists(
        pairs, ["spell"], "creature", "creatures", "n_creatures", page_size=page_size
    )


def build_spellbooks(index: DataFrame, page_size: int = 0) -> DataFrame:
    """Build the forward index: each ``creature`` with its sorted distinct ``spells``, and their count."""
    return collect_sorted_lists(
        index_pairs(index).distinct(),
        ["creature"],
        "spell",
        "spells",
        "n_spells",
        page_size=page_size,
    )


def pair_counts(creatures: DataFrame) -> DataFrame:
    """Count the occurrences and distinct links of each spell-creature pair, after deduplicating records."""
    records = creatures.select("record_id", "name", "spells", "link").distinct()
    count_aggs = expr("count(*) AS n_mentions"), expr("count(DISTINCT link) AS n_links")
    return creature_pairs(records, "link").groupBy("spell", "creature").agg(*count_aggs)


def top_spells(creatures: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` spells with the most casters, each with its ``share`` of all casters."""
    n_casters = (
        creatures.filter("name != '' AND array_max(spells) != ''")
        .select("name")
        .distinct()
        .count()
    )
    counts = (
        creature_pairs(creatures)
        .distinct()
        .groupBy("spell")
        .agg(count("*").alias("n_creatures"))
    )
    top_n = take_first(counts, n, [desc("n_creatures"), "spell"])
    return top_n.selectExpr(
        "position",
        "spell",
        "n_creatures",
        f"n_creatures / {max(n_casters, 1)} AS share",
    )


def estimate_casters(creatures: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the distinct casters per spell: exact up to ``2**precision_bits`` and within about 1% beyond.

    A theta sketch retains the smallest name hashes, so duplicates and row order do not affect the estimate.
    """
    estimate = theta_sketch_estimate(theta_sketch_agg("creature", precision_bits))
    return creature_pairs(creatures).groupBy("spell").agg(estimate.alias("estimate"))


def compare_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct pairs from both inputs, with ``is_old`` and ``is_new`` flagging where each appears."""
    tagged = old.selectExpr("spell", "creature", "0 AS side").union(
        new.selectExpr("spell", "creature", "1")
    )
    return tagged.groupBy("spell", "creature").agg(
        expr("min(side) = 0 AS is_old"), expr("max(side) = 1 AS is_new")
    )


def index_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the unchanged, added and removed pairs per spell, and derive a summary ``status``."""
    counts = (
        compare_pairs(old, new)
        .groupBy("spell")
        .agg(
            expr("count_if(is_old AND is_new) AS n_kept"),
            expr("count_if(NOT is_old) AS n_added"),
            expr("count_if(NOT is_new) AS n_removed"),
        )
    )
    status = """CASE WHEN n_kept + n_removed = 0 THEN 'new' WHEN n_kept + n_added = 0 THEN 'gone'
                     WHEN n_added + n_removed = 0 THEN 'same' ELSE 'changed' END AS status"""
    return counts.selectExpr("spell", status, "n_kept", "n_added", "n_removed")


def merge_pairs(old: DataFrame, new: DataFrame, page_size: int = 0) -> DataFrame:
    """Build an index from the union of both inputs, counting the creatures per spell that appear only in ``new``."""
    added_count = expr("count_if(NOT is_old) AS n_added")
    pairs = compare_pairs(old, new)
    merged = collect_sorted_lists(
        pairs,
        ["spell"],
        "creature",
        "creatures",
        "_count",
        added_count,
        page_size=page_size,
    )
    return merged.drop("_count")


def find_name_collisions(creatures: DataFrame) -> DataFrame:
    """Find names the index would wrongly merge: those shared by several pages, or by a creature and a spell."""
    named = creatures.filter("name != ''")
    link_stats = (
        named.select("name", "link")
        .distinct()
        .groupBy("name")
        .agg(count("*").alias("n_links"), F.min("link").alias("first_link"))
    )
    spell_counts = (
        creature_pairs(named)
        .distinct()
        .groupBy("creature")
        .count()
        .toDF("name", "n_spells")
    )
    spell_names = creatures.selectExpr(
        "explode(spells) AS name", "true AS is_spell"
    ).distinct()
    return (
        link_stats.join(spell_names, "name", "left")
        .filter("n_links > 1 OR is_spell")
        .join(spell_counts, "name", "left")
        .fillna({"is_spell": False, "n_spells": 0})
        .select("name", "n_links", "is_spell", "n_spells", "first_link")
    )


def build_bipartite_graph(index: DataFrame, order: str) -> tuple[DataFrame, DataFrame]:
    """Build the vertices and edges of an index, reading it only once.

    Each distinct spell-creature pair becomes an edge from ``src`` to ``dst``. Vertices have ``id``, ``kind``,
    ``color``, ``out_degree`` and ``in_degree``; spells with no creatures are retained. A name used as both a
    spell and a creature becomes one vertex with the kind of its last occurrence, with entries sorted by the
    ``order`` column and each spell preceding its creatures.
    """
    exploded = index.selectExpr(
        "spell AS src", "explode_outer(creatures) AS dst", f"{order} AS entry"
    )
    pairs = save(exploded.groupBy("src", "dst").agg(F.max("entry").alias("entry"))).rows
    endpoints = pairs.selectExpr(
        "entry", "dst", "posexplode(array(src, dst)) AS (side, id)"
    ).filter("id IS NOT NULL")
    vertex_stats = endpoints.groupBy("id").agg(
        expr("max(if(side = 0, entry, NULL)) AS as_spell"),
        expr("max(if(side = 1, entry, NULL)) AS as_creature"),
        expr("count_if(side = 0 AND dst IS NOT NULL) AS out_degree"),
        expr("count_if(side = 1) AS in_degree"),
    )
    kind = (
        "if(as_creature IS NULL OR as_spell > as_creature, 'spell', 'creature') AS kind"
    )
    spell_color, creature_color = (
        "struct({} AS r, {} AS g, {} AS b, {} AS a)".format(*COLORS[k])
        for k in ("spell", "creature")
    )
    color = f"if(kind = 'spell', {spell_color}, {creature_color}) AS color"
    return (
        vertex_stats.selectExpr("id", kind, color, "out_degree", "in_degree"),
        pairs.select("src", "dst").dropna(),
    )


def with_endpoint_kinds(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``src``, ``dst``, ``src_kind`` and ``dst_kind`` for each edge."""
    kinds = save(vertices.select("id", "kind"))
    return lookup_join(edges, kinds, "src", "dst").select(
        "src", "dst", "src_kind", "dst_kind"
    )
