"""Record linkage between spell names on creature pages and titles in the spell collection.

Names come from URL slugs and titles from headings, so they are joined on a normalized ``match_key``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tomegraph.functions.columns import coalesce_array
from tomegraph.functions.text import match_key
from tomegraph.operators.grouping import collect_sorted_lists, newest
from tomegraph.operators.index import creature_pairs
from tomegraph.operators.skew import skew_join
from tomegraph.scratch import save


def find_casters(
    spells: DataFrame, creatures: DataFrame, page_size: int = 0
) -> DataFrame:
    """List and count the ``creatures`` that cast each distinct spell ``title``, optionally paginated."""
    titles = save(
        spells.select("title")
        .dropna()
        .distinct()
        .withColumn("match_key", match_key("title"))
    ).rows
    title_keys = titles.filter("match_key != ''").select("match_key").distinct()
    pairs = creature_pairs(creatures).select(
        match_key("spell").alias("match_key"), "creature"
    )
    matched = skew_join(pairs.distinct(), title_keys, "match_key", "left_semi")
    casters = collect_sorted_lists(
        matched,
        ["match_key"],
        "creature",
        "creatures",
        "n_creatures",
        page_size=page_size,
    )
    joined = skew_join(titles, casters, "match_key", "left").withColumn(
        "creatures", coalesce_array("creatures")
    )
    return joined.drop("match_key").fillna(
        {"n_creatures": 0} | ({"page": 0, "n_pages": 1} if page_size else {})
    )


def find_unresolved_references(creatures: DataFrame, spells: DataFrame) -> DataFrame:
    """Return spell names that match no title, with their caster count and first caster in sort order."""
    references = (
        creature_pairs(creatures)
        .distinct()
        .groupBy("spell")
        .agg(count("*").alias("n_creatures"), F.min("creature").alias("first_creature"))
    )
    title_keys = _with_title_match_key(spells).select("match_key").distinct()
    unresolved = skew_join(
        references.withColumn("match_key", match_key("spell")),
        title_keys,
        "match_key",
        "left_anti",
    )
    return unresolved.select("spell", "match_key", "n_creatures", "first_creature")


def repair_references(creatures: DataFrame, spells: DataFrame) -> DataFrame:
    """Fuzzy-match unresolved spell names to titles whose match key is at edit distance 1.

    Each matched name gets the first such title in sort order and the number of candidate keys.
    """
    titles = save(
        _with_title_match_key(spells)
        .groupBy("match_key")
        .agg(expr("min(struct(title, doc_id)) AS best"))
    )
    names = (
        creature_pairs(creatures)
        .select("spell")
        .distinct()
        .withColumn("match_key", match_key("spell"))
    )
    unresolved = save(skew_join(names, titles, "match_key", "left_anti")).rows.filter(
        "match_key != ''"
    )
    fuzzy_matches = keys_one_edit_apart(
        unresolved.select("match_key").distinct(), titles.rows.select("match_key")
    )
    candidates = skew_join(
        save(fuzzy_matches).rows, titles.renamed("candidate", "best"), "candidate"
    )
    repairs = candidates.groupBy("match_key").agg(
        F.min("best").alias("best"), count("*").alias("n_candidates")
    )
    return skew_join(unresolved, repairs, "match_key").select(
        "spell", "best.title", "best.doc_id", "n_candidates"
    )


def keys_one_edit_apart(keys: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return all (``match_key``, ``candidate``) pairs at edit distance 1 from two sets of distinct keys.

    Such keys become equal when a wildcard replaces one character in the longer key and is substituted or
    inserted at the same position in the other. These wildcard variants are the join key. Each variant has at
    most one key per character the wildcard could represent, so no pair is missed and bucket sizes are bounded.
    """
    splits = _filter_by_prefix_or_suffix(keys, candidates).selectExpr(
        "*", "explode(sequence(0, length(match_key))) AS cut"
    )
    hashes = (
        f"xxhash64(cut, left(match_key, cut), substring(match_key, cut + {offset}))"
        for offset in (1, 2)
    )
    variants = splits.selectExpr(
        "match_key", "is_candidate", f"explode(array({', '.join(hashes)})) AS form"
    )
    candidate_variants = variants.filter("is_candidate").selectExpr(
        "match_key AS candidate", "form"
    )
    pairs = variants.filter("NOT is_candidate").join(
        candidate_variants.hint("merge"), "form"
    )
    return (
        pairs.filter("levenshtein(match_key, candidate, 1) = 1")
        .select("match_key", "candidate")
        .distinct()
    )


def school_profiles(creatures: DataFrame, spells: DataFrame) -> DataFrame:
    """Compute the count and share of matched spells per creature ``link`` and ``school``.

    If a title appears in several documents, its school comes from the latest one.
    """
    versions = _with_title_match_key(spells).selectExpr(
        "match_key", "school.value AS school", "stored_at", "doc_id"
    )
    schools = newest(
        versions.filter("school != ''"), ["match_key"], ["stored_at", "doc_id"]
    )
    references = creatures.selectExpr("link", "explode(spells) AS spell")
    keys = references.select("link", match_key("spell").alias("match_key")).distinct()
    counts = (
        skew_join(keys, schools.select("match_key", "school"), "match_key")
        .groupBy("link", "school")
        .count()
    )
    share = col("count") / F.sum("count").over(Window.partitionBy("link"))
    return counts.select(
        "link", "school", col("count").alias("n_spells"), share.alias("share")
    )


def _filter_by_prefix_or_suffix(keys: DataFrame, candidates: DataFrame) -> DataFrame:
    """Prune both inputs to the keys that could match, returning ``match_key`` and ``is_candidate``.

    A single edit preserves the first or second half of a candidate and changes its length by at most one.
    """
    all_keys = keys.selectExpr(
        "match_key", "false AS is_candidate", "explode(array(-1, 0, 1)) AS longer_by"
    ).union(candidates.selectExpr("match_key", "true", "0"))
    blocking_keys = all_keys.selectExpr(
        "*", "length(match_key) + longer_by AS n"
    ).selectExpr(
        "match_key",
        "is_candidate",
        """explode(array(
               xxhash64(n, 0, left(match_key, int(n DIV 2))), xxhash64(n, 1, right(match_key, int(n - n DIV 2)))
           )) AS half""",
    )
    blocks = blocking_keys.groupBy("half").agg(
        expr("min(is_candidate) != max(is_candidate) AS is_shared")
    )
    filtered = skew_join(blocking_keys, blocks.filter("is_shared"), "half", "left_semi")
    return save(filtered.select("match_key", "is_candidate").distinct()).rows


def _with_title_match_key(spells: DataFrame) -> DataFrame:
    return spells.withColumn("match_key", match_key("title")).filter("match_key != ''")
