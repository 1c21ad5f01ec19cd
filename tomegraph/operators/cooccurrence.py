"""Spell co-occurrence: exact support counts for frequent pairs and triples."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    size,
)

from tomegraph.operators.repertoires import Repertoires
from tomegraph.operators.skew import lookup_join, skew_join
from tomegraph.scratch import MaterializedTable, save

_TILE_SIDE = 512
_MASK_BITS = 62


def frequent_pairs(
    repertoires: Repertoires, min_support: int, tile_side: int = _TILE_SIDE
) -> MaterializedTable:
    """Return token pairs ``a`` < ``b`` shared by at least ``min_support`` creatures, with their count ``n_both``.

    Infrequent spells are filtered out first. Pairs are generated in tiles of about ``tile_side`` squared and
    pre-aggregated before the shuffle, which limits a task's work for one creature to one tile. Identical
    tiles are processed once, and each pair is generated in one order only.
    """
    holdings = repertoires.holdings.rows.filter(f"n_holders >= {min_support}")
    partitions = repertoires.pairing_partitions
    if repertoires.largest <= tile_side:
        items = holdings.selectExpr(
            "link", "1 AS n_chunks", "1 AS weight", "token", "0L AS mask"
        )
        candidates = _pairs_within_chunks(
            _split_into_chunks(items, partitions), partitions
        )
    else:
        chunks = save(
            _split_into_chunks(
                _mask_largest_repertoires(
                    holdings, repertoires.sizes.rows, min_support, tile_side
                ),
                partitions,
            )
        ).rows
        candidates = _pairs_within_chunks(chunks, partitions).union(
            _pairs_across_chunks(chunks, partitions)
        )
    pairs = candidates.selectExpr("weight", "x", "explode(partners) AS y").selectExpr(
        "least(x.token, y.token) AS a",
        "greatest(x.token, y.token) AS b",
        "weight",
        "bit_count(x.mask & y.mask) AS n_masked",
    )
    counts = pairs.groupBy("a", "b").agg(expr("sum(weight) + max(n_masked) AS n_both"))
    return save(counts.filter(f"n_both >= {min_support}"))


def spell_cooccurrence(repertoires: Repertoires, min_support: int = 3) -> DataFrame:
    """Return spell pairs shared by at least ``min_support`` creatures, with their counts and Jaccard similarity."""
    pairs = lookup_join(
        frequent_pairs(repertoires, min_support).rows, repertoires.spells, "a", "b"
    ).selectExpr(
        "least(a_spell, b_spell) AS spell_a",
        "greatest(a_spell, b_spell) AS spell_b",
        "n_both",
        "if(a_spell < b_spell, a_n_holders, b_n_holders) AS n_a",
        "if(a_spell < b_spell, b_n_holders, a_n_holders) AS n_b",
    )
    return pairs.selectExpr("*", "n_both / (n_a + n_b - n_both) AS jaccard")


def association_rules(
    repertoires: Repertoires,
    min_count: int = 5,
    min_share: Fraction = Fraction(1, 500),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return association rules with one or two antecedent spells, with their support, confidence and lift.

    Itemsets are built level by level up to size three, which avoids enumerating every subset of a large
    repertoire shared by several creatures, as FP-growth would.
    """
    n_creatures = repertoires.sizes.n_rows
    min_support = max(min_count, math.ceil(n_creatures * min_share))
    pairs = frequent_pairs(repertoires, min_support)
    triples = _frequent_triples(repertoires, pairs, min_support)

    # Generate one rule per item in each itemset, with that item as consequent c and antecedent a, b (a = b for pairs).
    pair_rules = pairs.rows.selectExpr(
        "stack(2, a, a, b, b, b, a) AS (a, b, c)", "n_both AS n_creatures"
    )
    triple_rules = triples.rows.selectExpr(
        "stack(3, a, b, c, a, c, b, b, c, a) AS (a, b, c)", "n_creatures"
    )
    candidates = skew_join(
        pair_rules.unionByName(triple_rules), pairs, ["a", "b"], "left"
    )
    rules = lookup_join(candidates, repertoires.spells, "a", "b", "c").selectExpr(
        "sort_array(array_distinct(array(a_spell, b_spell))) AS antecedent",
        "c_spell AS consequent",
        "n_creatures",
        "n_creatures / nvl(n_both, a_n_holders) AS confidence",
        f"n_creatures / nvl(n_both, a_n_holders) * {n_creatures} / c_n_holders AS lift",
    )
    return rules.filter(col("confidence") >= min_confidence)


def _mask_largest_repertoires(
    holdings: DataFrame, sizes: DataFrame, min_support: int, tile_side: int
) -> DataFrame:
    """Encode the largest repertoires as bitmasks to avoid enumerating their pairs while keeping counts exact.

    Each spell's ``mask`` records which of these repertoires contain it, so their contribution to a pair's count
    is the popcount of the two masks ANDed. Spells that could form a frequent pair from masked repertoires alone
    are still emitted as candidates, with ``weight`` 0. Large repertoires beyond the mask width are fully tiled.
    """
    oversized = sizes.filter(f"size > {tile_side}")
    largest_links = [
        row.link for row in oversized.orderBy(desc("size"), "link").take(_MASK_BITS)
    ]
    metadata = oversized.select(
        "link",
        expr(f"int(ceil(size / {tile_side})) AS n_chunks"),
        array_position(lit(largest_links), col("link")).cast("int").alias("bit"),
    )
    annotated = save(
        skew_join(holdings, metadata, "link", "left").fillna({"n_chunks": 1, "bit": 0})
    ).rows
    masks = (
        annotated.filter("bit > 0")
        .groupBy("token")
        .agg(expr("bit_or(shiftleft(1L, bit)) AS mask"))
    )
    return (
        skew_join(annotated, masks, "token", "left")
        .filter(f"bit = 0 OR bit_count(shiftright(mask, bit)) >= {min_support}")
        .selectExpr(
            "link",
            "n_chunks",
            "int(bit = 0) AS weight",
            "token",
            "nvl(mask, 0L) AS mask",
        )
    )


def _split_into_chunks(items: DataFrame, partitions: int) -> DataFrame:
    """Hash-partition each creature's ``items`` into ``n_chunks`` chunks, one row per non-empty chunk."""
    chunked = items.selectExpr("*", "pmod(hash(token), n_chunks) AS chunk").repartition(
        partitions, "link", "chunk"
    )
    items_agg = expr("sort_array(collect_list(struct(token, mask))) AS items")
    return chunked.groupBy("link", "chunk", "n_chunks", "weight").agg(items_agg)


def _pairs_within_chunks(chunks: DataFrame, partitions: int) -> DataFrame:
    """Return each item ``x`` with the subsequent items in its chunk as ``partners``."""
    items = _sum_weights_by_key(chunks, partitions, "items").selectExpr(
        "*", "posexplode(items) AS (place, x)"
    )
    return items.selectExpr(
        "weight", "x", "slice(items, place + 2, size(items)) AS partners"
    )


def _pairs_across_chunks(chunks: DataFrame, partitions: int) -> DataFrame:
    """Return ``x`` and ``partners`` for every pair of a creature's chunks, using a separate join key per tile."""
    replicated = chunks.filter("n_chunks > 1").selectExpr(
        "*", "explode(sequence(0, n_chunks - 1)) AS other"
    )
    left = replicated.filter("chunk < other").selectExpr(
        "link", "chunk AS i", "other AS j", "weight", "items"
    )
    right = replicated.filter("other < chunk").selectExpr(
        "link", "other AS i", "chunk AS j", "items AS partners"
    )
    tiles = left.join(right.hint("merge"), ["link", "i", "j"])
    return _sum_weights_by_key(tiles, partitions, "items", "partners").selectExpr(
        "weight", "explode(items) AS x", "partners"
    )


def _sum_weights_by_key(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """Sum ``weight`` by ``keys`` and repartition the result evenly across tasks."""
    return (
        df.groupBy(*keys)
        .agg(F.sum("weight").alias("weight"))
        .repartition(partitions, *keys, "weight")
    )


def _frequent_triples(
    repertoires: Repertoires, pairs: MaterializedTable, min_support: int
) -> MaterializedTable:
    """Return frequent token triples ``a`` < ``b`` < ``c`` with their support ``n_creatures``.

    A candidate is generated only if all three of its pairs are frequent. The lists contain only frequent
    spells, of which there are at most (holdings / ``min_support``). Before each prefix extension, identical
    suffixes are merged and repartitioned, so no single task expands an entire list.
    """
    partners = save(pairs.rows.groupBy("a").agg(collect_list("b").alias("partners")))
    frequent_holdings = repertoires.holdings.rows.filter(f"n_holders >= {min_support}")
    token_lists = frequent_holdings.groupBy("link").agg(
        expr("sort_array(collect_list(token)) AS rest")
    )
    df = token_lists.withColumn("weight", lit(1))
    prefix_cols = []
    for token_col in ("a", "b"):
        df = _sum_weights_by_key(
            df.filter(size("rest") >= 3 - len(prefix_cols)),
            repertoires.pairing_partitions,
            *prefix_cols,
            "rest",
        )
        df = skew_join(
            df.withColumn(token_col, explode("rest")),
            partners.renamed(token_col, "partners"),
            token_col,
        )
        df = df.withColumn("rest", array_intersect("rest", "partners")).drop("partners")
        prefix_cols.append(token_col)
    counts = (
        df.withColumn("c", explode("rest"))
        .groupBy("a", "b", "c")
        .agg(F.sum("weight").alias("n_creatures"))
    )
    return save(counts.filter(f"n_creatures >= {min_support}"))
