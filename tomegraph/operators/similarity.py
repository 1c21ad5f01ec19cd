"""Exact set-similarity join for finding creatures with similar spell sets.

Uses the prefix, length and positional filters from Xiao, Wang, Lin and Yu, "Efficient similarity joins
for near duplicate detection" (2008). Side ``a`` of a candidate pair is always the larger set.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tomegraph.operators.ordering import number_rows
from tomegraph.operators.repertoires import Repertoires
from tomegraph.operators.skew import lookup_join, skew_join
from tomegraph.scratch import MaterializedTable, save

_MAX_LIST_SIZE = 20_000
_CREATURES_PER_SLICE = 1_000
_A_IS_LARGER = "(size_a > size_b OR size_a = size_b AND link_a < link_b)"


def similar_creatures(
    sets: Repertoires,
    min_shared: int = 5,
    min_jaccard: Fraction = Fraction(7, 10),
    longest_list: int = _MAX_LIST_SIZE,
) -> DataFrame:
    """Find creature pairs with at least ``min_shared`` common spells and ``min_jaccard`` Jaccard similarity.

    Matching sets must overlap in their prefixes (their rarest spells), so frequent spells seldom generate
    candidates. Sets larger than ``longest_list`` use the same filters but are never collected into arrays.
    """
    filters = _CandidateFilters(min_shared, min_jaccard, sets.pairing_partitions)
    if sets.largest <= longest_list:
        overlaps = _count_overlaps_from_lists(sets.holdings.rows, filters)
    else:
        tokens = save(
            skew_join(sets.holdings.rows, sets.sizes, "link").select(
                "link", "size", "token"
            )
        ).rows
        small_set_overlaps = _count_overlaps_from_lists(
            tokens.filter(f"size <= {longest_list}"), filters
        )
        overlaps = small_set_overlaps.unionByName(
            _count_overlaps_from_rows(tokens, filters, longest_list)
        )
    pairs = overlaps.selectExpr(
        "least(link_a, link_b) AS link_a",
        "greatest(link_a, link_b) AS link_b",
        "bigint(n_shared) AS n_shared",
        "size_a + size_b - n_shared AS n_either",
    )
    similar = pairs.filter(
        f"n_shared >= greatest({min_shared}, {_ceil_product_sql(min_jaccard, 'n_either')})"
    )
    return similar.selectExpr("*", "n_shared / n_either AS jaccard")


def _ceil_product_sql(factor: Fraction, value: str) -> str:
    """Return SQL for ``ceil(factor * value)``, using integer arithmetic to avoid floating-point error."""
    return f"(({factor.numerator} * ({value}) + {factor.denominator - 1}) DIV {factor.denominator})"


@dataclass(frozen=True)
class _CandidateFilters:
    """Exact bounds that prune most candidate pairs before their overlap is computed."""

    min_shared: int
    min_jaccard: Fraction
    partitions: int

    def prefix_length(self, overlap_ratio: Fraction) -> str:
        """Return SQL for the length of the prefix that must contain a shared token, given the set's ``size``."""
        return f"(size - greatest({self.min_shared}, {_ceil_product_sql(overlap_ratio, 'size')}) + 1)"

    def couples(self, larger: DataFrame, smaller: DataFrame) -> MaterializedTable:
        """Return distinct candidate pairs and their set sizes. Both inputs need ``token`` and its index, ``place``."""

        def select_prefixes(
            tokens: DataFrame, side: str, overlap_ratio: Fraction
        ) -> DataFrame:
            aliases = (f"{name} AS {name}_{side}" for name in ("link", "size", "place"))
            return tokens.filter(
                f"place < {self.prefix_length(overlap_ratio)}"
            ).selectExpr(*aliases, "token")

        min_ratio = self.min_jaccard / (1 + self.min_jaccard)
        probes = select_prefixes(larger, "a", self.min_jaccard).repartition(
            self.partitions, "link_a", "token"
        )
        indexed = select_prefixes(smaller, "b", 2 * min_ratio)
        prefix_matches = skew_join(
            probes, indexed, "token", rows_per_slice=_CREATURES_PER_SLICE
        )
        position_filter = f"least(size_a - place_a, size_b - place_b) >= {_ceil_product_sql(min_ratio, 'size_a + size_b')}"
        candidates = prefix_matches.filter(f"{_A_IS_LARGER} AND {position_filter}")
        return save(
            candidates.select("link_a", "link_b", "size_a", "size_b").distinct()
        )


def _count_overlaps_from_lists(
    tokens: DataFrame, filters: _CandidateFilters
) -> DataFrame:
    """Return candidate pairs with their set sizes and ``n_shared``, computed by array intersection."""
    aggregations = expr("sort_array(collect_list(token)) AS tokens"), expr(
        "count(*) AS size"
    )
    token_lists = save(
        tokens.groupBy("link")
        .agg(*aggregations)
        .filter(f"size >= {filters.min_shared}")
    )
    prefix = f"slice(tokens, 1, int({filters.prefix_length(filters.min_jaccard)}))"
    prefix_tokens = token_lists.rows.selectExpr(
        "link", "size", f"posexplode({prefix}) AS (place, token)"
    )
    # Join the arrays after deduplicating pairs, so they are shuffled once per pair rather than per matching token.
    pairs = filters.couples(prefix_tokens, prefix_tokens).rows
    n_shared = "explode(array(size(array_intersect(link_a_tokens, link_b_tokens)))) AS n_shared"
    return lookup_join(pairs, token_lists, "link_a", "link_b").selectExpr(
        *pairs.columns, n_shared
    )


def _count_overlaps_from_rows(
    tokens: DataFrame, filters: _CandidateFilters, longest_list: int
) -> DataFrame:
    """Count overlaps with row-level joins for pairs whose larger set exceeds ``longest_list``.

    The length filter implies that the other set is also large. Token positions come from a range-partitioned
    sort, which distributes even a single set across all tasks.
    """
    large_sets = tokens.filter(f"size > {int(filters.min_jaccard * longest_list)}")
    numbered = number_rows(large_sets.orderBy("link", "token")).rows
    offsets = numbered.groupBy("link").agg(F.min("position").alias("start"))
    token_positions = skew_join(numbered, offsets, "link").withColumn(
        "place", expr("position - start")
    )
    pairs = filters.couples(
        token_positions.filter(f"size > {longest_list}"), token_positions
    )
    probes = skew_join(
        large_sets.selectExpr("link AS link_a", "token"), pairs, "link_a"
    )
    shared = probes.join(
        large_sets.selectExpr("link AS link_b", "token").hint("merge"),
        ["link_b", "token"],
    )
    return shared.groupBy(pairs.rows.columns).agg(count("*").alias("n_shared"))
