"""Recommend spells to creatures using neighbourhood-based collaborative filtering."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from tomegraph.operators.grouping import top_per_group
from tomegraph.operators.ordering import number_rows
from tomegraph.operators.repertoires import Repertoires, distinct_creature_spells
from tomegraph.operators.skew import skew_join
from tomegraph.scratch import MaterializedTable, save
from tomegraph.session import partitions_for

# Scores are fixed-point integers in this unit, because a floating-point sum would depend on the partitioning.
_FIXED_POINT_UNIT = 1e-9

_MIN_SUPPORT = 2
_SMOOTHING_PSEUDOCOUNT = 5
_MAX_INFORMATIVE_SPELLS = 10
_RANGE_SIZE = 10_000


class HoldoutSplit(NamedTuple):
    """A leave-one-out split of creature-spell pairs, with each link encoded as an integer ID.

    ``visible`` holds the distinct ``creature`` and ``spell`` training pairs. ``creatures`` maps each ``creature``
    ID to its ``link`` and held-out ``hidden_spell``, and carries the total ``n_hidden``.
    """

    visible: DataFrame
    creatures: MaterializedTable


def hold_out_spells(creatures: DataFrame, min_spells: int = 4) -> HoldoutSplit:
    """Hold out one spell from each creature that has at least ``min_spells`` spells.

    The held-out spell's index, in sorted order, is the creature's maximum ``record_id`` modulo its spell count.
    Creatures get integer IDs so that training does not shuffle URLs. Rows are numbered by a global sort,
    because a window partitioned by creature would send all rows of a skewed key to one task.
    """
    numbered_pairs = number_rows(
        distinct_creature_spells(creatures).orderBy("link", "spell")
    ).rows
    row_ranges = numbered_pairs.groupBy("link").agg(
        F.min("position").alias("creature"), count("*").alias("size")
    )
    latest_records = creatures.groupBy("link").agg(
        F.max("record_id").alias("record_id")
    )
    holdout_expr = (
        f"if(size >= {min_spells}, creature + pmod(record_id, size), NULL) AS hidden_at"
    )
    creature_ids = save(
        row_ranges.join(latest_records, "link").selectExpr(
            "link", "creature", holdout_expr
        )
    )
    pairs_with_ids = skew_join(numbered_pairs, creature_ids, "link", "left")
    flagged_pairs = save(
        pairs_with_ids.selectExpr(
            "creature", "spell", "position <=> hidden_at AS is_hidden"
        )
    ).rows
    held_out = flagged_pairs.filter("is_hidden").selectExpr(
        "creature", "spell AS hidden_spell"
    )
    lookup = save(
        creature_ids.rows.drop("hidden_at").join(held_out, "creature", "left"),
        n_hidden=count("hidden_spell"),
    )
    return HoldoutSplit(flagged_pairs.filter("NOT is_hidden").drop("is_hidden"), lookup)


def suggest_spells(
    repertoires: Repertoires, n: int = 10, min_confidence: float = 0.1
) -> DataFrame:
    """Return ``link``, ``position`` and ``spell`` for the top ``n`` spells that each creature does not have.

    A creature's rarest shared spells are the most informative, and each assigns it to one neighbourhood.
    The model has a rule for every spell held by at least two members and a ``min_confidence`` fraction of a
    neighbourhood, counted over the members' full repertoires. A candidate's score is its confidence summed over
    the creature's neighbourhoods. Lists with too few candidates are backfilled with the most popular spells.
    A neighbourhood generates at most ``1 / min_confidence`` candidate rows per creature-spell pair of its
    members, so the cost is linear in the number of pairs, regardless of how many spells creatures share.
    """
    creature_spells = repertoires.holdings.rows.select("link", "token")
    shared_spells = repertoires.holdings.rows.filter(
        f"n_holders > {_MIN_SUPPORT}"
    ).select("link", "token")
    memberships = save(
        top_per_group(shared_spells, ["link"], ["token"], _MAX_INFORMATIVE_SPELLS).drop(
            "position"
        )
    )
    rules = _build_scored_rules(creature_spells, memberships, min_confidence)
    candidates = skew_join(memberships.rows, rules, "token").selectExpr(
        "link", "candidate AS token", "score"
    )
    rule_based = save(
        _top_tokens_excluding(
            candidates,
            creature_spells,
            n,
            rules.totals["n_votes"] + repertoires.holdings.n_rows,
        )
    ).rows
    suggestions = rule_based.unionByName(_fill_with_popular(repertoires, rule_based, n))
    return skew_join(suggestions, repertoires.spells, "token").select(
        "link", "position", "spell"
    )


def _build_scored_rules(
    creature_spells: DataFrame, memberships: MaterializedTable, min_confidence: float
) -> MaterializedTable:
    """Build association rules with the columns ``token``, ``candidate``, ``score`` and ``n_members``.

    The total ``n_votes`` is the number of candidate rows that the rules generate when joined to ``memberships``.
    """
    cooccurrences = skew_join(
        creature_spells.toDF("link", "candidate"), memberships, "link"
    ).filter("candidate != token")
    pair_counts = save(
        cooccurrences.groupBy("token", "candidate")
        .count()
        .filter(f"count >= {_MIN_SUPPORT}")
    ).rows
    member_counts = memberships.rows.groupBy("token").agg(count("*").alias("n_members"))
    confidence = f"count / (n_members + {_SMOOTHING_PSEUDOCOUNT})"
    rules = pair_counts.join(member_counts, "token").filter(
        f"{confidence} >= {min_confidence}D"
    )
    scored_rules = rules.selectExpr(
        "token",
        "candidate",
        f"bigint({confidence} / {_FIXED_POINT_UNIT}) AS score",
        "n_members",
    )
    return save(scored_rules, n_votes=expr("nvl(sum(n_members), 0)"))


def _fill_with_popular(
    repertoires: Repertoires, suggestions: DataFrame, n: int
) -> DataFrame:
    """Return rows of popular spells that pad each list in ``suggestions`` to ``n``, or until no spells remain."""
    suggestion_counts = suggestions.groupBy("link").agg(
        F.max("position").alias("n_found")
    )
    creature_stats = repertoires.sizes.rows.join(
        suggestion_counts, "link", "left"
    ).fillna({"n_found": 0})
    underfilled = save(
        creature_stats.filter(f"n_found < {n}"),
        n_ballots=expr(f"nvl(sum(2 * size + n_found + {n}), 0)"),
    )
    popularity_ranking = number_rows(
        repertoires.spells.rows.select("token").orderBy(desc("token"))
    ).rows
    # At least n of the (size + n) most popular spells are new to the creature. Split long ranges across tasks.
    ranges = underfilled.rows.selectExpr("link", f"size + {n - 1} AS last").selectExpr(
        "*", f"explode(sequence(0L, last, {_RANGE_SIZE})) AS first"
    )
    positions = ranges.repartition("link", "first").selectExpr(
        "link",
        f"explode(sequence(first, least(first + {_RANGE_SIZE - 1}, last))) AS position",
    )
    top_spells = popularity_ranking.select("position", "token").filter(
        f"position < {repertoires.largest + n}"
    )
    candidates = skew_join(positions, top_spells, "position").selectExpr(
        "link", "token", "0L AS score"
    )
    excluded = repertoires.holdings.rows.select("link", "token").union(
        suggestions.select("link", "token")
    )
    top_candidates = _top_tokens_excluding(
        candidates,
        skew_join(excluded, underfilled, "link"),
        n,
        underfilled.totals["n_ballots"],
    )
    backfill = top_candidates.join(underfilled.rows, "link").selectExpr(
        "link", "position + n_found AS position", "token"
    )
    return save(backfill.filter(f"position <= {n}")).rows


def _top_tokens_excluding(
    candidates: DataFrame, excluded: DataFrame, n: int, n_rows: int
) -> DataFrame:
    """Return each link's top ``n`` tokens by total ``score``, omitting ``excluded`` and breaking ties by popularity.

    A task generates far more candidate rows than it reads, and would spill if it aggregated them locally.
    Both DataFrames are therefore repartitioned first, based on their combined row count ``n_rows``.
    """
    combined = candidates.unionByName(
        excluded.selectExpr("link", "token", "NULL AS score")
    )
    repartitioned = combined.repartition(
        partitions_for(candidates.sparkSession, n_rows), "link", "token"
    )
    is_excluded = expr("any(score IS NULL) AS is_taken")
    totals = repartitioned.groupBy("link", "token").agg(
        F.sum("score").alias("score"), is_excluded
    )
    top_tokens = top_per_group(
        totals.filter("NOT is_taken"), ["link"], [desc("score"), desc("token")], n
    )
    return top_tokens.select("link", "position", "token")
