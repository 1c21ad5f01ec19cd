"""Operators that combine data from spell sites and bestiaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    rtrim,
    struct,
    transform,
)

from tomegraph.functions import urls
from tomegraph.functions.columns import coalesce_array
from tomegraph.operators.bestiary import build_creatures
from tomegraph.operators.grouping import collect_sorted_lists
from tomegraph.operators.spells import build_spells
from tomegraph.site_rules import DEFAULT_RULES, SiteRules


def site_records(spells: DataFrame, creatures: DataFrame) -> DataFrame:
    """Union spell and creature records into one table with ``kind``, ``url``, ``name`` and kind-specific columns."""
    spell_rows = spells.withColumnRenamed("title", "name").select(
        lit("spell").alias("kind"), "*"
    )
    creature_rows = creatures.selectExpr(
        "'creature' AS kind", "link AS url", "name", "spells"
    )
    return spell_rows.unionByName(creature_rows, allowMissingColumns=True)


def compare_rules(
    spell_pages: DataFrame,
    bestiary_pages: DataFrame,
    trial: SiteRules,
    baseline: SiteRules,
) -> DataFrame:
    """Diff the records extracted by two rule sets, setting ``change`` to gained, lost, changed or same.

    ``name`` and ``entries`` (a spell's description or a creature's spells) come from the trial record if it exists.
    """

    def extract_records(rules: SiteRules, alias: str) -> DataFrame:
        records = site_records(
            build_spells(spell_pages, rules), build_creatures(bestiary_pages, rules)
        )
        return records.select(
            "kind", "url", struct(*records.drop("kind", "url").columns).alias(alias)
        )

    joined = extract_records(baseline, "stock").join(
        extract_records(trial, "trial"), ["kind", "url"], "full"
    )
    return joined.withColumn("shown", coalesce("trial", "stock")).selectExpr(
        "kind",
        "url",
        """CASE WHEN stock IS NULL THEN 'gained' WHEN trial IS NULL THEN 'lost'
                WHEN stock = trial THEN 'same' ELSE 'changed' END AS change""",
        "shown.name",
        "coalesce(shown.description, shown.spells) AS entries",
    )


def compendium(
    spell_pages: DataFrame,
    bestiary_pages: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
    page_size: int = 0,
) -> DataFrame:
    """Return each spell record with the ``casters`` (``name``, ``link``) whose pages link to it, and their count.

    A link matches if it resolves to the spell's URL, ignoring trailing slashes. Casters are sorted by link.
    If ``page_size`` is set, each spell has one row per page of casters.
    """
    creatures = build_creatures(bestiary_pages, rules, with_hrefs=True)
    targets = transform(
        "spell_hrefs",
        lambda href: _strip_trailing_slashes(urls.resolve(col("link"), href)),
    )
    caster = struct("link", "name").alias("caster")
    pairs = creatures.select(explode(array_distinct(targets)).alias("target"), caster)
    caster_lists = collect_sorted_lists(
        pairs, ["target"], "caster", "casters", "n_casters", page_size=page_size
    )

    spells = build_spells(spell_pages, rules).withColumn(
        "target", _strip_trailing_slashes(col("url"))
    )
    casters = coalesce_array(
        expr(
            "transform(casters, caster -> struct(caster.name AS name, caster.link AS link))"
        )
    )
    joined = (
        spells.join(caster_lists.hint("merge"), "target", "left")
        .withColumn("casters", casters)
        .drop("target")
    )
    return joined.fillna(
        {"n_casters": 0} | ({"page": 0, "n_pages": 1} if page_size else {})
    )


def _strip_trailing_slashes(url: Column) -> Column:
    return rtrim(url, lit("/"))
