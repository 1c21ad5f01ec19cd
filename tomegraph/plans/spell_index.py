"""Queries that build, convert and compare the spell-to-creatures index."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tomegraph.jobs.index import (
    build_index,
    convert_index_to_arrays,
    merge_index,
    refresh_index,
)
from tomegraph.operators import index
from tomegraph.plans import inputs
from tomegraph.scratch import new_scratch_path
from tomegraph.sources.index_files import scan_creatures
from tomegraph.sources.json_files import (
    to_json_strings,
    write_json_arrays,
    write_json_lines,
)
from tomegraph.sources.tables import table_path


def spell_creature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the creatures that can cast each spell and publish the result as JSON Lines."""
    return build_index(
        spark, table_path(data_dir, "creatures"), new_scratch_path(spark, "index")
    ).rows


def spell_creature_index_pages(
    spark: SparkSession, data_dir: str, page_size: int = 1_000
) -> DataFrame:
    """Build the index in ordered pages of bounded size, for creature lists too large for one row."""
    return index.build_inverted_index(
        inputs.creatures(spark, data_dir), page_size
    ).drop("n_creatures")


def spell_creature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions and distinct pages for each spell-creature pair."""
    return index.pair_counts(inputs.creatures(spark, data_dir))


def top_spells_by_casters(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` spells by number of creatures that can cast them."""
    return index.top_spells(inputs.creatures(spark, data_dir), n)


def approx_caster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct caster count per spell without collecting creature lists."""
    return index.estimate_casters(inputs.creatures(spark, data_dir))


def creature_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple creature pages, or by a creature and a spell."""
    return index.find_name_collisions(inputs.creatures(spark, data_dir))


def creature_spellbooks(
    spark: SparkSession, data_dir: str, page_size: int = 0
) -> DataFrame:
    """Invert the published index into a list of spells per creature."""
    return index.build_spellbooks(inputs.published_index(spark, data_dir), page_size)


def spell_index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current creature records with the published index for each spell."""
    published_pairs = index.index_pairs(inputs.published_index(spark, data_dir))
    return index.index_drift(
        published_pairs, index.creature_pairs(inputs.creatures(spark, data_dir))
    )


def spell_index_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the creature records into the published index and publish the result."""
    index_path = table_path(data_dir, "index_lines")
    creatures_path = table_path(data_dir, "creatures")
    return merge_index(
        spark,
        index_path,
        creatures_path,
        new_scratch_path(spark, "index"),
        new_scratch_path(spark, "quarantine"),
    ).rows


def spell_index_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = inputs.REFRESH_CUTOFF
) -> DataFrame:
    """Index the records before ``cutoff``, refresh with the rest, and report additions and removals."""
    initial, incremental = inputs.split_at_cutoff(
        inputs.creatures(spark, data_dir), "scraped_at", cutoff
    )
    index_path = new_scratch_path(spark, "index")
    refresh_index(initial, index_path)
    return refresh_index(incremental, index_path).rows


def index_lines_to_json_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the published index to JSON array files and read them back in order."""
    return convert_index_to_arrays(
        spark, table_path(data_dir, "index_lines"), new_scratch_path(spark, "arrays")
    ).rows


def creature_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the creature records through each of the three JSON layouts that the jobs exchange."""
    records = inputs.creatures(spark, data_dir).select("name", "spells", "link")
    paths = {
        layout: new_scratch_path(spark, layout)
        for layout in ("lines", "array", "multiline_array")
    }
    write_json_lines(records, paths["lines"])
    write_json_arrays(to_json_strings(records), paths["array"], one_line=True)
    write_json_arrays(to_json_strings(records), paths["multiline_array"])
    layout_dfs = (
        scan_creatures(spark, paths[layout]).select(lit(layout).alias("layout"), "*")
        for layout in paths
    )
    return reduce(DataFrame.union, layout_dfs)
