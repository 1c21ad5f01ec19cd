"""Jobs that run both the spell and creature extractors."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count_if

from tomegraph.jobs.bestiary import export_creatures
from tomegraph.jobs.collection import load_collection
from tomegraph.jobs.corpus import ingest_saved_site, scan_pages
from tomegraph.jobs.outcome import JobResult, finish_job
from tomegraph.operators import sites
from tomegraph.scratch import new_scratch_path, save
from tomegraph.session import SMALL_BATCHES, temporary_settings
from tomegraph.site_rules import DEFAULT_RULES, SiteRules
from tomegraph.sources import filesystem
from tomegraph.sources.json_files import read_written_json, write_json_lines


def extract_saved_sites(
    spark: SparkSession,
    spell_site: str,
    bestiary_site: str,
    collection: str,
    creatures: str,
    spell_base_url: str | None = None,
    bestiary_base_url: str | None = None,
    rules: SiteRules = DEFAULT_RULES,
) -> JobResult:
    """Parse two directories of HTML files into the stored spell collection and a new directory of creature records.

    A directory without a manifest requires a base URL; see ``scan_saved_site``. Returns all written records.
    """
    filesystem.require_absent(spark, creatures)
    pages_path = new_scratch_path(spark, "pages")
    ingest_saved_site(spark, spell_site, f"{pages_path}/spells", spell_base_url)
    ingest_saved_site(spark, bestiary_site, f"{pages_path}/bestiary", bestiary_base_url)
    spell_result = load_collection(
        spark, f"{pages_path}/spells", collection, rules=rules
    )
    creature_result = export_creatures(
        spark, f"{pages_path}/bestiary", creatures, rules
    )
    filesystem.remove_owned_folder(spark, pages_path)
    records = sites.site_records(spell_result.rows, creature_result.rows)
    return finish_job(
        "extract_saved_sites", records, **spell_result.report, **creature_result.report
    )


def try_site_rules(
    spark: SparkSession,
    spell_pages: str,
    bestiary_pages: str,
    rules: SiteRules,
    stock: SiteRules = DEFAULT_RULES,
) -> JobResult:
    """Diff the spell and creature records from ``rules`` against the ``stock`` baseline, without publishing."""
    metrics = {
        f"n_{change}": count_if(col("change") == change)
        for change in ("gained", "lost", "changed", "same")
    }
    with temporary_settings(spark, SMALL_BATCHES):
        pages = scan_pages(spark, spell_pages), scan_pages(spark, bestiary_pages)
        diff = save(sites.compare_rules(*pages, rules, stock), **metrics)
    return finish_job("try_site_rules", diff.rows, **diff.totals)


def export_compendium(
    spark: SparkSession,
    spell_pages: str,
    bestiary_pages: str,
    output: str,
    rules: SiteRules = DEFAULT_RULES,
    page_size: int = 0,
) -> JobResult:
    """Write each spell in the collection, with the creatures that link to it, as JSON Lines to a new directory.

    If ``page_size`` is set, each spell's casters are paginated, with one document per numbered page.
    """
    filesystem.require_absent(spark, output)
    entries = sites.compendium(
        scan_pages(spark, spell_pages),
        scan_pages(spark, bestiary_pages),
        rules,
        page_size,
    )
    write_json_lines(entries, output)
    return finish_job(
        "export_compendium",
        read_written_json(spark, output, entries.schema, "lines"),
        output=output,
    )
