"""Jobs that publish, convert and maintain the spell-to-creatures index."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tomegraph.functions.json_values import parse_json_objects
from tomegraph.jobs.outcome import JobResult, finish_job
from tomegraph.operators import index as inverted
from tomegraph.operators.grouping import collect_sorted_lists, newest
from tomegraph.scratch import save
from tomegraph.sources import index_files
from tomegraph.sources.filesystem import require_absent
from tomegraph.sources.json_files import is_parquet, write_json_arrays
from tomegraph.sources.stored_table import StoredTable


def build_index(
    spark: SparkSession,
    creatures: str,
    output: str,
    single_file: bool = False,
    page_size: int = 0,
    layout: str | None = None,
) -> JobResult:
    """Build an inverted index from creature records and write it as JSON Lines to a new directory.

    If ``page_size`` is set, each line is a numbered page of at most that many names, so there is no limit on
    the number of creatures per spell. All index readers accept multiple lines per spell.
    """
    require_absent(spark, output)
    records = index_files.scan_creatures(spark, creatures, layout)
    index_files.write_index(
        inverted.build_inverted_index(records, page_size), output, single_file
    )
    index_df = index_files.read_index(spark, output, is_paged=page_size > 0)
    result_df = index_df.selectExpr("*", "bigint(size(creatures)) AS n_creatures")
    return finish_job(
        "build_index", result_df, n_records=records.count(), output=output
    )


def convert_index_to_arrays(
    spark: SparkSession, index: str, output: str, layout: str | None = None
) -> JobResult:
    """Convert JSON Lines to JSON array files in a new directory, preserving all objects and their order."""
    lines = index_files.scan_index_lines(spark, index, layout)
    # Text files are already ordered, so they need no sort, only the position of each input split.
    is_table = layout is None and is_parquet(spark, index)
    ordered = (
        lines.orderBy("line_id").drop("line_id")
        if is_table
        else lines.withColumnRenamed("line_id", "position")
    )
    parsed = parse_json_objects(ordered, "line", {}).withColumn(
        "text", when(col("is_object"), col("line"))
    )
    n_records = write_json_arrays(parsed, output)
    output_df = index_files.parse_index_lines(
        index_files.scan_index_lines(spark, output, "array")
    )
    elements = output_df.selectExpr("line_id AS position", "spell", "creatures")
    return finish_job(
        "convert_index_to_arrays",
        elements,
        n_records=n_records,
        n_unreadable=lines.count() - n_records,
    )


def merge_index(
    spark: SparkSession,
    index: str,
    creatures: str,
    output: str,
    quarantine: str,
    page_size: int = 0,
) -> JobResult:
    """Merge an index with new creature records into a new directory, quarantining invalid lines."""
    require_absent(spark, output)
    parsed = index_files.parse_index_lines(index_files.scan_index_lines(spark, index))
    lines = save(
        parsed.selectExpr(
            "line_id", "if(spell IS NULL, line, NULL) AS line", "spell", "creatures"
        ),
        n_quarantined=expr("count_if(spell IS NULL)"),
    )
    line_quarantine_table(spark, quarantine).replace(
        lines.rows.filter("spell IS NULL").select("line_id", "line")
    )
    incoming = inverted.creature_pairs(index_files.scan_creatures(spark, creatures))
    merged = save(
        inverted.merge_pairs(inverted.index_pairs(lines.rows), incoming, page_size),
        n_added=F.sum("n_added"),
    )
    lines.discard()
    index_files.write_index(merged.rows, output)
    return finish_job(
        "merge_index", merged.rows, **lines.totals, **merged.totals, output=output
    )


def line_quarantine_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the quarantine table for rejected input lines."""
    return StoredTable(spark, path, "line_id bigint, line string")


def index_pairs_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table maintained by ``refresh_index``: spell-creature pairs with their supporting link counts."""

    def sum_link_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("spell", "creature")
            .agg(F.sum("n_links").alias("n_links"))
            .filter("n_links != 0")
        )

    return StoredTable(
        spark,
        f"{path}/pairs",
        "spell string, creature string, n_links bigint",
        sum_link_counts,
    )


def refresh_index(records: DataFrame, index: str, page_size: int = 0) -> JobResult:
    """Update a stored index from the latest record per link, returning its creature lists and change counts.

    Each updated record is stored with the record it replaces. The index applies a delta of +1 for each
    new pair and -1 for each old pair, and drops pairs whose count reaches 0. If a run is interrupted between
    the two writes, the next run applies the pending batch first.
    """
    spark = records.sparkSession
    pairs = index_pairs_table(spark, index)
    record_type = "struct<name:string,spells:array<string>>"
    latest = StoredTable(
        spark,
        f"{index}/records",
        f"link string, version struct<scraped_at:timestamp_ntz,record_id:bigint>, "
        f"record {record_type}, replaced {record_type}, batch_id bigint",
        partial(newest, keys=["link"], order=["version"]),
    )
    _apply_last_batch(latest, pairs)
    old_pairs = pairs.read()

    incoming = records.selectExpr(
        "link",
        "struct(scraped_at, record_id) AS version",
        "struct(name, spells) AS record",
    )
    existing = latest.read().selectExpr(
        "link", "version AS stored_version", "record AS replaced"
    )
    updates = (
        latest.merge(incoming)
        .join(existing, "link", "left")
        .filter("(version <= stored_version) IS NOT TRUE")
    )
    batch_id = latest.next_batch_id()
    latest.upsert(
        updates.selectExpr(
            "link", "version", "record", "replaced", f"{batch_id}L AS batch_id"
        ),
        batch_id,
    )
    _apply_last_batch(latest, pairs)

    diff = inverted.compare_pairs(old_pairs, pairs.read()).withColumn(
        "creature", expr("if(is_new, creature, NULL)")
    )
    counts = expr("count_if(NOT is_old) AS n_added"), expr(
        "count_if(NOT is_new) AS n_removed"
    )
    result_df = collect_sorted_lists(
        diff, ["spell"], "creature", "creatures", "_count", *counts, page_size=page_size
    )
    return finish_job("refresh_index", result_df.drop("_count"), batch_id=batch_id)


def _apply_last_batch(latest: StoredTable, pairs: StoredTable) -> None:
    batch_id = latest.last_batch_id()
    if batch_id != pairs.last_batch_id():
        batch = latest.read(f"batch_id = {batch_id}")
        changes = batch.selectExpr(
            "stack(2, record, 1L, replaced, -1L) AS (side, n_links)"
        )
        deltas = changes.selectExpr(
            "side.name", "array_distinct(side.spells) AS spells", "n_links"
        )
        pairs.upsert(inverted.creature_pairs(deltas, "n_links"), batch_id)
