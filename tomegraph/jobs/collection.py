"""Jobs that build and maintain the spell collection."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tomegraph.jobs.corpus import scan_pages
from tomegraph.jobs.outcome import JobResult, finish_job
from tomegraph.operators import spells
from tomegraph.operators.grouping import newest
from tomegraph.scratch import save
from tomegraph.site_rules import DEFAULT_RULES, SiteRules
from tomegraph.sources.documents import (
    SPELL_FIELDS,
    SPELL_SCHEMA,
    parse_documents,
    parse_valid_documents,
    scan_documents,
    find_invalid_documents,
)
from tomegraph.sources.stored_table import StoredTable

_QUARANTINE_SCHEMA = "doc_id bigint, doc string"


def collection_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of listed spells. Refreshes soft-delete with a later ``revision`` flagged ``is_deleted``."""
    schema = f"url string, {SPELL_SCHEMA}, revision bigint, is_deleted boolean"
    return StoredTable(
        spark, path, schema, partial(newest, keys=["url"], order=["revision"])
    )


def site_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the state table of all parsed pages. Unlisted pages are kept, as they may be listed without a refetch."""
    schema = f"url string, fetched_at timestamp_ntz, fetch_id bigint, targets array<string>, {SPELL_SCHEMA}"
    return StoredTable(
        spark,
        path,
        schema,
        partial(newest, keys=["url"], order=["fetched_at", "fetch_id"]),
    )


def read_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored collection, excluding soft-deleted records."""
    return (
        collection_table(spark, path)
        .read()
        .filter("NOT is_deleted")
        .select("url", *SPELL_FIELDS)
    )


def load_collection(
    spark: SparkSession,
    pages: str,
    collection: str,
    state: str | None = None,
    rules: SiteRules = DEFAULT_RULES,
) -> JobResult:
    """Extract every listed spell page and overwrite the stored collection with the result.

    Pass a ``state`` directory to enable later incremental refreshes.
    """
    replace_collection(scan_pages(spark, pages), collection, state, rules)
    superseded = collection_table(spark, collection).superseded()
    return finish_job(
        "load_collection",
        read_collection(spark, collection),
        collection=collection,
        superseded=superseded,
    )


def replace_collection(
    pages: DataFrame,
    collection: str,
    state: str | None = None,
    rules: SiteRules = DEFAULT_RULES,
) -> None:
    """Overwrite the stored collection with the spells extracted from ``pages``, in a single commit."""
    table = collection_table(pages.sparkSession, collection)
    site_df = spells.extract_site(pages, rules)
    revision = table.next_batch_id()
    if state:
        state_table = site_table(pages.sparkSession, state)
        state_table.replace(site_df)
        site_df = state_table.read()
    table.replace(
        spells.filter_listed_records(site_df).selectExpr(
            "*", f"{revision}L AS revision", "false AS is_deleted"
        )
    )


def refresh_collection(
    fetches: DataFrame, collection: str, state: str, rules: SiteRules = DEFAULT_RULES
) -> JobResult:
    """Incrementally refresh a collection from new fetches. The result contains each record's ``change`` type.

    Only the new fetches are parsed and upserted into ``state``. The resulting inserts, updates and deletes are
    applied to the collection in a single commit, so the job is idempotent and an interrupted run loses no data.
    """
    spark = fetches.sparkSession
    table = collection_table(spark, collection)
    state_table = site_table(spark, state)
    if table.exists() and not state_table.exists():
        raise ValueError(
            f"{collection} was not loaded with the state folder {state}, and cannot be refreshed from it."
        )
    state_table.upsert(spells.extract_site(fetches, rules), state_table.next_batch_id())
    diff = save(
        spells.compare_records(
            read_collection(spark, collection),
            spells.filter_listed_records(state_table.read()),
        ),
        **{
            f"n_{change}": expr(f"count_if(change = '{change}')")
            for change in ("inserted", "updated", "deleted")
        },
    )
    revision = table.next_batch_id()
    changes_df = diff.rows.filter("change != 'unchanged'")
    metadata_exprs = f"{revision}L AS revision", "change = 'deleted' AS is_deleted"
    table.upsert(changes_df.selectExpr("url", "record.*", *metadata_exprs), revision)
    return finish_job(
        "refresh_collection",
        diff.rows.select("url", "change", "record.title"),
        **diff.totals,
    )


def typed_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of documents parsed into the spell schema."""
    return StoredTable(spark, path, f"doc_id bigint, {SPELL_SCHEMA}")


def documents_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of listed page records stored as JSON documents, each including its ``url``."""
    return StoredTable(spark, path, "doc string", format="text")


def load_typed_documents(
    spark: SparkSession,
    documents: str,
    table: str,
    quarantine: str,
    layout: str | None = None,
) -> JobResult:
    """Overwrite the typed table with the valid JSON documents and the quarantine table with the invalid ones."""
    docs = scan_documents(spark, documents, layout).select("doc_id", "doc")
    target_table = typed_table(spark, table)
    rejects_table = quarantine_table(spark, quarantine)
    # Rescanning the JSON is much cheaper than materialising a second copy of the typed rows.
    rejects_table.replace(find_invalid_documents(docs))
    target_table.replace(parse_valid_documents(docs))
    loaded_df = target_table.read()
    return finish_job(
        "load_typed_documents",
        loaded_df,
        n_loaded=loaded_df.count(),
        n_quarantined=rejects_table.read().count(),
    )


def quarantine_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the quarantine table for rejected documents."""
    return StoredTable(spark, path, _QUARANTINE_SCHEMA)


def titles_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table holding the latest document and version count for each title."""

    def merge_versions(df: DataFrame) -> DataFrame:
        latest = expr("max(struct(stored_at, doc_id, school, doc)) AS latest")
        merged_df = df.groupBy("title").agg(
            latest, F.sum("n_versions").alias("n_versions")
        )
        return merged_df.select("title", "latest.*", "n_versions")

    schema = "title string, stored_at timestamp_ntz, doc_id bigint, school string, doc string, n_versions bigint"
    return StoredTable(spark, path, schema, merge_versions)


def upsert_documents(
    docs: DataFrame, table: str, quarantine: str, batches: int = 3
) -> JobResult:
    """Upsert documents by title in ``batches`` ranges of ``doc_id``, quarantining those without a title.

    Each batch is first written to a ledger under ``table``, skipping IDs already recorded, and both tables are
    updated from the ledger. Each ID is therefore merged exactly once, regardless of arrival order or restarts.
    """
    spark = docs.sparkSession
    target_table = titles_table(spark, table)
    rejects_table = quarantine_table(spark, quarantine)
    schema = "title string, stored_at timestamp_ntz, doc_id bigint, school string, doc string, batch_id bigint"
    ledger = StoredTable(spark, f"{table}/ledger", schema)

    def apply_last_batch() -> None:
        if (batch_id := ledger.last_batch_id()) is not None:
            batch_df = ledger.read(f"batch_id = {batch_id}").drop("batch_id")
            rejects_table.upsert(
                batch_df.filter("nvl(title, '') = ''").select("doc_id", "doc"), batch_id
            )
            target_table.upsert(
                batch_df.filter("title != ''").selectExpr("*", "1L AS n_versions"),
                batch_id,
            )

    apply_last_batch()
    min_id, max_id = docs.selectExpr("min(doc_id)", "max(doc_id)").first()
    bounds = (
        []
        if min_id is None
        else [
            min_id - 1 + (max_id - min_id + 1) * n // batches
            for n in range(batches + 1)
        ]
    )
    for lower_bound, upper_bound in pairwise(bounds):
        range_filter, batch_id = (
            f"doc_id > {lower_bound} AND doc_id <= {upper_bound}",
            ledger.next_batch_id(),
        )
        new_docs_df = docs.filter(range_filter).join(
            ledger.read(range_filter).select("doc_id"), "doc_id", "left_anti"
        )
        entries_df = parse_documents(new_docs_df, "title", "school").selectExpr(
            "title",
            "stored_at",
            "doc_id",
            "school.value AS school",
            "doc",
            f"{batch_id}L AS batch_id",
        )
        ledger.upsert(entries_df, batch_id)
        apply_last_batch()
    merged_df = target_table.read().select("title", "doc_id", "school", "n_versions")
    return finish_job(
        "upsert_documents", merged_df, last_batch_id=ledger.last_batch_id()
    )
