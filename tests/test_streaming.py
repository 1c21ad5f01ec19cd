"""Tests for streaming crash recovery and out-of-order input."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows
from tomegraph.plans import streams_sql
from tomegraph.sources.stored_table import StoredTable
from tomegraph.sources.tables import read_table
from tomegraph.streaming import bestiary, links, spells
from tomegraph.streaming.replay import replay_table


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Run a stream that fails after writing its second batch but before the checkpoint commit, then restart it."""
    original_upsert = StoredTable.upsert

    def upsert_then_fail(table, batch_df, batch_id):
        original_upsert(table, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped")

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(StoredTable, "upsert", upsert_then_fail)
            start_query().awaitTermination()
        restarted_query = start_query()
        restarted_query.awaitTermination()
        assert [progress["batchId"] for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]

    return run


@pytest.mark.parametrize(
    ("table", "maintain", "read", "statement"),
    [
        (
            "edge_lines",
            links.maintain_distinct_edges,
            links.read_distinct_edges,
            streams_sql.STREAM_DISTINCT_EDGES,
        ),
        (
            "edge_lines",
            links.maintain_daily_inlinks,
            links.read_daily_inlinks,
            streams_sql.STREAM_DAILY_INLINKS,
        ),
        (
            "creatures",
            spells.maintain_spell_index,
            spells.read_spell_index,
            streams_sql.STREAM_SPELL_INDEX,
        ),
    ],
    ids=["edges", "inlinks", "index"],
)
def test_batch_replay_is_idempotent(
    spark, odd, tmp_path, run_with_a_crash, table, maintain, read, statement
):
    stream = replay_table(spark, odd.folder, table)
    run_with_a_crash(lambda: maintain(stream, str(tmp_path)))
    assert_same_rows(read(spark, str(tmp_path)), odd.sql(statement)[1])


def test_inlinks_batch_reads_only_matching_day_partitions(spark, tmp_path):
    source = str(tmp_path / "inbox")
    path = tmp_path / "inlinks"
    for day in (1, 2):
        lines = spark.range(0, 2, 1, 1).selectExpr(
            "'a b' AS line", f"TIMESTAMP_NTZ '2025-03-0{day}' AS seen_at"
        )
        lines.write.mode("append").parquet(source)
        links.maintain_daily_inlinks(
            spark.readStream.schema(lines.schema).parquet(source), str(path)
        ).awaitTermination()
        # Deliberately corrupt this day's partition so that any later read of it fails.
        assert [
            file.write_text("spoilt")
            for file in path.glob(f"ledger/*/day=2025-03-0{day}/part-*")
        ]
    assert_same_rows(
        links.read_daily_inlinks(spark, str(path)).drop("day"), [("b", 2, 1)] * 2
    )


def test_batch_replay_does_not_duplicate_alerts(spark, odd, tmp_path, run_with_a_crash):
    docs = replay_table(spark, odd.folder, "spell_docs")
    searches = read_table(spark, odd.folder, "saved_searches")
    run_with_a_crash(lambda: spells.emit_search_alerts(docs, searches, str(tmp_path)))
    assert_same_rows(
        spells.read_search_alerts(spark, str(tmp_path)),
        odd.sql(streams_sql.STREAM_SEARCH_ALERTS)[1],
    )


@pytest.mark.parametrize(
    ("maintain", "read"),
    [
        (bestiary.maintain_creature_records, bestiary.read_creature_records),
        (bestiary.maintain_crawl_frontier, bestiary.read_crawl_frontier),
    ],
    ids=["records", "frontier"],
)
def test_results_do_not_depend_on_arrival_order(spark, odd, tmp_path, maintain, read):
    fetches = read_table(spark, odd.folder, "bestiary_pages")
    source = str(tmp_path / "inbox")
    for batch_filter in ("day(fetched_at) > 4", "day(fetched_at) <= 8"):
        fetches.filter(batch_filter).write.mode("append").parquet(source)
        stream = spark.readStream.schema(fetches.schema).parquet(source)
        maintain(stream, str(tmp_path / "piecemeal")).awaitTermination()
    maintain(stream, str(tmp_path / "at-once")).awaitTermination()
    assert_same_rows(
        read(spark, str(tmp_path / "piecemeal")),
        read(spark, str(tmp_path / "at-once")).collect(),
    )
