"""Tests for range sharding with sampled split points."""

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat_ws, lit

from tests.llm import plain
from tomegraph.llm import queries, sharding
from tomegraph.llm.queries import document_shards


def test_each_document_gets_one_slot_and_shards_are_balanced(spark, corpus, texts):
    rows = document_shards(spark, corpus.folder).collect()
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes")
        for doc_id, data in encoded.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    target_shard_size = sum(row.size for row in rows) / 8
    max_doc_size = max(row.size for row in rows)
    for shard, shard_rows in plain.group_and_sort(rows, "shard", "slot").items():
        assert 0 <= shard < 8 and [row.slot for row in shard_rows] == list(
            range(len(shard_rows))
        )
        assert (
            sum(row.size for row in shard_rows)
            <= 1.02 * target_shard_size + max_doc_size
        )


@pytest.mark.parametrize(
    "samples_per_range", [32, 2], ids=["good sample", "overfull ranges"]
)
def test_shards_are_ordered_by_key_and_hot_key_is_split(
    spark, monkeypatch, samples_per_range
):
    records_df = spark.range(0, 9000, 1, 3).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 != 1 THEN char(97 + id % 26) || 'é' || id % 700 END AS `a.key`",
        "CASE WHEN id % 100 = 5 THEN NULL WHEN id % 26 < 4 THEN 200 ELSE id % 20 - 1 END AS weight",
        "'old' AS Shard",
        "id AS part",
    )
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", samples_per_range)
    result_df = sharding.assign_shards(
        records_df, ["a.key"], "weight", 6, ranges_per_shard=40
    )
    assert result_df.columns == ["a.key", "weight", "part", "shard", "slot"]
    shards = plain.group_and_sort(result_df.collect(), "shard", "slot").values()
    sort_keys = [
        (row[0] is not None, row[0], row.part)
        for shard_rows in shards
        for row in shard_rows
    ]
    assert len(sort_keys) == 9000 and sort_keys == sorted(sort_keys)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards
    )
    sizes = [
        sum(max(row.weight or 1, 1) for row in shard_rows) for shard_rows in shards
    ]
    assert sizes == pytest.approx([sum(sizes) / 6] * 6, rel=0.06)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    records_df = spark.range(100).selectExpr("99 - id AS key", "1 AS size")
    sharding.write_shards(
        sharding.assign_shards(records_df, ["key"], "size", 2), str(tmp_path / "out")
    )
    written_keys = [
        pq.read_table(tmp_path / "out" / f"shard={shard}")["key"].to_pylist()
        for shard in range(2)
    ]
    assert written_keys == [list(range(50)), list(range(50, 100))]


def test_checksums_are_computed_after_sharding(spark, corpus, texts, monkeypatch):
    def assign_shards_and_corrupt(*args, **kwargs):
        # Simulate data corruption by appending a character to each text.
        return sharding.assign_shards(*args, **kwargs).withColumn(
            "text", concat_ws("", "text", lit("!"))
        )

    monkeypatch.setattr(queries, "assign_shards", assign_shards_and_corrupt)
    actual = {
        row.doc_id: (row.size, row.text_crc32)
        for row in document_shards(spark, corpus.folder).collect()
    }
    corrupted_texts = {
        doc_id: (text or "").encode() + b"!" for doc_id, text in texts.items()
    }
    assert actual == {
        doc_id: (len(data) + 1, zlib.crc32(data))
        for doc_id, data in corrupted_texts.items()
    }
