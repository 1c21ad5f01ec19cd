"""Tests for tokenization, chunking and sequence packing."""

import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import substring
from tokenizers import Tokenizer

from tests.llm import plain
from tomegraph.llm import packing, queries, tokens
from tomegraph.llm.queries import packed_pieces
from tomegraph.llm.tables import tokenizer_file


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_with_word_cache_matches_tokenizer(name, monkeypatch):
    tokenizer_json = Path(tokenizer_file()).with_name(name).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokens.Encoder(tokenizer_json)
    rng = random.Random(1)
    parts = [
        *"    \n\t\r\x00\x1c\x85\u00a0\u2003\u3000aé×字\U0001f409.,'1Z@[",
        "the",
        "'s",
        "<|endoftext|>",
    ]
    monkeypatch.setattr(tokens, "_KNOWN_WORDS", 500)
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(1500)]
        ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_finds_best_fit_sequence(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    sequence_sizes = Counter()
    for length, (sequence_id, offset) in zip(
        lengths, packing.place(lengths, capacity), strict=True
    ):
        assert offset == sequence_sizes[sequence_id]
        sequence_sizes[sequence_id] += length
    assert sorted(sequence_sizes.values()) == plain.best_fit_bin_sizes(
        lengths, capacity
    )


def test_chunks_cover_each_token_once_and_packing_is_best_fit(
    spark, corpus, texts, ids_of
):
    rows = packed_pieces(spark, corpus.folder).collect()
    chunks_by_doc = plain.group_and_sort(rows, "doc_id", "start")
    for doc_id, text in texts.items():
        ids = np.array(ids_of(text), "<u4")
        expected_chunks = [
            (start, ids[start : start + 1024]) for start in range(0, len(ids), 1024)
        ]
        expected = [
            (start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in expected_chunks
        ]
        assert [row[1:5] for row in chunks_by_doc[doc_id]] == expected
    sequences = plain.group_and_sort(rows, "sequence_id", "offset").values()
    for chunks in sequences:
        assert [row.offset for row in chunks] == [
            0,
            *accumulate(row.length for row in chunks),
        ][:-1]
    sequence_sizes = sorted(sum(row.length for row in chunks) for chunks in sequences)
    assert sequence_sizes == plain.best_fit_bin_sizes(
        sorted((row.length for row in rows), reverse=True), 1024
    )


def test_assembled_sequences_preserve_all_chunks_across_pools(frame, ids_of):
    rows = [
        (n % 3 or None, plain.generate_text(n % 40, n % 40)) for n in range(120)
    ] + [(1, None)]
    chunks_df = packing.chunk_documents(frame(rows, "length"), tokenizer_file(), 50)
    input_df = chunks_df.selectExpr("*", "1 AS piece", "2 AS Offset")
    packed_df = packing.best_fit_decreasing(input_df, 50, pool_pieces=60)
    chunk_counts = Counter()
    for sequence in packing.assemble_sequences(packed_df, 50, pad_id=70_000).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4")
        assert len(ids) == 50 and (ids[sequence.n_tokens :] == 70_000).all()
        chunk_counts.update(
            tuple(chunk)
            for chunk in np.split(ids[: sequence.n_tokens], sequence.offsets[1:])
        )
    tokenized_docs = [ids_of(text) for _, text in rows]
    assert chunk_counts == Counter(
        tuple(ids[start : start + 50])
        for ids in tokenized_docs
        for start in range(0, len(ids), 50)
    )
    with pytest.raises(ValueError, match="length from 1 to 49"):
        packing.best_fit_decreasing(packed_df, 49)


def test_materialized_chunks_are_compressed_on_disk(spark):
    # Synthetic token ids sampled uniformly from the vocabulary compress worse than any real text.
    ids = (
        np.random.default_rng(1)
        .integers(50_000, size=(200, 1024))
        .astype(packing.TOKEN_ID_DTYPE)
    )
    chunks_df = spark.createDataFrame(
        [(1024, chunk.tobytes()) for chunk in ids], "length long, token_ids binary"
    )
    packed_df = packing.best_fit_decreasing(chunks_df.coalesce(1))
    assert sorted(row.token_ids for row in packed_df.collect()) == sorted(
        chunk.tobytes() for chunk in ids
    )
    assert (
        0
        < sum(
            Path(urlparse(file).path).stat().st_size for file in packed_df.inputFiles()
        )
        < 0.7 * ids.nbytes
    )


def test_checksums_are_computed_after_packing(
    spark, corpus, texts, ids_of, monkeypatch
):
    def pack_and_truncate(chunks_df):
        # Simulate data corruption by keeping only the first token id of each chunk.
        return packing.best_fit_decreasing(chunks_df).withColumn(
            "token_ids", substring("token_ids", 1, 4)
        )

    monkeypatch.setattr(queries, "best_fit_decreasing", pack_and_truncate)
    actual = {
        row.doc_id: row.ids_crc32
        for row in packed_pieces(spark, corpus.folder).filter("start = 0").collect()
    }
    assert actual == {
        doc_id: zlib.crc32(np.array(ids_of(text)[:1], "<u4"))
        for doc_id, text in texts.items()
    }
