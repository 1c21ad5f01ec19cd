"""Tests for MinHash signatures, Bayesian candidate pruning and near-duplicate clustering."""

import random

import numpy as np
import pyarrow as pa

from tests.llm import plain
from tests.support import assert_same_rows
from tomegraph.llm import near_duplicates
from tomegraph.llm.minhash import BAND_WIDTH, MinHashScheme
from tomegraph.llm.queries import near_duplicate_groups
from tomegraph.session import HOT_KEY_ROWS, temporary_settings


def _make_signature_pairs(scheme, n_shared, n_unique, n_pairs=1500):
    """Return signatures and pair indices. Rows 2n and 2n + 1 share ``n_shared`` words and have ``n_unique`` others each."""
    texts = [
        " ".join(
            [f"{n // 2}s{k}" for k in range(n_shared)]
            + [f"{n}o{k}" for k in range(n_unique)]
        ).encode()
        for n in range(2 * n_pairs)
    ]
    return (
        scheme.signatures(*scheme.shingle_hashes(pa.array(texts))),
        *np.arange(2 * n_pairs).reshape(-1, 2).T,
    )


def test_lsh_retains_pairs_at_threshold_and_prunes_dissimilar_pairs():
    scheme = MinHashScheme.design(1, 0.8, 1e-6)
    signatures, left, right = _make_signature_pairs(scheme, 8, 1)
    matches = signatures[left] == signatures[right]
    assert (
        abs(matches.mean() - 0.8) < 0.005
        and matches.mean(axis=1).std() < 1.15 * (0.16 / matches.shape[1]) ** 0.5
    )
    assert matches.reshape(len(left), -1, BAND_WIDTH).all(axis=2).any(axis=1).all()
    assert len(scheme.survivors(signatures, left, right)[0]) == len(left)
    assert len(scheme.survivors(*_make_signature_pairs(scheme, 20, 10))[0]) == 0


def test_higher_miss_probability_uses_fewer_bands_and_meets_recall_target():
    scheme = MinHashScheme.design(1, 0.8, 0.1)
    signatures, left, right = _make_signature_pairs(scheme, 40, 5)
    is_candidate = (
        (signatures[left] == signatures[right])
        .reshape(len(left), -1, BAND_WIDTH)
        .all(axis=2)
        .any(axis=1)
    )
    assert scheme.n_bands == 10 and len(
        scheme.survivors(signatures, left[is_candidate], right[is_candidate])[0]
    ) >= 0.9 * len(left)


def test_query_matches_reference(spark, corpus, texts):
    assert_same_rows(
        near_duplicate_groups(spark, corpus.folder),
        plain.near_duplicates(texts.items(), 4),
    )


def test_skewed_buckets_preserve_matches_near_threshold(spark, frame, monkeypatch):
    rng = random.Random(8)
    base_words = plain.generate_text("base", 90).split()

    def make_variant(n_edits):
        replacements = dict.fromkeys(rng.sample(range(len(base_words)), n_edits), "x")
        return " ".join(
            replacements.get(pos, word) for pos, word in enumerate(base_words)
        )

    boilerplate = plain.generate_text("boilerplate", 80)
    chain_words = plain.generate_text("chain", 200).split()
    variants = [make_variant(rng.randint(2, 3)) for _ in range(120)]
    variants += [
        f"{boilerplate} {plain.generate_text(n, rng.randint(7, 25))}" for n in range(60)
    ]
    variants += [
        " ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)
    ] + ["same again"] * 100
    docs = list(zip(rng.sample(range(10_000), len(variants)), variants))
    monkeypatch.setattr(near_duplicates, "_TILE_SIDE", 8)
    with temporary_settings(spark, {HOT_KEY_ROWS: 60}):
        assert_same_rows(
            near_duplicates.find_near_duplicates(frame(docs), 4),
            plain.near_duplicates(docs, 4),
        )


def _make_duplicate_clusters(n_copies):
    """Return (id, cluster, text) rows for three clusters that are 74% similar. The last two rows bridge two of them."""
    shared_text = plain.generate_text("core", 160)
    suffixes = [
        plain.generate_text(f"tail {cluster}", 26).split() for cluster in range(3)
    ]
    members = [
        (cluster, [shared_text, *suffixes[cluster], f"copy{n}"])
        for cluster in range(3)
        for n in range(n_copies)
    ]
    members += [
        (cluster, [*suffixes[1 - cluster][:13], shared_text, *suffixes[cluster]])
        for cluster in range(2)
    ]
    return [
        (doc_id, cluster, " ".join(words))
        for doc_id, (cluster, words) in enumerate(members)
    ]


def test_clusters_below_threshold_merge_only_through_bridging_pair(frame, monkeypatch):
    docs = [(doc_id, text) for doc_id, _, text in _make_duplicate_clusters(40)]
    expected = plain.near_duplicates(docs, 4)
    assert {row[2] for row in expected} == {0, 80}
    monkeypatch.setattr(near_duplicates, "_TILE_SIDE", 8)
    assert_same_rows(near_duplicates.find_near_duplicates(frame(docs), 4), expected)


def _create_docs_df(spark, rows):
    records = [
        (doc_id, label, len(plain.shingles(text, 4)), text.encode())
        for doc_id, label, text in rows
    ]
    return spark.createDataFrame(
        records, "id long, label long, size long, text binary"
    ).coalesce(2)


def _run_bucket_splitting(docs_df):
    members_df = docs_df.selectExpr(
        "0L AS bucket", "id", "label", "size", "1 AS places", "false AS is_split"
    )
    return near_duplicates._split_skewed_buckets(
        members_df, docs_df.select("id", "text"), MinHashScheme.design(4, 0.8, 1e-6)
    )


def test_bucket_of_large_clusters_is_pruned_to_bridging_candidates(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_SIDE", 8)
    candidates, buckets = _run_bucket_splitting(
        _create_docs_df(spark, _make_duplicate_clusters(40))
    )
    (bucket,) = buckets.rows.collect()
    assert (bucket.main, bucket.n_main, bucket["count"]) == (1, 41, 42)
    assert {120, 121} <= {
        row.id for row in candidates.rows.collect() if row.bucket == bucket.bucket
    }


def test_pages_sharing_boilerplate_are_bucketed_only_with_their_recrawl(spark):
    boilerplate = plain.generate_text("boilerplate", 80)
    pages = [
        (n, n, f"{boilerplate} {plain.generate_text(n // 2, 20)} visit{n % 2}")
        for n in range(2000)
    ]
    candidates, buckets = _run_bucket_splitting(_create_docs_df(spark, pages))
    bucket_by_id = {row.id: row.bucket for row in candidates.rows.collect()}
    assert all(bucket_by_id[n] == bucket_by_id[n + 1] for n in range(0, 2000, 2))
    assert [row["count"] for row in buckets.rows.collect()] == [2] * 1000


def test_prefix_filter_puts_sets_at_threshold_in_same_component(spark):
    def make_text(pair_id, start, n_shingles):
        return " ".join(
            f"{pair_id}w{pos}" for pos in range(start, start + n_shingles + 3)
        )

    span_pairs = [
        ((0, 100), (0, 80)),
        ((0, 90), (10, 90)),
        ((0, 85), (5, 95)),
        ((0, 5), (1, 4)),
        ((0, 100), (0, 79)),
    ]
    rows = [
        (2 * n + side, 0, make_text(n, *span))
        for n, pair in enumerate(span_pairs)
        for side, span in enumerate(pair)
    ]
    components_df = near_duplicates._prefix_filter_components(
        _create_docs_df(spark, rows), MinHashScheme.design(4, 0.8, 1e-6)
    )
    assert_same_rows(
        components_df, [(doc_id, doc_id - doc_id % 2) for doc_id in range(8)]
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_edge_cases_and_extra_columns(
    frame,
):
    text = plain.generate_text("text", 200)
    expected = [
        (1, text),
        (None, text),
        (None, text),
        (4, None),
        (5, None),
        (6, " "),
        (7, "b"),
    ]
    duplicates = [
        (1, text),
        (2, f"{text} more"),
        (3, text.replace(" ", "\n")),
        (7, "a"),
    ]
    docs_df = frame(expected + duplicates, "copy_id", "kept", "place")
    assert_same_rows(
        near_duplicates.drop_near_duplicates(docs_df),
        [(*row, "copy_id", "kept", "place") for row in expected],
    )
