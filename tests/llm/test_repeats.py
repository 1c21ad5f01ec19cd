"""Tests for suffix array construction and substring deduplication."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.support import assert_same_rows
from tomegraph.llm.queries import repeated_passages
from tomegraph.llm.repeats import (
    _extract_anchored_fragments,
    deduplicate_substrings,
    remove_repeats,
)
from tomegraph.llm.suffix_array import adjacent_common_prefixes, suffix_array


@settings(max_examples=300, derandomize=True, database=None, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 98, 255]), max_size=60).map(bytes),
    st.integers(1, 70),
)
def test_suffix_array_is_sorted_and_lcp_lengths_are_correct(data, depth):
    array = np.frombuffer(data, np.uint8)
    order = suffix_array(array, depth)
    prefixes = [data[start : start + depth] for start in order]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(order) == list(range(len(data))) and padded == sorted(padded)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert adjacent_common_prefixes(array, order, depth).tolist() == expected


def test_query_matches_reference(spark, corpus, texts):
    expected = [
        (
            doc_id,
            (n_bytes := len((texts[doc_id] or "").encode())),
            n_bytes - len(kept_bytes),
            len(spans),
            plain.sha256(kept_bytes),
        )
        for doc_id, (spans, kept_bytes) in plain.reference_remove_repeats(
            texts.items()
        ).items()
    ]
    assert_same_rows(repeated_passages(spark, corpus.folder), expected)


@pytest.mark.parametrize("length", [20, 100])
def test_splitting_skewed_anchors_preserves_all_matches(frame, length):
    rng = random.Random(length)
    shared_text = plain.generate_text("common", 40)[: length * 2 // 3]

    def generate_noise():
        return "".join(rng.choices("ab", [9, 1], k=rng.randrange(length)))

    docs = [
        (n, generate_noise() + shared_text + generate_noise())
        for n in rng.sample(range(1000), 200)
    ]
    result_df = remove_repeats(frame(docs), length, fragments_per_anchor=2).select(
        "doc_id", "removed_spans", "kept_bytes"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, *expected)
            for doc_id, expected in plain.reference_remove_repeats(docs, length).items()
        ],
    )


@pytest.mark.parametrize("length", [20, 100])
def test_interrupted_periodic_runs_match_reference(frame, length):
    rng = random.Random(length)
    patterns = [
        "".join(rng.choices("ab-", k=period))
        for period in (1, 1, 2, 3, 7, 12, 33, 68, 70, 101)
    ]

    def generate_run():
        return (rng.choice(patterns) * 600)[: rng.randrange(600)] + rng.choice(
            ["", "x", "é"]
        )

    docs = [
        (n, "".join(generate_run() for _ in range(rng.randint(1, 5))))
        for n in rng.sample(range(1000), 150)
    ]
    docs += [
        (1000, "=" * 70_000),
        (1001, "+" * (length + 1)),
        (1002, "*" * (length + 2)),
    ]
    result_df = remove_repeats(frame(docs), length).select(
        "doc_id", "removed_spans", "kept_bytes"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, *expected)
            for doc_id, expected in plain.reference_remove_repeats(docs, length).items()
        ],
    )


@pytest.mark.parametrize("with_bytes", [False, True])
def test_long_periodic_runs_emit_few_fragments(frame, with_bytes):
    docs_df = frame([(1, " " * 10**6), (2, "ha " * 10**5)])
    texts_df = docs_df.selectExpr("doc_id AS id", "binary(text) AS bytes", "0 AS start")
    assert _extract_anchored_fragments(texts_df, 100, with_bytes).count() < 100


def test_dedup_preserves_utf8_boundaries_edge_case_rows_and_extra_columns(frame):
    passage = plain.generate_text("passage", 40)
    rows = [
        (1, f"é{passage}é"),
        (2, f"x©{passage}èy"),
        (3, passage),
        (None, passage),
        (4, None),
        (5, ""),
        (6, "a"),
    ]
    result_df = deduplicate_substrings(
        frame([*rows, rows[0], (6, "b")], "firsts", "is_gone", "id")
    )
    expected = [rows[0], (2, "x©èy"), *rows[3:6], (6, "b")]
    assert_same_rows(result_df, [(*row, "firsts", "is_gone", "id") for row in expected])
