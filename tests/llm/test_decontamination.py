"""Tests for benchmark decontamination, using synthetic questions and answers."""

import random

import pytest

from tests.llm import plain
from tests.support import assert_same_rows
from tomegraph.llm.decontamination import drop_contaminated, find_contamination
from tomegraph.llm.queries import benchmark_contamination


def test_query_matches_reference(spark, corpus, texts):
    items = [(row["item_id"], row["text"]) for row in corpus.rows("benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            plain.sha256(",".join(item_ids).encode()),
            20 * len(hits) >= max(n_words, 1),
        )
        for doc_id, (n_words, hits, item_ids) in zip(
            texts, plain.reference_contamination(texts.values(), items)
        )
    ]
    assert any(row[-1] for row in expected) and any(
        row[2] and not row[-1] for row in expected
    )
    assert_same_rows(benchmark_contamination(spark, corpus.folder), expected)


@pytest.mark.parametrize(
    ("window", "automaton_bytes"),
    [(13, 2**20), (8, 900)],
    ids=["one automaton", "several"],
)
def test_seed_search_matches_reference_with_many_near_misses(
    spark, frame, window, automaton_bytes
):
    rng = random.Random(window)
    docs = [" ".join(rng.choices(["a", "ab"], k=rng.randrange(80))) for _ in range(150)]
    items = [
        (n % 25 or None, ",".join(rng.choices(["A", "aB"], k=rng.randint(7, 30))))
        for n in range(30)
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    result_df = find_contamination(
        frame(list(enumerate(docs))),
        benchmark_df,
        window,
        automaton_bytes=automaton_bytes,
    )
    actual = [
        (
            row.n_words,
            {
                pos
                for span in row.spans
                for pos in range(span.first_word, span.end_word)
            },
            row.item_ids,
        )
        for row in sorted(result_df.collect())
    ]
    assert actual == list(plain.reference_contamination(docs, items, window))


def test_shared_item_prefix_matches_only_with_full_question(spark, frame):
    prefix = "which of the following is the best"
    items = [(n, f"{prefix} way to tame beast {n} safely") for n in range(5000)]
    docs = [(1, f"{prefix} way to cook " * 20_000), (2, f"So: {items[77][1]}?")]
    result_df = find_contamination(
        frame(docs), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted(result_df.select("doc_id", "n_hit", "item_ids").collect()) == [
        (1, 0, []),
        (2, 13, ["77"]),
    ]


def test_spans_index_original_text_and_extra_columns_are_preserved(spark, frame):
    items = [("q", "who guards the gate", "a red dragon")]
    benchmark_df = spark.createDataFrame(
        items, "item_id string, question string, answer string"
    )
    text = "\U0001f409 é… WHO guards -- the Gate? Not a red wyrm; A red\ndragon."
    docs_df = frame(
        [(1, text), (1, text), (None, "the gate a red"), (2, None)],
        "found",
        "Spans",
        "row",
    )
    options = {"item_text_cols": ["question", "answer"]}
    for row in (
        find_contamination(docs_df, benchmark_df, **options)
        .filter("doc_id = 1")
        .collect()
    ):
        assert [text[span.start : span.end] for span in row.spans] == [
            "WHO guards -- the Gate",
            "A red\ndragon",
        ]
        assert (row.n_hit, row.item_ids, row.found) == (7, ["q"], "found")
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df, **options),
        docs_df.filter("doc_id IS DISTINCT FROM 1").collect(),
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0), **options).count() == 4
