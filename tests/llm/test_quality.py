"""Tests for quality rules, using synthetic low-quality texts."""

import pytest

from tests.llm import plain
from tests.support import assert_same_rows
from tomegraph.llm.quality import Threshold, apply_quality_rules
from tomegraph.llm.queries import quality_verdicts


def test_counts_match_reference_and_predictions_agree_with_labels(spark, corpus, texts):
    rows_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, corpus.folder).collect()
    }
    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == {
        doc_id: plain.quality_counts(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labeled_rows = [
        (label["quality"], rows_by_id.get(label["doc_id"]))
        for label in corpus.rows("labels")
    ]
    agreements = [
        row.kept == quality
        for quality, row in labeled_rows
        if row and row.n_words >= 20
    ]
    assert sum(agreements) >= 0.97 * len(agreements)


def test_each_rule_flags_its_quality_issue(frame):
    lines = [f"the {plain.generate_text(n, 6)}" for n in range(10)]
    expected = {
        "\n".join(lines): [],
        lines[0]: ["n_words"],
        " ".join(f"the {'x' * (30 + n)}" for n in range(20)): ["mean_word_length"],
        "### ".join(lines): ["symbol_ratio"],
        " 1 2 3 ".join(lines): ["letterless_word_ratio"],
        " ".join(f"word{n}" for n in range(30)): ["stop_word_ratio"],
        "\nmenu\n".join(lines): ["dup_line_ratio"],
        "\n".join(f" • {line}" for line in lines): ["bullet_line_ratio"],
        "...\r\n".join(lines): ["ellipsis_line_ratio"],
        " ".join(lines + lines[:3]): ["repeat_word_ratio"],
    }
    result_df = apply_quality_rules(frame(list(enumerate(expected))))
    assert_same_rows(result_df.select("text", "failed_rules"), expected.items())


def test_handles_custom_thresholds_edge_case_rows_and_column_name_collisions(frame):
    docs_df = frame(
        [(None, None), (1, "a b"), (1, "a b"), (2, "a b c")], "Kept", "n_words", "words"
    )
    result_df = apply_quality_rules(docs_df, [Threshold("n_words", 1, 2)]).select(
        "doc_id", "words", "n_words", "kept"
    )
    assert_same_rows(
        result_df,
        [
            (None, "words", 0, False),
            *[(1, "words", 2, True)] * 2,
            (2, "words", 3, False),
        ],
    )
    assert apply_quality_rules(docs_df, []).filter("kept").count() == 4
    with pytest.raises(ValueError, match="no measure called charm"):
        apply_quality_rules(docs_df, [Threshold("charm", 1)])
