"""Tests for license detection, using synthetic license statements."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.support import assert_same_rows
from tomegraph.llm.license_rules import RULES, parse_rules
from tomegraph.llm.licenses import scan_licenses
from tomegraph.llm.queries import license_mentions


def _generate_pattern_examples(pattern):
    examples = set()

    @settings(
        max_examples=6,
        derandomize=True,
        database=None,
        deadline=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(st.from_regex(pattern.replace("[^ ]+", "word"), fullmatch=True))
    def collect(example):
        examples.add(example)

    collect()
    return sorted(examples)


def _brute_force_detections(text):
    """Apply every rule to the text and resolve overlaps by comparing all pairs of matches."""
    normalised = " ".join(plain.words(text))
    matches = [
        (
            normalised.count(" ", 0, match.start()),
            normalised.count(" ", 0, match.end()) + 1,
            rule_id,
            rule.priority,
        )
        for rule_id, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalised)
    ]

    def is_suppressed(start, end, rule_id, priority):
        return any(
            other_priority > priority
            or (
                other_priority == priority
                and other_start <= start
                and end <= other_end
                and (other_start - other_end, other_id) < (start - end, rule_id)
            )
            for other_start, other_end, other_id, other_priority in matches
            if other_start < end and start < other_end
        )

    return [(*match[:3], is_suppressed(*match)) for match in sorted(matches)]


def test_base_phrase_detection_matches_reference(spark, corpus, texts):
    result_df = license_mentions(spark, corpus.folder).cache()
    assert_same_rows(
        result_df.drop("labels", "score"),
        [(doc_id, *plain.detect_base_licenses(text)) for doc_id, text in texts.items()],
    )
    for row in result_df.collect():
        assert (
            set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
            and 0 <= row.score <= 1
        )


def test_every_rule_matches_and_keyword_prefilter_has_no_false_negatives(frame):
    statements = ["; ".join(_generate_pattern_examples(rule.pattern)) for rule in RULES]
    rows = scan_licenses(frame(list(enumerate(statements)))).collect()
    assert len(RULES) > 200
    for row in rows:
        actual = [
            (match.start, match.end, match.rule, match.is_suppressed)
            for match in row.detections
        ]
        assert actual == _brute_force_detections(row.text) and row.doc_id in [
            match.rule for match in row.detections
        ]


def test_resolves_overlaps_by_priority_and_containment(frame):
    expected = {
        "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
        "Licensed under the GNU General Public License, version 3.": ["gpl-3"],
        "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
            "cc-by-nc-sa",
            "reserved",
        ],
        "This is not licensed under the GPL, but under the zlib licence.": ["zlib"],
        "Licensed under the Dragon Hoard terms": ["unspecified"],
        "Er kommt mit dem Zug.": [],
    }
    assert_same_rows(
        scan_licenses(frame(list(enumerate(expected)))).select("text", "licenses"),
        expected.items(),
    )


def test_handles_edge_case_rows_and_column_name_collisions(frame):
    rules = parse_rules("own name dragon dragon <license>")
    rows = [
        (None, None),
        (1, "Dragon licence " * 20_000),
        (2, "dragon license"),
        (2, "dragon license"),
    ]
    result_df = scan_licenses(frame(rows, "SCORE", "record", "a.b"), rules)
    assert result_df.columns == [
        "doc_id",
        "text",
        "record",
        "a.b",
        "n_words",
        "detections",
        "licenses",
        "score",
    ]
    expected = [(None, 0, 0.0), (1, 20_000, 0.7), (2, 1, 0.7), (2, 1, 0.7)]
    assert_same_rows(
        result_df.selectExpr("doc_id", "size(detections)", "score"), expected
    )
