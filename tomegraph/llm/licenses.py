"""Finding license statements with ordered signature rules, in one pass of JVM expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    exists,
    flatten,
    forall,
    greatest,
    least,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tomegraph.functions.columns import let, coalesce_array
from tomegraph.llm.expressions import (
    LOWER_CASE_WORD,
    all_matches,
    ascii_lower,
    nested_literal,
)
from tomegraph.llm.frames import column, expand_struct
from tomegraph.llm.license_rules import RULES, LicenseRule

_RULE_SCHEMA = "struct<rule:int,label:string,priority:int,confidence:double,keywords:array<string>,pattern:string>"
_WHOLE_WORD_TEMPLATE = "(?<![^ ])(?:%s)(?![^ ])"


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = RULES, *, text_col: str = "text"
) -> DataFrame:
    """Match ``rules`` against each whole text, and settle overlapping matches.

    A rule's pattern runs only on texts that hold all its keywords. A match is suppressed by any that overlaps
    it with a higher priority, and by any of equal priority that contains it; on the very same words, the
    earlier rule wins. These columns are added, replacing any of the same name:

    - ``n_words``, a word being a run of ASCII letters, digits and non-ASCII characters;
    - ``detections``, all matches in text order: ``start`` and ``end`` in words from 0, ``rule`` (its index),
      ``label``, ``priority``, ``confidence`` and ``is_suppressed``;
    - ``licenses``, the sorted distinct labels that stand, and ``score``, their highest confidence or else 0.

    Null and empty texts have no words and no licenses. Long texts are scanned whole. Each row is judged by
    itself, so repeated rows get equal results, and no rows give no rows.
    """
    entries = [
        rule._asdict() | {"rule": n, "pattern": _WHOLE_WORD_TEMPLATE % rule.pattern}
        for n, rule in enumerate(rules)
    ]
    table = nested_literal(entries, f"array<{_RULE_SCHEMA}>")
    keywords = nested_literal(
        sorted({word for rule in rules for word in rule.keywords}), "array<string>"
    )
    text = coalesce(column(text_col), lit(""))

    def admitted(present: Column) -> Column:
        return F.filter(
            table,
            lambda rule: forall(
                rule.keywords, lambda word: array_contains(present, word)
            ),
        )

    def detect(candidates: Column) -> Column:
        normalised = array_join(all_matches(ascii_lower(text), LOWER_CASE_WORD), " ")
        found = let(
            normalised,
            lambda words: flatten(
                transform(candidates, lambda rule: _match_rule(words, rule))
            ),
        )
        return coalesce_array(
            when(
                size(candidates) > 0,
                let(sort_array(found), partial(_resolve_overlaps, size(candidates))),
            )
        )

    def scan(words: Column) -> Column:
        detections = let(let(array_intersect(words, keywords), admitted), detect)
        return let(detections, partial(_summarize_detections, size(words)))

    # Lower-casing all letters is quicker and moves no word boundary, so it does for counting and for the gate.
    return expand_struct(docs, let(all_matches(lower(text), LOWER_CASE_WORD), scan))


def _match_rule(normalised: Column, rule: Column) -> Column:
    """The matches of one rule. They are bracketed in the text, where no word can hold a bracket, to count words."""

    def places(words: Column, mark: str) -> Column:
        return array_compact(
            transform(words, lambda word, place: when(word.contains(mark), place))
        )

    def detection(first: Column, last: Column) -> Column:
        described = (
            rule[name].alias(name)
            for name in ("rule", "label", "priority", "confidence")
        )
        return struct(first.alias("start"), (last + 1).alias("end"), *described)

    def located(marked: Column) -> Column:
        spans = let(
            split(marked, " "),
            lambda words: zip_with(places(words, "["), places(words, "]"), detection),
        )
        return coalesce_array(when(marked.contains("["), spans))

    return let(regexp_replace(normalised, rule.pattern, lit("[$0]")), located)


def _resolve_overlaps(n_rules: Column, found: Column) -> Column:
    """Add ``is_suppressed`` to matches that are sorted by their start.

    A rule starts at most one match on a word. So matches that overlap are no further apart in the list than
    the number of rules times the longest match, and the work stays linear in a text full of statements.
    """

    def within(reach: Column) -> Column:
        def judged(own: Column, place: Column) -> Column:
            nearby = sequence(
                greatest(place - reach, lit(0)), least(place + reach, size(found) - 1)
            )
            return own.withField(
                "is_suppressed",
                exists(nearby, lambda other: _suppresses(found[other], own)),
            )

        return transform(found, judged)

    return let(
        n_rules * array_max(transform(found, lambda match: match.end - match.start)),
        within,
    )


def _suppresses(other: Column, own: Column) -> Column:
    overlaps = (other.start < own.end) & (own.start < other.end)
    contains = (other.start <= own.start) & (own.end <= other.end)
    goes_first = (other.end - other.start > own.end - own.start) | (
        other.rule < own.rule
    )
    return overlaps & (
        (other.priority > own.priority)
        | (other.priority == own.priority) & contains & goes_first
    )


def _summarize_detections(n_words: Column, detections: Column) -> Column:
    standing = F.filter(
        detections, lambda match: ~match.is_suppressed & match.label.isNotNull()
    )
    return struct(
        n_words.cast("long").alias("n_words"),
        detections.alias("detections"),
        sort_array(array_distinct(standing.label)).alias("licenses"),
        coalesce(array_max(standing.confidence), lit(0.0)).alias("score"),
    )
