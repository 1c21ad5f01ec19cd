"""Heuristic quality rules: a table of thresholds, compiled into one projection of JVM expressions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tomegraph.functions.columns import let
from tomegraph.llm.expressions import NON_WHITESPACE_WORD, all_matches
from tomegraph.llm.frames import column, expand_struct


class Threshold(NamedTuple):
    """Inclusive range of allowed values for a metric. ``None`` leaves that side unbounded."""

    measure: str
    least: float | None = None
    most: float | None = None


THRESHOLDS = (
    Threshold("n_words", least=20),
    Threshold("mean_word_length", least=3, most=10),
    Threshold("symbol_ratio", most=0.1),
    Threshold("letterless_word_ratio", most=0.2),
    Threshold("stop_word_ratio", least=0.04),
    Threshold("dup_line_ratio", most=0.3),
    Threshold("bullet_line_ratio", most=0.9),
    Threshold("ellipsis_line_ratio", most=0.3),
    Threshold("repeat_word_ratio", most=0.3),
)

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this from or are have not
    le la les de des du et un une en que qui dans pour est pas sur au par avec
    der die das und ist nicht ein eine zu den von mit sich auf für im dem auch
    el los las y del por con para una es no se al lo como su
    """.split())

_SYMBOL = "[#*$%&|<>]"


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    *,
    stop_words: Collection[str] = STOP_WORDS,
    repeat_window: int = 8,
    text_col: str = "text",
) -> DataFrame:
    """Compute quality metrics over each full text and check them against ``thresholds``, without a shuffle.

    Words are split on ASCII whitespace, and blank lines are ignored. Adds the following columns, replacing
    any with the same name:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_stop_words``, ``n_letterless_words``, ``n_repeat_words``
      (words in a repeated n-gram of ``repeat_window`` words), ``n_lines``, ``n_dup_lines`` (duplicates of an
      earlier line), ``n_bullet_lines`` and ``n_ellipsis_lines``;
    - the corresponding per-word or per-line ratios, named as in ``THRESHOLDS``;
    - ``failed_rules``, the out-of-range metrics in ``thresholds`` order, and ``kept``, true if there are none.

    All metrics are 0 for a null or blank text. A long text costs at most a sort of its words. Rows are
    evaluated independently, so duplicate rows get identical results. Empty input gives empty output.
    """
    text = coalesce(column(text_col), lit(""))
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_WORD)
    )
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def compute_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_letterless_words": size(
                F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"\A\s*+[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in count_exprs.items())
        )

    counts_struct = let(
        all_matches(text, NON_WHITESPACE_WORD),
        lambda words: let(non_blank_lines, lambda lines: compute_counts(words, lines)),
    )
    return expand_struct(
        docs,
        let(counts_struct, lambda counts: _evaluate_thresholds(counts, thresholds)),
    )


# Each ratio's numerator and denominator.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def _evaluate_thresholds(counts: Column, thresholds: Sequence[Threshold]) -> Column:
    metrics = {
        name: counts[name]
        for numerator, denominator in _RATIOS.values()
        for name in (denominator, numerator)
    }
    metrics |= {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    if unknown := {threshold.measure for threshold in thresholds} - set(metrics):
        raise ValueError(f"There is no measure called {', '.join(sorted(unknown))}.")

    def flag_violation(
        metric: str, min_value: float | None, max_value: float | None
    ) -> Column:
        return when(
            (metrics[metric] < lit(min_value)) | (metrics[metric] > lit(max_value)),
            lit(metric),
        )

    failed_rules = array_compact(
        array(*(flag_violation(*threshold) for threshold in thresholds)).cast(
            "array<string>"
        )
    )
    result_cols = failed_rules.alias("failed_rules"), (size(failed_rules) == 0).alias(
        "kept"
    )
    return struct(*(value.alias(name) for name, value in metrics.items()), *result_cols)


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams. Only texts that contain a repeat are sorted."""

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: F.least(get(starts, i + 1) - start, lit(ngram_size)),
        )
        return aggregate(increments, lit(0), lambda acc, increment: acc + increment)

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.words == get(sorted_ngrams, i - 1).words) | (
                ngram.words == get(sorted_ngrams, i + 1).words
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("words"), start.alias("start")),
        )
        n_covered = let(
            let(sort_array(indexed), find_repeated_starts), count_covered_words
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_covered).otherwise(0)

    def build_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(get(words, start + offset) for offset in range(ngram_size))
        )

    ngrams = transform(sequence(lit(0), size(words) - ngram_size), build_ngram)
    return when(size(words) > ngram_size, let(ngrams, count_from_ngrams)).otherwise(0)
