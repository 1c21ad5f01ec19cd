"""Detect benchmark contamination in documents by n-gram matching with an Aho-Corasick automaton.

Storing every n-gram of an item in the automaton would take ``window`` times the memory. Instead, each item
is split into non-overlapping *seeds* of half the n-gram length, so every n-gram contains at least one seed.
When a seed matches, the few candidate n-grams around it are looked up. The cost is independent of how many
items share the seed, as happens with questions generated from the same template.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tomegraph.functions.columns import let
from tomegraph.llm.batches import SPLIT_AT_PUNCTUATION
from tomegraph.llm.frames import (
    column,
    materialize,
    text_bytes,
    unique_column_name,
    expand_struct,
)

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SPAN_TYPE = pa.struct(
    {name: pa.int32() for name in ("first_word", "end_word", "start", "end")}
)
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    automaton_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Flag the words in ``docs`` covered by an n-gram of ``window`` words from a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Each of
    ``item_text_cols`` (e.g. question and answer) is matched separately; a shorter field counts as one n-gram.
    Adds or replaces these columns: ``n_words``; ``n_hit``, the matched word count; ``item_ids``, as sorted
    strings; ``spans``, the maximal runs of matched words, as word offsets (``first_word``, ``end_word``) and
    character offsets into the original text (``start``, ``end``); and ``contaminated``, true if there is a
    match and at least ``min_percent`` of the words are matched.

    The corpus is scanned once without a shuffle. A benchmark larger than ``automaton_bytes`` is
    hash-partitioned into shards of about that size, with one scan per shard and the same result.

    Null and empty texts have no words, in both documents and items. Long texts are not truncated. Rows are
    evaluated independently, so duplicates get identical results. Items that share an ID count as one; an item with
    a null ID can match but is not listed. An empty benchmark matches nothing, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    item_texts = explode(array(*map(text_bytes, item_text_cols))).alias("text")
    items = materialize(
        benchmark.select(
            column(item_id_col).cast("string").alias("id"), item_texts
        ).distinct()
    )
    n_shards = max(1, math.ceil(items.n_bytes / automaton_bytes))

    match_col = unique_column_name(docs, "found")
    df = docs.withColumn(match_col, lit(None).cast(from_arrow_type(_MATCH_RESULT_TYPE)))
    checkpoint = None
    for shard in range(n_shards):
        if shard:
            previous_checkpoint = checkpoint
            checkpoint = materialize(df)
            df = checkpoint.rows
            if previous_checkpoint:
                previous_checkpoint.discard()
        shard_df = items.rows.where(
            pmod(xxhash64("id", "text"), lit(n_shards)) == shard
        )
        df = df.withColumn(
            match_col,
            _match_benchmark_items(
                shard_df, window, text_bytes(text_col), col(match_col)
            ),
        )
    items.discard()

    def build_result(n_hit: Column) -> Column:
        n_words, item_ids, spans = (
            col(match_col)[field.name].alias(field.name) for field in _MATCH_RESULT_TYPE
        )
        is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * n_words)
        return struct(
            n_words,
            n_hit.alias("n_hit"),
            item_ids,
            spans,
            is_contaminated.alias("contaminated"),
        )

    hit_count = aggregate(
        col(match_col).spans,
        lit(0).cast("long"),
        lambda acc, x: acc + x.end_word - x.first_word,
    )
    return expand_struct(df, let(hit_count, build_result)).drop(match_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", **options
) -> DataFrame:
    """Drop rows flagged by ``find_contamination`` with the given ``options``, leaving the rest unchanged."""
    wrapped = docs.select(struct("*").alias("row"))
    flagged = find_contamination(
        wrapped.withColumn("text", col("row")[text_col]), benchmark, **options
    )
    return flagged.where("NOT contaminated").select("row.*")


def _match_benchmark_items(
    items: DataFrame, window: int, text: Column, previous: Column
) -> Column:
    """The findings of one automaton over ``items`` in ``text``, added to the ``earlier`` findings."""
    items_bc = items.sparkSession.sparkContext.broadcast(
        [(item.id, bytes(item.text)) for item in items.collect()]
    )

    @arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def match_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        matcher = _NgramMatcher(items_bc.value, window)
        for texts, previous_results in batches:
            rows = zip(texts, previous_results.to_pylist())
            yield pa.array(
                [_match_text(matcher, text.as_py(), result) for text, result in rows],
                _MATCH_RESULT_TYPE,
            )

    return match_batches(text, previous)


class _NgramMatcher:
    """An Aho-Corasick automaton over benchmark seeds, with an inverted index from n-grams to item IDs."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int):
        self._automaton = ahocorasick.Automaton()
        ids_by_ngram = defaultdict(list)
        intern_set = cache(frozenset)
        for item_id, text in items:
            if not (words := _words(text)):
                continue
            ngram_len = min(window, len(words))
            seed_len = (window + 1) // 2 if ngram_len == window else ngram_len
            for start in range(len(words) - ngram_len + 1):
                ids_by_ngram[b" ".join(words[start : start + ngram_len])].append(
                    item_id
                )
            for start in range(0, len(words) - seed_len + 1, seed_len):
                seed = _join_words(words[start : start + seed_len])
                _, ngram_lens = self._automaton.get(seed, (seed_len, frozenset()))
                self._automaton.add_word(
                    seed, (seed_len, intern_set(ngram_lens | {ngram_len}))
                )
        self._automaton.make_automaton()
        self._owners = {
            ngram: intern_set(tuple(item_ids))
            for ngram, item_ids in ids_by_ngram.items()
        }

    def windows_in(self, words: list[bytes]) -> Iterator[tuple[int, int, frozenset]]:
        """Yield the start index, exclusive end index and item IDs of each benchmark n-gram in ``words``."""
        normalised = _join_words(words)
        end = scan_offset = 0
        for match_offset, (seed_len, ngram_lens) in (
            self._automaton.iter(normalised) if self._owners else ()
        ):
            end = end + normalised.count(" ", scan_offset, match_offset)
            scan_offset = match_offset
            for ngram_len in ngram_lens:
                for start in range(
                    max(0, end - ngram_len),
                    min(end - seed_len, len(words) - ngram_len) + 1,
                ):
                    if item_ids := self._owners.get(
                        b" ".join(words[start : start + ngram_len])
                    ):
                        yield start, start + ngram_len, item_ids


def _match_text(matcher: _NgramMatcher, text: bytes, previous: dict | None) -> dict:
    words = _words(text)
    spans = (
        [(span["first_word"], span["end_word"]) for span in previous["spans"]]
        if previous
        else []
    )
    id_sets = {frozenset(previous["item_ids"])} if previous else set()
    for start, end, item_ids in matcher.windows_in(words):
        spans.append((start, end))
        id_sets.add(item_ids)
    return {
        "n_words": len(words),
        "item_ids": sorted(set().union(*id_sets) - {None}),
        "spans": _merge_spans(spans, text),
    }


def _merge_spans(
    spans: list[tuple[int, int]], text: bytes
) -> list[tuple[int, int, int, int]]:
    """Merge overlapping or adjacent word spans and add their character offsets in the original text."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    char_offsets = (
        [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
        if merged
        else []
    )
    return [
        (start, end, char_offsets[start][0], char_offsets[end - 1][1])
        for start, end in merged
    ]


def _words(text: bytes) -> list[bytes]:
    return text.translate(SPLIT_AT_PUNCTUATION).split()


def _join_words(words: Sequence[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "
