"""Column expressions that parse spell fields from a page's paragraphs.

The layout is positional: the first paragraph holds the school and class levels, the third the casting
lines and the fifth the effect lines. An unmatched fragment produces an entry of empty strings instead of
being dropped, so parse failures can be counted.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    regexp_replace,
    size,
    split,
    split_part,
    struct,
    transform,
    try_element_at,
    when,
)

from tomegraph.functions.columns import let, coalesce_array
from tomegraph.functions.text import WHITE_SPACE, strip
from tomegraph.site_rules import DEFAULT_RULES

_HEADER_PARAGRAPH = 0
_CASTING_PARAGRAPH = 2
_EFFECT_PARAGRAPH = 4

# Patterns for spell field markup. \w and \d are ASCII-only; \s is expanded to Unicode whitespace before matching.
_SCHOOL_PATTERN = (
    r"<b>(\w+)</b>\s(<a.*?>(\w+)</a>)(?:\s\(?(\w+)\)?|\s\(<a.*?>(\w+)</a>\))?"
)
_CLASS_LEVEL_PATTERN = r"<a.*?>(\w+)(?:/(\w+))?</\w+>\s(\d+)"
_CASTING_PATTERN = r"<b>([\w\s+?]+)</b>\s(\d+\s\w+|.*)"
_EFFECT_PATTERN = (
    r"<b>([\w\s+?]+)</b>\s(?:([\w\s()+?]+)|(<a.*?>(\w+)</a>([\w\s()+?]+)))"
)
_BARE_LINK_EFFECT_PATTERN = r"<b>(\w+)</b>\s(<a.*?>(\w+)</a>)"


class _Matches(NamedTuple):
    """Regex matches flattened into ``pieces``: each match's preceding text and groups, then the trailing text."""

    pieces: Column
    n_groups: int

    def last(self, group: int) -> Column:
        """Return ``group`` from the last match, or an empty string if the group or the pattern did not match."""
        return _coalesce_string(
            try_element_at(self.pieces, lit(group - self.n_groups - 2))
        )

    def filled(self, group: int) -> Column:
        """Return the indexes in ``pieces`` of the non-empty captures for ``group``."""

        def get_index_if_captured(part: Column, index: Column) -> Column:
            return when((index % (self.n_groups + 1) == group) & (part != ""), index)

        return array_compact(transform(self.pieces, get_index_if_captured))

    def at(self, index: Column) -> Column:
        """Return the element at ``index``, or an empty string if there is none."""
        return _coalesce_string(get(self.pieces, index))


def _extract_matches(
    fragment: Column,
    pattern: str,
    parse: Callable[[_Matches], Column],
    separator: str = ";",
) -> Column:
    """Extract all matches in one pass and apply ``parse``. The fragment must already be split on ``separator``."""
    n_groups = re.compile(pattern).groups
    replacement = separator.join(
        ["", *(f"${group + 1}" for group in range(n_groups)), ""]
    )
    delimited = regexp_replace(
        fragment, pattern.replace(r"\s", WHITE_SPACE), replacement
    )
    return let(
        split(delimited, separator), lambda parts: parse(_Matches(parts, n_groups))
    )


def _coalesce_string(text: Column) -> Column:
    return coalesce(text, lit(""))


def _header_segment(paragraphs: Column, index: int) -> Column:
    return get(split(get(paragraphs, _HEADER_PARAGRAPH), ";"), index)


def school(paragraphs: Column) -> Column:
    """Parse the school as ``struct<type, value, link, speciality>``. All fields are empty strings on failure."""
    fragment = _header_segment(paragraphs, 0)

    def parse_school(matches: _Matches) -> Column:
        label = matches.last(1)
        qualifier = when(fragment.contains("(<a"), matches.last(5)).otherwise(
            matches.last(4)
        )
        return struct(
            label.alias("type"),
            matches.last(3).alias("value"),
            matches.last(2).alias("link"),
            let(qualifier, lambda word: when((word != "") | (label == ""), word)).alias(
                "speciality"
            ),
        )

    return _extract_matches(fragment, _SCHOOL_PATTERN, parse_school)


def class_levels(paragraphs: Column) -> Column:
    """Parse class levels as ``array<struct<class, level>>``. ``sorcerer/wizard 3`` produces two entries."""

    def parse_levels(matches: _Matches) -> Column:
        def build_entries(second_name_index: Column) -> Column:
            level = matches.at(second_name_index + 1).try_cast("int")
            names = array_prepend(
                array_remove(array(matches.at(second_name_index)), ""),
                matches.at(second_name_index - 1),
            )
            return transform(
                names, lambda name: struct(name.alias("class"), level.alias("level"))
            )

        # Use the first match with two class names, falling back to the last match.
        return let(
            coalesce(get(matches.filled(2), 0), size(matches.pieces) - 3), build_entries
        )

    fragments = split(_header_segment(paragraphs, 1), ",")
    return coalesce_array(
        flatten(
            transform(
                fragments,
                lambda fragment: _extract_matches(
                    fragment, _CLASS_LEVEL_PATTERN, parse_levels
                ),
            )
        )
    )


def casting(paragraphs: Column) -> Column:
    """Parse casting lines as ``array<struct<type, value, items>>``, or null if the paragraph is missing.

    Lines containing a comma are split into ``items``.
    """

    def parse_line(line: Column) -> Column:
        def build_entry(matches: _Matches) -> Column:
            label = matches.last(1)
            is_list = line.contains(",") & (label != "")
            items = transform(split(split_part(line, lit("</b>"), lit(2)), ","), strip)
            return struct(
                label.alias("type"),
                when(~is_list, matches.last(2)).alias("value"),
                when(is_list, items).alias("items"),
            )

        return _extract_matches(line, _CASTING_PATTERN, build_entry, "<br>")

    return transform(split(get(paragraphs, _CASTING_PARAGRAPH), "<br>"), parse_line)


def effects(paragraphs: Column) -> Column:
    """Parse effects as ``array<struct<type, value, link>>``, one entry per line or semicolon-separated segment."""

    def build_entry(label: Column, value: Column, link: Column) -> Column:
        return struct(label.alias("type"), value.alias("value"), link.alias("link"))

    def parse_text_effect(matches: _Matches) -> Column:
        label = matches.last(1)
        link = matches.at(array_max(matches.filled(3)))
        return when(
            label != "", build_entry(label, concat(*map(matches.last, (2, 4, 5))), link)
        )

    def parse_link_effect(matches: _Matches) -> Column:
        return build_entry(*map(matches.last, (1, 3, 2)))

    def parse_effect(fragment: Column) -> Column:
        return coalesce(
            _extract_matches(fragment, _EFFECT_PATTERN, parse_text_effect),
            _extract_matches(fragment, _BARE_LINK_EFFECT_PATTERN, parse_link_effect),
        )

    return coalesce_array(
        transform(split(get(paragraphs, _EFFECT_PARAGRAPH), "<br>|;"), parse_effect)
    )


def marker_position(
    paragraphs: Column, marker: str = DEFAULT_RULES.description_marker
) -> Column:
    """Return the 1-based position of the first paragraph containing ``marker``, or 0 if there is none."""
    return array_position(
        transform(paragraphs, lambda paragraph: paragraph.contains(marker)), True
    )


def description(
    paragraphs: Column, marker: str = DEFAULT_RULES.description_marker
) -> Column:
    """Return the paragraphs after the first one containing ``marker``, or an empty array if it is not found."""

    def get_paragraphs_after(position: Column) -> Column:
        return F.filter(
            paragraphs, lambda _, index: (position > 0) & (index >= position)
        )

    return let(marker_position(paragraphs, marker), get_paragraphs_after)
