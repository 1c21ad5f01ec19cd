"""Column expressions for normalising and tokenising text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    initcap,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    substring_index,
    translate,
)

WHITE_SPACE = r"\p{IsWhite_Space}"

_OUTER_WHITE_SPACE = rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"
_CASED_RUN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+"
_TAG_OR_ENTITY = r"<[^>]*+>|&(?:\p{Alnum}|#)++;"
_WORD_SEPARATOR = _TAG_OR_ENTITY + r"|[^\p{javaLetterOrDigit} ]"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITE_SPACE, "")


def slug_title(url: Column | str) -> Column:
    """Name a page after its last path segment: ``/a/owl's-3rd-eye`` gives ``Owl'S 3Rd Eye``.

    Every run of cased letters is capitalised, whereas ``initcap`` only sees words after a space. So each
    run gets a space for the occasion, flagged by a hyphen, of which no other is left at that point.
    """
    spaced = translate(substring_index(url, "/", -1), "-", " ")
    return replace(initcap(regexp_replace(spaced, _CASED_RUN, "- $0")), lit("- "))


def match_key(text: Column | str) -> Column:
    """Normalise a name to lowercase ASCII letters and digits, so spelling variants share a join key."""
    # On Java 17, writing this character class as three ranges is many times slower when tasks share a JVM.
    return lower(regexp_replace(text, r"\P{Alnum}", ""))


def words(paragraph: Column | str) -> Column:
    """Tokenise a paragraph into lowercase alphanumeric words, ignoring HTML tags and entities."""
    return array_remove(
        split(lower(regexp_replace(paragraph, _WORD_SEPARATOR, " ")), " "), ""
    )
