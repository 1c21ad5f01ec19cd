"""Column expressions for parsing and resolving URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    split_part,
    substring_index,
    when,
)

from tomegraph.functions.columns import let

_SCHEME = r"\p{Alpha}(?:\p{Alnum}++|[+.\-])*+:"
_URL_COMPONENTS = rf"\A(({_SCHEME})?(?://[^/?#]*+)?)([^?#]*+)([^#]*+)"
_ORIGIN_GROUP = 1
_SCHEME_GROUP = 2
_PATH_GROUP = 3
_QUERY_GROUP = 4
_DOT_SEGMENT = r"(?:\A|[/:])\.\.?(?:[/?]|\z)"


def host(url: Column | str) -> Column:
    """Return the host, taken as the URL's third slash-delimited segment, or an empty string if there is none."""
    return split_part(url, lit("/"), lit(3))


def resolve(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` per RFC 3986 and drop the fragment. No other normalisation is applied."""

    def make_absolute(link: Column) -> Column:
        document_url = substring_index(base, "#", 1)
        prefix = (
            when(link.rlike(rf"\A{_SCHEME}"), "")
            .when(link.startswith("//"), _extract_component(base, _SCHEME_GROUP))
            .when(link.startswith("/"), _extract_component(base, _ORIGIN_GROUP))
            .otherwise(_directory(base))
        )
        return (
            when(link == "", document_url)
            .when(
                link.startswith("?"),
                concat(substring_index(document_url, "?", 1), link),
            )
            .otherwise(let(concat(prefix, link), _remove_dot_segments))
        )

    return let(substring_index(href, "#", 1), make_absolute)


def _extract_component(url: Column, group: int) -> Column:
    return regexp_extract(url, _URL_COMPONENTS, group)


def _directory(url: Column) -> Column:
    """Truncate the URL after the last slash in its path, appending a slash if it has a host but no path."""
    origin = _extract_component(url, _ORIGIN_GROUP)
    path = _extract_component(url, _PATH_GROUP)
    directory = when((path == "") & origin.contains("//"), "/").otherwise(
        regexp_extract(path, r"(?s)\A.*/", 0)
    )
    return concat(origin, directory)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_extract(acc, r"(?s)\A(.*)/", 1)
        return (
            when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    path = regexp_replace(
        _extract_component(url, _PATH_GROUP), r"(?:\A|/)\.\.?\z", "$0/"
    )
    segments = split(regexp_replace(path, r"\A(?:\.\.?/)++", ""), "(?=/)")
    normalised = concat(
        _extract_component(url, _ORIGIN_GROUP),
        aggregate(segments, lit(""), apply_segment),
        _extract_component(url, _QUERY_GROUP),
    )
    return when(url.rlike(_DOT_SEGMENT), normalised).otherwise(url)
