"""Anchors, attributes and entities of HTML, read inside the JVM.

These need no element tree, only a browser's idea of where a tag starts and ends. The patterns are
written in the dialect common to Java and Python, so that ``dom`` reads tags in just the same way.
"""

from __future__ import annotations

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    get,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from tomegraph.functions.columns import let

_END_OF_INPUT = r"(?!.)"
_SPACE = r"\t\n\f\r "
_VALUE = rf"""[{_SPACE}]*+(?:"[^"]*+"?+|'[^']*+'?+|[^{_SPACE}>]*+)"""
_TAG_NAME_END = rf"(?=[{_SPACE}/>])"

ATTRIBUTES = rf"(?:[^>=]++|={_VALUE})*+"
COMMENT = rf"!--(?:-?>|.*?(?:--!?>|{_END_OF_INPUT}))|(?:[!?]|/(?![a-z]))[^>]*+>?"
RAW_TEXT_ELEMENT = (
    rf"(script|style|title|textarea|xmp|iframe|noembed|noframes){_TAG_NAME_END}{ATTRIBUTES}>"
    rf"(.*?)(?:</\1{_TAG_NAME_END}[^>]*+>?|{_END_OF_INPUT})"
)

_NOT_AN_ANCHOR = rf"[^<]++|<(?!a{_TAG_NAME_END})(?:{COMMENT}|{RAW_TEXT_ELEMENT}|/?[a-z]{ATTRIBUTES}>?)?"
_NEXT_ANCHOR = rf"(?is)\G(?:{_NOT_AN_ANCHOR})*+(<a{ATTRIBUTES}>)"
_ANCHOR_GROUP = 3

# In an attribute, a name without its semicolon stays as written when "=" follows, as in "?a=1&copy=2".
_ENTITY_OR_TEXT = r"&#[0-9]++;?|&#[xX]\p{XDigit}++;?|&\p{Alnum}++(?:;|(?!=))|[^&]++|&"
_UNUSUAL_ENTITY = r"&(?:#|(?!amp;)\p{Alnum}++(?!=))"
_NAMED_ENTITIES = json.dumps(
    {f"&{name}": text for name, text in html5.items()}, separators=(",", ":")
)
_WINDOWS_1252 = "".join(unescape(f"&#{code};") for code in range(0x80, 0xA0))


def attribute_pattern(name: str) -> str:
    """A pattern over a start tag whose group 1 is the raw value of its first attribute called ``name``."""
    other = rf"(?!{name}[{_SPACE}/=>])[^{_SPACE}/>][^{_SPACE}/>=]*+(?:[{_SPACE}]*+={_VALUE})?+"
    value = rf"""[{_SPACE}]*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^{_SPACE}>]*+)"""
    return rf"(?i)\A<[^{_SPACE}/>]++(?:[{_SPACE}/]++|{other})*+{name}[{_SPACE}]*+(?:={value})?"


def anchor_tags(html: Column | str) -> Column:
    """The start tags of a page's anchors in document order. Comments and scripts hold none."""
    return regexp_extract_all(html, lit(_NEXT_ANCHOR), _ANCHOR_GROUP)


def attribute(tag: Column, name: str) -> Column:
    """The decoded value of a start tag's attribute: empty if it has no value, null if it is absent."""
    return let(
        get(regexp_extract_all(tag, lit(attribute_pattern(name)), 1), 0),
        decode_attribute,
    )


def hrefs(tags: Column) -> Column:
    """The ``href`` of each start tag that has one, in order."""
    return array_compact(transform(tags, lambda tag: attribute(tag, "href")))


def decode_attribute(value: Column) -> Column:
    """Decode named and numeric entities the way a browser does inside an attribute."""
    pieces = regexp_extract_all(value, lit(_ENTITY_OR_TEXT), 0)
    decoded = array_join(transform(pieces, _decode_entity), "")
    return when(value.rlike(_UNUSUAL_ENTITY), decoded).otherwise(
        replace(value, lit("&amp;"), lit("&"))
    )


def _decode_entity(piece: Column) -> Column:
    digits = regexp_extract(piece, r"&#[xX]?0*(\p{XDigit}{1,7});?\z", 1)
    code = (
        when(piece.ilike("&#x%"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )
    named = try_element_at(from_json(lit(_NAMED_ENTITIES), "map<string,string>"), piece)
    return when(piece.startswith("&#"), let(code, _code_point_to_char)).otherwise(
        coalesce(named, piece)
    )


def _code_point_to_char(code: Column) -> Column:
    is_scalar = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    return (
        when(code.between(0x80, 0x9F), substring(lit(_WINDOWS_1252), code - 0x7F, 1))
        .when(
            is_scalar,
            decode(unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0"))), "UTF-32"),
        )
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )
