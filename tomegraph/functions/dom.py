"""HTML extraction for the few selectors that depend on element nesting.

Resolving nesting in malformed HTML requires a stack, which column expressions lack, so this is the only module
that parses pages in Python UDFs. It only extracts raw snippets; Spark expressions derive the fields from them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tomegraph.functions.markup import (
    ATTRIBUTES,
    COMMENT,
    RAW_TEXT_ELEMENT,
    attribute_pattern,
)

_TOKEN = re.compile(
    rf"(?ais)<(?:{RAW_TEXT_ELEMENT}|(/?)([a-z][^\s/>]*+){ATTRIBUTES}(>?)|{COMMENT})"
)
_CLASS = re.compile(attribute_pattern("class"), re.ASCII)
_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SCOPE_TAGS = frozenset(
    "applet button caption marquee object table td template th".split()
)
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
_STRUCTURAL_TAGS = _BLOCK_TAGS | _SCOPE_TAGS
_INLINE_BOUNDARY_TAGS = _STRUCTURAL_TAGS - {"p"}
_LIST_ITEM_BOUNDARY_TAGS = _STRUCTURAL_TAGS - {"address", "div", "p"}

# Each rule is (tags to close, boundary tags that stop the search for an open element).
_CLOSED_BY_START_TAG = {
    "a": ({"a"}, _STRUCTURAL_TAGS),
    "li": ({"li"}, _LIST_ITEM_BOUNDARY_TAGS),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _LIST_ITEM_BOUNDARY_TAGS)),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})),
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _STRUCTURAL_TAGS)),
}
_CLOSED_BY_END_TAG = {
    **{tag: ({tag}, _SCOPE_TAGS) for tag in _STRUCTURAL_TAGS},
    **{
        tag: ({tag}, {"table"})
        for tag in "caption table tbody td tfoot th thead tr".split()
    },
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _SCOPE_TAGS)),
    **dict.fromkeys(["body", "html"], ({"body", "html"}, ())),
    "li": ({"li"}, _SCOPE_TAGS | {"ol", "ul"}),
}
_TEXT, _TEXTS = pa.string(), pa.list_(pa.string())

_SLICE_CHARS = 2**18


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Decimal references too long for Python are truncated without changing the result."""
    return unescape(_DECIMAL_ENTITY.sub(r"&#\1", text) if "&#" in text else text)


class _Element:
    """An element whose inner HTML is ``html[start:end]``; ``texts`` holds the spans of its direct text nodes."""

    def __init__(self, tag: str, start_tag: str, start: int, parent: _Element | None):
        self.tag = tag
        self.start_tag = start_tag
        self.start = start
        self.parent = parent
        self.end: int | None = None
        self.texts: list[tuple[int, int]] = []
        self.has_children = self.is_first_child = False

    @property
    def css_class(self) -> str:
        match = _CLASS.match(self.start_tag)
        return _decode_entities(match[1] or "") if match else ""


def _elements_by_tag(html: str) -> dict[str, list[_Element]]:
    """Parse a page and group its elements by tag name, in document order. The ``*`` key holds all elements."""
    elements: dict[str, list[_Element]] = defaultdict(list)
    open_counts: dict[str, int] = defaultdict(int)
    current = _Element("", "", 0, None)

    def close_element(
        tags: Collection[str], boundary_tags: Collection[str], position: int
    ) -> None:
        nonlocal current
        if not any(map(open_counts.get, tags)):
            return
        target = current
        while target.tag not in tags:
            if target.tag in boundary_tags:
                return
            target = target.parent
        while current is not target.parent:
            open_counts[current.tag] -= 1
            current.end, current = position, current.parent

    text_start = 0
    for token in _TOKEN.finditer(html):
        start, end = token.span()
        if start > text_start:
            current.texts.append((text_start, start))
        text_start = end
        is_end_tag, tag, is_complete = token.group(3, 4, 5)
        if not is_complete:
            continue
        tag = tag.lower()
        if is_end_tag and tag == current.tag:
            open_counts[tag] -= 1
            current.end, current = start, current.parent
        elif is_end_tag:
            close_element(
                *_CLOSED_BY_END_TAG.get(tag, ({tag}, _INLINE_BOUNDARY_TAGS)), start
            )
        else:
            if tag in _BLOCK_TAGS and open_counts["p"]:
                close_element({"p"}, _SCOPE_TAGS, start)
            if tag in _CLOSED_BY_START_TAG:
                close_element(*_CLOSED_BY_START_TAG[tag], start)
            element = _Element(tag, token[0], end, current)
            element.is_first_child, current.has_children = (
                not current.has_children,
                True,
            )
            elements[tag].append(element)
            elements["*"].append(element)
            if tag not in _VOID_TAGS:
                open_counts[tag] += 1
                current = element
    if text_start < len(html):
        current.texts.append((text_start, len(html)))
    return elements


def _find_by_class(
    elements: dict[str, list[_Element]], names: Collection[str]
) -> set[_Element]:
    return {
        el
        for name in names
        for el in elements["*"]
        if name in el.start_tag and name in el.css_class.split()
    }


def _find_descendants(
    elements: dict[str, list[_Element]], containers: set[_Element]
) -> set[_Element]:
    descendants: set[_Element] = set()
    for element in elements["*"]:
        if element.parent in descendants or element.parent in containers:
            descendants.add(element)
    return descendants


def _text_content(inner_html: str) -> str:
    parts, position = [], 0
    for token in _TOKEN.finditer(inner_html):
        parts.append(inner_html[position : token.start()])
        if token[1] and token[1].lower() not in ("script", "style"):
            parts.append(token[2])
        position = token.end()
    return "".join(map(_decode_entities, [*parts, inner_html[position:]]))


def _extract_from_html(
    html: Column | str, result_type: pa.DataType, extract: Callable[[str, dict], object]
) -> Column:
    """Apply ``extract`` to each page and its parsed elements in an Arrow UDF. Null pages return null.

    Python objects use several times the memory of the raw text, so pages are deserialised one at a time and
    results are converted back to Arrow in small chunks.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        chunks, results, n_chars = [], [], 0
        for page in (scalar.as_py() for scalar in pages):
            results.append(
                None if page is None else extract(page, _elements_by_tag(page))
            )
            n_chars += len(page or "")
            if n_chars >= _SLICE_CHARS:
                chunks.append(pa.array(results, result_type))
                results, n_chars = [], 0
        return pa.concat_arrays([*chunks, pa.array(results, result_type)])

    return arrow_udf(extract_batch, from_arrow_type(result_type))(html)


def listed_anchor_tags(
    html: Column | str, container_classes: Collection[str]
) -> Column:
    """Extract the first anchor start tag from each ``.container ul > li`` match, for any of ``container_classes``."""

    def extract(page: str, elements: dict) -> list[str]:
        first_anchor: dict[_Element, str] = {}
        for anchor in elements["a"]:
            ancestor = anchor.parent
            while ancestor and ancestor not in first_anchor:
                first_anchor[ancestor], ancestor = anchor.start_tag, ancestor.parent
        lists = _find_descendants(
            elements, _find_by_class(elements, container_classes)
        ).intersection(elements["ul"])
        return [
            first_anchor[item]
            for item in elements["li"]
            if item.parent in lists and item in first_anchor
        ]

    return _extract_from_html(html, _TEXTS, extract)


def extract_content_blocks(
    html: Column | str, content_classes: Collection[str]
) -> Column:
    """Extract the inner HTML of the first ``h1`` (``title``) and of paragraphs under any of ``content_classes``.

    ``direct`` matches ``.content > p``, ``nested`` matches ``.content div:first-child > div > p`` and
    ``wrapped`` matches ``.content > div > p``.
    """

    def extract(page: str, elements: dict) -> tuple:
        def get_paragraphs(parents: set[_Element]) -> list[str]:
            return [page[p.start : p.end] for p in elements["p"] if p.parent in parents]

        def get_divs(parents: set[_Element]) -> set[_Element]:
            return {div for div in elements["div"] if div.parent in parents}

        blocks = _find_by_class(elements, content_classes)
        first_divs = {
            div for div in elements["div"] if div.is_first_child
        } & _find_descendants(elements, blocks)
        title = next((page[h1.start : h1.end] for h1 in elements["h1"]), None)
        return (
            title,
            get_paragraphs(blocks),
            get_paragraphs(get_divs(first_divs)),
            get_paragraphs(get_divs(blocks)),
        )

    return _extract_from_html(
        html,
        pa.struct(
            {"title": _TEXT, "direct": _TEXTS, "nested": _TEXTS, "wrapped": _TEXTS}
        ),
        extract,
    )


def extract_article_text(html: Column | str, container_tag: str) -> Column:
    """Extract the decoded text of the first ``h1`` (``title``) and of each ``p`` inside a ``container_tag``."""

    def extract(page: str, elements: dict) -> tuple:
        descendants = _find_descendants(elements, set(elements[container_tag]))
        title = next(
            (_text_content(page[h1.start : h1.end]) for h1 in elements["h1"]), None
        )
        return title, [
            _text_content(page[p.start : p.end])
            for p in elements["p"]
            if p in descendants
        ]

    return _extract_from_html(
        html, pa.struct({"title": _TEXT, "paragraphs": _TEXTS}), extract
    )


def extract_bestiary_fields(
    html: Column | str,
    hub_texts: Collection[str],
    child_classes: Collection[str],
    title_classes: Collection[str],
    level_classes: Collection[str],
) -> Column:
    """Classify a page as a hub or creature page, and extract its child links and candidate creature names.

    ``is_hub`` is true if a direct text node of a ``b`` is in ``hub_texts``. For hubs, ``child_tags`` holds the
    start tags of anchors directly inside an ``li`` with a child class. ``title_text`` is the first direct text
    node of a ``p`` with a title class, and ``level_text`` is the first sibling text node of a ``span`` with a
    level class. Classes are matched against the entire ``class`` attribute.
    """

    def extract(page: str, elements: dict) -> tuple:
        def get_first_text(candidates: Iterator[_Element]) -> str | None:
            span = min(
                (element.texts[0] for element in candidates if element.texts),
                default=None,
            )
            return span and _decode_entities(page[slice(*span)])

        is_hub = any(
            _decode_entities(page[start:end]) in hub_texts
            for b in elements["b"]
            for start, end in b.texts
        )
        items = {
            item
            for item in elements["li"]
            if is_hub and item.css_class in child_classes
        }
        return (
            is_hub,
            [anchor.start_tag for anchor in elements["a"] if anchor.parent in items],
            get_first_text(p for p in elements["p"] if p.css_class in title_classes),
            get_first_text(
                span.parent
                for span in elements["span"]
                if span.css_class in level_classes
            ),
        )

    fields = {
        "is_hub": pa.bool_(),
        "child_tags": _TEXTS,
        "title_text": _TEXT,
        "level_text": _TEXT,
    }
    return _extract_from_html(html, pa.struct(fields), extract)
