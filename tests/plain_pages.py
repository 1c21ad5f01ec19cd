"""Reference page extraction built on the standard library's HTML parser, used to validate the Spark jobs."""

import re
from functools import cache
from html.parser import HTMLParser

_BLOCKS = set("article div footer h1 h2 li main nav ol p table ul".split())
_URL = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?")


class Node:
    def __init__(self, tag, attributes, parent, start):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.start = start
        self.end = None
        self.css = attributes.get("class") or ""
        self.content = []

    def above(self):
        return [self.parent, *self.parent.above()] if self.parent else []

    def children(self):
        return [
            item
            for item in self.content
            if isinstance(item, Node) and item.tag != "#comment"
        ]

    def find(self, tag):
        return [
            node
            for child in self.children()
            for node in [child] * (child.tag == tag) + child.find(tag)
        ]

    def texts(self):
        """Return a (parent node, text) pair for each descendant text node."""
        return [
            pair
            for item in self.content
            for pair in (item.texts() if isinstance(item, Node) else [(self, item)])
        ]

    def text(self):
        return "".join(text for _, text in self.texts())


class Page(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.html = html
        self.line_starts = [0, *(match.end() for match in re.finditer("\n", html))]
        self.root = self.node = Node("", {}, None, 0)
        self.feed(html)
        self.close()

    def here(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCKS:
            self.handle_endtag("p")
        open_list_tags = [
            node.tag
            for node in [self.node, *self.node.above()]
            if node.tag in ("li", "ul", "ol")
        ]
        if tag == "a" or tag == "li" and open_list_tags[:1] == ["li"]:
            self.handle_endtag(tag)
        node = Node(
            tag,
            dict(reversed(attrs)),
            self.node,
            self.here() + len(self.get_starttag_text()),
        )
        self.node.content.append(node)
        if tag not in ("br", "meta"):
            self.node = node

    def handle_endtag(self, tag):
        if tag in [node.tag for node in [self.node, *self.node.above()]]:
            closed_tag = None
            while closed_tag != tag:
                closed_tag, self.node.end, self.node = (
                    self.node.tag,
                    self.here(),
                    self.node.parent,
                )

    def handle_data(self, data):
        """Merge adjacent text chunks, since the parser splits text at an unescaped "<"."""
        content = self.node.content
        if content and isinstance(content[-1], str):
            content[-1] += data
        elif self.node.tag not in ("script", "style"):
            content.append(data)

    def handle_comment(self, data):
        self.node.content.append(Node("#comment", {}, self.node, 0))

    def inner(self, node):
        return (
            self.html[node.start : node.end]
            .replace("<br/>", "<br>")
            .replace("<br />", "<br>")
        )


parse = cache(Page)


def get_latest_fetches(*logs):
    fetches = sorted(
        (row for log in logs for row in log),
        key=lambda row: (row["fetched_at"], row["fetch_id"]),
    )
    return {row["url"]: row for row in fetches if row["html"] is not None}


def parse_latest_pages(*logs):
    return {url: parse(row["html"]) for url, row in get_latest_fetches(*logs).items()}


def hrefs(anchors):
    return [
        anchor.attributes["href"] or ""
        for anchor in anchors
        if "href" in anchor.attributes
    ]


def resolve_url(base, href):
    """Resolve ``href`` against ``base`` following the steps in RFC 3986, section 5.2."""
    base_scheme, base_host, base_path, base_query = _URL.match(base).groups("")
    scheme, host, path, query = _URL.match(href).groups("")
    if not scheme and not host:
        if not path:
            return base_scheme + base_host + base_path + (query or base_query)
        if not path.startswith("/"):
            path = (
                "/"
                if base_host and not base_path
                else base_path[: base_path.rfind("/") + 1]
            ) + path
        host = base_host
    normalized_path = ""
    while path:
        if match := re.match(r"\.\.?(/|\Z)", path):
            path = path[match.end() :]
        elif match := re.match(r"/(\.\.?)(/|\Z)", path):
            path = "/" + path[match.end() :]
            normalized_path = (
                normalized_path.rpartition("/")[0]
                if match[1] == ".."
                else normalized_path
            )
        else:
            segment = re.match(r"/?[^/]*", path)[0]
            normalized_path = normalized_path + segment
            path = path[len(segment) :]
    return (scheme or base_scheme) + host + normalized_path + query


def links(pages):
    return [
        (url, position, href, resolve_url(url, href))
        for url, page in pages.items()
        for position, href in enumerate(hrefs(page.root.find("a")))
    ]


def _has_class(nodes, *class_names):
    return any(name in node.css.split() for node in nodes for name in class_names)


def listing_links(pages):
    rows = []
    for url, page in pages.items():
        if url.endswith("/all-spells/"):
            items = [li for li in page.root.find("li") if li.parent.tag == "ul"]
            anchors = [
                a
                for li in items
                if _has_class(li.parent.above(), "ogn-childpages")
                for a in li.find("a")[:1]
            ]
            rows += [
                (url, position, resolve_url(url, href))
                for position, href in enumerate(hrefs(anchors))
            ]
    return rows


def content(page, lenient=False):
    """Return the page's title, paragraphs and detected layout."""
    class_names = ["article-content", "article-content-old"][: 1 + lenient]
    title = next(map(page.inner, page.root.find("h1")), None)
    paragraphs = page.root.find("p")
    div_paragraphs = [p for p in paragraphs if p.parent.tag == "div"]
    direct = [p for p in paragraphs if _has_class([p.parent], *class_names)]
    first_child_divs = [
        div for div in page.root.find("div") if div.parent.children()[0] is div
    ]
    wrapper_divs = [
        div for div in first_child_divs if _has_class(div.above(), *class_names)
    ]
    fallback = [p for p in div_paragraphs if p.parent.parent in wrapper_divs]
    fallback += [
        p for p in div_paragraphs if _has_class([p.parent.parent], *class_names)
    ]
    return (
        title,
        list(map(page.inner, direct or fallback)),
        "direct" if direct else "fallback" if fallback else "none",
    )


def _find_matches(pattern, fragment):
    return list(
        re.finditer(
            pattern.replace(r"\s", r"(?u:\s)").replace("SPACE", "\\s\xa0"),
            fragment,
            re.ASCII,
        )
    )


def _parse_school(fragment):
    for m in _find_matches(
        r"<b>(\w+)</b>\s(<a.*?>(\w+)</a>)(?:\s\(?(\w+)\)?|\s\(<a.*?>(\w+)</a>\))?",
        fragment,
    )[-1:]:
        return m[1], m[3], m[2], m[5 if "(<a" in fragment else 4]
    return "", "", "", ""


def _parse_classes(fragment):
    matches = _find_matches(r"<a.*?>(\w+)(?:/(\w+))?</\w+>\s(\d+)", fragment)
    for m in [m for m in matches if m[2]] + matches[-1:]:
        return [
            (name, int(m[3]) if int(m[3]) < 2**31 else None)
            for name in m.group(1, 2)
            if name
        ]
    return [("", None)]


def _parse_casting(line):
    for m in _find_matches(r"<b>([\wSPACE+?]+)</b>\s(\d+\s\w+|.*)", line)[-1:]:
        items = [item.strip() for item in line.split("</b>")[1].split(",")]
        return (m[1], None, items) if "," in line else (m[1], m[2], None)
    return "", "", None


def _parse_effect(fragment):
    matches = _find_matches(
        r"<b>([\wSPACE+?]+)</b>\s(?:([\wSPACE()+?]+)|(<a.*?>(\w+)</a>([\wSPACE()+?]+)))",
        fragment,
    )
    for m in matches[-1:]:
        return (
            m[1],
            m[2] or m[4] + m[5],
            next((match[3] for match in reversed(matches) if match[3]), ""),
        )
    for m in _find_matches(r"<b>(\w+)</b>\s(<a.*?>(\w+)</a>)", fragment)[-1:]:
        return m.group(1, 3, 2)
    return "", "", ""


def spell(page, lenient=False):
    title, paragraphs, _ = content(page, lenient)
    header = (paragraphs or [""])[0].split(";")
    marker_indices = [
        n for n, paragraph in enumerate(paragraphs) if "DESCRIPTION" in paragraph
    ]
    return {
        "title": title,
        "school": _parse_school(header[0]),
        "classes": [
            entry
            for part in header[1:2]
            for fragment in part.split(",")
            for entry in _parse_classes(fragment)
        ],
        "casting": [
            _parse_casting(line)
            for paragraph in paragraphs[2:3]
            for line in paragraph.split("<br>")
        ]
        or None,
        "effects": [
            _parse_effect(part)
            for paragraph in paragraphs[4:5]
            for part in re.split("<br>|;", paragraph)
        ],
        "description": paragraphs[marker_indices[0] + 1 :] if marker_indices else [],
    }


def collection(fetches, lenient=False):
    pages = parse_latest_pages(fetches)
    return {
        target: spell(pages[target], lenient)
        for _, _, target in listing_links(pages)
        if target in pages
    }


def is_hub(page, lenient=False):
    return any(
        text in b.content
        for b in page.root.find("b")
        for text in ["Subpages", "Subpages:"][: 1 + lenient]
    )


def children(page, lenient=False):
    class_names = ["page new parent", "page new"][: 1 + lenient]
    anchors = [
        a
        for a in page.root.find("a")
        if a.parent.tag == "li" and a.parent.css in class_names
    ]
    return hrefs(anchors) if is_hub(page, lenient) else []


def index_hrefs(url, page):
    return hrefs(page.root.find("a")) if url.endswith("/monster-listings/") else []


def verdict(href, lenient=False):
    if lenient:
        return (
            "seed"
            if re.search("monster-listings/[A-Za-z-]+/[a-z]", href)
            else "no_match"
        )
    if not re.search("monster-listings/[a-z]+/[a-z]", href):
        return "no_match"
    return "template" if "templates/" in href else "seed"


def slug_title(url):
    return url.split("/")[-1].replace("-", " ").title()


def name(url, page, lenient=False):
    candidates = {
        "title": [
            p
            for p in page.root.find("p")
            if p.css in ["title", "title big"][: 1 + lenient]
        ],
        "level": [
            span.parent for span in page.root.find("span") if span.css == "level"
        ],
    }
    texts = page.root.texts()
    matches = (
        (text.strip(), source)
        for source in candidates
        for node, text in texts
        if node in candidates[source]
    )
    return next(matches, (slug_title(url[:-1]), "url"))


def spell_hrefs(page, lenient=False):
    return hrefs(
        a
        for a in page.root.find("a")
        if a.css in ["spell", "spell rare"][: 1 + lenient]
    )


def crawl(pages, lenient=False):
    """Crawl breadth-first from the seed URLs and return the depth of each reachable URL."""
    index_links = [
        href for url, page in pages.items() for href in index_hrefs(url, page)
    ]
    queue = [(href, 0) for href in index_links if verdict(href, lenient) == "seed"]
    depths = {}
    for url, depth in queue:
        if url not in depths:
            depths[url] = depth
            queue += [
                (child, depth + 1)
                for child in children(pages.get(url, parse("")), lenient)
            ]
    return depths


def creatures(pages, lenient=False):
    leaf_pages = {
        url: pages[url]
        for url in crawl(pages, lenient)
        if url in pages and not is_hub(pages[url], lenient)
    }
    return [
        (
            name(url, page, lenient)[0],
            list(map(slug_title, spell_hrefs(page, lenient))),
            url,
        )
        for url, page in leaf_pages.items()
    ]
