"""Unit tests for column expressions. The markup and malformed JSON are synthetic test data."""

import json
import random

import pytest
from pyspark.sql.functions import array, col, concat, explode, lit

from tests import plain_pages
from tests.support import plain_value
from tomegraph.functions import dom, markup, spell_fields, text, urls
from tomegraph.sources.documents import parse_documents, find_invalid_documents


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against a dict of inputs and expected outputs."""

    def assert_expression(expression, cases):
        input_df = spark.range(1).select(explode(lit(list(cases))).alias("given"))
        results = input_df.select("given", expression(col("given"))).collect()
        assert dict(plain_value(results)) == {
            given: plain_value(expected) for given, expected in cases.items()
        }

    return assert_expression


def _as_paragraph(index, extract_field):
    return lambda paragraph: extract_field(array(*[lit("")] * index, paragraph))


def test_url_resolution_matches_rfc_3986_examples(check):
    # Section 5.4 of RFC 3986, with the fragments dropped.
    examples = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q",
        "g;x?y#s": "http://a/b/c/g;x?y",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/../g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/../x": "http://a/b/c/g",
        "http:g": "http:g",
    }
    check(lambda href: urls.resolve(lit("http://a/b/c/d;p?q"), href), examples)


@pytest.mark.parametrize("base", ["HTTPS://Host", "http://h/a/./é//b/../c?q/r#f"])
def test_url_resolution_matches_reference_on_random_links(check, base):
    rng = random.Random(base)
    tokens = ["/", "/", ".", "..", "a", "É", "?", "#", "//", "x:", "http://o"]
    links = {"".join(rng.choices(tokens, k=rng.randint(0, 7))) for _ in range(400)}
    check(
        lambda href: urls.resolve(lit(base), href),
        {link: plain_pages.resolve_url(base, link) for link in links},
    )


def test_slug_title_matches_python_title_case(check):
    slugs = [
        "/a/owl's-3rd-eye",
        "ÉTÉ-chaud?x=y",
        "a/",
        "--a- b--",
        "ǆem-ßa-ΟΔΟΣ",
        "字a字b",
        "owl’s_eye",
    ]
    check(text.slug_title, {slug: plain_pages.slug_title(slug) for slug in slugs})


def test_tokenization_skips_tags_and_entities(check):
    cases = {
        "A<b x>É&amp;2d6_x &; <": ["a", "é", "2d6", "x"],
        "&amp ٣½\U00010400": ["amp", "٣", "\U00010428"],
        "": [],
    }
    check(text.words, cases)


def test_href_extraction_matches_browser_parsing(check):
    cases = {
        "<A HREF=a><a href = 'b' href=c><a\nhref><a/href=d/>": ["a", "b", "", "d/"],
        '<a title="href=no >" data-href=no hreflang=no href="it\'s">': ["it's"],
        '<abbr href=no><img alt="<a href=no>">1 < 2 <a name=x></a href=no>': [],
        "<!--><a href=a><!-- <a href=no> --><a href=b><!-- <a href=no>": ["a", "b"],
        "<SCRIPT>'</scripts><a href=no>'</script ><a href=a><textarea><a href=no>": [
            "a"
        ],
        '<a href=a><a href="cut': ["a"],
        "<p>x</p>" * 50_000 + "<a href=last>": ["last"],
    }
    check(lambda html: markup.hrefs(markup.anchor_tags(html)), cases)


def test_decodes_attribute_entities(check):
    cases = {
        "?a=1&amp;b&amp;amp;": "?a=1&b&amp;",
        "?a&copy=2&copy;&copy-&copyx&nosuch;": "?a&copy=2©©-&copyx&nosuch;",
        "&#39;&#x1F525;&#00065x&#128;&apos;&": "'\U0001f525Ax€'&",
        "&#0;&#xD800;&#99999999999;": "�" * 3,
        "&#;&#xZ&#top": "&#;&#xZ&#top",
    }
    check(markup.decode_attribute, cases)


def test_unclosed_paragraphs_match_browser_parsing(check):
    cases = {
        "<p>a<p>b<ul><li>c</ul>": ["a", "b"],
        "<p><b>a<br><P>b</div>c": ["<b>a<br>", "b"],
        "<p>a</i>b<hr>c": ["a</i>b"],
        "<table><tr><td><p>no<td></div></table><p>a": ["a"],
        "<p>a<!-- <p> --><script></p></script>b": [
            "a<!-- <p> --><script></p></script>b"
        ],
        "<p>x" * 20_000: ["x"] * 20_000,
        "<p>deep" + "<div><p>no</i><li></li>" * 30_000: ["deep"],
    }
    check(
        lambda body: dom.extract_content_blocks(
            concat(lit("<div class='a c'>"), body), "c"
        )["direct"],
        cases,
    )


def test_text_decoding_handles_malformed_and_oversized_entities(check):
    cases = {
        "a &amp b &notit; &#10;": "a & b ¬it; \n",
        f"&#{'0' * 5000}65;&#{'9' * 5000};": "A\N{REPLACEMENT CHARACTER}",
    }
    check(
        lambda title: dom.extract_article_text(concat(lit("<h1>"), title), "article")[
            "title"
        ],
        cases,
    )


def test_parses_school(check):
    link = '<a href="/e">ember</a>'
    cases = {
        f'<b>School</b> {link} (<a href="/g">glow</a>); x': (
            "School",
            "ember",
            link,
            "glow",
        ),
        f"<b>School</b>\xa0{link} (glow)": ("School", "ember", link, "glow"),
        f"<b>School</b> {link} [fire]": ("School", "ember", link, None),
        f"<b>School</b> {link} hot (<a>glow</a>)": ("School", "ember", link, None),
        f"<b>Old</b> <a>x</a>, <b>New</b> {link}": ("New", "ember", link, None),
        f"&nbsp;<b>School</b> {link}": ("", "", "", ""),
    }
    check(_as_paragraph(0, spell_fields.school), cases)


def test_parses_class_levels(check):
    cases = {
        "no second piece": [],
        ";<a>bard</a> 2, <a>sorcerer/wizard</a> 3; <a>ignored</a> 1": [
            ("bard", 2),
            ("sorcerer", 3),
            ("wizard", 3),
        ],
        ";<a>a</a> 1 <a>b</a> 2": [("b", 2)],
        ";<a>a</a> 1 <a>b/c</a> 2 <a>d/e</a> 3": [("b", 2), ("c", 2)],
        ";<a>war priest</a> 2,<a>a/b/c</a> 1,": [("", None)] * 3,
        ";<a>bard</a> 2147483648": [("bard", None)],
    }
    check(_as_paragraph(0, spell_fields.class_levels), cases)


def test_parses_casting(check):
    cases = {
        "<b>Casting Time</b> 1 standard action<br>": [
            ("Casting Time", "1 standard", None),
            ("", "", None),
        ],
        "<b>Components</b> V ": [("Components", "V ", None)],
        "<b>Components</b> V, M (salt, ash),": [
            ("Components", None, ["V", "M (salt", "ash)", ""])
        ],
        "<b>A</b> 1 x, <b>B</b> y": [("B", None, ["1 x", "<b>B"])],
        "no label, here": [("", "", None)],
        "<b>Long</b> " + "x" * 100_000: [("Long", "x" * 100_000, None)],
    }
    check(_as_paragraph(2, spell_fields.casting), cases)


def test_parses_effects(check):
    cases = {
        "<b>Range</b> close (25 ft. + 5 ft.)": [("Range", "close (25 ft", "")],
        "<b>Saving Throw</b> <a>Will</a> half; <b>SR</b> yes": [
            ("Saving Throw", "Will half", "<a>Will</a> half"),
            ("SR", "yes", ""),
        ],
        "<b>A</b> <a>x</a> y. <b>B</b> z": [("B", "z", "<a>x</a> y")],
        "<b>Target</b> <a>you</a>": [("Target", "you", "<a>you</a>")],
        "<b>Saving Throw</b> <a>none</a>": [("", "", "")],
    }
    check(_as_paragraph(4, spell_fields.effects), cases)


def test_document_must_be_single_valid_json_object(spark):
    valid_docs = [
        "{}",
        ' {"a": {"b": 1, "b": 2}}\r\n',
        '{"title": "a", "title": "b"}',
        '{"school": {"a": 1, "a": 2}}',
    ]
    invalid_docs = [
        "{}{}",
        "{},{}",
        "{}]",
        "{}}",
        '{},"a":1',
        '{"a": NaN}',
        '{"a":"b"}],"more":[{"a":"q"}',
        "{}]}",
    ]
    invalid_docs += ['{"a": 1,}', '{"a": "\t"}', "[{}]", '"{}"', "1", '""']
    docs_df = spark.createDataFrame(
        [(doc,) for doc in valid_docs + invalid_docs], "doc string"
    )
    assert [
        row.doc for row in parse_documents(docs_df).filter("is_object").collect()
    ] == valid_docs
    assert [
        row.doc for row in find_invalid_documents(docs_df).collect()
    ] == invalid_docs


def test_parses_large_and_deeply_nested_objects(spark, odd):
    extra_fields = [
        f'"x": {"9" * 5000}',
        f'"x": {"[" * 1100}{"]" * 1100}',
        '"effects": [{"x": 1, "x": 2}], "effects": null',
    ]
    docs = [
        row["doc"]
        for row in odd.rows("spell_docs")
        if (row["doc"] or "").startswith('{"')
    ]

    def parse(texts):
        docs_df = spark.createDataFrame(
            [(text,) for text in texts], "doc string"
        ).coalesce(1)
        return parse_documents(docs_df).drop("doc").collect()

    assert parse(
        f"{{{extra}, {doc[1:]}" for extra in extra_fields for doc in docs
    ) == parse(docs) * len(extra_fields)
    (large_doc,) = parse(
        [json.dumps({"title": "Long", "description": ["x" * 21_000_000]})]
    )
    assert (large_doc.title, len(large_doc.description[0])) == ("Long", 21_000_000)
