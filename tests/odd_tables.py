"""Small input tables covering edge cases. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import datetime

from tests.support import write_tables

LISTING_URL = "https://a.example/magic/all-spells/"
BESTIARY_URL = "https://a.example/bestiary/monster-listings/"


def day(day_of_month, hour=0):
    return datetime(2025, 3, day_of_month, hour)


def spell_page(
    title, classes='<a href="/w">sorcerer/wizard</a> 3', components="V", wrap="{}"
):
    paragraphs = (
        f'<p><b>School</b> <a href="/s">illusion</a> (<a href="/g">glamer</a>); <b>Level</b> {classes}</p>'
        f"<p>CASTING<p><b>Casting Time</b> 1 standard action<br/><b>Components</b> {components}</p><p>EFFECT</p>"
        '<p><b>Range</b> close (25 ft.)<br /><b>Saving Throw</b> <a href="/x">Will</a> negates; <b>Odd</b> a&amp;b</p>'
        "<P>DESCRIPTION</P><p></p><p>You move <i>silently</i>. DESCRIPTION"
    )
    return f'<h1>{title}</h1><div class="x article-content">{wrap.format(paragraphs)}</div><p>footer'


def listing_page(*hrefs):
    items = "".join(
        f"<li><span><a href='{href}'>x</a></span> <a href=other>y</a>" for href in hrefs
    )
    edge_case_items = '<li>no link<li><a name="n"></a><a href="skipped"></a><li><ul><li><a href="nested">n</a></ul>'
    unrelated_list = '<ul><li><a href="outside"></a></ul>'
    return f'{unrelated_list}<div class="ogn-childpages"><ul>{items}{edge_case_items}</ul><ol><li><a href=o>'


def creature_page(heading, *slugs):
    anchors = "".join(f'<A HREF="/spells/{slug}" CLASS="spell">x</a>' for slug in slugs)
    non_matching = '<a class="spell rare" href="/no"></a><a class="spell"></a><!-- <a class="spell" href="/no"> -->'
    return f"<script>'<b>Subpages</b>'</script>{heading}{anchors}{non_matching}"


def hub_page(*paths, label="Subpages"):
    items = "".join(
        f'<li class="page new parent"><a href="{BESTIARY_URL}{path}">x</a>'
        for path in paths
    )
    non_matching = '<li class="page new"><a href="no"></a><li class="page new parent"><i><a href="no"></a></i><a></a>'
    return f"<b>{label}</b><ul>{items}{non_matching}</ul>"


def spell_document(
    title,
    classes=(("sorcerer", 1),),
    values=("1 standard", "V"),
    school="ember",
    text="Hot &amp; <b>red</b>",
):
    return json.dumps(
        {
            "title": title,
            "school": {"type": "School", "value": school, "link": ""},
            "classes": [{"class": name, "level": level} for name, level in classes],
            "casting": [{"type": "Any", "value": value} for value in values],
            "description": [text, text],
        }
    )


def _spell_pages():
    updated_listing = listing_page(
        "./plain",
        "../all-spells/late",
        "edited",
        "restyled",
        "empty",
        "dead",
        "wrapped",
    )
    fetches = [
        (
            LISTING_URL,
            listing_page(
                "plain", "dropped", "edited", "restyled", "dead", "plain#again"
            ),
            day(1),
        ),
        (LISTING_URL, updated_listing, day(23)),
        (LISTING_URL, None, day(27)),
        (
            "https://b.example/all-spells/",
            listing_page("//a.example/magic/all-spells/plain", "", "?a=1&amp;b"),
            day(2),
        ),
        (LISTING_URL + "plain", spell_page("Quiet &amp; Step"), day(2)),
        (LISTING_URL + "dropped", spell_page("Dropped"), day(2)),
        (
            LISTING_URL + "late",
            spell_page("Late", '<a href="/s">Sorcerer</a> 2, war priest 1,', "v"),
            day(3),
        ),
        (LISTING_URL + "edited", spell_page("Old"), day(3)),
        (LISTING_URL + "edited", spell_page("Loses the tie"), day(22)),
        (
            LISTING_URL + "edited",
            spell_page("New", "<a>bard</a> 99999999999", "V, M (salt,\xa0ash),"),
            day(22),
        ),
        (LISTING_URL + "restyled", spell_page("Same", wrap="<div>{}</div>"), day(25)),
        (LISTING_URL + "restyled", spell_page("Same"), day(4)),
        (
            LISTING_URL + "wrapped",
            spell_page("Deep", wrap="<div><div>{}</div></div><div><p>note</div>"),
            day(24),
        ),
        (
            LISTING_URL + "nested",
            '<h2>No title</h2><div class="article-content"><p>stub',
            day(5),
        ),
        (LISTING_URL + "empty", "", day(5)),
        (LISTING_URL + "dead", None, day(5)),
        (LISTING_URL + "unlisted", spell_page("Unlisted"), day(5)),
        (LISTING_URL + "failed-and-never-linked", None, day(5)),
        (LISTING_URL + "dropped", spell_page("Renamed after being dropped"), day(26)),
    ]
    rows = [(fetch_id, *fetch) for fetch_id, fetch in enumerate(fetches)]
    return [
        *rows,
        rows[4],
        rows[16],
        (99, "https://a.example", '<a href="from-spells">', day(9)),
    ]


def _bestiary_pages():
    seeds = [
        "fey/sprite/",
        "fey/sprite/",
        "fey/hub0/",
        "fey/hub3/",
        "fey/gone/",
        "fey/turned/",
        "fey/back/",
    ]
    excluded = ["big-cats/lion/", "Fey/upper/", "templates/ghost/"]
    index = (
        "".join(f'<a href="{BESTIARY_URL}{path}">x</a>' for path in seeds + excluded)
        + '<a>none</a><a href="mailto:x">'
    )
    sprite = creature_page(
        '<p class="title">&nbsp;Spr&iacute;te <i>x</i>', "fly", "zap", "fly", "a/"
    )
    hub_chain = [
        (f"fey/hub{n}/", hub_page(f"fey/hub{n + 1}/", "fey/sprite/"), day(2))
        for n in range(12)
    ]
    fetches = [
        ("", f'<a href="{BESTIARY_URL}fey/forgotten/">', day(1)),
        ("", index, day(2)),
        (
            "fey/turned/",
            hub_page("fey/turned/", "fey/blank/", label="Sub&#112;ages"),
            day(9),
        ),
        ("fey/back/", hub_page("fey/only-in-old-version/"), day(3)),
        *hub_chain,
        (
            "fey/hub12/",
            hub_page(
                "fey/hub9/", "fey/old-owl's-3rd", "fey/fly/", "fey/zap/", "fey/missing/"
            ),
            day(3),
        ),
        ("fey/sprite/", sprite, day(4)),
        (
            "fey/old-owl's-3rd",
            creature_page('<p class="title big">No</p>', "owl's-3rd-eye?x=1&amp;y"),
            day(4),
        ),
        (
            "fey/fly/",
            creature_page(
                '<div><i>x</i> Fly <span class="level">1</span>rest</div>', "fly"
            ),
            day(4),
        ),
        (
            "fey/zap/",
            creature_page(
                '<p class="title"><b>x</b></p><p class="title">Zap</p>', "ÉTÉ-chaud"
            ),
            day(4),
        ),
        (
            "fey/blank/",
            creature_page(
                '<p class="title"> <span class="level">1</span>Name</p>', "wish"
            ),
            day(4),
        ),
        ("fey/gone/", None, day(4)),
        ("fey/gone/", None, day(5)),
        ("big-cats/lion/", hub_page("big-cats/cub/"), day(5)),
        ("big-cats/cub/", hub_page("fey/sprite/", label="<i>Subpages</i>"), day(5)),
        ("fey/alone/", "", day(5)),
        ("fey/turned/", creature_page("", "late"), day(8)),
        ("fey/back/", creature_page("", "zap"), day(8)),
    ]
    rows = [
        (fetch_id, BESTIARY_URL + path, html, fetched_at)
        for fetch_id, (path, html, fetched_at) in enumerate(fetches)
    ]
    return [
        *rows,
        rows[22],
        rows[17],
        (99, "https://a.example", '<a href="from-bestiary"><a href="#top">', day(9)),
    ]


def _spell_docs():
    docs = [
        spell_document("Fly"),
        spell_document("Fly", school="wind", text="Air, AIR; élan 2d6"),
        spell_document(
            "FLY!", [("wizard", 1), ("wizard", 0), ("sorcerer", 4)], school=""
        ),
        spell_document(
            "Zap", [("Sorcerer", 2)], ["1 standard", "v"], "wind", "air a<b"
        ),
        spell_document("Owl's Eye", [("sorcerer", 0)], [["1 round", "V"], "V"]),
        spell_document("Zip", [("sorcerer", -1)], ["V", "V"]),
        spell_document("Split", [("sorcerer", 5), ("bard", 1), ("bard", 12)]),
        spell_document("Listed", values=["x", ["V", "é/\U0001f525", None]]),
        spell_document(
            "Text level",
            [
                ("sorcerer", "3"),
                ("wizard", 3.0),
                ("", ""),
                (None, 1),
                ("wizard", 2**40),
            ],
        ),
        spell_document("First", values=["V"]),
        spell_document("Spaced", values=["", "V "]),
        spell_document(None),
        spell_document(""),
        spell_document("!!!"),
        spell_document(7, school=7, text=7),
        '{"casting": [null, {"value": "V"}], '
        '"classes": [5, null, [], {"level": 0, "class": "sorcerer"}], "x": [[true]]}',
        '{"t\\u0069tle": "F\\u006cy", "classes": {"class": "sorcerer"}, "casting": "V", "school": [], "effects": []}',
        " {}\n",
        spell_document("Cut")[:-1],
        spell_document("Trailing") + " x",
        f"[{spell_document('In a list')}]",
        "{'title': 'Quotes'}",
        "null",
        "",
        None,
    ]
    return [(3 * i - 5, doc, day(1 + (7 - i) % 3)) for i, doc in enumerate(docs)]


def _creatures():
    rng = random.Random(5)
    shared_spells = [f"Spell {letter}" for letter in "ABCDEFGHI"]
    records = [
        ("Imp", ["Fly", "Fly", "Shadow", "", None, " "], "/imp/", day(1)),
        ("Imp", ["Fly", "Light"], "/imp-2/", day(2)),
        (
            "Imp Lord",
            ["Zap", "Zop", "Za", "Owl'S Eye", "Owls  eye", "Owl Eye"],
            "/imp/",
            day(22),
        ),
        ("Shadow", ["Fly", "Shadow", "?"], "/shadow/", day(3)),
        ("Loner", ["Loner"], "/loner/", day(3)),
        ("Ogre", ["Stomp"], "/ogre/", day(4)),
        ("Ogre", ["Loses the tie"], "/ogre/", day(25)),
        ("Ogre", [], "/ogre/", day(25)),
        ("", ["Wish", "Ogre"], "/blank/", day(5)),
        (None, ["Wish"], "/null/", day(5)),
        (" ", ["fly", "Flyy"], "/space/", day(6)),
        ("Nothing", None, "/nothing/", day(6)),
        ('A & <"B">\n\U0001f409', ["Fly", "\U0001f525", "\uff21"], "/markup/", day(7)),
        *(
            (
                f"Kin {i}",
                ["Fly", *rng.sample(shared_spells, rng.randint(4, 8))],
                f"/kin/{i}/",
                day(1 + i),
            )
            for i in range(26)
        ),
        (
            "Archmage",
            shared_spells + [f"Rare {i}" for i in range(30)],
            "/archmage/",
            day(8),
        ),
    ]
    rows = [(i - 3, *record) for i, record in enumerate(records)]
    return [*rows, rows[0], rows[20]]


def _index_lines():
    def make_entry(spell, creatures):
        return json.dumps(
            {"Sort": spell, "Liste des créatures": creatures},
            ensure_ascii=spell == "Fly",
        )

    lines = [
        make_entry("Fly", ["Shadow", "Imp", "Imp", None, 5, "", "Gone"]),
        make_entry("Shadow", ["Imp"]),
        make_entry("Light", ["Imp"]),
        make_entry("Both", ["Both", 'A & <"B">\n\U0001f409']),
        make_entry("Imp", []),
        make_entry("Fly", ["Light"]),
        make_entry("Fly", ["Light"]),
        make_entry("", ["Nameless"]),
        make_entry("No list", "Imp"),
        make_entry(3, ["Orphan"]),
        '{"Sort": "Bare", "extra": {"n": 1.50}}',
        make_entry("Cut", ["Imp"])[:-2],
        "[]",
        "",
        None,
    ]
    return [(10 * i, line) for i, line in enumerate(lines)][::-1]


def _edge_lines():
    ring = [f"http://ring/{n} http://ring/{(n + 1) % 23}" for n in range(23)]
    star = [f"http://star/hub http://star/{n}" for n in range(12)]
    star += [f"http://star/{n}\thttp://star/hub" for n in range(11)]
    lines = [
        *ring,
        *star,
        *[
            "a b",
            " a \t b\r",
            "a z extra",
            "b\va",
            "A a",
            "self self",
            "x\xa0y self",
            "entry http://ring/0",
        ],
        *[
            "p q",
            "q p",
            "q self",
            "\U0001f409 \uff21",
            "\uff21 \U0001f409",
            "one",
            "  ",
            "",
            None,
        ],
    ]
    sites = ["ring", "star", None, "", "ring", "star"]
    return [
        (99 - n, sites[n % 6], line, day(20 + n % 4, 23))
        for n, line in enumerate(lines + lines[:5])
    ]


def _saved_searches():
    return [
        (1, ["wizard", "sorcerer", "wizard", None], 4, "V"),
        (2, ["Sorcerer"], 9, "v"),
        (3, ["sorcerer"], -1, "V"),
        (4, ["sorcerer"], 1, ""),
        (5, [], 4, "V"),
        (6, None, 4, "V"),
        (7, ["wizard"], None, "V"),
        (8, ["wizard"], 4, None),
    ]


def _pages():
    bodies = [
        "<H1>A &amp B<br><i>&lt;c&gt;</i></h1><article><p><b>open<br><P>next<script>'</p>'</script> one<div>x</div><p>",
        "<style>p{}</style><p>outside</p><article><div><p>a<!-- <p>no -->b</div><p>1 < 2\r\n\U0001f409</article>after",
        "<a href=''>x</a><a title='a>b' href=/plain>y</a><a name=n></a><a href=\"/f&uuml;r?a=1&amp;b\">\n",
        "\ufeffno markup",
        "",
        None,
    ]
    return [(i - 1, None, html) for i, html in enumerate(bodies + bodies[:1])]


def write(folder):
    return write_tables(
        folder,
        spell_pages=_spell_pages(),
        bestiary_pages=_bestiary_pages(),
        spell_docs=_spell_docs(),
        creatures=_creatures(),
        index_lines=_index_lines(),
        edge_lines=_edge_lines(),
        saved_searches=_saved_searches(),
        pages=_pages(),
    )
