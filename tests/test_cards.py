"""The rules by which cards are read from a page. The broken markup is made up for the tests."""

import time
from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfgap.functions.cards import Markup, parse_cards
from tests.support import brute_force


def parse_single_card(inner_html: str) -> dict:
    (card,) = parse_cards(f'<div data-item-id="1">{inner_html}</div>')
    return card


def test_parses_all_card_fields():
    assert parse_single_card(
        '<a data-marker="item-title" href="/spares/1">Редуктор 配件 e\u0301</a>'
        '<span data-marker="item-location">Баренино</span>'
        '<p data-marker="item-price">1 500 000₽</p>'
    ) == {
        "ad_id": "1",
        "title": "Редуктор 配件 e\u0301",
        "url": "/spares/1",
        "region": "Баренино",
        "price": "1 500 000₽",
    }


@pytest.mark.parametrize(
    "page", [None, "", "plain text", "<div class='card'>no id</div>"]
)
def test_page_without_cards_returns_empty_list(page):
    assert parse_cards(page) == []


@pytest.mark.parametrize(
    ("attribute", "ad_id"),
    [
        ('data-item-id=" 007 "', " 007 "),
        ("DATA-ITEM-ID=12", "12"),
        ("data-item-id = 'a&amp;b'", "a&b"),
        ("data-item-id", ""),
        ("title='data-item-id=1 > 0' data-item-id=2", "2"),
        ("data-item-id=3 data-item-id=4", "3"),
    ],
)
def test_ad_id_is_untrimmed_attribute_value(attribute, ad_id):
    assert [
        card["ad_id"] for card in parse_cards(f"<article\n{attribute}></article>")
    ] == [ad_id]


@pytest.mark.parametrize(
    ("content", "title"),
    [
        ("\n\t Gear <b>JCB</b>&nbsp;", "GearJCB"),
        ("a &lt; b &#1046;&#x436;", "a < b Жж"),
        ("1 < 2 > 0", "1 < 2 > 0"),
        ("left <!-- note --> right", "leftright"),
        ("a<script>x='</a>'</script><style>p{}</style>b", "ab"),
        ("<svg><title>New</title></svg><textarea>Pump</textarea>", "NewPump"),
        ("a<br>b</span>c", "abc"),
        ("two  spaces\r\nstay", "two  spaces\r\nstay"),
        ("&nbsp; ", ""),
    ],
)
def test_text_nodes_are_stripped_and_joined(content, title):
    assert (
        parse_single_card(f'<a data-marker="item-title">{content}</a> after')["title"]
        == title
    )


@pytest.mark.parametrize(
    ("markup", "url"),
    [
        ('<h3 data-marker="item-title"> <a href="/inner">t</a></h3>', "/inner"),
        (
            '<h3 data-marker="item-title"><a name="x"></a><a href="/second">t</a></h3>',
            "",
        ),
        ('<a href="/outer"><b data-marker="item-title">t</b></a>', None),
        ('<b data-marker="item-title">t</b><a href="/later">x</a>', None),
        (
            '<a data-marker="item-title" href="/?a=1&amp;b=2&region=3">t</a>',
            "/?a=1&b=2&region=3",
        ),
        ("<a data-marker=item-title href=/folder/>t</a>", "/folder/"),
    ],
)
def test_url_comes_from_title_element_or_its_first_anchor(markup, url):
    assert (parse_single_card(markup)["url"], parse_single_card(markup)["title"]) == (
        url,
        "t",
    )


def test_field_uses_first_descendant_with_exact_marker_match():
    (card,) = parse_cards(
        '<div data-item-id="1" data-marker="item-title">'
        '<i data-marker="item-title-badge">new</i><i data-marker="ITEM-TITLE">loud</i>'
        '<i data-marker="item-title">first</i><i data-marker="item-title">second</i></div>'
    )
    assert card["title"] == "first"


def test_outer_card_precedes_nested_card_and_shares_its_fields():
    cards = parse_cards(
        '<div data-item-id="outer"><div data-item-id="inner"><b data-marker="item-title">t</b>'
        '</div><b data-marker="item-price">5</b></div><b data-marker="item-location">out</b>'
    )
    assert [(c["ad_id"], c["title"], c["price"], c["region"]) for c in cards] == [
        ("outer", "t", "5", None),
        ("inner", "t", None, None),
    ]


@pytest.mark.parametrize(
    "hiding", ["<!-- {} -->", "<!-- {}", "<SCRIPT>'{}'</SCRIPT >", "<style>{}"]
)
def test_ignores_cards_in_comments_scripts_and_styles(hiding):
    assert parse_cards(hiding.format('<div data-item-id="0"></div>')) == []


@pytest.mark.parametrize("rest", ["", "<", "<b cla", '<b class="a > b'])
def test_truncated_page_returns_partial_card(rest):
    (card,) = parse_cards(
        f'<div data-item-id="1"><a data-marker="item-title">Pump{rest}'
    )
    assert card["title"].rstrip("<") == "Pump"


def test_handles_implied_end_tags():
    cards = parse_cards(
        '<ul><li data-item-id="1"><p data-marker="item-title">one<p>more'
        '<li data-item-id="2"><p data-marker="item-price">5</ul>'
    )
    assert [(card["title"], card["price"]) for card in cards] == [
        ("one", None),
        (None, "5"),
    ]


def test_custom_markup_ignores_default_attributes():
    page = '<p data-item-id="1"><b DATA-LOT="2"><i itemprop="name">t</i></b></p>'
    (card,) = parse_cards(page, Markup("Data-Lot", "itemprop", "name", "town", "name"))
    assert (card["ad_id"], card["title"], card["price"]) == ("2", "t", "t")


@pytest.mark.parametrize(
    "junk", ["<a ", "<a b='", "<i></b>", "<!--", "<script ", "&#", "<"]
)
def test_pathological_input_parses_in_linear_time(junk):
    start_time = time.process_time()
    parse_cards('<div data-item-id="1"><b data-marker="item-title">' + junk * 100_000)
    assert time.process_time() - start_time < 5


def test_oversized_character_reference_does_not_raise():
    char_ref = f"&#{'9' * 5_000};"
    card = parse_single_card(
        f'<a data-marker="item-title" href="{char_ref}">Pump{char_ref}</a>'
    )
    assert card["title"].startswith("Pump")


_ATTRIBUTES = st.lists(
    st.sampled_from(
        [
            'data-item-id="7"',
            'data-marker="item-title"',
            "data-marker=item-price",
            "DATA-MARKER='item-location'",
            'href="/x?a=1&amp;b=2"',
            "title='a > b'",
        ]
    ),
    max_size=3,
).map(" ".join)
_LEAVES = st.text(" a\nж<&\u00a0", max_size=4).map(escape) | st.sampled_from(
    ["<br>", "<!--c-->"]
)
_WELL_FORMED = st.recursive(
    _LEAVES,
    lambda children: st.builds(
        "<{0} {1}>{2}</{0}>".format,
        st.sampled_from(["div", "a", "SPAN"]),
        _ATTRIBUTES,
        st.lists(children, max_size=4).map("".join),
    ),
    max_leaves=25,
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(_WELL_FORMED)
def test_well_formed_pages_match_reference_parser(page):
    page = f'<div data-item-id="top">{page}</div>'
    assert parse_cards(page) == brute_force.cards(page)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(_WELL_FORMED, st.integers(0, 400), st.integers(0, 40))
def test_malformed_pages_do_not_raise(page, start, length):
    assert isinstance(parse_cards(page[:start] + page[start + length :]), list)
