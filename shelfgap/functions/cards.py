"""Parse listing cards from search-result pages.

Saved pages are not XML, so Spark's XPath functions cannot read them. The parser makes a single
pass over a page's tags without building a DOM tree. It parses attributes only for potentially
relevant tags and collects text only inside a field.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, fields
from html import entities, unescape

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfgap.columns import LISTING_FIELDS
from shelfgap.session import limit_python_batches, register_pickle_by_value


@dataclass(frozen=True)
class Markup:
    """HTML attributes that identify a site's cards and fields. Defaults to the standard markup.

    A card is any element with the attribute ``id_attr``. Each of its fields is the first
    descendant whose ``field_attr`` exactly matches the value configured for that field.
    """

    id_attr: str = "data-item-id"
    field_attr: str = "data-marker"
    title_value: str = "item-title"
    region_value: str = "item-location"
    price_value: str = "item-price"


DEFAULT_MARKUP = Markup()
MARKUP_COLUMNS = [field.name for field in fields(Markup)]

Card = dict[str, str | None]
_CARDS_TYPE = pa.list_(pa.struct([(name, pa.string()) for name in LISTING_FIELDS]))

# HTML void elements, which cannot have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": set(
        "dd div dl dt form h1 h2 h3 h4 h5 h6 hr li ol p pre table td th tr ul".split()
    ),
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

# A token is a tag, a comment, or an entire script or style element, plus the text that follows it.
_TAG_BODY = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_TOKEN = re.compile(
    rf"""<(?:
        (?i:(?P<raw>script|style))(?=[\s/>]){_TAG_BODY}
            (?:(?<=/)>|(?:[^<]++|<(?!/(?i:(?P=raw))[\s/>]))*+[^>]*+>?)
      | (?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<inside>{_TAG_BODY})(?P<whole>>?)
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )(?P<text>[^<]*+(?:<(?![a-zA-Z!?/])[^<]*+)*+)""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])[^\s="']*/\Z""", re.ASCII)
_ENTITY = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z0-9]+[;=]?)")


def page_cards(html: Column | str, markup: Markup = DEFAULT_MARKUP) -> Column:
    """Return a page's cards as an array of structs; see :func:`parse_cards`."""
    return _build_cards_udf(markup)(html)


def parse_cards_with_row_markup(html: Column | str, *markup: Column) -> Column:
    """Parse cards like :func:`page_cards`, reading the five markup values from each row."""

    def extract_cards(pages: pa.Array, *markup_columns: pa.Array) -> pa.Array:
        rows = zip(
            pages.to_pylist(), *(column.to_pylist() for column in markup_columns)
        )
        return pa.array(
            [parse_cards(page, Markup(*row)) for page, *row in rows], _CARDS_TYPE
        )

    return _as_udf(extract_cards)(html, *markup)


def register_page_cards(
    spark: SparkSession, name: str = "page_cards", markup: Markup = DEFAULT_MARKUP
) -> None:
    """Register :func:`page_cards` as an SQL UDF: ``SELECT inline(page_cards(html)) FROM pages``."""
    limit_python_batches(spark)
    spark.udf.register(name, _build_cards_udf(markup))


def _build_cards_udf(markup: Markup):
    def extract_cards(pages: pa.Array) -> pa.Array:
        return pa.array(
            [parse_cards(page.as_py(), markup) for page in pages], _CARDS_TYPE
        )

    return _as_udf(extract_cards)


def _as_udf(func):
    register_pickle_by_value()
    udf = F.arrow_udf(func, from_arrow_type(_CARDS_TYPE))
    # Prevent the optimiser from copying the call into filters, which would parse every page twice.
    return udf.asNondeterministic()


def parse_cards(html: str | None, markup: Markup = DEFAULT_MARKUP) -> list[Card]:
    """Return all cards on a page, including nested ones, in document order.

    Missing fields are ``None``. A field's text nodes are decoded, stripped and joined without a
    separator; comments, scripts and styles are ignored. ``url`` comes from the title element if it
    is a link, otherwise from its first descendant link. Unclosed elements are implicitly closed at
    the end of the input.
    """
    id_attr = markup.id_attr.lower()
    field_attr = markup.field_attr.lower()
    if not html or not re.search(re.escape(id_attr), html, re.IGNORECASE):
        return []
    stack = _OpenElementStack(markup)
    for _, is_end_tag, tag, tag_body, is_complete, text in _TOKEN.findall(html):
        tag = tag.lower()
        if is_end_tag:
            stack.close(tag)
        elif is_complete:
            stack.open(tag)
            body_lower = tag_body.lower()
            if (
                field_attr in body_lower
                or id_attr in body_lower
                or (tag == "a" and stack.fields)
            ):
                attributes = _parse_attributes(tag_body)
                href = attributes.get("href", "") if tag == "a" else None
                stack.describe(
                    attributes.get(id_attr), attributes.get(field_attr), href
                )
            if tag in _VOID_TAGS or (
                tag_body[-1:] == "/" and _SELF_CLOSING.search(tag_body)
            ):
                stack.close(tag)
        if text and stack.fields:
            stack.add_text(text)
    return stack.found


class _OpenElementStack:
    """Stack of open HTML elements that tracks the active cards and fields by depth."""

    def __init__(self, markup: Markup):
        self.found: list[Card] = []
        self.fields: list[tuple[int, Card, str]] = []
        self._cards: list[tuple[int, Card]] = []
        self._names = ["#document"]
        self._times_open: dict[str, int] = defaultdict(int)
        self._markers = {
            "title": markup.title_value,
            "region": markup.region_value,
            "price": markup.price_value,
        }

    def open(self, tag: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._names[-1], ()):
            self.close(self._names[-1])
        self._names.append(tag)
        self._times_open[tag] += 1

    def describe(self, ad_id: str | None, marker: str | None, href: str | None) -> None:
        """Register the current element as a field of its enclosing cards, a link and/or a card."""
        depth = len(self._names)
        for field, value in self._markers.items():
            if marker == value:
                # If a card already has this field, all of its enclosing cards do too.
                for _, card in reversed(self._cards):
                    if card[field] is not None:
                        break
                    card[field] = ""
                    self.fields.append((depth, card, field))
        if href is not None:
            for _, card, field in self.fields:
                if field == "title" and card["url"] is None:
                    card["url"] = href
        if ad_id is not None:
            card = dict.fromkeys(LISTING_FIELDS) | {"ad_id": ad_id}
            self.found.append(card)
            self._cards.append((depth, card))

    def add_text(self, raw_text: str) -> None:
        text = _safe_unescape(raw_text).strip()
        for _, card, field in self.fields:
            card[field] += text

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Unmatched end tags are ignored."""
        if not self._times_open[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._names.pop()
            self._times_open[closed_tag] -= 1
        depth = len(self._names)
        while self.fields and self.fields[-1][0] > depth:
            self.fields.pop()
        while self._cards and self._cards[-1][0] > depth:
            self._cards.pop()


def _parse_attributes(tag_body: str) -> dict[str, str]:
    """Return decoded attributes keyed by lower-case name, keeping the first of any duplicates."""
    matches = reversed(_ATTRIBUTE.findall(tag_body))
    values = {
        name.lower(): double or single or unquoted
        for name, double, single, unquoted in matches
    }
    if "&" not in tag_body:
        return values
    return {
        name: _ENTITY.sub(_decode_attribute_entity, value)
        for name, value in values.items()
    }


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode only complete entities, so ``&region=5`` in a URL does not become ``®ion=5``."""
    is_entity = entity[1].startswith("#") or entity[1] in entities.html5
    return _safe_unescape(entity[0]) if is_entity else entity[0]


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int parsing limit.
        return text
