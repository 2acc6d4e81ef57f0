"""Pure-Python reference implementations for results that cannot be expressed in SQL."""

import csv
import io
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby

from shelfgap.columns import CATEGORY_KEY
from shelfgap.functions.cards import DEFAULT_MARKUP, Markup


@dataclass
class _Element:
    name: str
    attributes: dict[str, str]
    children: list = field(default_factory=list)

    def descendants(self) -> Iterator["_Element"]:
        for child in self.children:
            if isinstance(child, _Element):
                yield child
                yield from child.descendants()

    def text(self) -> str:
        if self.name in ("script", "style"):
            return ""
        return "".join(
            c.strip() if isinstance(c, str) else c.text() for c in self.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.path = [_Element("", {})]
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = _Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.path[-1].children.append(element)
        if tag not in ("br", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.name == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        children = self.path[-1].children
        continues_text = children and isinstance(children[-1], str)
        children.append(children.pop() + data if continues_text else data)

    def handle_comment(self, data):
        self.path[-1].children.append(_Element("comment", {}))


def cards(page: str | None, markup: Markup = DEFAULT_MARKUP) -> list[dict]:
    """Extract a page's cards by traversing its full element tree."""
    parsed_cards = []
    for card in _TreeBuilder(page or "").path[0].descendants():
        if markup.id_attr in card.attributes:
            elements = list(card.descendants())
            title, region, price = (
                next(
                    (
                        e
                        for e in elements
                        if e.attributes.get(markup.field_attr) == value
                    ),
                    None,
                )
                for value in (
                    markup.title_value,
                    markup.region_value,
                    markup.price_value,
                )
            )
            links = (
                [e for e in [title, *title.descendants()] if e.name == "a"]
                if title
                else []
            )
            parsed_cards.append(
                {
                    "ad_id": card.attributes[markup.id_attr],
                    "title": title and title.text(),
                    "url": links[0].attributes.get("href", "") if links else None,
                    "region": region and region.text(),
                    "price": price and price.text(),
                }
            )
    return parsed_cards


def listings(page: str | None, markup: Markup = DEFAULT_MARKUP) -> list[tuple]:
    """Return ``(card_pos, ad_id, title, url, region, price)`` for cards with an ID and title."""
    return [
        (position, *[value or "" for value in card.values()])
        for position, card in enumerate(cards(page, markup))
        if card["ad_id"] and card["title"]
    ]


def catalog_records(content: str | None) -> dict[int, dict] | None:
    """Return an upload's valid records by record number, or ``None`` if the file is rejected."""
    buffer = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    try:
        header, *records = [
            fields for fields in csv.reader(buffer, strict=True) if fields
        ] or [[]]
    except csv.Error:
        return None
    if not set(CATEGORY_KEY) <= set(header):
        return None
    return {
        number: dict.fromkeys(header)
        | {name: value or None for name, value in zip(header, fields)}
        for number, fields in enumerate(records, 1)
        if len(fields) <= len(header)
    }


def key_of(row: dict, columns: Iterable[str] = CATEGORY_KEY) -> tuple[str, ...]:
    return tuple(row.get(name) or "" for name in columns)


def parse_amount(price: str | None) -> int:
    match = re.fullmatch(
        "([0-9]{1,12})₽", (price or "").replace(" ", "").replace("\u00a0", "")
    )
    return int(match[1]) if match else 0


def latest(
    rows: Iterable[dict], group: list[str], order: list[str]
) -> dict[tuple, dict]:
    sorted_rows = sorted(rows, key=lambda row: [row[name] for name in order])
    return {tuple(row[name] for name in group): row for row in sorted_rows}


def latest_answers(title_labels: Iterable[dict]) -> dict[str, dict]:
    answers = latest(title_labels, ["title"], ["answered_at", "label_id"])
    return {title: answer for (title,), answer in answers.items()}


def gaps(listed_keys: set[tuple], catalog: list[dict]) -> set[tuple]:
    key_counts = Counter(map(key_of, catalog))
    return {
        (
            *key_of(entry),
            *[
                (entry[name] or None) if name in entry else ""
                for name in ("marka", "model")
            ],
            "отсутствует",
            key_counts[key_of(entry)],
        )
        for entry in catalog
        if key_of(entry) not in listed_keys
    }


def greedy_plan(
    sightings: list[dict], catalog: list[dict], n_picks: int
) -> list[tuple]:
    uncovered = set(map(key_of, catalog)) - set(map(key_of, sightings))
    machine_keys: dict[tuple, set] = {}
    for entry in catalog:
        if entry["marka"] and entry["model"]:
            machine_keys.setdefault((entry["marka"], entry["model"]), set()).add(
                key_of(entry)
            )
    plan = []
    while len(plan) < n_picks and any(
        keys & uncovered for keys in machine_keys.values()
    ):
        best = min(machine_keys, key=lambda m: (-len(machine_keys[m] & uncovered), m))
        newly_covered = machine_keys[best] & uncovered
        uncovered -= newly_covered
        plan.append((len(plan) + 1, *best, len(newly_covered), len(uncovered)))
    return plan


def tokens(title: str | None) -> frozenset[str]:
    runs = groupby(
        (title or "").lower(), lambda char: char.isalpha() or char.isdecimal()
    )
    return frozenset("".join(run) for is_token, run in runs if is_token)


def similarity(left: frozenset[str], right: frozenset[str]) -> float:
    return len(left & right) / len(left | right) if left else 0.0
