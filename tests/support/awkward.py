"""Generate small input tables with edge cases: ties, nulls, duplicates, hot keys, malformed text.

All data is synthetic, and the malformed pages, responses and files are intentional.
Values are drawn from low-cardinality pools to force collisions, and timestamps use coarse
intervals so that they fall exactly on window boundaries.
"""

import csv
import html
import io
import json
from datetime import datetime, timedelta
from random import Random

from shelfgap.columns import LABEL_COLUMNS

# 02:30 on 9 March falls in the daylight saving gap of the test time zone.
_BASE_TIME = datetime(2025, 3, 9, 2, 30)

_TITLES = [
    "Фильтр тонкой очистки Mesoltek MSL 604",
    "Фильтр тонкой очистки Mesoltek MSL 604 оптом",
    "фильтр тонкой очистки mesoltek msl 604",
    "Фильтр тонкой очистки Kavongor",
    'Трубка 1/2", левая\nновая',
    "Щётка \\ R&D <b> 配件 🚜",
    "Ще\u0308тка",
    "Остатки склада оптом",
    "Остатки склада Вирем",
    "Остатки склада Бофел",
    " ",
    "",
]
_VALUE_POOLS = {
    "marka": [None, "", "mesoltek", "Mesoltek", "kavongor", "🚜", "\ufffd"],
    "model": [None, "", "MSL 604", "007", "7", "NA"],
    "group0": [None, "", "смазка", "Смазка", "!"],
    "group1": [None, "", "щётка", "ще\u0308тка", "щетка\u00a0"],
    "group2": [None, "", "для севера", " для  севера", "007"],
    "group3": [None, "", "стандарт"],
    "group4": [None, "", "сталь"],
    "site": ["a.example", "b.example", "c.example"],
    "ad_id": ["1", "01", " ", "", *map(str, range(2, 40))],
    "url": [None, "", "/a", "https://a.example/1", "HTTP://a", "#", " /a"],
    "region": [None, "", "Баренино", "баренино", "Гуреновск"],
    "price": [
        *[
            None,
            "",
            "0₽",
            "Даром",
            "от 900 ₽",
            "90,50 ₽",
            "5₽\n",
            "٣₽",
            "1234567890123₽",
        ],
        *["007₽", "12 500₽", "1\u00a0000\u00a0₽", "999999999999₽", "300₽", "450₽"],
    ],
    "day": [
        None,
        "",
        "2025-03-09",
        "2024-02-29",
        "2025-02-29",
        "2025-3-9",
        "2025-03-09\n",
        "2025",
    ],
}
_INVALID_BODIES = [
    None,
    "",
    "null",
    "<html>busy</html>",
    '[{"processed_data":[]}]',
    '{"processed_data":null}',
    '{"processed_data":{"title":"x"}}',
    '{"processed_data":[{"title":"x"},null]}',
    '{"processed_data":[{"title":"x"},5]}',
    '{"processed_data":[{"title":"x"}]',
    '{"processed_data":[{"title":"x"}]} trailing',
    "{'processed_data':[]}",
]
_EXTRA_FIELDS = {
    "price": 900,
    "region": None,
    "model": 119,
    "size.mm": {"d": [1, True, "ж"]},
    "вес, кг": 0.25,
    "Unit": "компл.",
    "unit": " ",
    "row_id": "shadow",
    "a`b": False,
}
_OTHER_MARKUP = ("data-lot", "itemprop", "name", "town", "cost")
_STANDARD_MARKUP = (
    "data-item-id",
    "data-marker",
    "item-title",
    "item-location",
    "item-price",
)


def edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    listings = generator.listings()
    markup_columns = [
        "id_attr",
        "field_attr",
        "title_value",
        "region_value",
        "price_value",
    ]
    return {
        "page_snapshots": generator.pages(),
        "site_markups": [
            {"site": "b.example", **dict(zip(markup_columns, _OTHER_MARKUP))}
        ],
        "raw_ads": listings,
        "lookup_calls": generator.calls(listings),
        "title_labels": generator.answers(),
        "enriched_ads": generator.sightings(),
        "target_catalog": generator.catalog(),
        "catalog_files": generator.uploads(),
    }


class _DataGenerator(Random):
    def skewed(self, pool):
        """Sample from the pool with skew: one hot value has a probability of at least a third."""
        return pool[2 % len(pool)] if self.random() < 0.34 else self.choice(pool)

    def values(self, *columns: str) -> dict:
        return {column: self.skewed(_VALUE_POOLS[column]) for column in columns}

    def ids(self, n: int) -> list[int]:
        return self.sample(range(-(2**61), 2**61), n)

    def moment(self, days: int = 40) -> datetime:
        offset = timedelta(hours=12 * self.randint(-2 * days, 2 * days))
        return _BASE_TIME + offset + timedelta(microseconds=self.choice([0, 0, 0, 1]))

    def labels(self) -> dict:
        numbers = [self.skewed(range(90)) for _ in range(self.randint(0, 3))]
        formatted = [
            self.choice(["{}-ab", " {}AB", "{}.Aб b"]).format(n) for n in numbers
        ]
        catalog_number = self.choice([", ".join(formatted)] * 5 + [None, "б/н", ",-,"])
        return self.values(*[n for n in LABEL_COLUMNS if n in _VALUE_POOLS]) | {
            "catalog_number": catalog_number
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 30
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def listings(self) -> list[dict]:
        run_ids = [0] * 450 + [
            run_id for run_id in range(1, 45) for _ in range(self.randint(1, 6))
        ]
        return [
            {"row_id": row_id, "run_id": run_id, "seen_at": self.moment(2)}
            | {"title": self.skewed(_TITLES)}
            | self.values("ad_id", "url", "region", "price")
            for row_id, run_id in zip(self.ids(len(run_ids)), run_ids)
        ]

    def calls(self, listings: list[dict]) -> list[dict]:
        calls = []
        for run_id in [*range(42), 99]:
            sorted_rows = sorted(
                (r["row_id"], r["title"]) for r in listings if r["run_id"] == run_id
            )
            for start in range(0, max(len(sorted_rows), 1), 200):
                titles = [title for _, title in sorted_rows[start : start + 200]]
                for attempt in range(self.randint(1, 3)):
                    microseconds = self.choice(
                        [0, 0, 1, 500_000, 999_999, 1_000_000, 1_500_000]
                    )
                    calls.append(
                        {"run_id": run_id, "batch_no": start // 200, "attempt": attempt}
                        | {
                            "sent_at": self.moment(1)
                            + timedelta(microseconds=microseconds)
                        }
                        | {
                            "elapsed_ms": self.choice([None, 5, 70]),
                            "n_titles": len(titles),
                        }
                        | self.answer(run_id, attempt, titles)
                    )
        return self.with_copies(calls)

    def answer(self, run_id: int, attempt: int, titles: list[str]) -> dict:
        if 0 < run_id <= len(_INVALID_BODIES) and attempt == 0:
            return {"status": 200, "body": _INVALID_BODIES[run_id - 1]}
        if run_id and self.random() < 0.5:
            status = self.choice([None, None, 204, 401, 403, 429, 429, 500, 503])
            return {
                "status": status,
                "failure": self.choice([None, "timeout", "timeout", "reset"]),
            }
        items = [
            self.item(title) for title in [*titles, "surplus"] if self.random() < 0.9
        ]
        if self.random() < 0.3:
            self.shuffle(items)
        payload = (
            {"note": "idle"}
            if run_id and self.random() < 0.1
            else {"processed_data": items}
        )
        return {
            "status": 200,
            "body": json.dumps(payload, ensure_ascii=self.random() < 0.5),
        }

    def item(self, title: str) -> dict:
        title_fields = {
            name: self.choice([title, title, None]) for name in ("title", "raw_item")
        }
        base_fields = {
            n: v
            for n, v in (title_fields | self.labels()).items()
            if self.random() < 0.9
        }
        return base_fields | {
            n: v for n, v in _EXTRA_FIELDS.items() if self.random() < 0.1
        }

    def answers(self) -> list[dict]:
        return [
            {"label_id": label_id, "title": title, "answered_at": answered_at}
            | self.labels()
            for label_id in self.ids(150)
            for title in [self.skewed(_TITLES[:-3] + [""])]
            for answered_at in [
                datetime(2025, 1, 31) if title == _TITLES[0] else self.moment(2)
            ]
        ]

    def sightings(self) -> list[dict]:
        rows = []
        for sighting_id in self.ids(400):
            seen_at = self.moment()
            title = self.skewed([*_TITLES, None])
            delay = timedelta(
                hours=self.choice([0, 48, 48, 300]), microseconds=self.randint(0, 1)
            )
            rows.append(
                {
                    "sighting_id": sighting_id,
                    "seen_at": seen_at,
                    "loaded_at": seen_at + delay,
                }
                | {
                    "title": title,
                    "raw_item": self.choice([title, title, None, "", "other"]),
                }
                | self.values("site", "ad_id", "url", "region", "price", "day")
                | self.labels()
            )
        return self.with_copies([row for row in rows if row["group0"] != "Смазка"])

    def catalog(self) -> list[dict]:
        entries = [
            {"title": self.skewed([*_TITLES, None])} | self.labels() for _ in range(200)
        ]
        entries = self.with_copies(
            [entry for entry in entries if entry["group0"] != "!"]
        )
        return [
            entry | {"entry_id": n} for entry, n in zip(entries, self.ids(len(entries)))
        ]

    def pages(self) -> list[dict]:
        pages = []
        for snapshot_id in self.ids(40):
            markup = self.choice([_STANDARD_MARKUP, _STANDARD_MARKUP, _OTHER_MARKUP])
            cards = "".join(self.card(markup) for _ in range(self.randint(0, 5)))
            ignored_card = self.card(markup, depth=2)
            page_html = f"<html><script>x='{ignored_card}'</script><!-- {ignored_card} --><ul><li>a<li>b</ul>{cards}"
            page = self.choice(
                [page_html + "</html>"] * 6
                + [page_html.removesuffix("</DIV>"), "", None]
            )
            pages.append(
                {"snapshot_id": snapshot_id, "fetched_at": self.moment(1), "html": page}
                | {
                    "search_text": self.choice(
                        [None, "", "Щётка для севера", "севера 007", "для"]
                    )
                }
                | self.values("site")
            )
        return pages

    def card(self, markup: tuple[str, ...], depth: int = 0) -> str:
        id_attr, field, title, region, price = markup
        text = html.escape(self.skewed(_TITLES))
        heading = self.choice(
            [
                f'<a {field}="{title}" href="/1?a=1&amp;b=2">\n {text} </a>',
                f"<A title='1 > 0' {field.upper()}={title} HREF=/2>{text}<b> x </b>&nbsp;</A>",
                f'<h3 {field}="{title}"><a name="top"></a><a href="/3">{text}<br>y</a></h3>',
                f'<a href="/4"><span {field}="{title}">{text}</span></a>',
                f'<i {field}="{title}">&nbsp;</i><a {field}="{title}" href="/5">{text}</a>',
                f'<a {field}="{title.upper()}">{text}</a>',
            ]
        )
        values = self.values("region", "price")
        fields = [
            f'<span {field}="{marker}"><meta content="x">{html.escape(values[name])}</span>'
            for name, marker in (("region", region), ("price", price))
            if values[name] is not None
        ]
        nested_card = (
            self.card(markup, depth + 1) if depth < 2 and self.random() < 0.2 else ""
        )
        ad_id = self.choice(['="007"', '="007"', "=12", '=" "', '=""', ""])
        return f"<DIV {id_attr}{ad_id}>{heading}{nested_card}{''.join(fields)}</DIV>"

    def uploads(self) -> list[dict]:
        return [
            {"file_id": file_id, "file_name": self.skewed("abcdef") + ".csv"}
            | {"uploaded_at": self.moment(1), "content": self.content()}
            for file_id in self.ids(50)
        ]

    def content(self) -> str | None:
        header = [
            name for name in ["title", "note", *LABEL_COLUMNS] if self.random() < 0.93
        ]
        self.shuffle(header)
        buffer = io.StringIO()
        line_end = self.choice(["\n", "\r\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        writer.writerow(header)
        for _ in range(self.choice([0, 3, 8, 20])):
            entry = {"title": self.skewed(_TITLES), "note": "a\r\nb"} | self.labels()
            fields = [entry[name] for name in header]
            writer.writerow(
                self.choice([fields] * 6 + [fields[:3], [""], [*fields, ""], []])
            )
        csv_text = self.choice(["", "\ufeff", line_end]) + buffer.getvalue()
        edge_cases = [
            csv_text.removesuffix(line_end),
            csv_text + '"breaks off',
            "",
            "\ufeff",
            None,
        ]
        return self.choice([csv_text] * 12 + edge_cases)
