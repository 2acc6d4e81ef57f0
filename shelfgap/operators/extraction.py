"""Extract listings from saved search-result pages.

Pages are the bulk of the data, so these operators parse them map-side, without a shuffle.
All page columns except ``html`` are passed through to the extracted cards.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.columns import LISTING_FIELDS, quoted
from shelfgap.functions.cards import (
    MARKUP_COLUMNS,
    DEFAULT_MARKUP,
    Markup,
    page_cards,
    parse_cards_with_row_markup,
)
from shelfgap.operators.skew import small_lookup_join
from shelfgap.session import limit_python_batches

# A card's rejection reason, or 'kept' if valid. IDs are not trimmed, so a single space is valid.
_VERDICT_SQL = """CASE WHEN card.ad_id = '' THEN 'empty_id'
                   WHEN card.title IS NULL THEN 'no_title'
                   WHEN card.title = '' THEN 'blank_title'
                   ELSE 'kept' END"""


def extract_listings(pages: DataFrame, markup: Markup = DEFAULT_MARKUP) -> DataFrame:
    """Return one row per card that has an ID and a title; missing fields default to ``''``.

    ``card_pos`` is the 0-based position on the page, counting dropped cards. Duplicates are kept.
    """
    return _listings(_parse_pages(pages, markup))


def extract_site_listings(pages: DataFrame, site_markups: DataFrame) -> DataFrame:
    """Like :func:`extract_listings`, but parse each page with the markup for its ``site``.

    ``site_markups`` has one row per site, with the fields of :class:`Markup` as columns. Sites
    without a row fall back to the default markup.
    """
    return _listings(_parse_pages_by_site(pages, site_markups))


def audit_cards(pages: DataFrame, markup: Markup = DEFAULT_MARKUP) -> DataFrame:
    """Return every card with its ``verdict``: ``kept`` or the reason extraction rejects it."""
    return _explode_cards(
        _parse_pages(pages, markup), "card.ad_id", f"{_VERDICT_SQL} AS verdict"
    )


def compute_extraction_stats(pages: DataFrame, site_markups: DataFrame) -> DataFrame:
    """Compute extraction metrics per site and day.

    A spike in pages without listings suggests a blocked crawl; a spike in empty values for one
    field suggests a markup change.
    """
    dated_pages = pages.selectExpr(
        "snapshot_id",
        "site",
        "to_date(fetched_at) AS fetch_date",
        "html IS NULL AS lost",
        "html",
    )
    # The outer explode emits at least one row per page, so pages are counted by their first row.
    cards = _parse_pages_by_site(dated_pages, site_markups).selectExpr(
        "site",
        "fetch_date",
        "lost",
        f"posexplode_outer(filter(cards, card -> {_VERDICT_SQL} = 'kept')) AS (place, card)",
    )
    return cards.groupBy("site", "fetch_date").agg(
        F.expr("count_if(coalesce(place, 0) = 0) AS n_pages"),
        F.expr("count_if(lost) AS n_unreadable"),
        F.expr("count_if(place IS NULL AND NOT lost) AS n_without_listings"),
        F.expr("count(place) AS n_listings"),
        F.expr("count(DISTINCT card.ad_id) AS n_ads"),
        *[
            F.expr(f"count(place) - count_if(card.{field} <> '') AS n_no_{field}")
            for field in ("url", "region", "price")
        ],
    )


def _parse_pages(pages: DataFrame, markup: Markup) -> DataFrame:
    limit_python_batches(pages.sparkSession)
    return pages.withColumn("cards", page_cards("html", markup)).drop("html")


def _parse_pages_by_site(pages: DataFrame, site_markups: DataFrame) -> DataFrame:
    limit_python_batches(pages.sparkSession)
    markups = site_markups.select("site", *MARKUP_COLUMNS)
    pages_with_markup = small_lookup_join(
        pages, markups, ["site"], "left", salt_by=pages.columns
    )
    markup = [
        F.coalesce(name, F.lit(value)) for name, value in asdict(DEFAULT_MARKUP).items()
    ]
    cards = parse_cards_with_row_markup("html", *markup)
    return pages_with_markup.select(*pages.drop("html").columns, cards.alias("cards"))


def _explode_cards(parsed_pages: DataFrame, *expressions: str) -> DataFrame:
    page_columns = [quoted(name) for name in parsed_pages.columns if name != "cards"]
    cards = parsed_pages.selectExpr(
        *page_columns, "posexplode(cards) AS (card_pos, card)"
    )
    return cards.selectExpr(*page_columns, "card_pos", *expressions)


def _listings(parsed_pages: DataFrame) -> DataFrame:
    fields = [f"coalesce(card.{name}, '') AS {name}" for name in LISTING_FIELDS]
    cards = _explode_cards(parsed_pages, *fields, f"{_VERDICT_SQL} AS _verdict")
    return cards.filter("_verdict = 'kept'").drop("_verdict")
