"""Compare queries that have no SQL equivalent with a pure Python reference implementation."""

from collections import Counter, defaultdict

from shelfgap.functions.cards import DEFAULT_MARKUP, Markup
from shelfgap.operators.uploads import CATALOG_COLUMNS
from shelfgap.plans import catalogs, coverage, extraction, streams
from tests.support import brute_force
from tests.support.brute_force import key_of
from tests.support.tables import to_multiset, load_rows


def pages_with_site_listings(data_dir):
    markups = {
        row.pop("site"): Markup(**row) for row in load_rows(data_dir, "site_markups")
    }
    for page in load_rows(data_dir, "page_snapshots"):
        yield page, brute_force.listings(
            page["html"], markups.get(page["site"], DEFAULT_MARKUP)
        )


def keys_on_pages(data_dir):
    labels = brute_force.latest_answers(load_rows(data_dir, "title_labels"))
    return {
        key_of(labels.get(title, {}))
        for page in load_rows(data_dir, "page_snapshots")
        for _, _, title, *_ in brute_force.listings(page["html"])
    }


def readable_uploads(data_dir):
    for file in load_rows(data_dir, "catalog_files"):
        if (records := brute_force.catalog_records(file["content"])) is not None:
            yield file, records


def test_extract_listings(spark, data_dir):
    expected = [
        (page["snapshot_id"], *listing)
        for page in load_rows(data_dir, "page_snapshots")
        for listing in brute_force.listings(page["html"])
    ]
    assert to_multiset(extraction.extract_listings(spark, data_dir)) == to_multiset(
        expected
    )


def test_stream_extract_listings(spark, data_dir):
    expected = [
        (page["snapshot_id"], position, page["fetched_at"], *fields)
        for page in load_rows(data_dir, "page_snapshots")
        for position, *fields in brute_force.listings(page["html"])
    ]
    assert to_multiset(streams.stream_extract_listings(spark, data_dir)) == to_multiset(
        expected
    )


def test_explode_cards(spark, data_dir):
    expected = [
        (page["snapshot_id"], position, *card.values())
        for page in load_rows(data_dir, "page_snapshots")
        for position, card in enumerate(brute_force.cards(page["html"]))
    ]
    assert to_multiset(extraction.explode_cards(spark, data_dir)) == to_multiset(
        expected
    )


def test_card_audit(spark, data_dir):
    def get_verdict(card):
        title_verdict = {None: "no_title", "": "blank_title"}.get(card["title"], "kept")
        return title_verdict if card["ad_id"] else "empty_id"

    expected = [
        (page["snapshot_id"], position, card["ad_id"], get_verdict(card))
        for page in load_rows(data_dir, "page_snapshots")
        for position, card in enumerate(brute_force.cards(page["html"]))
    ]
    assert to_multiset(extraction.card_audit(spark, data_dir)) == to_multiset(expected)


def test_extract_custom_markup(spark, data_dir):
    expected = [
        (page["snapshot_id"], position, page["site"], *fields)
        for page, listings in pages_with_site_listings(data_dir)
        for position, *fields in listings
    ]
    assert to_multiset(
        extraction.extract_custom_markup(spark, data_dir)
    ) == to_multiset(expected)


def test_page_yield_monitor(spark, data_dir):
    pages_by_site_day = defaultdict(list)
    for page, listings in pages_with_site_listings(data_dir):
        pages_by_site_day[page["site"], page["fetched_at"].date()].append(
            (page["html"], listings)
        )
    expected = []
    for site_day, pages in pages_by_site_day.items():
        extracted = [listing for _, listings in pages for listing in listings]
        n_unreadable = sum(html is None for html, _ in pages)
        n_empty_pages = sum(
            html is not None and not listings for html, listings in pages
        )
        ad_ids = {listing[1] for listing in extracted}
        blank_counts = [
            sum(listing[field] == "" for listing in extracted) for field in (3, 4, 5)
        ]
        expected.append(
            (
                *site_day,
                len(pages),
                n_unreadable,
                n_empty_pages,
                len(extracted),
                len(ad_ids),
                *blank_counts,
            )
        )
    assert to_multiset(extraction.page_yield_monitor(spark, data_dir)) == to_multiset(
        expected
    )


def test_pages_to_gaps(spark, data_dir):
    listed_keys = keys_on_pages(data_dir)
    expected = (
        brute_force.gaps(listed_keys, load_rows(data_dir, "target_catalog"))
        if listed_keys
        else []
    )
    assert to_multiset(extraction.pages_to_gaps(spark, data_dir)) == to_multiset(
        expected
    )


def test_stream_pages_to_gaps(spark, data_dir):
    listed_keys = keys_on_pages(data_dir)
    catalog_counts = Counter(map(key_of, load_rows(data_dir, "target_catalog")))
    expected = [
        (*key, count) for key, count in catalog_counts.items() if key not in listed_keys
    ]
    assert to_multiset(streams.stream_pages_to_gaps(spark, data_dir)) == to_multiset(
        expected
    )


def test_read_catalog_files(spark, data_dir):
    expected = [
        (file["file_id"], record_no, *map(record.get, CATALOG_COLUMNS))
        for file, records in readable_uploads(data_dir)
        for record_no, record in records.items()
    ]
    assert to_multiset(catalogs.read_catalog_files(spark, data_dir)) == to_multiset(
        expected
    )


def test_coverage_gaps_from_csv(spark, data_dir):
    listed_keys = set(map(key_of, load_rows(data_dir, "enriched_ads")))
    expected = [
        (file["file_id"], *gap)
        for file, records in readable_uploads(data_dir)
        for gap in brute_force.gaps(listed_keys, list(records.values()))
    ]
    assert to_multiset(catalogs.coverage_gaps_from_csv(spark, data_dir)) == to_multiset(
        expected
    )


def test_catalog_upload_merge(spark, data_dir):
    versions = defaultdict(list)
    for file, records in readable_uploads(data_dir):
        key_counts = Counter(map(key_of, records.values()))
        versions[file["file_name"]].append(
            (file["uploaded_at"], file["file_id"], key_counts)
        )
    expected = []
    for name, uploads in versions.items():
        *older, (_, file_id, current) = sorted(uploads)
        previous = older[-1][2] if older else Counter()
        for key in current | previous:
            change = "same" if current[key] == previous[key] else "reweighted"
            change = (
                "added"
                if not previous[key]
                else "removed" if not current[key] else change
            )
            expected.append((name, *key, file_id, current[key], previous[key], change))
    assert to_multiset(catalogs.catalog_upload_merge(spark, data_dir)) == to_multiset(
        expected
    )


def test_gap_closing_plan(spark, data_dir):
    sightings = load_rows(data_dir, "enriched_ads")
    catalog = load_rows(data_dir, "target_catalog")
    expected = brute_force.greedy_plan(sightings, catalog, 20)
    assert to_multiset(coverage.gap_closing_plan(spark, data_dir)) == to_multiset(
        expected
    )


def test_catalog_title_matches(spark, data_dir):
    titles = {row["title"] for row in load_rows(data_dir, "enriched_ads")}
    listing_tokens = {title: brute_force.tokens(title) for title in titles}
    catalog_tokens = {
        entry["entry_id"]: brute_force.tokens(entry["title"])
        for entry in load_rows(data_dir, "target_catalog")
    }
    best_scores = {
        entry_id: max(
            (brute_force.similarity(tokens, t) for t in listing_tokens.values()),
            default=0,
        )
        for entry_id, tokens in catalog_tokens.items()
    }

    matches = catalogs.catalog_title_matches(spark, data_dir).collect()

    assert to_multiset(
        (row.entry_id, row.similarity) for row in matches
    ) == to_multiset(
        (entry_id, similarity)
        for entry_id, similarity in best_scores.items()
        if similarity >= 0.7
    )
    for entry_id, title, similarity in matches:
        assert (
            brute_force.similarity(catalog_tokens[entry_id], listing_tokens[title])
            == similarity
        )
