"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from shelfgap.columns import CATEGORY_KEY, MACHINE_KEY
from shelfgap.operators.sketches import (
    estimate_distinct_ads,
    frequent_titles,
    key_filter,
    screen_catalog,
    build_weekly_ad_sketches,
)
from shelfgap.plans import estimates
from tests.support.brute_force import parse_amount, key_of
from tests.support.tables import load_rows


def test_approx_distinct_ads_within_tolerance(spark, data_dir):
    ads = defaultdict(set)
    for row in load_rows(data_dir, "enriched_ads"):
        day = row["seen_at"].date()
        for week in (day - timedelta(day.weekday()), None):
            ads[row["group0"] or "", week].add((row["site"], row["ad_id"]))

    actual = estimates.approx_distinct_ads(spark, data_dir).collect()

    assert Counter(row[:2] for row in actual) == Counter(list(ads))
    for row in actual:
        assert row.approx_ads == pytest.approx(len(ads[row[:2]]), rel=0.05, abs=2)


def test_sketches_are_compact_and_deduplicate_ads_across_weeks(spark):
    sightings = spark.range(400_000).selectExpr(
        "'a' AS group0",
        "'s' AS site",
        "string(id % 100000) AS ad_id",
        "TIMESTAMP_NTZ '2025-01-06' + make_dt_interval(int(id % 21)) AS seen_at",
    )
    sketches = build_weekly_ad_sketches(sightings)

    overall = estimate_distinct_ads(sketches).filter("week_start IS NULL").first()

    assert overall.approx_ads == pytest.approx(100_000, rel=0.04)
    assert sketches.selectExpr("max(length(sketch))").first()[0] < 10_000


def test_approx_price_quantiles_within_rank_error(spark, data_dir):
    amounts = defaultdict(list)
    for row in {
        row["sighting_id"]: row for row in load_rows(data_dir, "enriched_ads")
    }.values():
        if amount := parse_amount(row["price"]):
            amounts[key_of(row)[:2]].append(amount)

    actual = estimates.approx_price_quantiles(spark, data_dir).collect()

    assert sorted(row[:3] for row in actual) == sorted(
        (*g, len(a)) for g, a in amounts.items()
    )
    for row in actual:
        sorted_amounts, n = sorted(amounts[row[:2]]), row.n_priced
        for quantile, value in zip((0.1, 0.5, 0.9), row[3:]):
            ranks = range(
                bisect_left(sorted_amounts, value) + 1,
                bisect_right(sorted_amounts, value) + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)


def test_approx_gap_screen_reports_only_true_gaps_with_high_recall(spark, data_dir):
    columns = [*CATEGORY_KEY, *MACHINE_KEY]
    listed_keys = {key_of(row, columns) for row in load_rows(data_dir, "enriched_ads")}
    catalog_counts = Counter(
        key_of(row, columns) for row in load_rows(data_dir, "target_catalog")
    )
    expected = {
        (*key, count) for key, count in catalog_counts.items() if key not in listed_keys
    }

    actual = set(map(tuple, estimates.approx_gap_screen(spark, data_dir).collect()))

    assert actual <= expected
    assert len(expected - actual) <= max(3, 0.02 * len(expected))


def test_key_filter_is_compact_and_has_no_false_negatives(spark):
    catalog = spark.range(200_000).selectExpr("string(id) AS group0")
    bloom_filter = key_filter(catalog.filter("int(group0) % 2 = 0"), ["group0"])

    missing = screen_catalog(catalog, bloom_filter, ["group0"])

    assert bloom_filter.count() * 8 < 100_000 * 3
    assert missing.filter("int(group0) % 2 = 0").count() == 0
    assert missing.count() > 99_500
    with pytest.raises(ValueError, match="other key columns"):
        screen_catalog(catalog, bloom_filter, ["group1"])


def assert_frequent(actual: list, counts: Counter) -> None:
    estimated, n = dict(actual), counts.total()
    assert len(estimated) == len(actual)
    assert {title for title, count in counts.items() if count >= 0.002 * n} <= set(
        estimated
    )
    for title, estimate in estimated.items():
        assert counts[title] >= 0.001 * n
        assert abs(estimate - counts[title]) <= 0.001 * n


def test_approx_frequent_titles_within_tolerance(spark, data_dir):
    counts = Counter(row["title"] for row in load_rows(data_dir, "raw_ads"))

    assert_frequent(estimates.approx_frequent_titles(spark, data_dir).collect(), counts)


def test_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = (
        "if(id % 4 = 0, concat('t', int(sqrt(id % 40000))), string(id)) AS title"
    )
    listings = spark.range(400_000).selectExpr(title_expr)
    counts = Counter(listings.toArrow()["title"].to_pylist())

    assert_frequent(frequent_titles(listings).collect(), counts)
