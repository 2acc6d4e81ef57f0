"""Tests for enrichment from the service and the call log. The invalid responses are synthetic."""

import os
from dataclasses import replace
from datetime import date

import pytest
from shelfgap.jobs.exports import export_and_profile, export_json, export_wide_csv
from shelfgap.jobs.label_cache import LabelCache, enrich_with_cache
from shelfgap.operators.call_log import (
    compute_lookup_stats,
    find_rate_limit_violations,
    explode_response_fields,
)
from tests.support.tables import (
    to_multiset,
    read_csv_output,
    read_json_output,
    reply,
    table,
)


def listings_in_separate_runs(spark, titles):
    return table(
        spark, "raw_ads", [{"run_id": n, "title": t} for n, t in enumerate(titles, 1)]
    )


def listings_in_single_run(spark, titles):
    return table(
        spark, "raw_ads", [{"title": title, "region": "Town"} for title in titles]
    )


def test_duplicate_response_field_keeps_last_value(spark):
    body = '{"processed_data":[{"a":1,"b":"\\u0436","a":null}]}'

    fields = explode_response_fields(
        table(spark, "lookup_calls", [{"status": 200, "body": body}] * 2)
    )

    assert to_multiset(fields.select("field", "field_value")) == to_multiset(
        [("a", None), ("b", "ж")]
    )


def test_wide_csv_header_preserves_case_and_special_characters(spark, out_dir):
    rows = [
        ("a", {"unit": "1", "size.mm": "2"}),
        ("b", {"Unit": "3", 'x,"y"': "4", "model": None}),
    ]
    enriched = spark.createDataFrame(rows, "title string, extra map<string, string>")

    export_wide_csv(enriched, out_dir)

    assert read_csv_output(out_dir) == [
        ["title", "model", "Unit", "size.mm", "unit", 'x,"y"'],
        ["a", "", "", "2", "1", ""],
        ["b", "", "3", "", "", "4"],
    ]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_profile_counts_all_records_when_field_name_has_line_break(spark, out_dir):
    rows = [("a", {"x\r\ny": "1"}), ("b\r", {})]
    enriched = spark.createDataFrame(rows, "title string, extra map<string, string>")

    assert to_multiset(export_and_profile(enriched, out_dir)) == to_multiset(
        [("title", 2, 2), ("x\r\ny", 2, 1)]
    )


def test_json_export_includes_null_fields(spark, out_dir):
    listings = listings_in_single_run(spark, [""]).select("ad_id", "title", "price")

    assert to_multiset(export_json(listings, out_dir)) == to_multiset([("1", "", None)])
    assert read_json_output(out_dir) == [{"ad_id": "1", "title": "", "price": None}]


def test_cache_merges_are_order_independent(spark, tmp_path):
    answers = table(spark, "title_labels", [{"title": t, "marka": "old"} for t in "ab"])
    items = [
        {"raw_item": "a", "marka": "first"},
        {"title": "a", "model": "m"},
        {"marka": "stray"},
    ]
    calls = table(spark, "lookup_calls", [{"status": 200, "body": reply(*items)}])
    forward_cache, reverse_cache = (
        LabelCache(spark, str(tmp_path / name)) for name in ("one", "two")
    )

    forward_cache.merge_answers(answers)
    forward_cache.merge_replies(calls)
    for merge, df in [(reverse_cache.merge_replies, calls)] * 2 + [
        (reverse_cache.merge_answers, answers)
    ]:
        merge(df)

    assert to_multiset(forward_cache.read()) == to_multiset(reverse_cache.read())
    assert to_multiset(
        forward_cache.read().select("title", "origin", "marka", "model")
    ) == to_multiset([("a", "reply", None, "m"), ("b", "cache", "old", None)])
