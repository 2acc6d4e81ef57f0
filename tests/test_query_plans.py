"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from shelfgap.operators.call_log import find_aborted_runs
from shelfgap.operators.uploads import (
    get_accepted_records,
    get_latest_uploads,
    parse_uploads,
)
from shelfgap.plans import calls, coverage, labels
from shelfgap.sources.tables import read_table
from shelfgap.streaming.deliveries import DeduplicationStore
from tests.support.tables import physical_plan


def columns_read(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_missing_keys_prunes_columns_and_shuffles_once(spark, sample_dir):
    plan = physical_plan(coverage.missing_keys(spark, sample_dir))

    assert columns_read(plan) == [{"group0", "group1", "group2"}] * 2
    assert plan.count(") Exchange") == 1
    assert not re.search("Python|Join", plan)


def test_as_of_enrichment_shuffles_once_without_join(spark, sample_dir):
    plan = physical_plan(labels.enrich_from_cache_as_of(spark, sample_dir))

    assert plan.count(") Exchange") == 1
    assert "Join" not in plan


def test_lookup_stats_does_not_shuffle_body_columns(spark, sample_dir):
    plan = physical_plan(calls.lookup_stats(spark, sample_dir))

    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("body" in columns for columns in shuffle_inputs)


def test_find_aborted_runs_uses_predicate_pushdown(spark, sample_dir):
    plan = physical_plan(
        find_aborted_runs(read_table(spark, sample_dir, "lookup_calls"))
    )

    assert "EqualTo(status,401)" in plan
    assert columns_read(plan) == [{"run_id", "sent_at", "status"}]


def test_uploads_are_parsed_once_even_when_filtered(spark, sample_dir):
    uploads_df = parse_uploads(read_table(spark, sample_dir, "catalog_files"))

    plan = physical_plan(
        get_accepted_records(uploads_df.filter("rejection IS NULL"), "file_id")
    )

    assert plan.count("regexp_extract_all(content") == 1


@pytest.mark.parametrize(
    "query",
    [
        coverage.top_gaps_per_category,
        lambda spark, data_dir: get_latest_uploads(
            read_table(spark, data_dir, "catalog_files"), 2
        ),
    ],
)
def test_top_n_per_group_applies_limit_before_shuffle(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))

    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan)


def test_deduplication_store_prunes_week_partitions(spark, sample_dir, out_dir):
    store = DeduplicationStore(
        spark, out_dir, "row_id bigint, seen_at timestamp_ntz", ["row_id"], "seen_at"
    )
    new_rows_df = store.admit(read_table(spark, sample_dir, "raw_ads"), 0)

    plan = physical_plan(store.on_days({min(store.days_of(new_rows_df))}))

    assert re.search(r"PartitionFilters: \[.*week#\d+ = ", plan)
