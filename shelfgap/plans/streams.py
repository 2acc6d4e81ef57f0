"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from shelfgap.columns import LISTING_FIELDS, build_string_schema
from shelfgap.sources.tables import read_table, read_tables, stream_table
from shelfgap.sources.workspace import new_scratch_path
from shelfgap.streaming.deliveries import run_stream
from shelfgap.streaming.lookups import CacheEnrichment, LookupHealth, ReplyMatcher
from shelfgap.streaming.pages import IncrementalGapJob, append_listings
from shelfgap.streaming.sightings import (
    CoveredKeys,
    CurrentListings,
    DailyCounts,
    ListingSessions,
)


def stream_extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listings from incoming pages and append them to the listings table."""
    pages = stream_table(spark, data_dir, "page_snapshots")
    out_dir = new_scratch_path(spark, "listing-stream")
    append_listings(pages.select("snapshot_id", "fetched_at", "html"), out_dir)
    fields_ddl = build_string_schema(LISTING_FIELDS)
    schema = f"snapshot_id bigint, card_pos int, fetched_at timestamp_ntz, {fields_ddl}"
    return spark.read.schema(schema).parquet(f"{out_dir}/listings")


def stream_pages_to_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing catalog keys after an incremental run over the available pages."""
    labels, catalog = read_tables(spark, data_dir, "title_labels", "target_catalog")
    job = IncrementalGapJob(labels, catalog, new_scratch_path(spark, "gap-watch"))
    return job.run(stream_table(spark, data_dir, "page_snapshots"))


def stream_enrich_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming listings from the label cache and queue cache misses for lookup."""
    job = CacheEnrichment(
        read_table(spark, data_dir, "title_labels"), new_scratch_path(spark, "cached")
    )
    run_stream(job, stream_table(spark, data_dir, "raw_ads"))
    return job.enriched.read()


def stream_match_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the listing and response streams on the echoed title."""
    job = ReplyMatcher(spark, new_scratch_path(spark, "reply-matches"))
    run_stream(
        job,
        *[stream_table(spark, data_dir, name) for name in ("raw_ads", "lookup_calls")],
    )
    return job.matches.read()


def stream_lookup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly traffic, error and latency metrics for the service."""
    job = LookupHealth(spark, new_scratch_path(spark, "lookup-health"))
    run_stream(job, stream_table(spark, data_dir, "lookup_calls"))
    return job.read()


def stream_covered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest sighting of each covered catalog key; each key is reported only once."""
    job = CoveredKeys(
        read_table(spark, data_dir, "target_catalog"),
        new_scratch_path(spark, "covered"),
    )
    run_stream(job, stream_table(spark, data_dir, "enriched_ads"))
    return job.evidence.read()


def stream_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each ad."""
    job = CurrentListings(spark, new_scratch_path(spark, "current-listings"))
    run_stream(job, stream_table(spark, data_dir, "enriched_ads"))
    return job.ads.read()


def stream_daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts per top-level category, counting late-arriving sightings separately."""
    job = DailyCounts(spark, new_scratch_path(spark, "daily-counts"))
    run_stream(job, stream_table(spark, data_dir, "enriched_ads"))
    return job.read()


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ad's time on the market, starting a new session after a gap of over a week."""
    job = ListingSessions(spark, new_scratch_path(spark, "listing-spells"))
    run_stream(job, stream_table(spark, data_dir, "enriched_ads"))
    return job.spells.read()
