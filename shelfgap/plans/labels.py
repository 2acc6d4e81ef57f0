"""Queries over the title labels returned by the classification service."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfgap.columns import LABEL_COLUMNS
from shelfgap.jobs import label_cache
from shelfgap.operators import labels
from shelfgap.service.label_table import label_table_service
from shelfgap.sources.tables import read_table, read_tables
from shelfgap.sources.workspace import new_scratch_path

# Labels returned before this cutoff are considered stale.
CACHE_EXPIRY = datetime(2025, 2, 1)


def label_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged service responses into the label cache and return its contents."""
    cache = _build_cache(read_table(spark, data_dir, "title_labels"))
    cache.merge_replies(read_table(spark, data_dir, "lookup_calls"))
    return cache.read()


def titles_to_look_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct titles whose cache entry is missing or stale."""
    listings, title_labels = read_tables(spark, data_dir, "raw_ads", "title_labels")
    return labels.titles_to_look_up(listings, title_labels, CACHE_EXPIRY)


def enrich_with_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every listing, sending only distinct new or stale titles to the service."""
    listings, title_labels = read_tables(spark, data_dir, "raw_ads", "title_labels")
    cache = _build_cache(title_labels)
    service = label_table_service(title_labels)
    listing_titles = listings.select("row_id", "title")
    enriched = label_cache.enrich_with_cache(
        listing_titles, cache, service, CACHE_EXPIRY
    )
    return enriched.select("row_id", "title", "origin", *LABEL_COLUMNS)


def enrich_from_cache_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing to its labels as of the time it was seen."""
    return labels.labels_as_of(*read_tables(spark, data_dir, "raw_ads", "title_labels"))


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how the service has reclassified titles between categories over time."""
    return labels.label_drift(read_table(spark, data_dir, "title_labels"))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles with conflicting categories across sightings."""
    return labels.label_conflicts(read_table(spark, data_dir, "enriched_ads"))


def _build_cache(title_labels: DataFrame) -> label_cache.LabelCache:
    spark = title_labels.sparkSession
    cache = label_cache.LabelCache(spark, new_scratch_path(spark, "label-cache"))
    cache.merge_answers(title_labels)
    return cache
