"""Approximate queries that trade a bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from shelfgap.columns import CATEGORY_KEY, MACHINE_KEY
from shelfgap.jobs.summaries import screen_for_gaps, summarise_ads
from shelfgap.operators import sketches
from shelfgap.sources.tables import read_table, read_tables
from shelfgap.sources.workspace import new_scratch_path


def approx_distinct_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ads per top-level category, weekly and overall, from persisted sketches."""
    sightings = read_table(spark, data_dir, "enriched_ads")
    return summarise_ads(sightings, new_scratch_path(spark, "summaries"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per subcategory across all sightings."""
    return sketches.price_quantiles(read_table(spark, data_dir, "enriched_ads"))


def approx_gap_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (category, brand, model) keys that a persisted filter marks as definitely absent."""
    sightings, catalog = read_tables(spark, data_dir, "enriched_ads", "target_catalog")
    return screen_for_gaps(
        sightings,
        catalog,
        [*CATEGORY_KEY, *MACHINE_KEY],
        new_scratch_path(spark, "summaries"),
    )


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles sent to the service most often, to prioritise them for caching."""
    return sketches.frequent_titles(read_table(spark, data_dir, "raw_ads"))
