"""Data quality, supply and price queries that read only the sightings table."""

from pyspark.sql import DataFrame, SparkSession

from shelfgap.jobs.validation import run_validation
from shelfgap.operators import market
from shelfgap.sources.exports import write_table
from shelfgap.sources.tables import read_table
from shelfgap.sources.workspace import new_scratch_path


def validate_enriched_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sightings into valid and quarantined sets, and return one row per rule violation."""
    _, quarantine = run_validation(
        _sightings(spark, data_dir), new_scratch_path(spark, "validation")
    )
    return quarantine.selectExpr("sighting_id", "explode(broken_rules) AS rule_name")


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each ad's displayed prices with their validity intervals (SCD Type 2)."""
    history = market.price_history(_sightings(spark, data_dir))
    return write_table(history, new_scratch_path(spark, "price-history"))


def brand_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listing counts by brand, by top-level category, by both and overall."""
    return market.brand_category_stats(_sightings(spark, data_dir))


def price_stats_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics per category key."""
    return market.price_stats_by_key(_sightings(spark, data_dir))


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reposts of the same offer across ad IDs and sites."""
    return market.find_repost_clusters(_sightings(spark, data_dir))


def _sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enriched_ads")
