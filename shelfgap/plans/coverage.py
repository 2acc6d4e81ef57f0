"""Queries that compare the sightings with the target catalog."""

from pyspark.sql import DataFrame, SparkSession

from shelfgap.columns import CATEGORY_KEY, MACHINE_KEY
from shelfgap.jobs.analysis import run_analysis
from shelfgap.operators import breakdowns, closing_plan, coverage, searches, timeline
from shelfgap.sources.tables import read_table, read_tables
from shelfgap.sources.workspace import new_scratch_path


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unlisted catalog categories with their brands and models, and export them as CSV."""
    return run_analysis(
        spark, *_read_inputs(spark, data_dir), new_scratch_path(spark, "analysis")
    ).gaps


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count covered and missing catalog keys and compute the coverage percentage."""
    return coverage.coverage_report(*_read_inputs(spark, data_dir))


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog keys that have no listing, with their catalog frequency."""
    return coverage.missing_keys(*_read_inputs(spark, data_dir))


def covered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog keys that have at least one listing, with their catalog frequency."""
    return coverage.covered_keys(*_read_inputs(spark, data_dir))


def gaps_by_brand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage gaps with brand and model included in the join key."""
    return coverage.coverage_gaps(
        *_read_inputs(spark, data_dir), keys=[*CATEGORY_KEY, *MACHINE_KEY]
    )


def gaps_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-priority gaps."""
    return coverage.get_top_gaps(
        coverage.coverage_gaps(*_read_inputs(spark, data_dir)), 100
    )


def catalog_key_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog key's frequency and status: ``missing``, ``thin`` or ``covered``."""
    return breakdowns.catalog_key_status(*_read_inputs(spark, data_dir))


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up coverage along the category hierarchy, with subtotals and a grand total."""
    return breakdowns.coverage_rollup(*_read_inputs(spark, data_dir))


def coverage_by_key_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coverage across increasingly granular join keys."""
    return breakdowns.coverage_by_key_choice(*_read_inputs(spark, data_dir))


def coverage_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each catalog brand's keys listed under any brand and under the same brand."""
    return breakdowns.coverage_by_brand(*_read_inputs(spark, data_dir))


def coverage_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog coverage per region and count the keys covered only by that region."""
    return breakdowns.coverage_by_region(*_read_inputs(spark, data_dir))


def channel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog keys missing from each site, with their coverage on other sites."""
    return breakdowns.channel_gaps(*_read_inputs(spark, data_dir))


def top_gaps_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five missing keys by catalog frequency in each top-level category."""
    return breakdowns.top_gaps_per_category(*_read_inputs(spark, data_dir))


def uncatalogued_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that appear in the listings but not in the catalog."""
    return breakdowns.find_uncatalogued_keys(*_read_inputs(spark, data_dir))


def near_miss_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing keys that match a listing after text normalisation."""
    return breakdowns.find_near_miss_gaps(*_read_inputs(spark, data_dir))


def coverage_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative coverage by day."""
    return timeline.coverage_over_time(*_read_inputs(spark, data_dir))


def rolling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage over a rolling seven-day window, with daily gains and losses."""
    return timeline.rolling_coverage(*_read_inputs(spark, data_dir))


def gap_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of at least 14 days in which a catalog key had no listing."""
    return timeline.gap_intervals(*_read_inputs(spark, data_dir))


def gap_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps that opened or closed in the last week."""
    return timeline.gap_changes(*_read_inputs(spark, data_dir))


def gap_search_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the crawler has ever searched for each missing key."""
    pages = read_table(spark, data_dir, "page_snapshots")
    return searches.match_gaps_to_searches(*_read_inputs(spark, data_dir), pages)


def gap_closing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 20 machines whose spare parts should be listed first."""
    return closing_plan.build_gap_closing_plan(*_read_inputs(spark, data_dir))


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "enriched_ads", "target_catalog")
