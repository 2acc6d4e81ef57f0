"""Extraction queries over HTML page snapshots."""

from pyspark.sql import DataFrame, SparkSession

from shelfgap.functions.cards import register_page_cards
from shelfgap.jobs.extraction import run_extraction
from shelfgap.jobs.pages_to_gaps import run_pages_to_gaps
from shelfgap.operators import extraction
from shelfgap.service.label_table import label_table_service
from shelfgap.sources.tables import read_table, read_tables, repartition_if_needed
from shelfgap.sources.workspace import new_scratch_path


def pages_to_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline, using stored labels in place of the remote service."""
    labels, catalog = read_tables(spark, data_dir, "title_labels", "target_catalog")
    pages = _read_pages(spark, data_dir)
    out_dir = new_scratch_path(spark, "pages-to-gaps")
    return run_pages_to_gaps(pages, catalog, label_table_service(labels), out_dir).gaps


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listings from every page using the standard markup, and also export them as CSV."""
    listings, _ = run_extraction(
        _read_pages(spark, data_dir), new_scratch_path(spark, "extraction")
    )
    return listings


def explode_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's raw fields via the ``page_cards`` SQL function; missing fields are null."""
    register_page_cards(spark)
    return spark.sql(
        """SELECT snapshot_id, card_pos, card.*
           FROM {pages} LATERAL VIEW posexplode(page_cards(html)) AS card_pos, card""",
        pages=_read_pages(spark, data_dir),
    )


def card_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every card with the reason extraction keeps or drops it."""
    return extraction.audit_cards(_read_pages(spark, data_dir))


def extract_custom_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listings from all marketplaces into one table using site-specific markup."""
    markups = read_table(spark, data_dir, "site_markups")
    listings = extraction.extract_site_listings(
        _read_pages(spark, data_dir, "site"), markups
    )
    return listings.selectExpr(
        "snapshot_id", "card_pos", "* EXCEPT (snapshot_id, card_pos)"
    )


def page_yield_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extraction metrics per site and day to detect blocked crawls and markup changes."""
    markups = read_table(spark, data_dir, "site_markups")
    return extraction.compute_extraction_stats(
        _read_pages(spark, data_dir, "site", "fetched_at"), markups
    )


def _read_pages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    pages = read_table(spark, data_dir, "page_snapshots")
    return repartition_if_needed(pages.select("snapshot_id", *columns, "html"))
