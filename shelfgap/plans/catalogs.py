"""Queries for loading and validating catalogs and matching their entries to listings."""

from pyspark.sql import DataFrame, SparkSession

from shelfgap.jobs.uploads import UploadedCatalog, analyse_uploads, load_uploads
from shelfgap.operators import part_numbers
from shelfgap.operators.title_matching import find_best_title_matches
from shelfgap.operators.validation import find_catalog_violations
from shelfgap.sources.tables import read_table, read_tables, repartition_if_needed
from shelfgap.sources.workspace import new_scratch_path


def read_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of all uploaded CSV catalogs, quarantining malformed input."""
    return load_uploads(
        _read_files(spark, data_dir), new_scratch_path(spark, "uploads")
    )


def coverage_gaps_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage gaps for each uploaded CSV catalog."""
    sightings = read_table(spark, data_dir, "enriched_ads")
    return analyse_uploads(
        _read_files(spark, data_dir),
        sightings,
        new_scratch_path(spark, "upload-analysis"),
    )


def catalog_upload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest version of each uploaded catalog and return the changes."""
    catalog = UploadedCatalog(spark, new_scratch_path(spark, "uploaded-catalog"))
    catalog.merge(_read_files(spark, data_dir))
    return catalog.changes()


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid catalog entries that would distort the gap list or its priorities."""
    return find_catalog_violations(read_table(spark, data_dir, "target_catalog"))


def catalog_number_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each entry's catalog number appears in any listing, ignoring punctuation."""
    return part_numbers.catalog_number_coverage(*_read_inputs(spark, data_dir))


def interchangeable_number_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each catalog number is listed directly or only under an interchangeable one."""
    return part_numbers.interchangeable_number_coverage(*_read_inputs(spark, data_dir))


def catalog_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each catalog entry to the most similar listing title."""
    return find_best_title_matches(*_read_inputs(spark, data_dir))


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, data_dir, "catalog_files"))


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "enriched_ads", "target_catalog")
