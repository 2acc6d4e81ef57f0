"""Find catalog items that have no marketplace listings, using Apache Spark.

This package exports the main job and its three stages. Reports, streaming jobs and models are in
the subpackages, and ``shelfgap.plans`` exposes each of them as a predefined query.
"""

from shelfgap.functions.cards import Markup
from shelfgap.jobs.pages_to_gaps import run_pages_to_gaps
from shelfgap.operators.coverage import coverage_gaps, coverage_report
from shelfgap.operators.extraction import extract_listings
from shelfgap.service.policy import CallPolicy
from shelfgap.service.remote import http_service
from shelfgap.sources.csv_files import read_csv
from shelfgap.sources.html_files import open_pages, read_html_files, read_html_folder

__all__ = [
    "CallPolicy",
    "Markup",
    "coverage_gaps",
    "coverage_report",
    "extract_listings",
    "http_service",
    "open_pages",
    "read_csv",
    "read_html_files",
    "read_html_folder",
    "run_pages_to_gaps",
]
