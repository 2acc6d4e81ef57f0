"""Run the full pipeline or a single stage, reading HTML and CSV files and writing CSV or JSON."""

import argparse
import json
import os
from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shelfgap.columns import CATEGORY_KEY
from shelfgap.functions.cards import MARKUP_COLUMNS, Markup
from shelfgap.jobs.analysis import run_analysis
from shelfgap.jobs.enrichment import enrich_and_count
from shelfgap.jobs.exports import FILE_FORMATS, export_listings
from shelfgap.jobs.extraction import run_extraction
from shelfgap.jobs.pages_to_gaps import run_pages_to_gaps
from shelfgap.service.client import AuthenticationError, Service
from shelfgap.service.label_table import label_table_service
from shelfgap.service.policy import MAX_BATCH_SIZE, UNTHROTTLED, CallPolicy
from shelfgap.service.remote import http_service
from shelfgap.sources.csv_files import read_csv
from shelfgap.sources.html_files import HTML_GLOB, open_pages
from shelfgap.sources.workspace import materialise

API_KEY_ENV_VAR = "SHELFGAP_API_KEY"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its metrics as JSON."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "service_url", None) and not os.environ.get(API_KEY_ENV_VAR):
        parser.error(f"--service-url needs the API key in {API_KEY_ENV_VAR}")
    spark = SparkSession.builder.appName("shelfgap").getOrCreate()
    try:
        metrics = options.command(spark, options)
    except (
        AuthenticationError,
        FileExistsError,
        PySparkException,
        ValueError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    print(json.dumps(metrics))
    if metrics.get("total_sent") and not metrics["n_enriched"]:
        parser.exit(1, f"{parser.prog}: the service classified no listing at all\n")


def _run_pipeline_command(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Extract, classify and compare with the catalog."""
    pages, n_files = _load_pages(spark, options)
    return run_pages_to_gaps(
        pages,
        _catalog(spark, options),
        _build_service(spark, options),
        options.out,
        markup=Markup(*options.markup),
        keys=options.keys,
        log_dir=options.call_log,
        file_format=options.format,
        n_files=n_files,
    ).summary


def _run_extract_command(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Extract the listings from saved pages."""
    pages, n_files = _load_pages(spark, options)
    _, metrics = run_extraction(
        pages,
        options.out,
        Markup(*options.markup),
        file_format=options.format,
        n_files=n_files,
    )
    return metrics


def _run_enrich_command(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Classify listings by their titles."""
    listings = _listings(spark, options)
    service = _build_service(spark, options)
    enriched, metrics = enrich_and_count(listings, service, log_dir=options.call_log)
    export_listings(enriched, f"{options.out}/enriched", options.format)
    return metrics


def _run_analyse_command(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Compare classified listings with the catalog."""
    listings = _listings(spark, options)
    catalog = _catalog(spark, options)
    return (
        run_analysis(spark, listings, catalog, options.out, options.keys)
        .report.first()
        .asDict()
    )


def _load_pages(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, int]:
    if options.page_list:
        paths = spark.read.text(options.page_list).toDF("path")
        return open_pages(spark, paths.filter("path <> ''"))
    return open_pages(spark, options.page_files or options.pages, options.pattern)


def _listings(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.format == "json":
        return spark.read.json(
            options.listings, primitivesAsString=True, mode="FAILFAST"
        )
    return read_csv(spark, options.listings, options.one_line_records)


def _catalog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the catalog eagerly so that a malformed file fails before any service call."""
    return materialise(
        read_csv(spark, options.catalog, options.one_line_records), "catalog"
    )


def _build_service(spark: SparkSession, options: argparse.Namespace) -> Service:
    if options.answers:
        policy = replace(UNTHROTTLED, batch_size=options.batch_size)
        return label_table_service(spark.read.parquet(options.answers), policy)
    return http_service(
        options.service_url,
        os.environ[API_KEY_ENV_VAR],
        CallPolicy(batch_size=options.batch_size),
        keeps_order=not options.match_by_echo,
    )


def _build_parser() -> argparse.ArgumentParser:
    pages, listings, service, catalog = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    page_source = pages.add_mutually_exclusive_group(required=True)
    page_source.add_argument("--pages", help="folder of saved pages")
    page_source.add_argument("--page-files", nargs="+", help="saved pages")
    page_source.add_argument(
        "--page-list", help="text file with the path of a saved page on each line"
    )
    pages.add_argument(
        "--pattern", default=HTML_GLOB, help="the names to read under --pages"
    )
    pages.add_argument(
        "--markup",
        nargs=len(MARKUP_COLUMNS),
        metavar=tuple(map(str.upper, MARKUP_COLUMNS)),
        default=[],
        help="how the site marks its cards, if not in the standard way",
    )
    listings.add_argument(
        "--listings", required=True, help="file or folder of listings"
    )
    label_source = service.add_mutually_exclusive_group(required=True)
    label_source.add_argument(
        "--service-url", help=f"where to post; the key is in {API_KEY_ENV_VAR}"
    )
    label_source.add_argument(
        "--answers", help="Parquet table of earlier answers to use instead"
    )
    service.add_argument(
        "--call-log", help="folder that keeps replies, so that a rerun resumes"
    )
    service.add_argument(
        "--batch-size", type=int, default=MAX_BATCH_SIZE, help="titles per call"
    )
    service.add_argument(
        "--match-by-echo",
        action="store_true",
        help="for a service that omits or reorders items",
    )
    catalog.add_argument(
        "--catalog", required=True, help="CSV file or folder of wanted items"
    )
    catalog.add_argument(
        "--keys", nargs="+", default=CATEGORY_KEY, help="the columns to compare on"
    )

    parser = argparse.ArgumentParser(prog="shelfgap", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, command, parents in [
        ("run", _run_pipeline_command, [pages, service, catalog]),
        ("extract", _run_extract_command, [pages]),
        ("enrich", _run_enrich_command, [listings, service]),
        ("analyse", _run_analyse_command, [listings, catalog]),
    ]:
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.add_argument("--out", required=True, help="folder for the outputs")
        subparser.add_argument(
            "--format",
            choices=FILE_FORMATS,
            default="csv",
            help="of listings, enriched or not",
        )
        subparser.add_argument(
            "--one-line-records",
            action="store_true",
            help="no value in a CSV input has a line break, so many tasks can share a large file",
        )
        subparser.set_defaults(command=command)
    return parser
