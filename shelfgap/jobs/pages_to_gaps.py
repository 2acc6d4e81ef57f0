"""End-to-end pipeline: extract listings from saved pages, classify them and find catalog gaps."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.columns import CATEGORY_KEY, LISTING_FIELDS, require_columns
from shelfgap.functions.cards import DEFAULT_MARKUP, Markup
from shelfgap.jobs.analysis import run_analysis
from shelfgap.jobs.enrichment import enrich_and_count
from shelfgap.jobs.exports import export_listings
from shelfgap.jobs.extraction import run_extraction
from shelfgap.operators.coverage import coverage_gaps
from shelfgap.service.client import Service
from shelfgap.sources.exports import is_output_folder, write_csv, write_json

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class GapRunResult:
    """Coverage gaps and the metrics written to ``<out_dir>/summary``.

    The summary contains ``n_listings`` and, if any listings were found, the lookup statistics and
    the coverage report.
    """

    gaps: DataFrame
    summary: dict[str, int | float]


def run_pages_to_gaps(
    pages: DataFrame,
    catalog: DataFrame,
    service: Service,
    out_dir: str,
    *,
    markup: Markup = DEFAULT_MARKUP,
    keys: Sequence[str] = CATEGORY_KEY,
    log_dir: str | None = None,
    day: date | None = None,
    file_format: str = "csv",
    n_files: int | None = None,
) -> GapRunResult:
    """Run the three stages, writing ``listings``, ``enriched``, ``gaps`` and ``summary``.

    ``pages`` must have ``html`` and columns that uniquely identify each page. A rerun overwrites
    the outputs in ``out_dir``. Given the same pages and ``log_dir``, it also reuses the responses
    logged by an interrupted run. Raw and enriched listings are written in ``file_format`` (``csv``
    or ``json``). For ``n_files``, see :func:`shelfgap.sources.html_files.open_pages`.

    If no listings are found, a blocked crawl is more likely than an empty market, so the job stops
    after extraction instead of reporting the entire catalog as gaps.
    """
    require_columns(catalog, keys, "catalog")
    spark = pages.sparkSession
    listings, summary = run_extraction(
        pages, out_dir, markup, file_format=file_format, n_files=n_files
    )

    if summary["n_listings"]:
        page_columns = [name for name in listings.columns if name not in LISTING_FIELDS]
        enriched, lookup_metrics = enrich_and_count(
            listings, service, log_dir=log_dir, day=day, found_at=page_columns
        )
        analysis = run_analysis(
            spark, _with_key_columns(enriched, keys), catalog, out_dir, keys
        )
        gaps = analysis.gaps
        summary |= lookup_metrics | analysis.report.first().asDict()
    else:
        logger.warning("No page has a listing; stopping after extraction")
        enriched = listings.select(LISTING_FIELDS)
        gaps = coverage_gaps(catalog, catalog, keys).limit(0)
        # Overwrite stale output so that it is not mistaken for this run's results.
        if is_output_folder(spark, f"{out_dir}/gaps"):
            write_csv(gaps.drop("frequency"), f"{out_dir}/gaps")

    metric_columns = [F.lit(value).alias(name) for name, value in summary.items()]
    write_json(
        spark.range(1, numPartitions=1).select(metric_columns), f"{out_dir}/summary"
    )
    # This export's column count depends on the service, so run it last to avoid blocking others.
    if summary["n_listings"] or is_output_folder(spark, f"{out_dir}/enriched"):
        export_listings(enriched, f"{out_dir}/enriched", file_format)
    logger.info("Finished: %s", summary)
    return GapRunResult(gaps, summary)


def _with_key_columns(enriched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Promote join keys found in ``extra`` (undeclared response fields) to top-level columns."""
    for name in set(keys) - set(enriched.columns):
        if not enriched.filter(F.map_contains_key("extra", name)).isEmpty():
            enriched = enriched.withColumn(name, F.col("extra")[name])
    return enriched
