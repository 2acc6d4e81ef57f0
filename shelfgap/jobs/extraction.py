"""Stage 1: extract listings from saved pages and export them."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shelfgap.columns import LISTING_FIELDS
from shelfgap.functions.cards import DEFAULT_MARKUP, Markup
from shelfgap.jobs.exports import export_listings
from shelfgap.operators.extraction import extract_listings
from shelfgap.sources.workspace import materialise_with_count

logger = logging.getLogger(__name__)


def run_extraction(
    pages: DataFrame,
    out_dir: str,
    markup: Markup = DEFAULT_MARKUP,
    *,
    file_format: str = "csv",
    n_files: int | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Extract listings and write their five fields to ``<out_dir>/listings``.

    Returns the listings and metrics. The returned listings also include the page columns and
    ``card_pos``, and are materialised so that downstream stages do not parse the pages again. The
    metrics include ``n_listings`` and, if the input file count ``n_files`` is given,
    ``n_files_skipped``, the number of files that produced no page.
    """
    observation = Observation()
    if n_files:
        pages = pages.observe(observation, F.count("html").alias("n_pages"))
    listings, n_listings = materialise_with_count(
        extract_listings(pages, markup), "listings"
    )
    export_listings(listings.select(LISTING_FIELDS), f"{out_dir}/listings", file_format)

    metrics = {"n_listings": n_listings}
    if n_files is not None:
        n_skipped = n_files and n_files - observation.get["n_pages"]
        metrics |= {"n_files": n_files, "n_files_skipped": n_skipped}
        if n_skipped:
            logger.warning(
                "%d files were skipped, so covered keys may pass for gaps", n_skipped
            )
    return listings, metrics
