"""Persist compact summaries of the sightings and query them without rescanning the source data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfgap.operators.sketches import (
    estimate_distinct_ads,
    key_filter,
    screen_catalog,
    build_weekly_ad_sketches,
)
from shelfgap.sources.exports import write_table


def summarise_ads(sightings: DataFrame, out_dir: str) -> DataFrame:
    """Write weekly sketches to ``<out_dir>/ad_sketches`` and estimate distinct ads from them."""
    sketches = write_table(
        build_weekly_ad_sketches(sightings), f"{out_dir}/ad_sketches"
    )
    return estimate_distinct_ads(sketches)


def screen_for_gaps(
    listings: DataFrame, catalog: DataFrame, keys: Sequence[str], out_dir: str
) -> DataFrame:
    """Write a filter of listing keys to ``<out_dir>/key_filter`` and screen ``catalog`` against it.

    The saved table can be reused with :func:`screen_catalog` to screen other catalogs.
    """
    filter_df = write_table(key_filter(listings, keys), f"{out_dir}/key_filter")
    return screen_catalog(catalog, filter_df, keys)
