"""Coverage breakdowns by category, brand, region, channel and key granularity.

An ad is a distinct ``(site, ad_id)``, and a sighting is one observation of it. Sightings are
aggregated to one row per key before being joined to the catalog.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.columns import CATEGORY_KEY, CATEGORY_LEVELS, MACHINE_KEY
from shelfgap.functions.keys import normalise_level, cast_keys_to_string
from shelfgap.functions.numbers import percentage
from shelfgap.operators.coverage import (
    catalog_key_count,
    distinct_keys,
    compute_key_coverage,
    compute_key_frequency,
)
from shelfgap.operators.ordered import OrderedGroups, count_preceding
from shelfgap.operators.skew import salted_join
from shelfgap.operators.totals import append_null_row
from shelfgap.sources.workspace import materialise

# Approximate number of channels per batch, which bounds the size of the site name arrays.
_CHANNELS_PER_BATCH = 5_000


def aggregate_supply_by_key(sightings: DataFrame) -> DataFrame:
    """Return the ad count and last-seen timestamp for each listed key."""
    return sightings.groupBy(cast_keys_to_string()).agg(
        F.expr("count(DISTINCT site, ad_id) AS n_ads"),
        F.expr("max(seen_at) AS last_seen_at"),
    )


def catalog_key_status(
    sightings: DataFrame, catalog: DataFrame, min_ads: int = 3
) -> DataFrame:
    """Classify catalog keys as ``missing``, ``thin`` (under ``min_ads`` ads) or ``covered``."""
    return (
        compute_key_frequency(catalog)
        .join(aggregate_supply_by_key(sightings), CATEGORY_KEY, "left")
        .selectExpr(
            *CATEGORY_KEY,
            "frequency",
            "coalesce(n_ads, 0) AS n_ads",
            f"""CASE WHEN n_ads IS NULL THEN 'missing'
                     WHEN n_ads < {min_ads:d} THEN 'thin'
                     ELSE 'covered' END AS status""",
            "last_seen_at",
        )
    )


def coverage_rollup(sightings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up coverage by ``(group0, group1)``, ``group0`` and overall (``depth`` 2, 1 and 0)."""
    totals = (
        append_null_row(compute_key_coverage(sightings, catalog))
        .rollup("group0", "group1")
        .agg(
            F.expr("int(2 - grouping(group0) - grouping(group1)) AS depth"),
            F.expr("count(covered) AS total_keys"),
            F.expr("count_if(covered) AS covered_keys"),
            F.expr("count_if(NOT covered) AS missing_keys"),
            F.expr("coalesce(sum(frequency), 0) AS total_entries"),
            F.expr("sum(if(covered, frequency, 0)) AS covered_entries"),
        )
    )
    return totals.filter("total_keys > 0 OR depth = 0").select(
        "depth",
        "group0",
        "group1",
        "total_keys",
        "covered_keys",
        "missing_keys",
        percentage("covered_keys", "total_keys").alias("coverage_percentage"),
        "total_entries",
        "covered_entries",
    )


KEY_CHOICES = {
    **{
        f"levels_{depth}": CATEGORY_LEVELS[:depth]
        for depth in range(1, len(CATEGORY_LEVELS) + 1)
    },
    "brand": [*CATEGORY_KEY, "marka"],
    "brand_model": [*CATEGORY_KEY, *MACHINE_KEY],
}


def coverage_by_key_choice(
    sightings: DataFrame,
    catalog: DataFrame,
    choices: Mapping[str, Sequence[str]] = KEY_CHOICES,
) -> DataFrame:
    """Compute coverage for each named set of key columns in a single scan of each table."""
    columns = sorted({name for keys in choices.values() for name in keys})
    catalog_keys = catalog.select(
        *cast_keys_to_string(columns), F.expr("true AS wanted")
    )
    listed_keys = sightings.select(
        *cast_keys_to_string(columns), F.expr("false AS wanted")
    )
    keys = F.map_from_arrays(
        F.lit(list(choices)), F.array([F.array(*c) for c in choices.values()])
    )
    counts = (
        append_null_row(catalog_keys.union(listed_keys).distinct())
        .select("wanted", F.explode(keys).alias("key_choice", "key"))
        .groupBy("key_choice", "key")
        .agg(
            F.expr("bool_or(wanted) AS is_wanted"),
            F.expr("bool_or(NOT wanted) AS is_listed"),
        )
        .groupBy("key_choice")
        .agg(
            F.expr("count_if(is_wanted) AS total_combinations"),
            F.expr("count_if(is_wanted AND is_listed) AS covered_combinations"),
            F.expr("count_if(is_wanted AND NOT is_listed) AS missing_combinations"),
        )
    )
    coverage_pct = percentage("covered_combinations", "total_combinations")
    return counts.withColumn("coverage_percentage", coverage_pct)


def coverage_by_brand(sightings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each catalog brand's keys that are listed under any brand and under the same brand."""
    brand_key = [*CATEGORY_KEY, "marka"]
    listed_keys = distinct_keys(sightings, brand_key).withColumn(
        "same_brand", F.lit(True)
    )
    brand_counts = listed_keys.groupBy(CATEGORY_KEY).agg(F.expr("count(*) AS n_brands"))
    catalog_keys = compute_key_frequency(catalog, brand_key).join(
        listed_keys, brand_key, "left"
    )
    entries = catalog.select(cast_keys_to_string())
    counts = (
        salted_join(
            catalog_keys,
            brand_counts,
            CATEGORY_KEY,
            "left",
            salt_by=["marka"],
            sampled_from=entries,
        )
        .groupBy("marka")
        .agg(
            F.expr("sum(frequency) AS n_entries"),
            F.expr("count(*) AS total_keys"),
            F.expr("count(n_brands) AS covered_any_brand"),
            F.expr("count(same_brand) AS covered_same_brand"),
        )
    )
    return counts.withColumn(
        "coverage_percentage", percentage("covered_same_brand", "total_keys")
    )


def coverage_by_region(sightings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each region's ads, covered catalog keys, and keys that no other region covers."""
    rows = sightings.select(
        "site", "ad_id", *cast_keys_to_string(["region", *CATEGORY_KEY])
    )
    region_keys = materialise(
        rows.select("region", *CATEGORY_KEY).distinct(), "region-keys"
    )
    region_counts = (
        region_keys.groupBy(CATEGORY_KEY)
        .agg(F.expr("count(*) AS n_regions"))
        .join(distinct_keys(catalog), CATEGORY_KEY)
    )
    covered_counts = (
        salted_join(
            region_keys, region_counts, CATEGORY_KEY, "left", salt_by=["region"]
        )
        .groupBy("region")
        .agg(
            F.expr("count(n_regions) AS covered_keys"),
            F.expr("count_if(n_regions = 1) AS sole_keys"),
        )
    )
    ad_counts = rows.groupBy("region").agg(
        F.expr("count(DISTINCT site, ad_id) AS n_ads")
    )
    return (
        ad_counts.join(covered_counts, "region")
        .withColumn("total_keys", catalog_key_count(catalog))
        .select(
            "region",
            "n_ads",
            "covered_keys",
            F.expr("total_keys - covered_keys AS missing_keys"),
            "sole_keys",
            percentage("covered_keys", "total_keys").alias("coverage_percentage"),
        )
    )


def channel_gaps(sightings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each site's missing catalog keys with their ``priority`` and supply on other sites."""
    site_keys = materialise(
        sightings.groupBy("site", *cast_keys_to_string()).agg(
            F.expr("count(DISTINCT ad_id) AS n_ads")
        ),
        "site-keys",
    )
    n_batches = max(
        1, math.ceil(site_keys.select("site").distinct().count() / _CHANNELS_PER_BATCH)
    )
    predicates = [
        f"pmod(hash(site), {n_batches}) = {batch}" for batch in range(n_batches)
    ]
    missing = reduce(
        DataFrame.union,
        [_find_missing_site_keys(site_keys, catalog, p) for p in predicates],
    )

    gaps = materialise(missing, "channel-gaps").withColumn(
        "rarity", -F.col("frequency")
    )
    site_groups = OrderedGroups(["site"], ["rarity", *CATEGORY_KEY], sampled_from=gaps)
    return site_groups.with_columns(gaps, ahead=count_preceding()).selectExpr(
        *missing.columns, "ahead + 1 AS priority"
    )


def _find_missing_site_keys(
    site_keys: DataFrame, catalog: DataFrame, batch_predicate: str
) -> DataFrame:
    """Return the missing (site, catalog key) pairs for one batch of sites, without a cross join."""
    sites_sql = f"collect_set(if({batch_predicate}, site, NULL))"
    supply = site_keys.groupBy(CATEGORY_KEY).agg(
        F.expr(f"{sites_sql} AS listed_on"),
        F.expr("count(*) AS n_sites"),
        F.expr("sum(n_ads) AS n_ads"),
    )
    unlisted_on = F.array_except(
        site_keys.selectExpr(sites_sql).scalar(), F.expr("coalesce(listed_on, array())")
    )
    return (
        compute_key_frequency(catalog)
        .join(supply, CATEGORY_KEY, "left")
        .withColumn("unlisted_on", unlisted_on)
        .selectExpr(
            "explode(unlisted_on) AS site",
            *CATEGORY_KEY,
            "frequency",
            "coalesce(n_sites, 0) AS n_other_sites",
            "coalesce(n_ads, 0) AS n_ads_elsewhere",
        )
    )


def top_gaps_per_category(
    sightings: DataFrame, catalog: DataFrame, n: int = 5
) -> DataFrame:
    """Return the ``n`` most frequent missing keys per ``group0``, with their brand counts."""
    catalog_keys = catalog.groupBy(cast_keys_to_string()).agg(
        F.expr("count(*) AS frequency"),
        F.expr("count(DISTINCT nullif(marka, '')) AS n_brands"),
    )
    missing = catalog_keys.join(distinct_keys(sightings), CATEGORY_KEY, "left_anti")
    priority_window = Window.partitionBy("group0").orderBy(
        F.desc("frequency"), "group1", "group2"
    )
    # Spark applies this limit in every task before the shuffle, so large categories cause no skew.
    ranked = missing.withColumn("priority", F.row_number().over(priority_window))
    return ranked.filter(F.col("priority") <= n).select(
        *CATEGORY_KEY, "priority", "frequency", "n_brands"
    )


def find_uncatalogued_keys(sightings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return listed keys absent from the catalog, with the number of leading levels that match."""
    supply = sightings.groupBy(cast_keys_to_string()).agg(
        F.expr("count(DISTINCT sighting_id) AS n_sightings"),
        F.expr("count(DISTINCT site, ad_id) AS n_ads"),
        F.expr("max(seen_at) AS last_seen_at"),
    )
    keys = materialise(
        supply.join(distinct_keys(catalog), CATEGORY_KEY, "left_anti"), "uncatalogued"
    )
    for depth in (2, 1):
        prefixes = distinct_keys(catalog, CATEGORY_KEY[:depth]).withColumn(
            f"shares_{depth}", F.lit(depth)
        )
        keys = salted_join(
            keys, prefixes, CATEGORY_KEY[:depth], "left", salt_by=CATEGORY_KEY
        )
    return keys.selectExpr(
        *supply.columns, "coalesce(shares_2, shares_1, 0) AS shared_levels"
    )


def find_near_miss_gaps(sightings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find false gaps by matching missing keys to listed keys after normalisation."""
    # A key without ads can only come from the catalog side of the join, so it is missing.
    keys = (
        distinct_keys(catalog)
        .join(aggregate_supply_by_key(sightings), CATEGORY_KEY, "full")
        .drop("last_seen_at")
    )
    normalised_key = F.array([normalise_level(level) for level in CATEGORY_KEY])
    keys = materialise(keys.withColumn("spelling", normalised_key), "folded-keys")
    listed_key = [f"listed_{level}" for level in CATEGORY_KEY]
    listed = keys.filter("n_ads > 0").withColumnsRenamed(
        dict(zip(CATEGORY_KEY, listed_key))
    )
    missing = keys.filter("n_ads IS NULL").drop("n_ads")
    pairs = salted_join(listed, missing, ["spelling"], salt_by=listed_key)
    return pairs.select(*CATEGORY_KEY, *listed_key, "n_ads")
