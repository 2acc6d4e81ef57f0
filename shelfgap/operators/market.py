"""Market supply metrics: ad counts by brand and category, prices, and repost clusters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.columns import AD_KEY, CATEGORY_KEY
from shelfgap.functions.keys import cast_keys_to_string
from shelfgap.functions.numbers import parse_price
from shelfgap.operators.components import connected_components
from shelfgap.operators.latest import latest_rows
from shelfgap.operators.ordered import (
    OrderedGroups,
    group_sum,
    last_preceding,
    next_value,
    count_preceding,
    sum_preceding,
)
from shelfgap.operators.skew import find_skewed_groups, salted_join
from shelfgap.sources.workspace import materialise
from shelfgap.operators.totals import append_null_row

SIGHTING_ORDER = ["seen_at", "sighting_id"]

_COUNTED_LABELS = ["marka", "group0", "model"]


def brand_category_stats(sightings: DataFrame) -> DataFrame:
    """Count sightings, ads and models at each ``grain``: brand, top category, both, and overall."""
    machine_sql = "if(model <> '', struct(marka, model), NULL) AS machine"
    # Pre-aggregate, because the cube replicates its input for every grain and distinct count.
    counts = (
        append_null_row(_compute_subtotals(sightings).selectExpr("*", machine_sql))
        .cube("marka", "group0")
        .agg(
            F.expr(
                "array('both', 'brand', 'category', 'all')[int(grouping_id())] AS grain"
            ),
            F.expr("coalesce(sum(n), 0) AS n_sightings"),
            F.expr(
                "coalesce(sum(steady_ads), 0) + count(DISTINCT site, ad_id) AS n_ads"
            ),
            F.expr("count(DISTINCT machine) AS n_models"),
        )
    )
    return counts.filter("n_sightings > 0 OR grain = 'all'").select(
        "grain", "marka", "group0", "n_sightings", "n_ads", "n_models"
    )


def _compute_subtotals(sightings: DataFrame) -> DataFrame:
    """Pre-aggregate sightings with :func:`_aggregate_stable_ads`, handling skew separately.

    Skewed ads are counted across multiple tasks and keep their ad key.
    """
    labelled = sightings.select(
        *AD_KEY, *cast_keys_to_string(_COUNTED_LABELS), "sighting_id"
    )
    skewed_groups = find_skewed_groups(sightings, AD_KEY)
    if skewed_groups is None:
        return _aggregate_stable_ads(labelled)
    skewed_subtotals = (
        labelled.filter(skewed_groups.contain(AD_KEY))
        .groupBy(*AD_KEY, *_COUNTED_LABELS)
        .agg(F.expr("count(DISTINCT sighting_id) AS n"))
    )
    unskewed_subtotals = _aggregate_stable_ads(
        labelled.filter(~skewed_groups.contain(AD_KEY))
    )
    return unskewed_subtotals.unionByName(skewed_subtotals, allowMissingColumns=True)


def _aggregate_stable_ads(labelled: DataFrame) -> DataFrame:
    """Count distinct sightings (``n``) per ad and labels, grouping stable ads under a null ad key.

    An ad is stable if all its sightings have the same brand and top category. It belongs to one
    group per grain, so ``steady_ads`` is additive and only the other ads need a distinct count.
    """
    order_cols = [*_COUNTED_LABELS, "sighting_id"]
    ad_window = Window.partitionBy(AD_KEY).orderBy(order_cols)
    full_window = ad_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_one_brand = F.min("marka").over(full_window) == F.max("marka").over(full_window)
    has_one_category = F.min("group0").over(full_window) == F.max("group0").over(
        full_window
    )
    previous_row = F.struct(
        *[F.lag(name).over(ad_window).alias(name) for name in order_cols]
    )
    flagged = labelled.withColumns(
        {
            "is_steady": has_one_brand & has_one_category,
            "is_first": F.row_number().over(ad_window) == 1,
            "is_copy": F.struct(*order_cols).eqNullSafe(previous_row),
        }
    )
    masked_ad_key = [
        F.expr(f"if(is_steady, NULL, {name}) AS {name}") for name in AD_KEY
    ]
    has_ad_key = "site IS NOT NULL AND ad_id IS NOT NULL"
    return flagged.groupBy(*masked_ad_key, *_COUNTED_LABELS).agg(
        F.expr("count_if(sighting_id IS NOT NULL AND NOT is_copy) AS n"),
        F.expr(f"count_if(is_steady AND is_first AND {has_ad_key}) AS steady_ads"),
    )


def price_history(sightings: DataFrame) -> DataFrame:
    """Build each ad's price history (SCD Type 2), with a validity interval per version.

    Consecutive sightings with the same price text form one version.
    """
    prices = sightings.select(*AD_KEY, *SIGHTING_ORDER, *cast_keys_to_string(["price"]))
    ad_groups = OrderedGroups(AD_KEY, SIGHTING_ORDER, sampled_from=prices)
    price_changes = ad_groups.with_columns(
        prices.distinct(),
        earlier_price=last_preceding(F.col("price")),
        place=count_preceding(),
        total=group_sum(F.lit(1)),
    ).filter("price IS DISTINCT FROM earlier_price")
    versions = ad_groups.with_columns(
        price_changes,
        earlier_versions=count_preceding(),
        successor=next_value(F.struct("seen_at", "place")),
    )
    return versions.selectExpr(
        *AD_KEY,
        "int(earlier_versions + 1) AS version_no",
        "price",
        "seen_at AS valid_from",
        "successor.seen_at AS valid_to",
        "coalesce(successor.place, total) - place AS n_sightings",
    )


def price_stats_by_key(sightings: DataFrame) -> DataFrame:
    """Compute the min, median and max amount per category key from each ad's latest sighting.

    The median is exact. It is derived from cumulative counts over the distinct amounts, because
    Spark's built-in median would hold all amounts for a key in one task's memory.
    """
    priced = sightings.select(
        *AD_KEY, *SIGHTING_ORDER, *cast_keys_to_string(), parse_price().alias("amount")
    )
    histogram = (
        latest_rows(priced, AD_KEY, SIGHTING_ORDER, [*CATEGORY_KEY, "amount"])
        .groupBy(*CATEGORY_KEY, "amount")
        .agg(F.expr("count(*) AS ads"), F.expr("count(amount) AS n"))
    )
    cumulative_counts = OrderedGroups(
        CATEGORY_KEY, ["amount"], sampled_from=priced
    ).with_columns(
        histogram, cheaper=sum_preceding(F.col("n")), total=group_sum(F.col("n"))
    )
    is_median_row = "total BETWEEN 2 * cheaper AND 2 * (cheaper + n)"
    return cumulative_counts.groupBy(CATEGORY_KEY).agg(
        F.expr("sum(ads) AS n_ads"),
        F.expr("sum(n) AS n_priced"),
        F.expr("min(amount) AS min_amount"),
        F.expr(f"avg(if({is_median_row}, amount, NULL)) AS median_amount"),
        F.expr("max(amount) AS max_amount"),
    )


def find_repost_clusters(sightings: DataFrame) -> DataFrame:
    """Return each ad with the root (minimum ad key) and size of its repost cluster.

    Clusters are connected components of ads seen with the same offer: title, region and price. Each
    ad is linked only to the offer's minimum ad, which gives the same components as all pairs would.
    """
    offer_key = ["title", "region", "price"]
    is_complete = F.expr(" AND ".join(f"{name} <> ''" for name in offer_key))
    ad_nodes = (
        sightings.filter("trim(ad_id) <> ''")
        .select(
            *AD_KEY,
            *[F.when(is_complete, F.col(name)).alias(name) for name in offer_key],
        )
        .distinct()
        .withColumn("node", F.to_json(F.array(AD_KEY)))
    )
    ad_nodes = materialise(ad_nodes, "ad-offers")
    offers = ad_nodes.filter(is_complete).select(*offer_key, "node")
    shared_offers = (
        offers.groupBy(offer_key)
        .agg(F.expr("min(node) AS other"), F.expr("max(node) AS last"))
        .filter("other < last")
    )
    members = connected_components(
        salted_join(offers, shared_offers, offer_key, salt_by=["node"])
    )
    clusters = members.groupBy("component").agg(
        F.expr("min(from_json(node, 'array<string>')) AS root"),
        F.expr("count(*) AS size"),
    )
    clustered = salted_join(members, clusters, ["component"], salt_by=["node"])
    return (
        ad_nodes.select(*AD_KEY, "node")
        .distinct()
        .join(clustered, "node", "left")
        .selectExpr(
            *AD_KEY,
            "coalesce(root[0], site) AS root_site",
            "coalesce(root[1], ad_id) AS root_ad_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )
