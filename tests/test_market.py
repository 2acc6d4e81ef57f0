"""Tests for brand and category counts: edge-case correctness, shuffle volume and skew handling."""

from collections.abc import Iterator
from itertools import product
from random import Random

import pytest
from pyspark.sql import DataFrame

from shelfgap.columns import AD_KEY
from shelfgap.operators.market import brand_category_stats
from shelfgap.operators.skew import SLICE_ROWS_SETTING, find_skewed_groups
from shelfgap.sources.tables import create_small_table
from tests.support.tables import to_multiset, settings

SCHEMA = "sighting_id long, site string, ad_id string, marka string, model string, group0 string"
GRAINS = ["both", "brand", "category", "all"]
N_ROWS = 12_000


def expected_counts(rows: list[tuple]) -> Iterator[tuple]:
    groups = {}
    for sighting_id, site, ad_id, *labels in rows:
        brand, model, group0 = (label or "" for label in labels)
        for grain, group in zip(GRAINS, product([brand, None], [group0, None])):
            sightings, ads, models = groups.setdefault(
                (grain, *group), (set(), set(), set())
            )
            if sighting_id is not None:
                sightings.add((sighting_id, site, ad_id, brand, model, group0))
            if None not in (site, ad_id):
                ads.add((site, ad_id))
            if model:
                models.add((brand, model))
    return (
        (*group, *map(len, key_sets))
        for group, key_sets in groups.items()
        if key_sets[0]
    )


def generate_sightings(spark, ad_expr: str, sighting_expr: str = "id") -> DataFrame:
    """Generate sightings with ad IDs from ``ad_expr``. About 1% have an inconsistent brand."""
    ids = spark.range(0, N_ROWS, 1, 4).selectExpr(
        f"{sighting_expr} AS sighting_id", f"{ad_expr} AS ad"
    )
    return ids.selectExpr(
        "sighting_id",
        "'a.example' AS site",
        "string(ad) AS ad_id",
        "if(sighting_id % 101 = 1, 'stray', string(ad % 3)) AS marka",
        "'m' AS model",
        "string(ad % 2) AS group0",
    )


def shuffle_partition_sizes(df: DataFrame) -> list[list[int]]:
    """Return the row count per partition for each shuffle in the physical plan of ``df``."""

    def find_exchanges(node) -> Iterator:
        if node.nodeName() == "Exchange":
            yield node
        for index in range(node.children().size()):
            yield from find_exchanges(node.children().apply(index))

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        plan = df._jdf.queryExecution().executedPlan()
        shuffles = [
            node.execute().toJavaRDD().glom().collect() for node in find_exchanges(plan)
        ]
    return [[len(partition) for partition in partitions] for partitions in shuffles]


@pytest.mark.parametrize("slice_rows, has_hot_ads", [(25_000, False), (20, True)])
def test_counts_are_exact_with_nulls_duplicates_and_label_changes(
    spark, slice_rows, has_hot_ads
):
    choice = Random(5).choice
    labels = [None, "", "a", "A", "b "]
    rows = [
        (None, "a", "no sighting", "alone", "m", "alone"),
        (1, None, None, "no ad", "m", "a"),
    ]
    for site, ad_id in product([None, "a", "b"], [None, "", *map(str, range(30))]):
        label_pools = [choice([[choice(labels)], [None, ""], labels]) for _ in range(3)]
        n_rows = 90 if site == "a" and ad_id in (None, "0") else choice([1, 2, 6])
        rows += [
            (choice([None, 1, 2, 3]), site, ad_id, *map(choice, label_pools))
            for _ in range(n_rows)
        ]
    sightings = create_small_table(spark, rows + rows[::3], SCHEMA)

    with settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        assert bool(find_skewed_groups(sightings, AD_KEY)) == has_hot_ads
        assert to_multiset(brand_category_stats(sightings)) == to_multiset(
            expected_counts(rows)
        )


def test_empty_input_returns_zero_totals(spark):
    empty_df = create_small_table(spark, [], SCHEMA)

    assert to_multiset(brand_category_stats(empty_df)) == to_multiset(
        [("all", None, None, 0, 0, 0)]
    )


def test_shuffle_volume_stays_close_to_input_row_count(spark):
    stats = brand_category_stats(generate_sightings(spark, "id % 4000"))

    assert sum(map(sum, shuffle_partition_sizes(stats))) < 1.25 * N_ROWS


@pytest.mark.parametrize(
    "sighting", ["id", "if(id % 3 = 0, 0, id)"], ids=["distinct", "copies"]
)
def test_skewed_ad_key_is_spread_across_partitions(spark, sighting):
    sightings = generate_sightings(spark, "if(id % 3 = 0, 0, id % 1000)", sighting)

    with settings(spark, {SLICE_ROWS_SETTING: "500"}):
        stats = brand_category_stats(sightings)

    assert max(map(max, shuffle_partition_sizes(stats))) < N_ROWS / 6
