"""Check that skew-handling operators match native Spark results and spread work across tasks."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfgap.operators.components import connected_components
from shelfgap.operators.ordered import (
    OrderedGroups,
    group_sum,
    last_preceding,
    next_value,
    count_preceding,
    sum_preceding,
)
from shelfgap.operators.skew import (
    BROADCAST_BYTES_SETTING,
    SLICE_ROWS_SETTING,
    find_skewed_groups,
    salted_join,
    small_lookup_join,
)
from tests.support.tables import to_multiset, physical_plan, settings

N_ROWS = 6_000


@pytest.fixture
def rows(spark):
    """Yield a DataFrame with a third of its rows in group 0 and a 64-bit hash as the sort key."""
    conf_overrides = {
        SLICE_ROWS_SETTING: "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield spark.range(N_ROWS).selectExpr(
            "if(id % 3 = 0, 0, id % 700) AS g",
            "xxhash64(id) AS position",
            "if(id % 500 = 0, id, NULL) AS rare",
            "id",
        )


def max_task_share_of_skewed_group(df) -> float:
    records = df.withColumn("task", F.spark_partition_id()).collect()
    partition_ids = [row.task for row in records if row.g == 0]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_salted_join_matches_native_join(spark, rows, how, first_key):
    lookup_df = spark.range(first_key, 700, 2).selectExpr(
        "int(id) AS g", "id * 2 AS found"
    )

    joined_df = salted_join(rows, lookup_df, ["g"], how, salt_by=["id"])

    assert to_multiset(joined_df) == to_multiset(rows.join(lookup_df, "g", how))


def test_salted_join_spreads_skewed_key_across_partitions(rows):
    joined_df = salted_join(rows, rows.groupBy("g").count(), ["g"], salt_by=["id"])

    assert max_task_share_of_skewed_group(joined_df) < 0.35


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(rows):
    with pytest.raises(ValueError, match="full"):
        salted_join(rows, rows, ["g"], "full", salt_by=["id"])


def test_detects_only_skewed_groups(rows):
    assert len(find_skewed_groups(rows, ["g"]).slices) == 1
    assert find_skewed_groups(rows, ["id"]) is None


def test_higher_fan_out_produces_more_slices(rows):
    coarse, fine = (
        max(find_skewed_groups(rows, ["g"], fan_out=n).slices.values()) for n in (1, 10)
    )

    assert fine > 5 * coarse


def test_lookup_is_broadcast_only_within_size_limit(spark, rows):
    with settings(spark, {BROADCAST_BYTES_SETTING: str(10 * len('{"g":0}'))}):
        at_limit_df, over_limit_df = (
            small_lookup_join(rows, spark.range(n).toDF("g"), ["g"], salt_by=["id"])
            for n in (10, 11)
        )

    assert "Broadcast" in physical_plan(at_limit_df)
    assert "Broadcast" not in physical_plan(over_limit_df)


def test_sliced_windows_match_native_windows(rows):
    ordered_window = Window.partitionBy("g").orderBy("position")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        F.row_number().over(ordered_window) - 1,
        F.zeroifnull(F.sum("rare").over(preceding_window)),
        F.sum("id").over(Window.partitionBy("g")),
        F.last("rare", ignorenulls=True).over(preceding_window),
        F.lead("id").over(ordered_window),
    )

    sliced_df = OrderedGroups(["g"], ["position"], sampled_from=rows).with_columns(
        rows,
        place=count_preceding(),
        before=sum_preceding(F.col("rare")),
        total=group_sum(F.col("id")),
        last=last_preceding(F.col("rare")),
        following=next_value(F.col("id")),
    )

    assert to_multiset(sliced_df) == to_multiset(expected_df)
    assert max_task_share_of_skewed_group(sliced_df) < 0.35


def test_skewed_group_with_identical_timestamps_is_sliced(rows):
    df = rows.selectExpr("*", "TIMESTAMP_NTZ '2025-03-09 02:30:00.123456' AS at")

    groups = OrderedGroups(["g"], ["at", "id"], sampled_from=df)

    assert (
        max_task_share_of_skewed_group(groups.with_columns(df, place=count_preceding()))
        < 0.35
    )


def test_detects_skewed_key_at_end_of_large_sample(spark):
    def explode_features(sample_df):
        feature_expr = "if(id >= 9000, -1, id * 200 + n) AS feature"
        return sample_df.selectExpr("id", "explode(sequence(0, 199)) AS n").selectExpr(
            feature_expr
        )

    with settings(spark, {SLICE_ROWS_SETTING: "1"}):
        skewed = find_skewed_groups(
            spark.range(0, 10_000, 1, 10), ["feature"], expanded_by=explode_features
        )

    assert len(skewed.slices) == 1
    assert sum(skewed.slices.values()) == pytest.approx(skewed.n_cuts / 10, rel=0.2)


@pytest.mark.parametrize("coalescing", ["true", "false"])
def test_connected_components_of_long_chain_star_and_pairs(spark, coalescing):
    names = [f"n{i}" for i in range(900)]
    Random(3).shuffle(names)
    chain = names[:500]
    star = names[500:800]
    rest = names[800:]
    pairs = list(zip(rest[::2], rest[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *pairs,
        *pairs,
    ]
    Random(4).shuffle(edges)

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalescing}):
        result_df = connected_components(
            spark.createDataFrame(edges, "node string, other string")
        )

    members = defaultdict(list)
    for node, *component in result_df.collect():
        members[tuple(component)].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert all(min_node == min(nodes) for (_, min_node), nodes in members.items())
