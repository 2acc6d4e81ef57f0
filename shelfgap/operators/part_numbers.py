"""Coverage by catalog number, independent of categories and ignoring case and punctuation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.columns import AD_KEY
from shelfgap.functions.numbers import parse_part_numbers
from shelfgap.operators.components import connected_components
from shelfgap.operators.skew import salted_join
from shelfgap.sources.workspace import materialise

_PAIR_KEY = ["number", "other"]


def catalog_number_coverage(sightings: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each catalog entry with part numbers, count the ads and sites that list any of them.

    A popular number has many entries and many ads, so a many-to-many join is avoided. An entry's ad
    count is the sum of its numbers' ad counts, minus ads already counted under a more popular
    number of the entry. That overlap is computed once per distinct ``(number, more_popular)``.
    """
    ad_numbers = materialise(_get_ad_part_numbers(sightings), "number-supply")
    site_stats = ad_numbers.groupBy("number", "site").agg(
        F.expr("count(*) AS n_ads"), F.expr("max(seen_at) AS seen_at")
    )
    catalog_numbers = catalog.select(
        "entry_id", F.explode(parse_part_numbers()).alias("number")
    )
    entry_stats = materialise(
        salted_join(
            catalog_numbers, site_stats, ["number"], "left", salt_by=["entry_id"]
        ),
        "numbers-found",
    )

    overlap_keys = (
        entry_stats.filter("n_ads > 0")
        .groupBy("entry_id", "number")
        .agg(F.expr("-sum(n_ads) AS rarity"))
        .groupBy("entry_id")
        .agg(
            F.expr("sort_array(collect_list(struct(rarity, number))).number AS ranked")
        )
        .selectExpr("entry_id", "ranked", "posexplode(ranked) AS (rank, number)")
        .filter("rank > 0")
        .selectExpr("entry_id", "number", "slice(ranked, 1, rank) AS more_popular")
    )
    overlap_keys = materialise(overlap_keys, "number-cases")
    overlap_counts = _count_overlapping_ads(
        overlap_keys.drop("entry_id").distinct(), ad_numbers
    )
    corrections = salted_join(
        overlap_keys, overlap_counts, ["number", "more_popular"], salt_by=["entry_id"]
    ).selectExpr("entry_id", "-n_ads AS n_ads")
    return (
        entry_stats.unionByName(corrections, allowMissingColumns=True)
        .groupBy("entry_id")
        .agg(
            F.expr("coalesce(sum(n_ads), 0) AS n_ads"),
            F.expr("count(DISTINCT site) AS n_sites"),
            F.expr("max(seen_at) AS last_seen_at"),
        )
    )


def _count_overlapping_ads(overlap_keys: DataFrame, ad_numbers: DataFrame) -> DataFrame:
    """For each overlap key, count the ads that list both ``number`` and any of ``more_popular``.

    Ads and overlap keys are joined only on number pairs they share. The more ads a number has, the
    fewer numbers are more popular, and so the fewer overlap keys it has.
    """
    exploded_keys = overlap_keys.withColumn("other", F.explode("more_popular"))
    pairs = materialise(exploded_keys.select(_PAIR_KEY).distinct(), "wanted-pairs")
    listed_pairs = materialise(
        _find_pairs_in_sets(_build_number_sets(ad_numbers, pairs), pairs),
        "listed-pairs",
    )
    matches = salted_join(
        listed_pairs, exploded_keys, _PAIR_KEY, salt_by=["set"], fan_out=10
    )
    distinct_matches = matches.select(
        "number", "more_popular", "set", "n_ads"
    ).distinct()
    return distinct_matches.groupBy("number", "more_popular").agg(
        F.expr("sum(n_ads) AS n_ads")
    )


def _build_number_sets(ad_numbers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(set, number, set_size, n_ads)`` for the distinct sets of numbers listed by ads.

    Only numbers that occur in ``pairs`` are included, and only sets of two or more. Each set is
    identified by its minimum ad key and deduplicated by a 128-bit digest, so it is never collected.
    """
    paired_numbers = pairs.selectExpr(
        "explode(array(number, other)) AS number"
    ).distinct()
    members = salted_join(
        ad_numbers, paired_numbers, ["number"], "left_semi", salt_by=AD_KEY
    )
    members = materialise(
        members.select(F.struct(AD_KEY).alias("set"), "number"), "paired-supply"
    )
    digests = [
        F.expr(f"bit_xor(xxhash64({seed}, number)) AS digest_{seed}") for seed in (0, 1)
    ]
    sets = (
        members.groupBy("set")
        .agg(F.expr("count(*) AS set_size"), *digests)
        .filter("set_size > 1")
        .groupBy("set_size", "digest_0", "digest_1")
        .agg(F.min("set").alias("set"), F.expr("count(*) AS n_ads"))
    )
    return materialise(
        salted_join(members, sets, ["set"], salt_by=["number"]), "number-sets"
    )


def _find_pairs_in_sets(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``(set, n_ads, number, other)`` for each of the ``pairs`` contained in a set.

    To limit join fan-out, each number is joined to either its set's members or its catalog pairs,
    whichever are fewer.
    """
    degrees = pairs.groupBy("number").agg(F.expr("count(*) AS n_partners"))
    member_degrees = salted_join(members, degrees, ["number"], salt_by=["set"])
    other_members = members.select("set", F.col("number").alias("other"))
    by_set = member_degrees.filter("set_size <= n_partners").join(other_members, "set")
    by_set = by_set.join(pairs, _PAIR_KEY, "left_semi")
    by_catalog = member_degrees.filter("set_size > n_partners").join(pairs, "number")
    by_catalog = by_catalog.join(other_members, ["set", "other"], "left_semi")
    return by_set.unionByName(by_catalog).select("set", "n_ads", *_PAIR_KEY)


def interchangeable_number_coverage(
    sightings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each catalog number with its family and whether it or another member is listed.

    Numbers that co-occur in a row of either table are interchangeable, and a family is a connected
    component of interchangeable numbers.
    """
    number_lists = materialise(
        catalog.selectExpr("catalog_number", "true AS wanted")
        .union(sightings.selectExpr("catalog_number", "false AS wanted"))
        .distinct()
        .select("wanted", parse_part_numbers().alias("numbers")),
        "number-lists",
    )
    edges = number_lists.selectExpr(
        "wanted", "explode(numbers) AS node", "get(numbers, 0) AS other"
    )
    components = connected_components(edges)
    numbers = (
        edges.groupBy("node")
        .agg(
            F.expr("bool_or(wanted) AS is_wanted"),
            F.expr("bool_or(NOT wanted) AS is_listed"),
        )
        .join(components, "node", "left")
        .selectExpr(
            "node AS number",
            "coalesce(component, node) AS component",
            "is_wanted",
            "is_listed",
        )
    )

    ad_numbers = sightings.select(
        *AD_KEY, F.explode(parse_part_numbers()).alias("node")
    )
    ad_counts = (
        salted_join(
            ad_numbers.distinct(),
            components,
            ["node"],
            "left",
            salt_by=AD_KEY,
            sampled_from=ad_numbers,
        )
        .groupBy(F.expr("coalesce(component, node) AS component"))
        .agg(F.expr("count(DISTINCT site, ad_id) AS n_ads"))
    )
    families = (
        numbers.groupBy("component")
        .agg(F.expr("min(number) AS family"), F.expr("count(*) AS family_size"))
        .join(ad_counts, "component", "left")
    )
    catalog_numbers = numbers.filter("is_wanted")
    return salted_join(
        catalog_numbers,
        families,
        ["component"],
        salt_by=["number"],
        sampled_from=components,
    ).selectExpr(
        "number AS part_number",
        "family",
        "family_size",
        "if(is_listed, 'directly', if(n_ads > 0, 'by_family', 'no')) AS listed",
        "coalesce(n_ads, 0) AS n_ads",
    )


def _get_ad_part_numbers(sightings: DataFrame) -> DataFrame:
    ad_numbers = sightings.select(
        *AD_KEY, "seen_at", F.explode(parse_part_numbers()).alias("number")
    )
    return ad_numbers.groupBy("number", *AD_KEY).agg(F.expr("max(seen_at) AS seen_at"))
