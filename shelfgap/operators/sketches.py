"""Sketch-based approximations, for when an exact result is not worth a full shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.columns import quoted
from shelfgap.functions.keys import cast_keys_to_string
from shelfgap.functions.numbers import parse_price
from shelfgap.operators.coverage import compute_key_frequency

# HyperLogLog with 2 ** 13 registers: about 4 KB per sketch and a standard error of 1.1%.
_SKETCH_BITS = 13

# Blocked Bloom filter: all bits for a key are in one 64-bit word, so probing is a join on the word
# index. At 21 bits per key, the false positive rate is about 0.15%.
_KEYS_PER_WORD = 3
_BITS_SET_PER_KEY = 7

# Per-partition title sketches are merged into this many, so no single task merges them all.
_NUM_TITLE_SKETCHES = 1_024


def build_weekly_ad_sketches(sightings: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of distinct ads per ``group0`` and week (starting Monday)."""
    week_start = F.expr("trunc(to_date(seen_at), 'week') AS week_start")
    return sightings.groupBy(*cast_keys_to_string(["group0"]), week_start).agg(
        F.expr(f"hll_sketch_agg(xxhash64(site, ad_id), {_SKETCH_BITS}) AS sketch")
    )


def estimate_distinct_ads(sketches: DataFrame) -> DataFrame:
    """Return ``approx_ads`` per ``group0``, both weekly and overall (with a null ``week_start``)."""
    weekly = sketches.selectExpr("group0", "week_start", "sketch")
    overall = sketches.groupBy("group0").agg(F.expr("hll_union_agg(sketch) AS sketch"))
    return weekly.unionByName(overall, allowMissingColumns=True).selectExpr(
        "group0", "week_start", "hll_sketch_estimate(sketch) AS approx_ads"
    )


def price_quantiles(sightings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Count priced sightings and estimate p10, p50 and p90 prices per ``(group0, group1)``."""
    group_cols = ["group0", "group1"]
    priced = sightings.select(
        "sighting_id", *cast_keys_to_string(group_cols), parse_price().alias("amount")
    )
    quantiles = F.percentile_approx(
        "amount", [0.1, 0.5, 0.9], math.ceil(1 / rank_error)
    )
    return (
        priced.filter("amount IS NOT NULL")
        .distinct()
        .groupBy(group_cols)
        .agg(F.expr("count(*) AS n_priced"), quantiles.alias("q"))
        .selectExpr(
            *group_cols, "n_priced", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
        )
    )


def frequent_titles(listings: DataFrame, share: float = 0.002) -> DataFrame:
    """Find all titles that occur in at least ``share`` of the listings, and none below half that.

    The error in ``approx_count`` is at most ``share / 4`` times the number of listings. Only
    sketches are shuffled, never the long-tail titles.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(
            "share must be between 0.0001 and 1; count rarer titles exactly"
        )
    threshold, max_error = 0.75 * share, 0.25 * share
    # A top-k sketch omits or miscounts a title by at most 5.25 / k of its rows. Pruning the long
    # tail stays within that bound, so it also holds for the sum over all sketches.
    k = math.ceil(5.25 / max_error)
    estimates = (
        listings.groupBy(F.spark_partition_id() % _NUM_TITLE_SKETCHES)
        .agg(
            F.expr(f"approx_top_k(title, {k}, {k}) AS top"),
            F.expr("count(*) AS n_rows"),
        )
        .selectExpr("n_rows", "inline(top) AS (title, n)")
        .filter(F.col("n") >= F.col("n_rows") * max_error)
        .groupBy("title")
        .agg(F.expr("sum(n) AS approx_count"))
    )
    n_listings = listings.selectExpr("count(*)").scalar()
    return estimates.filter(F.col("approx_count") >= n_listings * threshold)


def key_filter(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the listed keys as a table of 64-bit words, so it can be any size."""
    listed_keys = listings.select(cast_keys_to_string(keys))
    (n_keys,) = listed_keys.select(
        F.approx_count_distinct(F.xxhash64(*keys), 0.02)
    ).first()
    n_words = n_keys // _KEYS_PER_WORD + 1
    return (
        listed_keys.groupBy(_word_index(keys, n_words).alias("word_no"))
        .agg(F.bit_or(_bit_mask(keys)).alias("word"))
        .withColumns(
            {"n_words": F.lit(n_words).cast("bigint"), "keys": F.lit(",".join(keys))}
        )
    )


def screen_catalog(
    catalog: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return catalog keys definitely absent from a :func:`key_filter`, with their ``frequency``."""
    n_words, filter_keys = bloom_filter.select("n_words", "keys").first() or (
        1,
        ",".join(keys),
    )
    if filter_keys != ",".join(keys):
        raise ValueError(f"The filter was built on other key columns: {filter_keys}")
    probes = compute_key_frequency(catalog, keys).withColumns(
        {"word_no": _word_index(keys, n_words), "bits": _bit_mask(keys)}
    )
    probe_results = probes.join(
        bloom_filter.select("word_no", "word"), "word_no", "left"
    )
    return probe_results.filter("coalesce(word, 0) & bits <> bits").select(
        *keys, "frequency"
    )


def _word_index(keys: Sequence[str], n_words: int) -> Column:
    return F.pmod(F.xxhash64(*keys), n_words)


def _bit_mask(keys: Sequence[str]) -> Column:
    """Build the key's 64-bit mask, taking each bit position from six bits of a second hash."""
    hash_sql = f"xxhash64('bits', {', '.join(map(quoted, keys))})"
    bit_positions = [
        f"int(shiftright({hash_sql}, {6 * i}) & 63)" for i in range(_BITS_SET_PER_KEY)
    ]
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
