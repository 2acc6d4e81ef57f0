"""Compute which catalog categories are covered by listings and which are gaps.

A key consists of the key columns cast to strings, with ``''`` for null. Keys match exactly; an
empty level is not a wildcard. A catalog key is covered if any listing has it and missing otherwise.
Its frequency, the number of catalog rows with that key, measures demand.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.columns import CATEGORY_KEY, MACHINE_KEY, quoted, require_columns
from shelfgap.functions.keys import cast_keys_to_string
from shelfgap.functions.numbers import round_percentage, percentage
from shelfgap.operators.skew import salted_join

# The reason reported for every gap (Russian for "absent").
GAP_REASON = "отсутствует"

COVERAGE_COUNTS = [
    "count(*) AS total_combinations",
    "count_if(covered) AS covered_combinations",
    "count_if(NOT covered) AS missing_combinations",
]


def distinct_keys(rows: DataFrame, keys: Sequence[str] = CATEGORY_KEY) -> DataFrame:
    """Return the distinct keys of a catalog or listings table."""
    return rows.select(cast_keys_to_string(keys)).distinct()


def compute_key_frequency(
    catalog: DataFrame, keys: Sequence[str] = CATEGORY_KEY
) -> DataFrame:
    """Return each catalog key with its row count as ``frequency``."""
    return catalog.groupBy(cast_keys_to_string(keys)).agg(
        F.expr("count(*) AS frequency")
    )


def catalog_key_count(catalog: DataFrame, keys: Sequence[str] = CATEGORY_KEY) -> Column:
    """Return the number of distinct catalog keys as a scalar subquery."""
    return distinct_keys(catalog, keys).selectExpr("count(*)").scalar()


def compute_key_coverage(
    listings: DataFrame, catalog: DataFrame, keys: Sequence[str] = CATEGORY_KEY
) -> DataFrame:
    """Return each catalog key with its ``frequency`` and a ``covered`` flag.

    Uses a union and one aggregation instead of a join. Map-side partial aggregation reduces each
    task's rows to distinct keys, which keeps the single shuffle small and avoids skew.
    """
    require_columns(listings, keys, "listings")
    require_columns(catalog, keys, "catalog")
    catalog_keys = catalog.select(*cast_keys_to_string(keys), F.expr("true AS wanted"))
    listed_keys = listings.select(*cast_keys_to_string(keys), F.expr("false AS wanted"))
    return (
        catalog_keys.union(listed_keys)
        .groupBy(*map(quoted, keys))
        .agg(
            F.expr("count_if(wanted) AS frequency"),
            F.expr("bool_or(NOT wanted) AS covered"),
        )
        .filter("frequency > 0")
    )


def missing_keys(
    listings: DataFrame, catalog: DataFrame, keys: Sequence[str] = CATEGORY_KEY
) -> DataFrame:
    """Return the catalog keys that have no listings, with their ``frequency``."""
    return (
        compute_key_coverage(listings, catalog, keys)
        .filter("NOT covered")
        .drop("covered")
    )


def covered_keys(
    listings: DataFrame, catalog: DataFrame, keys: Sequence[str] = CATEGORY_KEY
) -> DataFrame:
    """Return the catalog keys that have at least one listing, with their ``frequency``."""
    return (
        compute_key_coverage(listings, catalog, keys).filter("covered").drop("covered")
    )


def coverage_report(
    listings: DataFrame, catalog: DataFrame, keys: Sequence[str] = CATEGORY_KEY
) -> DataFrame:
    """Return one row with total, covered and missing key counts and the coverage percentage."""
    return summarise_coverage(compute_key_coverage(listings, catalog, keys))


def summarise_coverage(coverage: DataFrame) -> DataFrame:
    """Aggregate the result of :func:`compute_key_coverage` into a one-row report."""
    return with_coverage_percentage(coverage.selectExpr(*COVERAGE_COUNTS))


def with_coverage_percentage(counts: DataFrame) -> DataFrame:
    """Add a rounded ``coverage_percentage`` computed from the ``COVERAGE_COUNTS`` columns."""
    coverage_pct = percentage("covered_combinations", "total_combinations")
    return counts.withColumn("coverage_percentage", round_percentage(coverage_pct))


def coverage_gaps(
    listings: DataFrame, catalog: DataFrame, keys: Sequence[str] = CATEGORY_KEY
) -> DataFrame:
    """Return the distinct (key, brand, model) rows for missing catalog keys, unsorted."""
    return expand_gap_details(missing_keys(listings, catalog, keys), catalog, keys)


def expand_gap_details(
    missing: DataFrame, catalog: DataFrame, keys: Sequence[str] = CATEGORY_KEY
) -> DataFrame:
    """Join missing keys to their catalog brands and models.

    An empty brand or model becomes null; a column absent from the catalog is filled with ``''``.
    ``frequency`` remains the key-level count.
    """
    detail_cols = [name for name in MACHINE_KEY if name not in keys]
    present_cols = [name for name in detail_cols if name in catalog.columns]
    gaps = missing
    if present_cols:
        detail_exprs = [
            F.expr(f"nullif(cast({name} AS string), '') AS {name}")
            for name in present_cols
        ]
        entries = catalog.select(*cast_keys_to_string(keys), *detail_exprs)
        gaps = salted_join(
            entries.distinct(),
            missing,
            keys,
            salt_by=present_cols,
            sampled_from=entries,
        )
    return gaps.selectExpr(
        *map(quoted, keys),
        *[name if name in present_cols else f"'' AS {name}" for name in detail_cols],
        f"'{GAP_REASON}' AS reason",
        "frequency",
    )


def priority_order(gaps: DataFrame) -> list[Column | str]:
    """Return a deterministic sort order: descending frequency, then the remaining columns."""
    tie_breakers = [
        quoted(name) for name in gaps.columns if name not in ("frequency", "reason")
    ]
    return [F.desc("frequency"), *tie_breakers]


def get_top_gaps(gaps: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` highest-priority gaps, ranked from 1."""
    order = priority_order(gaps)
    top_gaps = gaps.orderBy(order).limit(n)
    return top_gaps.select(
        F.row_number().over(Window.orderBy(order)).alias("priority"), "*"
    )
