"""Daily coverage over the date range from the first sighting to the last.

Sightings are first deduplicated by key and day, so every window partition here has at most one row
per day in the range. Dates are represented as days since 1970-01-01.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.columns import AD_KEY, CATEGORY_KEY
from shelfgap.functions.keys import cast_keys_to_string
from shelfgap.functions.numbers import percentage
from shelfgap.operators.coverage import (
    catalog_key_count,
    distinct_keys,
    compute_key_frequency,
)
from shelfgap.operators.skew import salted_join
from shelfgap.sources.workspace import materialise

_DAY = "unix_date(to_date(seen_at))"


def coverage_over_time(sightings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the newly covered and cumulatively covered catalog keys per date."""
    first_seen = sightings.groupBy(cast_keys_to_string()).agg(
        F.expr(f"min({_DAY}) AS day")
    )
    changes = first_seen.join(distinct_keys(catalog), CATEGORY_KEY).selectExpr(
        "day", "1 AS change"
    )
    return _aggregate_daily_changes(changes, sightings, catalog).selectExpr(
        "seen_date",
        "gained AS newly_covered",
        "balance AS covered_keys",
        "total_keys - balance AS missing_keys",
        "coverage_percentage",
    )


def rolling_coverage(
    sightings: DataFrame, catalog: DataFrame, days: int = 7
) -> DataFrame:
    """For each date, count the catalog keys seen in the last ``days`` days, with gains and losses.

    Each key's sightings are split into sessions at gaps longer than ``days``. The key is gained
    when a session starts and lost ``days`` after its last sighting, which avoids exploding each
    sighting to every date it covers.
    """
    key_window = Window.partitionBy(CATEGORY_KEY).orderBy("day")
    is_session_start = F.coalesce(
        F.col("day") - F.lag("day").over(key_window) > days, F.lit(True)
    )
    is_session_end = F.coalesce(
        F.lead("day").over(key_window) - F.col("day") > days, F.lit(True)
    )
    changes = (
        _distinct_key_days(sightings)
        .join(distinct_keys(catalog), CATEGORY_KEY)
        .select("day", is_session_start.alias("starts"), is_session_end.alias("ends"))
        .selectExpr(
            f"stack(2, day, int(starts), day + {days:d}, -int(ends)) AS (day, change)"
        )
    )
    return _aggregate_daily_changes(changes, sightings, catalog).selectExpr(
        "seen_date",
        "balance AS live_keys",
        "gained AS gained_keys",
        "lost AS lost_keys",
        "coverage_percentage",
    )


def gap_intervals(
    sightings: DataFrame, catalog: DataFrame, min_days: int = 14
) -> DataFrame:
    """Find each interval of at least ``min_days`` days in which a catalog key was not seen."""
    day_range = _get_day_range(sightings)
    # A sentinel on the day after the range closes a key's last interval and marks it a catalog key.
    sentinels = distinct_keys(catalog).withColumn("day", F.lit(day_range.stop))
    key_window = Window.partitionBy(CATEGORY_KEY)
    intervals = (
        _distinct_key_days(sightings)
        .union(sentinels)
        .select(
            *CATEGORY_KEY,
            (
                F.lag("day", 1, day_range.start - 1).over(key_window.orderBy("day")) + 1
            ).alias("start"),
            F.col("day").alias("stop"),
            (F.max("day").over(key_window) == day_range.stop).alias("wanted"),
        )
    )
    return intervals.filter(
        f"wanted AND stop - start >= {max(min_days, 1):d}"
    ).selectExpr(
        *CATEGORY_KEY,
        "date_from_unix_date(start) AS first_date",
        "date_from_unix_date(stop - 1) AS last_date",
        "stop - start AS n_days",
        f"""CASE WHEN start = {day_range.start} AND stop = {day_range.stop} THEN 'never_listed'
                 WHEN start = {day_range.start} THEN 'before_first'
                 WHEN stop = {day_range.stop} THEN 'lapsed'
                 ELSE 'interruption' END AS kind""",
    )


def gap_changes(sightings: DataFrame, catalog: DataFrame, days: int = 7) -> DataFrame:
    """Find gaps that ``opened`` or ``closed`` between the last two periods of ``days`` days.

    Returns one row for each of the ``n_ads`` ads that now cover a closed gap or previously covered
    an opened one, with the time the ad was last seen under that key.
    """
    period_start = _get_day_range(sightings).stop - days

    def seen_since_sql(day: int) -> str:
        return f"seen_at >= to_timestamp_ntz(date_from_unix_date({day}))"

    recent_ads = (
        sightings.filter(seen_since_sql(period_start - days))
        .groupBy(*cast_keys_to_string(), *AD_KEY)
        .agg(
            F.expr(f"bool_and({seen_since_sql(period_start)}) AS only_now"),
            F.expr(f"NOT bool_or({seen_since_sql(period_start)}) AS only_before"),
            F.expr("max(seen_at) AS last_seen_at"),
        )
    )
    recent_ads = materialise(recent_ads, "recent-ads")
    change_kind_sql = "CASE WHEN bool_and(only_now) THEN 'closed' WHEN bool_and(only_before) THEN 'opened' END"
    changed_keys = (
        recent_ads.groupBy(CATEGORY_KEY)
        .agg(F.expr(f"{change_kind_sql} AS change_kind"), F.expr("count(*) AS n_ads"))
        .filter("change_kind IS NOT NULL")
        .join(compute_key_frequency(catalog), CATEGORY_KEY)
    )
    return salted_join(recent_ads, changed_keys, CATEGORY_KEY, salt_by=AD_KEY).select(
        *CATEGORY_KEY, "frequency", "change_kind", "n_ads", *AD_KEY, "last_seen_at"
    )


def _distinct_key_days(sightings: DataFrame) -> DataFrame:
    return sightings.select(*cast_keys_to_string(), F.expr(f"{_DAY} AS day")).distinct()


def _get_day_range(sightings: DataFrame) -> range:
    first_day, last_day = sightings.selectExpr(f"min({_DAY})", f"max({_DAY})").first()
    return range(0) if first_day is None else range(first_day, last_day + 1)


def _aggregate_daily_changes(
    changes: DataFrame, sightings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate ``changes`` into keys gained, keys lost and a running total for every date."""
    day_range = _get_day_range(sightings)
    date_spine = changes.sparkSession.range(
        day_range.start, day_range.stop, numPartitions=1
    )
    daily_changes = (
        changes.filter(F.col("day") < day_range.stop)
        .union(date_spine.selectExpr("int(id)", "0"))
        .groupBy("day")
        .agg(
            F.expr("count_if(change > 0) AS gained"),
            F.expr("count_if(change < 0) AS lost"),
        )
    )
    running_totals = daily_changes.withColumns(
        {
            "seen_date": F.date_from_unix_date("day"),
            "balance": F.expr("sum(gained - lost) OVER (ORDER BY day)"),
            "total_keys": catalog_key_count(catalog),
        }
    )
    return running_totals.withColumn(
        "coverage_percentage", percentage("balance", "total_keys")
    )
