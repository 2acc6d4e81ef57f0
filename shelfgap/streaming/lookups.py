"""Streaming jobs for unclassified listings and lookup service calls."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.columns import CALL_KEY, CATEGORY_KEY, LABEL_COLUMNS, build_string_schema
from shelfgap.functions.messages import ECHO_FIELDS, get_echoed_title
from shelfgap.operators.call_log import explode_response_items
from shelfgap.operators.labels import label_from_cache, latest_labels
from shelfgap.operators.skew import salted_join
from shelfgap.sources.stored import KeyedTable, StoredTable
from shelfgap.sources.workspace import materialise
from shelfgap.streaming.deliveries import DeduplicationStore, cached


class CacheEnrichment:
    """Enriches incoming listings with cached labels and queues cache misses for lookup."""

    def __init__(self, title_labels: DataFrame, out_dir: str):
        spark = title_labels.sparkSession
        self.out_dir = out_dir
        self._labels = materialise(latest_labels(title_labels), "latest-labels")
        self.enriched = StoredTable(
            spark,
            f"{out_dir}/enriched",
            f"row_id bigint, ad_id string, title string, cache_hit boolean, {build_string_schema(LABEL_COLUMNS)}",
        )
        self.queue = StoredTable(spark, f"{out_dir}/queue", "title string")

    def prepare(self, listings: DataFrame) -> DataFrame:
        """Select the listing columns to store."""
        return listings.select("row_id", "ad_id", "title")

    def apply(self, listings: DataFrame, batch_id: int) -> None:
        """Append the enriched listings and enqueue uncached titles that are not already queued."""
        enriched = self.enriched.add(label_from_cache(listings, self._labels), batch_id)
        cache_misses = enriched.filter("NOT cache_hit").select("title").distinct()
        self.queue.add(
            cache_misses.join(self.queue.read(before=batch_id), "title", "left_anti"),
            batch_id,
        )


class ReplyMatcher:
    """Joins listings to lookup responses on run ID and echoed title, regardless of arrival order.

    A call matches if it was sent between the listing's ``seen_at`` and ``seen_at + max_wait``.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, max_wait: timedelta = timedelta(days=1)
    ):
        self.out_dir = out_dir
        self._max_wait = max_wait
        item_schema = f"batch_no bigint, attempt bigint, run_id bigint, item_pos int, {build_string_schema(CATEGORY_KEY)}"
        self.matches = StoredTable(
            spark, f"{out_dir}/matches", f"row_id bigint, {item_schema}"
        )
        self._listings = DeduplicationStore(
            spark,
            f"{out_dir}/listings",
            "row_id bigint, run_id bigint, title string, seen_at timestamp_ntz",
            identity=["row_id"],
            time="seen_at",
        )
        self._replies = DeduplicationStore(
            spark,
            f"{out_dir}/replies",
            f"{item_schema}, title string, sent_at timestamp_ntz",
            identity=[*CALL_KEY, "title"],
            time="sent_at",
        )

    def prepare(self, listings: DataFrame, calls: DataFrame) -> DataFrame:
        """Union both streams so that they advance together; only listings have a ``row_id``."""
        response_items = explode_response_items(
            calls, [*ECHO_FIELDS, *CATEGORY_KEY]
        ).select(
            *CALL_KEY,
            "sent_at",
            "item_pos",
            get_echoed_title(F.col("item")).alias("title"),
            *[
                F.expr(f"coalesce(item.{level}, '') AS {level}")
                for level in CATEGORY_KEY
            ],
        )
        projected_listings = listings.select("row_id", "run_id", "title", "seen_at")
        return projected_listings.unionByName(response_items, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the matches in which at least one side of the join is new."""
        with cached(batch_df):
            first_items = (
                batch_df.filter("row_id IS NULL AND title IS NOT NULL")
                .groupBy(*CALL_KEY, "sent_at", "title")
                .agg(F.min(F.struct("item_pos", *CATEGORY_KEY)).alias("item"))
                .select("*", "item.*")
            )
            new_listings = self._listings.admit(
                batch_df.filter("row_id IS NOT NULL"), batch_id
            )
            new_replies = self._replies.admit(first_items, batch_id)

        day_offsets = range(math.ceil(self._max_wait / timedelta(days=1)) + 1)
        reply_days = {
            day + n for day in self._listings.days_of(new_listings) for n in day_offsets
        }
        listing_days = {
            day - n for day in self._replies.days_of(new_replies) for n in day_offsets
        }
        new_listing_matches = self._match(
            new_listings, self._replies.on_days(reply_days)
        )
        old_listing_matches = self._match(
            self._listings.on_days(listing_days, before=batch_id), new_replies
        )
        self.matches.add(new_listing_matches.unionByName(old_listing_matches), batch_id)

    def _match(self, listings: DataFrame, replies: DataFrame) -> DataFrame:
        """Join listings to the replies of calls sent within ``max_wait``.

        The join key includes the date to avoid pairing a listing with every reply in a long run.
        """
        deadline = F.col("seen_at") + F.lit(self._max_wait)
        dates = F.sequence(F.to_date("seen_at"), F.to_date(deadline))
        candidate_pairs = salted_join(
            listings.withColumn("sent_on", F.explode(dates)),
            replies.withColumn("sent_on", F.to_date("sent_at")),
            ["run_id", "title", "sent_on"],
            salt_by=["row_id"],
            # A title that is a hot key in a run's listings also appears in most of that day's replies.
            fan_out=100,
        )
        return candidate_pairs.filter(
            F.col("sent_at").between(F.col("seen_at"), deadline)
        )


class LookupHealth:
    """Aggregates hourly lookup traffic, error and latency metrics, including late-arriving calls."""

    # Maps each metric to the per-call SQL expression that is summed by hour.
    _FIGURES = {
        "n_calls": "1",
        "titles_sent": "n_titles",
        "n_retries": "attempt > 0",
        "n_answered": "status = 200",
        "n_rate_limited": "status = 429",
        "n_server_errors": "status >= 500",
        "n_timeouts": "status IS NULL AND failure = 'timeout'",
        "n_timed": "elapsed_ms IS NOT NULL",
        "total_elapsed_ms": "elapsed_ms",
    }

    def __init__(self, spark: SparkSession, out_dir: str):
        self.out_dir = out_dir
        self._calls = DeduplicationStore(
            spark,
            f"{out_dir}/calls",
            "run_id bigint, batch_no bigint, attempt bigint, sent_at timestamp_ntz, "
            "elapsed_ms int, n_titles int, status int, failure string",
            identity=CALL_KEY,
            time="sent_at",
        )
        sum_exprs = [F.sum(name).alias(name) for name in self._FIGURES]
        self._hours = KeyedTable(
            spark,
            f"{out_dir}/hours",
            "hour_start timestamp_ntz, "
            + ", ".join(f"{name} bigint" for name in self._FIGURES),
            key=["hour_start"],
            merge=lambda df: df.groupBy("hour_start").agg(*sum_exprs),
        )

    def prepare(self, calls: DataFrame) -> DataFrame:
        """Drop the ``body`` column so that it is pruned from the scan."""
        return calls.drop("body")

    def apply(self, calls: DataFrame, batch_id: int) -> None:
        """Deduplicate the calls and add the new ones to the hourly totals."""
        increments = self._calls.admit(calls, batch_id).selectExpr(
            "to_timestamp_ntz(date(sent_at)) + make_dt_interval(0, hour(sent_at)) AS hour_start",
            *[
                f"coalesce(bigint({expr}), 0) AS {name}"
                for name, expr in self._FIGURES.items()
            ],
        )
        self._hours.add(increments, batch_id)

    def read(self) -> DataFrame:
        """Return one row of metrics for each hour that has calls."""
        return self._hours.read().selectExpr(
            "* EXCEPT (n_timed, total_elapsed_ms)",
            "n_calls - n_answered - n_rate_limited - n_server_errors - n_timeouts AS n_other",
            "try_divide(total_elapsed_ms, n_timed) AS mean_elapsed_ms",
        )
