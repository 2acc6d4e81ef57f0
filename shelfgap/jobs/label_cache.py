"""Persistent cache of the latest labels per title, used to avoid repeated service lookups."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.columns import BATCH_KEY, CALL_KEY, LABEL_COLUMNS, build_string_schema
from shelfgap.functions.messages import ECHO_FIELDS, get_echoed_title
from shelfgap.jobs.enrichment import Classified, classify
from shelfgap.operators.call_log import explode_response_items
from shelfgap.operators.latest import latest_rows
from shelfgap.operators.skew import salted_join
from shelfgap.service.client import Service
from shelfgap.sources.stored import KeyedTable
from shelfgap.sources.workspace import materialise

_SCHEMA = (
    f"title string, answered_at timestamp_ntz, origin string, {build_string_schema(LABEL_COLUMNS)}, "
    "tie_break array<bigint>"
)

# For equal timestamps, origin "reply" takes precedence because it sorts after "cache".
_PRECEDENCE_COLUMNS = ["answered_at", "origin", "tie_break"]


class LabelCache:
    """Cache keyed by title. The latest record replaces all labels, regardless of arrival order."""

    def __init__(self, spark: SparkSession, path: str):
        deduplicate = partial(latest_rows, group=["title"], order=_PRECEDENCE_COLUMNS)
        self._table = KeyedTable(spark, path, _SCHEMA, ["title"], deduplicate)

    def merge_answers(self, title_labels: DataFrame) -> None:
        """Upsert a table of historical labels, with origin ``cache``."""
        self._table.add(
            title_labels.selectExpr(
                "*", "'cache' AS origin", "array(label_id) AS tie_break"
            )
        )

    def merge_replies(self, calls: DataFrame) -> None:
        """Upsert every response item, keyed by its echoed title, with origin ``reply``."""
        items = explode_response_items(calls, [*ECHO_FIELDS, *LABEL_COLUMNS])
        self._merge_items(
            items, get_echoed_title(F.col("item")), "sent_at", [*CALL_KEY, "item_pos"]
        )

    def merge_classified(self, classified: Classified) -> None:
        """Upsert classification results, keyed by request title and using the call's timestamp."""
        matched = classified.pairs.filter("item IS NOT NULL")
        self._merge_items(matched, F.col("title"), "asked_at", BATCH_KEY)

    def _merge_items(
        self, items: DataFrame, title: Column, time_col: str, order: list[str]
    ) -> None:
        updates = items.select(
            title.alias("title"),
            F.col(time_col).alias("answered_at"),
            F.lit("reply").alias("origin"),
            *[F.col("item")[name].alias(name) for name in LABEL_COLUMNS],
            F.array(order).alias("tie_break"),
        )
        self._table.add(updates.filter("title IS NOT NULL"))

    def read(self) -> DataFrame:
        """Return the cache contents as of the last completed merge."""
        return self._table.read().drop("tie_break")


def enrich_with_cache(
    listings: DataFrame,
    cache: LabelCache,
    service: Service,
    expiry: datetime,
    *,
    log_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Fetch cache misses from the service, then join the cached labels to every listing.

    Prefer this for large crawls, as the service handles at most a thousand titles per second. Each
    distinct title is sent once, and only if it has no cache entry dated at or after ``expiry``. An
    interrupted run resumes when given the same ``log_dir``; expired responses in that log are also
    ignored.
    """
    unexpired = cache.read().filter(f"answered_at >= TIMESTAMP_NTZ '{expiry}'")
    cache_misses = (
        listings.select("title").distinct().join(unexpired, "title", "left_anti")
    )
    titles = materialise(cache_misses, "titles")
    cache.merge_classified(
        classify(
            titles,
            service,
            order_by=["title"],
            log_dir=log_dir,
            not_before=expiry,
            day=day,
        )
    )
    return salted_join(
        listings, cache.read(), ["title"], "left", salt_by=listings.columns
    )
