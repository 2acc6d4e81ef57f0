"""Streaming jobs for saved HTML pages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfgap.columns import CATEGORY_KEY, build_string_schema
from shelfgap.functions.cards import DEFAULT_MARKUP, Markup
from shelfgap.operators.coverage import (
    distinct_keys,
    compute_key_coverage,
    summarise_coverage,
)
from shelfgap.operators.extraction import extract_listings
from shelfgap.operators.labels import latest_labels
from shelfgap.sources.exports import write_json, write_table
from shelfgap.sources.stored import KeyedTable
from shelfgap.sources.tables import repartition_if_needed
from shelfgap.sources.workspace import materialise
from shelfgap.streaming.deliveries import run_stream, start


def append_listings(
    pages: DataFrame,
    out_dir: str,
    markup: Markup = DEFAULT_MARKUP,
    every: str | None = None,
) -> StreamingQuery:
    """Extract listings from incoming pages and append them to ``<out_dir>/listings`` exactly once."""
    writer = extract_listings(pages, markup).writeStream.format("parquet")
    return start(writer.option("path", f"{out_dir}/listings"), out_dir, every)


class IncrementalGapJob:
    """Runs the end-to-end gap analysis incrementally, processing only new pages on each run.

    Only the category keys of processed listings are kept as state, so a closed gap stays closed.
    """

    def __init__(
        self,
        title_labels: DataFrame,
        catalog: DataFrame,
        out_dir: str,
        markup: Markup = DEFAULT_MARKUP,
    ):
        self.out_dir = out_dir
        self._labels = materialise(
            latest_labels(title_labels, CATEGORY_KEY), "latest-labels"
        )
        self._catalog = catalog
        self._markup = markup
        self._seen_keys = KeyedTable(
            catalog.sparkSession,
            f"{out_dir}/seen_keys",
            build_string_schema(CATEGORY_KEY),
            CATEGORY_KEY,
            distinct_keys,
        )

    def run(self, pages: DataFrame) -> DataFrame:
        """Process new pages, write ``<out_dir>/gaps`` and ``report``, and return the gaps."""
        run_stream(self, pages)
        coverage = compute_key_coverage(self._seen_keys.read(), self._catalog)
        write_json(summarise_coverage(coverage), f"{self.out_dir}/report")
        return write_table(
            coverage.filter("NOT covered").drop("covered"), f"{self.out_dir}/gaps"
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        """Select ``html``, the only required column."""
        return pages.select("html")

    def apply(self, pages: DataFrame, batch_id: int) -> None:
        """Upsert the category keys of the extracted titles; unlabelled titles get the all-empty key."""
        titles = (
            extract_listings(repartition_if_needed(pages), self._markup)
            .select("title")
            .distinct()
        )
        self._seen_keys.add(titles.join(self._labels, "title", "left"), batch_id)
