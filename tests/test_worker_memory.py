"""Check that Python workers get pages and requests in small Arrow batches at any partition size.

The padded pages and long titles are synthetic test data.
"""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from shelfgap.plans import extraction, streams
from tests.support.tables import key, page, save_table, settings

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BYTES = 3 * 2**20


@pytest.fixture(autouse=True)
def small_workers(spark, monkeypatch):
    """Restore Spark's default Arrow batch size and fail tasks given a batch over ``MAX_BYTES``."""
    spark.conf.unset(BATCH_BYTES_SETTING)
    dataframe_cls = type(spark.range(0))
    arrow_udf = F.arrow_udf
    map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > MAX_BYTES:
            raise MemoryError(f"{batch.nbytes} bytes at once")
        return batch

    def checked_udf(func, return_type):
        def apply(*columns: pa.Array) -> pa.Array:
            return func(*map(check_batch_size, columns))

        return arrow_udf(apply, return_type)

    def checked_map(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(F, "arrow_udf", checked_udf)
    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map)


@pytest.fixture(scope="module")
def n_pages(spark) -> int:
    return 40 * spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory, n_pages) -> str:
    """Return a directory of tables with 4 MB of pages per core and one listing per page."""
    tables_dir = tmp_path_factory.mktemp("bulky")
    tables = {
        "page_snapshots": [{"html": f"<!--{'x' * 100_000}-->{page('Pump')}"}] * n_pages,
        "site_markups": [],
        "title_labels": [key("pumps", title="Pump")],
        "target_catalog": [key("pumps"), key("belts")],
    }
    for name, rows in tables.items():
        save_table(tables_dir / f"{name}.parquet", name, rows)
    return str(tables_dir)


def test_pages_to_gaps_limits_batch_size(spark, bulky_dir):
    assert [
        gap.group0 for gap in extraction.pages_to_gaps(spark, bulky_dir).collect()
    ] == ["belts"]


def test_session_batch_size_is_preserved_without_truncating_pages(
    spark, bulky_dir, n_pages
):
    with settings(spark, {BATCH_BYTES_SETTING: "50000b"}):
        assert (
            extraction.card_audit(spark, bulky_dir).filter("verdict = 'kept'").count()
            == n_pages
        )
        assert spark.conf.get(BATCH_BYTES_SETTING) == "50000b"


def test_stream_pages_to_gaps_limits_batch_size(spark, bulky_dir):
    gaps_df = streams.stream_pages_to_gaps(spark, bulky_dir)

    assert [gap.group0 for gap in gaps_df.collect()] == ["belts"]


def test_explode_cards_limits_batch_size(spark, bulky_dir, n_pages):
    assert (
        extraction.explode_cards(spark, bulky_dir).filter("title = 'Pump'").count()
        == n_pages
    )


def test_stream_extract_listings_limits_batch_size(spark, bulky_dir, n_pages):
    listings_df = streams.stream_extract_listings(spark, bulky_dir)

    assert listings_df.filter("title = 'Pump'").count() == n_pages


def test_page_yield_monitor_limits_batch_size(spark, bulky_dir, n_pages):
    (daily_stats,) = extraction.page_yield_monitor(spark, bulky_dir).collect()

    assert (daily_stats.n_pages, daily_stats.n_listings, daily_stats.n_ads) == (
        n_pages,
        n_pages,
        1,
    )
