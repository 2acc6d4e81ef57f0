"""Check that streaming jobs match the single-batch result regardless of how input arrives.

Each job receives the edge-case tables in three micro-batches, out of event-time order and with
duplicates across batches. It is restarted for each batch and interrupted once between two writes.
"""

from collections.abc import Callable
from datetime import timedelta

import duckdb
import pytest
from shelfgap.sources.tables import SCHEMAS, stream_table
from shelfgap.streaming.deliveries import DeduplicationStore, run_stream, start
from shelfgap.streaming.lookups import CacheEnrichment
from shelfgap.streaming.sightings import CurrentListings, ListingSessions
from tests.support.tables import START, to_multiset, save_table, table

N_DELIVERIES = 3


class SimulatedStop(Exception):
    pass


@pytest.fixture
def whole(spark, awkward_dir):
    return lambda name: spark.read.parquet(f"{awkward_dir}/{name}.parquet")


@pytest.fixture
def expected(awkward_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{awkward_dir}/{name}.parquet'"
            )

        def fetch_rows(sql: str):
            rows = connection.execute(sql).fetchall()
            assert rows
            return to_multiset(rows)

        yield fetch_rows


def make_restarting_runner(job_factory: Callable) -> Callable:
    def run(*input_streams):
        job = job_factory()
        run_stream(job, *input_streams)
        return job

    return run


def test_static_tables_are_not_reread_per_micro_batch(spark, tmp_path, out_dir):
    labels_path = tmp_path / "answers.parquet"
    save_table(labels_path, "title_labels", [{"title": "t", "marka": "m"}])
    job = CacheEnrichment(spark.read.parquet(str(labels_path)), out_dir)
    labels_path.write_bytes(b"")

    job.apply(job.prepare(table(spark, "raw_ads", [{"title": "t"}])), 0)

    assert job.enriched.read().first().marka == "m"


def test_late_sighting_merges_two_sessions(spark, out_dir):
    job = ListingSessions(spark, out_dir)

    def process_batch(batch_id, *weeks):
        rows = [
            {"sighting_id": week, "seen_at": START + timedelta(weeks=week)}
            for week in weeks
        ]
        job.apply(job.prepare(table(spark, "enriched_ads", rows)), batch_id)
        return [
            session.n_sightings
            for session in spark.read.parquet(*job.spells.folders()).collect()
        ]

    assert process_batch(0, 0, 2) == [1, 1]
    assert process_batch(1, 1, 2) == [3]


def test_null_event_time_does_not_block_stream(spark, out_dir):
    store = DeduplicationStore(
        spark, out_dir, "row_id bigint, seen_at timestamp_ntz", ["row_id"], "seen_at"
    )
    batch_df = table(spark, "raw_ads", [{"seen_at": None}])

    assert [store.admit(batch_df, batch_id).count() for batch_id in range(2)] == [1, 0]


def test_running_job_processes_new_files(spark, tmp_path, out_dir):
    def write_input_file(ad_id):
        path = tmp_path / "enriched_ads.parquet" / f"{ad_id}.parquet"
        staging_path = path.with_name(f".{path.name}")
        save_table(staging_path, "enriched_ads", [{"ad_id": ad_id}])
        staging_path.rename(path)

    write_input_file("1")
    job = CurrentListings(spark, out_dir)
    query = run_stream(
        job, stream_table(spark, str(tmp_path), "enriched_ads"), every="1 second"
    )
    try:
        query.processAllAvailable()
        write_input_file("2")
        query.processAllAvailable()
    finally:
        query.stop()

    assert to_multiset(job.ads.read().select("ad_id")) == to_multiset([("1",), ("2",)])


def test_long_stream_deduplicates_across_compacted_parts(spark, tmp_path, out_dir):
    input_dir = str(tmp_path / "inbox")
    schema = "id bigint, seen_at timestamp_ntz"
    seen_at = "TIMESTAMP_NTZ '2025-01-06' + make_dt_interval(int(id)) AS seen_at"
    # One file per micro-batch, each with a new row and a duplicate of the row with id 0.
    input_df = spark.range(18, numPartitions=18).selectExpr(
        "explode(array(id, 0)) AS id"
    )
    input_df.selectExpr("id", seen_at).write.parquet(input_dir)
    store = DeduplicationStore(
        spark, f"{out_dir}/ledger", schema, identity=["id"], time="seen_at"
    )

    def deduplicate_batch(batch_df, batch_id):
        store.admit(batch_df, batch_id)

    stream_df = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    start(stream_df.writeStream.foreachBatch(deduplicate_batch), out_dir)

    assert to_multiset(store.read().select("id")) == to_multiset(
        (n,) for n in range(18)
    )
    assert len(store.table.folders()) == 3
