"""Run streams as micro-batches and deduplicate rows across batches."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelfgap.sources.stored import StoredTable


class MicroBatchJob(Protocol):
    """A job that processes a stream one micro-batch at a time."""

    out_dir: str

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede ``foreachBatch``, such as projections."""

    def apply(self, delivery: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. On restart, Spark replays an uncommitted batch with the same ID."""


def run_stream(
    job: MicroBatchJob, *streams: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Run ``job`` on the data that has arrived since its last run, blocking until it finishes.

    If ``every`` is a trigger interval such as ``"10 minutes"``, return immediately and leave the
    query running.
    """
    writer = (
        job.prepare(*streams).writeStream.outputMode("update").foreachBatch(job.apply)
    )
    return start(writer, job.out_dir, every)


def start(
    writer: DataStreamWriter, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query checkpointed at ``<out_dir>/progress``; see :func:`run_stream`."""
    writer = writer.option("checkpointLocation", f"{out_dir}/progress")
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


@contextmanager
def cached(delivery: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the context, so that it is read and parsed only once."""
    try:
        yield delivery.persist()
    finally:
        delivery.unpersist()


class DeduplicationStore:
    """Stores every distinct row seen in a stream so far.

    ``identity`` is the deduplication key and ``time`` is the event-time column. Duplicates share
    the same event time, so a micro-batch is compared only with the stored rows for its own dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        identity: Sequence[str],
        time: str,
    ):
        self.table = StoredTable(
            spark, path, f"{schema}, week int", partition_by=["week"]
        )
        self._columns = StructType.fromDDL(schema).names
        self._identity = list(identity)
        self._day = f"coalesce(unix_date(to_date({time})), 0)"

    def admit(self, delivery: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the distinct rows that did not appear in an earlier micro-batch."""
        new_df = delivery.select(self._columns).distinct()
        if batch_id > 0:
            existing_df = self.on_days(self.days_of(delivery), before=batch_id)
            new_df = new_df.join(existing_df, self._identity, "left_anti")
        with_week_df = new_df.withColumn("week", F.expr(f"int(floor({self._day} / 7))"))
        return self.table.add(with_week_df, batch_id).drop("week")

    def days_of(self, df: DataFrame) -> set[int]:
        """Return the event dates in ``df`` as days since 1970-01-01; a null time maps to 0."""
        return {day for (day,) in df.selectExpr(self._day).distinct().collect()}

    def on_days(self, days: set[int], before: int | None = None) -> DataFrame:
        """Read the rows for the given epoch days, optionally only from batch IDs below ``before``."""
        partition_filter = F.col("week").isin({day // 7 for day in days})
        days_sql = ", ".join(map(str, days)) or "NULL"
        df = self.table.read(before).filter(partition_filter).drop("week")
        return df.filter(f"{self._day} IN ({days_sql})")

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self.table.read().drop("week")
