"""Schemas and readers for the standard input tables, each a ``<name>.parquet`` file or directory."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfgap.columns import (
    LABEL_COLUMNS,
    LISTING_FIELDS,
    RESPONSE_FIELDS,
    build_string_schema,
)

SCHEMAS = {
    "page_snapshots": (
        "snapshot_id bigint, site string, search_text string, fetched_at timestamp_ntz, html string"
    ),
    "site_markups": build_string_schema(
        ["site", "id_attr", "field_attr", "title_value", "region_value", "price_value"]
    ),
    "raw_ads": (
        f"row_id bigint, run_id bigint, seen_at timestamp_ntz, {build_string_schema(LISTING_FIELDS)}"
    ),
    "lookup_calls": (
        "run_id bigint, batch_no bigint, attempt bigint, sent_at timestamp_ntz, elapsed_ms int, "
        "n_titles int, status int, failure string, body string"
    ),
    "title_labels": (
        "label_id bigint, title string, answered_at timestamp_ntz, "
        + build_string_schema([*LABEL_COLUMNS, "clear_item"])
    ),
    "enriched_ads": (
        "sighting_id bigint, site string, seen_at timestamp_ntz, loaded_at timestamp_ntz, "
        + build_string_schema([*LISTING_FIELDS, *RESPONSE_FIELDS])
    ),
    "target_catalog": f"entry_id bigint, title string, {build_string_schema(LABEL_COLUMNS)}",
    "catalog_files": "file_id bigint, file_name string, uploaded_at timestamp_ntz, content string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several standard tables and return them in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int = 256 * 2**30,
) -> DataFrame:
    """Read a standard table as a stream of incoming Parquet files.

    A backlog is processed in micro-batches of about ``max_bytes_per_trigger``. Each is committed
    separately, so a restart reprocesses at most one micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_small_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to parse on more than half of the cores.

    Text compresses well, so a single input split can be expensive to parse. A scan with enough
    partitions is returned unchanged, so at most half a split per core is ever shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )
