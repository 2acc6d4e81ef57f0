"""Assign global row numbers without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.sources.workspace import materialise_with_count

# ``monotonically_increasing_id`` stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def assign_row_numbers(df: DataFrame, order: Sequence[Column]) -> tuple[DataFrame, int]:
    """Return a ``(row, number)`` DataFrame and the row count.

    Numbers are consecutive from 0 in ascending ``order``. Rows are range-partitioned, sorted and
    materialised, then each partition's row indices are offset by the row count of the preceding
    partitions. Ties are ordered arbitrarily, and large groups of ties span several partitions.
    """
    sort_columns = [f"order_{index}" for index in range(len(order))]
    keyed = df.select(F.struct("*"), *order, F.spark_partition_id())
    keyed = keyed.toDF("row", *sort_columns, "tie")
    ordered = keyed.repartitionByRange(*sort_columns, "tie").sortWithinPartitions(
        *sort_columns
    )
    ordered = ordered.select("row", F.monotonically_increasing_id().alias("place"))
    materialised, n_rows = materialise_with_count(ordered, "ordered")

    indexed = materialised.selectExpr(
        "row", f"place >> {_ROW_BITS} AS part", f"place & {2**_ROW_BITS - 1} AS within"
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # The global window sees only one row per shuffle partition, regardless of table size.
    offsets = (
        indexed.groupBy("part")
        .count()
        .select(
            "part", F.zeroifnull(F.sum("count").over(preceding_window)).alias("offset")
        )
    )
    with_offsets = indexed.join(F.broadcast(offsets), "part")
    return with_offsets.selectExpr("row", "offset + within AS number"), n_rows
