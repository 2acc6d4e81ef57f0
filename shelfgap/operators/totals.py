"""Helpers for producing a grand total row even when the input is empty."""

from pyspark.sql import DataFrame


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, because Spark's rollup and cube return no rows for empty input."""
    null_row = df.sparkSession.range(1, numPartitions=1).drop("id")
    return df.unionByName(null_row, allowMissingColumns=True)
