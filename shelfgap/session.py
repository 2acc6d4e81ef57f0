"""Spark session creation and configuration."""

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_PYTHON_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PYTHON_BATCH_BYTES = 2 * 2**20


def create_local_session(
    cores: int | str = "*",
    memory: str = "8g",
    max_task_attempts: int = 2,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Create a local-mode session. On a cluster, use the one configured by ``spark-submit``.

    These settings do not affect job results.
    """
    defaults = {
        "spark.driver.memory": memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Multi-stage jobs compile more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording the Python call site of every column costs more than planning a query.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(
        f"local[{cores},{max_task_attempts}]"
    ).appName("shelfgap")
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def register_pickle_by_value() -> None:
    """Pickle this package's helpers by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def limit_python_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets it.

    A worker holds several copies of each batch: serialized input, decoded rows and output. With
    large rows such as pages or requests, Spark's default uses hundreds of megabytes per core.
    A row larger than the cap is still sent intact. The setting is not restored, because Spark
    reads it only at execution time.
    """
    if spark.conf.get(_PYTHON_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_PYTHON_BATCH_BYTES_SETTING, _PYTHON_BATCH_BYTES)
