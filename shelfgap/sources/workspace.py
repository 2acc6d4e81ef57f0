"""Scratch space on shared storage, where intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfgap.sources.filesystem import escape_glob

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    All paths of one application share a parent, which can be removed once the application ends.
    """
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_root(spark)}/shelfgap/{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialise(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, truncating its lineage.

    The write's shuffle files are never needed again, so executors delete them immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialise_with_count(
    df: DataFrame, prefix: str, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Run :func:`materialise` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialised_df = materialise(
        df.observe(observation, F.expr(f"count_if({condition}) AS n")), prefix
    )
    return materialised_df, observation.get["n"]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="shelfgap-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
