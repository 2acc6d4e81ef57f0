"""CSV, JSON and Parquet writers, and readers that round-trip text exactly.

Each output is a directory of part files, written in parallel. An existing output is replaced only
after the new write succeeds. Nothing is deleted: the previous output is renamed to
``<name>.replaced-<time>``, and writing to a path that contains anything else raises an error.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfgap.columns import build_string_schema
from shelfgap.sources.filesystem import escape_glob, has_match, is_file, move

# Standard CSV: quotes are doubled, nothing is trimmed, and an empty value is an empty field.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable on read, so cap the number of records per file.
_RECORDS_PER_CSV_FILE = 250_000


def write_csv(df: DataFrame, path: str, header: Sequence[str] | None = None) -> None:
    """Write CSV with a header in every file, even if the DataFrame is empty.

    Sort order is preserved across part files. ``header`` renames the columns and may contain
    names that differ only in case.
    """
    spark = df.sparkSession
    has_case_collisions = header and len({name.lower() for name in header}) < len(
        header
    )
    case_context = _case_sensitive(spark) if has_case_collisions else nullcontext()
    with case_context, _overwrite_on_success(spark, path) as target:
        output_df = df.toDF(*header) if header else df
        writer = output_df.write.option("maxRecordsPerFile", _RECORDS_PER_CSV_FILE)
        writer = writer.option("maxColumns", len(df.columns) + 1)
        writer.csv(target, mode="append", emptyValue="", lineSep="\n", **_CSV_DIALECT)


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines, including null fields."""
    with _overwrite_on_success(df.sparkSession, path) as target:
        df.write.json(target, mode="append", ignoreNullFields=False)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet and return a DataFrame that reads the written files."""
    with _overwrite_on_success(df.sparkSession, path) as target:
        df.write.parquet(target, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def read_written_csv(spark: SparkSession, path: str, n_columns: int) -> DataFrame:
    """Read :func:`write_csv` output by column position, so the header may contain any characters."""
    schema = build_string_schema(f"column_{index}" for index in range(n_columns))
    options = _CSV_DIALECT | {
        "multiLine": True,
        "lineSep": "\n",
        "maxColumns": n_columns + 1,
    }
    return spark.read.csv(escape_glob(path), schema, **options)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines with an explicit schema, failing on any record that does not match it."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def is_output_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains output from a previous write, complete or partial."""
    return has_match(spark, path, "{_SUCCESS,_temporary,part-*}")


@contextmanager
def _overwrite_on_success(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new or empty directory to write to, which ends up at ``path`` on success."""
    path = path.rstrip("/")
    if is_output_folder(spark, path):
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        yield f"{path}.new-{timestamp}"
        move(spark, path, f"{path}.replaced-{timestamp}")
        move(spark, f"{path}.new-{timestamp}", path)
    elif is_file(spark, path) or has_match(spark, path):
        raise FileExistsError(f"{path} exists and is not an earlier output")
    else:
        yield path


@contextmanager
def _case_sensitive(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous_value)
