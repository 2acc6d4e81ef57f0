"""Export listings as CSV or JSON for consumers that do not read Parquet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfgap.columns import RESPONSE_FIELDS, quoted
from shelfgap.sources.exports import read_json, read_written_csv, write_csv, write_json
from shelfgap.sources.filesystem import escape_glob
from shelfgap.sources.tables import create_small_table

FILE_FORMATS = ("csv", "json")


def export_listings(listings: DataFrame, path: str, file_format: str = "csv") -> None:
    """Write all fields of materialised listings, raw or enriched, in one of ``FILE_FORMATS``."""
    if file_format not in FILE_FORMATS:
        raise ValueError(f"The format must be one of {', '.join(FILE_FORMATS)}")
    if file_format == "json":
        write_json(listings, path)
    elif "extra" in listings.columns:
        export_wide_csv(listings, path)
    else:
        write_csv(listings, path)


def export_json(listings: DataFrame, path: str) -> DataFrame:
    """Write raw or enriched listings as JSON Lines and read the output back."""
    write_json(listings, path)
    return read_json(listings.sparkSession, escape_glob(path), listings.schema)


def export_wide_csv(enriched: DataFrame, path: str) -> list[str]:
    """Write enriched listings with the ``extra`` map flattened into columns; return the header.

    ``enriched`` is scanned twice, first to collect the map keys, so it should be materialised.
    """
    base_columns = [name for name in enriched.columns if name != "extra"]
    keys_df = enriched.selectExpr("explode(map_keys(extra))").distinct()
    keys = {name for (name,) in keys_df.collect()}
    extra_columns = [name for name in RESPONSE_FIELDS if name in keys] + sorted(
        keys - set(RESPONSE_FIELDS)
    )
    columns = list(map(quoted, base_columns))
    if extra_columns:
        # A separate map lookup per key would be quadratic in the number of fields per row.
        schema = StructType([StructField(name, StringType()) for name in extra_columns])
        options = {"columnNameOfCorruptRecord": max(extra_columns, key=len) + "_"}
        extra_struct = F.from_json(
            F.when(F.size("extra") > 0, F.to_json("extra")), schema, options
        )
        enriched, columns = enriched.withColumn("extra", extra_struct), [
            *columns,
            "extra.*",
        ]
    write_csv(enriched.select(*columns), path, base_columns + extra_columns)
    return base_columns + extra_columns


def export_and_profile(enriched: DataFrame, path: str) -> DataFrame:
    """Run :func:`export_wide_csv`, then count rows and non-null values per column in the output."""
    header = export_wide_csv(enriched, path)
    exported = read_written_csv(enriched.sparkSession, path, len(header))
    counts = (
        exported.selectExpr("posexplode(array(*)) AS (place, value)")
        .groupBy("place")
        .agg(F.expr("count(*) AS n_rows"), F.expr("count(value) AS n_filled"))
    )
    columns = create_small_table(
        enriched.sparkSession, enumerate(header), "place int, column_name string"
    )
    return columns.join(counts, "place", "left").drop("place").fillna(0)
