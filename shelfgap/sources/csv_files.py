"""Strict CSV reader that preserves values exactly and rejects malformed input.

Spark's built-in CSV reader silently changes line endings inside quoted values, merges records after
an unclosed quote and drops extra fields. Any of these could create false gaps or hide real ones, so
files are parsed with the same rules as uploaded catalogs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.columns import quoted
from shelfgap.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    extract_first_csv_record,
    has_balanced_quotes,
)


def read_csv(
    spark: SparkSession, path: str, one_line_records: bool = False
) -> DataFrame:
    """Read CSV with a header into string columns, preserving values such as ``007`` and ``NA``.

    Fails on an unclosed quote, a record with more fields than the header, invalid UTF-8, or files
    with mismatched headers. Empty and missing fields are null.

    Values may contain line breaks, so by default each file is read whole by one task. For large
    files, set ``one_line_records`` to split the read across tasks. In that mode, lines matching the
    header are skipped and a line break inside a value is an error.
    """
    records, headers = (
        _read_single_line_records if one_line_records else _read_multiline_records
    )(spark, path)
    distinct_headers = headers.distinct().take(2)
    if len(distinct_headers) != 1:
        raise ValueError(
            f"{path} has {'files with differing headers' if distinct_headers else 'no header'}"
        )
    (header,) = distinct_headers[0]

    def build_error_expr(reason: str) -> str:
        return f"raise_error(file || ' has {reason}: ' || left(record, 200))"

    fields_expr = f"""CASE WHEN NOT is_text THEN {build_error_expr("text that is not UTF-8")}
                      WHEN contains(record, '"') AND NOT {has_balanced_quotes("record")}
                          THEN {build_error_expr("an unclosed quote")}
                      ELSE {split_csv_fields("record")} END"""
    size_check_expr = f"if(size(fields) > {len(header)}, {build_error_expr('surplus fields')}, fields)"
    # Use a generator so each record is parsed only once, regardless of which columns are selected.
    parsed_df = records.selectExpr(
        f"explode(transform(array({fields_expr}), fields -> {size_check_expr})) AS fields"
    )
    if one_line_records:
        parsed_df = parsed_df.filter(F.col("fields") != F.lit(header))
    column_names = map(quoted, _deduplicate_column_names(header))
    return parsed_df.selectExpr(
        *[
            f"nullif(get(fields, {i}), '') AS {name}"
            for i, name in enumerate(column_names)
        ]
    )


def resolve_table_or_csv(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Return ``source`` if it is a DataFrame, otherwise read the CSV at that path."""
    return source if isinstance(source, DataFrame) else read_csv(spark, str(source))


def _read_multiline_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    files = _read_text(spark, path, wholetext=True)
    records = files.selectExpr(
        "*", f"posexplode_outer({split_csv_records('value')}) AS (place, record)"
    )
    headers = files.selectExpr(
        f"explode(array({extract_first_csv_record('value')})) AS record"
    )
    return records.filter("place > 0"), headers.filter("record <> ''").selectExpr(
        split_csv_fields("record")
    )


def _read_single_line_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    record_col = F.expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    lines = (
        _read_text(spark, path, lineSep="\n")
        .withColumn("record", record_col)
        .filter("record <> ''")
    )
    headers = (
        lines.filter("block_start = 0")
        .withColumn("place", F.monotonically_increasing_id())
        .groupBy("file")
        .agg(F.min_by("record", "place").alias("record"))
    )
    return lines, headers.selectExpr(split_csv_fields("record"))


def _read_text(spark: SparkSession, path: str, **options) -> DataFrame:
    return spark.read.text(path, **options).selectExpr(
        "value",
        "is_valid_utf8(value) AS is_text",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block_start",
    )


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Append the column index to empty or duplicate names, comparing case-insensitively."""
    unique_names = {}
    for index, name in enumerate(header):
        while not name or name.lower() in unique_names:
            name = f"{name}_{index}"
        unique_names[name.lower()] = name
    return list(unique_names.values())
