"""Parse and compare CSV catalogs uploaded by buying teams.

Each input row is one file, with its text in ``content``. Every file has its own header, and one
malformed file must not fail the others, so the text is parsed in place with Spark expressions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.columns import (
    CATEGORY_KEY,
    LABEL_COLUMNS,
    MACHINE_KEY,
    build_string_schema,
)
from shelfgap.functions.csv_text import (
    split_csv_fields,
    split_csv_records,
    has_balanced_quotes,
)
from shelfgap.functions.keys import cast_keys_to_string
from shelfgap.operators.coverage import GAP_REASON, distinct_keys
from shelfgap.operators.skew import salted_join

CATALOG_COLUMNS = ["title", *LABEL_COLUMNS]
RECORDS_TYPE = f"array<struct<record_no int, surplus string, {build_string_schema(CATALOG_COLUMNS)}>>"


def parse_uploads(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` into ``header`` and ``records``, or set a ``rejection`` reason.

    Each record has a 1-based ``record_no`` and the catalog columns, matched by exact header name;
    empty fields and missing columns are null. A record with more fields than the header is
    malformed, and its raw text is stored in ``surplus``.
    """
    metadata_columns = [name for name in files.columns if name != "content"]
    has_key_sql = " AND ".join(
        f"array_contains(header, '{name}')" for name in CATEGORY_KEY
    )
    rejection_sql = f"""
        CASE WHEN header IS NULL THEN 'empty_file'
             WHEN NOT {has_balanced_quotes("element_at(lines, -1)")} THEN 'unclosed_quote'
             WHEN NOT ({has_key_sql}) THEN 'missing_key_column' END"""
    position_exprs = [
        f"int(array_position(header, '{c}')) - 1 AS place_of_{c}"
        for c in CATALOG_COLUMNS
    ]
    values_sql = ", ".join(
        f"nullif(get(fields, place_of_{c}), '') AS {c}" for c in CATALOG_COLUMNS
    )
    records_sql = f"""
        transform(transform(slice(lines, 2, size(lines)), line -> {split_csv_fields("line")}),
                  (fields, i) -> struct(
                      i + 1 AS record_no,
                      if(size(fields) > size(header), lines[i + 1], NULL) AS surplus,
                      {values_sql}))"""
    return (
        files.selectExpr(*metadata_columns, f"{split_csv_records('content')} AS lines")
        # The generator blocks predicate pushdown, which would split the file a second time.
        .selectExpr(
            "*", f"explode(array({split_csv_fields('get(lines, 0)')})) AS header"
        )
        .selectExpr("*", f"{rejection_sql} AS rejection", *position_exprs)
        .withColumn("records", F.expr(f"if(rejection IS NULL, {records_sql}, NULL)"))
        .select(*metadata_columns, "header", "rejection", "records")
    )


def get_accepted_records(uploads: DataFrame, *file_columns: str) -> DataFrame:
    """Return one row per valid record in the parsed ``uploads``, with its ``file_columns``."""
    # Plain inline would add a filter on the array's size, causing the array to be built twice.
    records = uploads.selectExpr(*file_columns, "inline_outer(records)")
    return records.filter("record_no IS NOT NULL AND surplus IS NULL").drop("surplus")


def get_rejections(uploads: DataFrame) -> DataFrame:
    """Return rejected files (null ``record_no``) and malformed records, each with a ``reason``."""
    malformed_records_sql = "filter(records, record -> record.surplus IS NOT NULL)"
    return (
        uploads.withColumn("record", F.explode_outer(F.expr(malformed_records_sql)))
        .selectExpr(
            "file_id",
            "file_name",
            "record.record_no",
            "if(record IS NULL, rejection, 'surplus_fields') AS reason",
            "record.surplus AS text",
        )
        .filter("reason IS NOT NULL")
    )


def gaps_per_upload(uploads: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute coverage gaps for each parsed upload, treating it as a separate catalog.

    Brand and model are null where the field is empty, and ``''`` where the file has no such column.
    ``uploads`` is scanned several times, so it should be materialised first.
    """
    machine_columns = [
        F.expr(f"if(array_contains(header, '{c}'), {c}, '') AS {c}")
        for c in MACHINE_KEY
    ]
    records = get_accepted_records(uploads, "file_id", "header")
    entries = records.select("file_id", *cast_keys_to_string(), *machine_columns)
    file_key = ["file_id", *CATEGORY_KEY]
    key_counts = entries.groupBy(file_key).agg(F.expr("count(*) AS frequency"))
    missing_keys = salted_join(
        key_counts,
        distinct_keys(listings),
        CATEGORY_KEY,
        "left_anti",
        salt_by=["file_id"],
        sampled_from=entries,
    )
    gaps = salted_join(
        entries.distinct(),
        missing_keys,
        file_key,
        salt_by=MACHINE_KEY,
        sampled_from=entries,
    )
    return gaps.select(
        *file_key, *MACHINE_KEY, F.lit(GAP_REASON).alias("reason"), "frequency"
    )


def get_latest_uploads(uploads: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` uploads per ``file_name``, ranked in ``age`` (1 is the latest)."""
    recency_window = Window.partitionBy("file_name").orderBy(
        F.desc("uploaded_at"), F.desc("file_id")
    )
    # Spark applies this limit in every task before the shuffle, so a hot key cannot cause skew.
    return uploads.withColumn("age", F.dense_rank().over(recency_window)).filter(
        F.col("age") <= n
    )


def diff_uploads(uploads: DataFrame) -> DataFrame:
    """Compare key frequencies between the latest and previous upload of each ``file_name``."""
    latest_file_id = F.first("file_id").over(
        Window.partitionBy("file_name").orderBy("age")
    )
    versions = get_latest_uploads(uploads, 2).withColumn("file_id", latest_file_id)
    records = get_accepted_records(versions, "file_name", "file_id", "age")
    key_counts = records.groupBy("file_name", *cast_keys_to_string(), "file_id").agg(
        F.expr("count_if(age = 1) AS frequency"),
        F.expr("count_if(age = 2) AS previous_frequency"),
    )
    return key_counts.selectExpr(
        "*",
        """CASE WHEN previous_frequency = 0 THEN 'added'
                WHEN frequency = 0 THEN 'removed'
                WHEN frequency = previous_frequency THEN 'same'
                ELSE 'reweighted' END AS change_kind""",
    )
