"""Row key, holdout split and sampling helpers for a documents table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.columns import require_columns

ROW_KEY = ["doc_key", "text_key"]
ROW_KEY_SCHEMA = "doc_key long, text_key int"


def with_row_key(documents: DataFrame) -> DataFrame:
    """Return ``ROW_KEY`` and the document, nested in a ``row`` struct to avoid name collisions.

    The key is never null. It is equal for rows with the same id and text, and distinguishes
    different texts when the id is null or duplicated.
    """
    require_columns(documents, ["doc_id", "text"], "documents")
    return documents.selectExpr(
        "coalesce(CAST(doc_id AS long), xxhash64(text)) AS doc_key",
        "hash(text) AS text_key",
        "struct(*) AS row",
    )


def held_out(n_folds: int, fold: int) -> Column:
    """Return a predicate for membership in ``fold`` by CRC-32 of ``doc_id``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_texts(
    documents: DataFrame, candidates: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct ``candidates`` by ``doc_id`` hash and add their ``text``.

    Only ids are sorted and broadcast, so the corpus is scanned but not shuffled. A candidate gets
    one text even if its id has several, and is dropped if its id has none.
    """
    columns = candidates.columns
    with_ids = candidates.filter("doc_id IS NOT NULL")
    sampled = (
        with_ids.orderBy(F.xxhash64("doc_id"), *columns).limit(max_rows).distinct()
    )
    texts = documents.select("doc_id", "text").filter("text IS NOT NULL")
    joined = texts.join(F.broadcast(sampled), "doc_id")
    return joined.groupBy(*columns).agg(F.min("text").alias("text"))
