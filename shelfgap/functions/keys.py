"""Join key expressions for matching rows by category in coverage analysis."""

import unicodedata
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfgap.columns import CATEGORY_KEY, quoted
from shelfgap.session import register_pickle_by_value


def cast_keys_to_string(names: Iterable[str] = CATEGORY_KEY) -> list[Column]:
    """Cast key columns to strings for exact matching, replacing null with ``''``."""
    return [
        F.expr(f"coalesce(cast({quoted(n)} AS string), '') AS {quoted(n)}")
        for n in names
    ]


def normalise_level(name: str) -> Column:
    """Normalise a category level so that cosmetic differences do not affect matching.

    Applies Unicode NFC, lower-cases, replaces ``ё`` with ``е``, and collapses and trims whitespace.
    """
    register_pickle_by_value()
    lowercased = F.translate(
        F.lower(F.arrow_udf(_normalise_nfc, "string")(name)), "ё", "е"
    )
    return F.trim(F.regexp_replace(lowercased, r"(?U)\s+", " "))


def _normalise_nfc(texts: pa.Array) -> pa.Array:
    """Apply Unicode NFC normalisation, which has no built-in Spark function."""
    normalised = [
        text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()
    ]
    return pa.array(normalised, texts.type)
