"""Compute percentages and parse prices and part numbers from listing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total * 100``, or 0 when ``total`` is 0."""
    return F.coalesce(F.try_divide(part, total) * 100, F.lit(0.0))


def round_percentage(percent: Column) -> Column:
    """Round a percentage to two decimal places using its binary value, with ties to even.

    Spark's rounding functions use the shortest decimal representation instead, which treats 1 in
    4000 (slightly above 0.025 in binary) as a tie.
    """
    return F.format_number(percent, 2).cast("double")


def parse_price(price: str = "price") -> Column:
    """Parse a display price such as ``12 500₽`` into whole roubles.

    Returns null for anything other than a plain positive amount, including words, "from" prices,
    kopecks, other currencies and numbers with more than twelve digits.
    """
    compact = F.expr(f"replace(replace({price}, ' '), '\N{NO-BREAK SPACE}')")
    return F.regexp_extract(compact, r"\A(?!0+₽)([0-9]{1,12})₽\z", 1).try_cast("bigint")


def parse_part_numbers(catalog_number: str = "catalog_number") -> Column:
    """Parse a comma-separated list into distinct part numbers of upper-case ASCII alphanumerics."""
    normalised = F.upper(F.regexp_replace(catalog_number, "[^A-Za-z0-9,]+", ""))
    return F.array_distinct(F.array_remove(F.split(normalised, ","), ""))
