"""Data quality rules for rows that would distort the gap list. Empty means null or ``''``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.columns import CATEGORY_KEY, LABEL_COLUMNS, require_columns
from shelfgap.functions.keys import cast_keys_to_string
from shelfgap.operators.skew import salted_join


def _is_empty_sql(name: str) -> str:
    return f"coalesce({name}, '') = ''"


def _is_blank_sql(name: str) -> str:
    return f"trim(coalesce({name}, '')) = ''"


# Each rule maps its name to a SQL predicate that is true for violating rows.
_HIERARCHY_RULES = {
    "unclassified": " AND ".join(map(_is_empty_sql, CATEGORY_KEY)),
    "skipped_level": " OR ".join(
        f"{_is_empty_sql(parent)} AND {child} <> ''"
        for parent, child in zip(CATEGORY_KEY, CATEGORY_KEY[1:])
    ),
}
SIGHTING_RULES = {
    "blank_id": _is_blank_sql("ad_id"),
    "blank_title": _is_blank_sql("title"),
    "bad_url": "url <> '' AND url NOT RLIKE '^(/|https?://)'",
    "bad_day": r"""day <> '' AND (day NOT RLIKE r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'
                                  OR try_cast(day AS date) IS NULL)""",
    **_HIERARCHY_RULES,
    "echo_mismatch": "title <> '' AND raw_item <> '' AND title <> raw_item",
}
CATALOG_RULES = {
    "blank_title": _is_blank_sql("title"),
    **_HIERARCHY_RULES,
    "padded_level": " OR ".join(
        f"{c} <> btrim({c}, ' \N{NO-BREAK SPACE}')" for c in CATEGORY_KEY
    ),
    "model_without_brand": f"{_is_empty_sql('marka')} AND model <> ''",
}


def split_sightings(sightings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated valid and invalid sightings, the latter with their ``broken_rules``.

    Duplicates validate identically, so rows are split before deduplication and shuffled only once.
    """
    required_columns = [
        "sighting_id",
        "ad_id",
        "title",
        "url",
        "day",
        "raw_item",
        *CATEGORY_KEY,
    ]
    require_columns(sightings, required_columns, "enriched listings")
    is_invalid = F.expr(f"(({') OR ('.join(SIGHTING_RULES.values())})) IS TRUE")
    valid = sightings.filter(~is_invalid).distinct()
    invalid = sightings.filter(is_invalid).distinct()
    return valid, invalid.withColumn("broken_rules", _violated_rules(SIGHTING_RULES))


def find_catalog_violations(catalog: DataFrame) -> DataFrame:
    """Return one row per catalog entry and violated rule.

    A duplicate of an earlier entry inflates its key's frequency. It violates the ``repeat`` rule,
    with the ID of the first occurrence in ``repeat_of``. Missing columns are treated as empty.
    """
    require_columns(catalog, ["entry_id", *CATEGORY_KEY], "catalog")
    content_columns = ["title", *LABEL_COLUMNS]
    missing_columns = {
        name: F.lit("") for name in content_columns if name not in catalog.columns
    }
    entries = catalog.withColumns(missing_columns).select(
        "entry_id", *cast_keys_to_string(content_columns)
    )
    violations = entries.select(
        "entry_id", F.explode(_violated_rules(CATALOG_RULES)).alias("rule_name")
    )

    duplicate_groups = (
        entries.groupBy(content_columns)
        .agg(F.expr("min(entry_id) AS repeat_of"), F.expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    duplicates = (
        salted_join(entries, duplicate_groups, content_columns, salt_by=["entry_id"])
        .filter("entry_id > repeat_of")
        .selectExpr("entry_id", "'repeat' AS rule_name", "repeat_of")
    )
    return violations.unionByName(duplicates, allowMissingColumns=True)


def _violated_rules(rules: dict[str, str]) -> Column:
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    return F.expr(f"array_compact(array({checks_sql}))")
