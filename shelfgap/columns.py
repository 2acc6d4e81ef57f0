"""Column names shared between pipeline stages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

LISTING_FIELDS = ["ad_id", "title", "url", "region", "price"]

# Category hierarchy, top level first. By default, coverage is measured on the first three levels.
CATEGORY_LEVELS = ["group0", "group1", "group2", "group3", "group4"]
CATEGORY_KEY = CATEGORY_LEVELS[:3]

# Brand and model of the machine that a spare part fits.
MACHINE_KEY = ["marka", "model"]
LABEL_COLUMNS = [*MACHINE_KEY, "catalog_number", *CATEGORY_LEVELS]

# Known fields that the classification service returns for a title. Responses may include others.
RESPONSE_FIELDS = ["raw_item", "day", *LABEL_COLUMNS, "clear_item"]

AD_KEY = ["site", "ad_id"]
BATCH_KEY = ["run_id", "batch_no"]
CALL_KEY = [*BATCH_KEY, "attempt"]


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_string_schema(names: Iterable[str]) -> str:
    """Build a DDL schema with one string column per name."""
    return ", ".join(f"{name} string" for name in names)


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Fail fast with ``ValueError`` if ``df`` is missing any column in ``names``."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(
            f"Required columns are missing from the {table_name}: {', '.join(missing)}"
        )
