"""Build JSON requests for the classification service and parse its responses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfgap.columns import build_string_schema

# Identifies the titles' source system to the service.
REQUEST_SOURCE = "1c"
REQUEST_SCHEMA = "source string, data array<struct<title string, day string>>"

# Response fields that echo the request title, most reliable first.
ECHO_FIELDS = ["raw_item", "title"]

# For callers that only count items: the JSON reader skips everything except this short field.
MINIMAL_FIELDS = ["day"]

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                     'columnNameOfCorruptRecord', 'malformed')"""

# The JSON reader preserves duplicate map keys, so deduplicate them and keep the last value.
_DEDUPLICATE_KEYS_SQL = """
    if(size(array_distinct(map_keys(item))) = size(item), item,
       map_from_entries(filter(map_entries(item), (entry, i) ->
           NOT array_contains(slice(map_keys(item), i + 2, size(item)), entry.key))))"""

# The JSON reader reformats numbers that are not plain integers. If a body contains one, all of its
# numbers are parsed as sentinel-wrapped strings. The sentinel starts with a Unicode noncharacter.
_NUMBER_SENTINEL = "\ufdd0number"
_VALUE_END_LOOKAHEAD = r"(?=\s*+[,\]}])"
_FRACTION = rf"(?:\d[.eE][-+\deE]++|-0){_VALUE_END_LOOKAHEAD}"
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+"
_NEXT_NUMBER = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^-"\d]++)*+)({_NUMBER}){_VALUE_END_LOOKAHEAD}'
)


def build_request_body(titles: Column | str, day: date | None = None) -> Column:
    """Build the JSON request for an array of titles, tagging each with ``day`` (default: today)."""
    day_col = F.lit((day or date.today()).isoformat()).alias("day")
    data = F.transform(titles, lambda title: F.struct(title.alias("title"), day_col))
    request = F.struct(F.lit(REQUEST_SOURCE).alias("source"), data.alias("data"))
    return F.to_json(request, {"ignoreNullFields": "false"})


def parse_response_items(
    body: str = "body", fields: Sequence[str] | None = None
) -> Column:
    """Parse a response body into an array of items, or null if the body is invalid.

    A valid body is a single JSON object whose ``processed_data`` is an array of objects or is
    absent (no items). Each item is a struct of ``fields``, or a map of all its fields if none are
    given. Strings are decoded; other values become compact JSON text with numbers kept verbatim.
    """
    items = "parsed.replies[0].processed_data"
    if fields:
        item_type = f"struct<{build_string_schema(fields)}>"
        restored = f"struct({', '.join(_strip_number_sentinel(f'item.{n}') + f' AS {n}' for n in fields)})"
    else:
        item_type = "map<string, string>"
        restored = f"transform_values(item, (name, value) -> {_strip_number_sentinel('value')})"
    cleaned = f"if(parsed.marked, transform({items}, item -> {restored}), {items})"
    if not fields:
        cleaned = f"transform({cleaned}, item -> {_DEDUPLICATE_KEYS_SQL})"
    # The JSON reader stops after the first value. An envelope makes trailing text a parse error.
    envelope = f"""concat('{{"replies":[', {body}, '],"closed":true}}')"""
    if fields is not MINIMAL_FIELDS:
        escaped_body = f"""regexp_replace({body}, r'{_NEXT_NUMBER}', '$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"')"""
        envelope = f"""if({body} RLIKE r'{_FRACTION}',
            concat('{{"marked":true,"replies":[', {escaped_body}, '],"closed":true}}'), {envelope})"""
    response_type = f"struct<processed_data array<{item_type}>>"
    schema = f"replies array<{response_type}>, marked boolean, closed boolean, malformed string"
    # Bind the result to a lambda variable so the body is parsed once rather than per reference.
    return F.expr(
        f"""transform(array(from_json({envelope}, '{schema}', {_STRICT_JSON_OPTIONS})), parsed ->
            CASE WHEN parsed.closed AND parsed.malformed IS NULL AND size(parsed.replies) = 1 THEN
                CASE WHEN forall({items}, item -> item IS NOT NULL) THEN {cleaned}
                     WHEN NOT array_contains(json_object_keys({body}), 'processed_data')
                         THEN array()
                END
            END)[0]"""
    )


def _strip_number_sentinel(value: str) -> str:
    stripped = f"""regexp_replace({value}, '"?{_NUMBER_SENTINEL}([-+.0-9eE]+){_NUMBER_SENTINEL}"?', '$1')"""
    return f"if(contains({value}, '{_NUMBER_SENTINEL}'), {stripped}, {value})"


def get_echoed_title(item: Column) -> Column:
    """Return the request title echoed in a response item."""
    return F.coalesce(*[item[field] for field in ECHO_FIELDS])
