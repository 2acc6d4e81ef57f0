"""CTEs and expressions shared by the DuckDB reference queries."""

KEY = "group0, group1, group2"


def coalesce_to_empty(*columns: str) -> str:
    """Build a SELECT list that replaces nulls with ``''`` in the given columns."""
    return ", ".join(f"coalesce({column}, '') AS {column}" for column in columns)


def item_fields(*fields: str) -> str:
    """Build a SELECT list that extracts the given fields of the JSON object ``item`` as strings."""
    return ", ".join(f"(item ->> '{field}') AS {field}" for field in fields)


KEY_TEXT = coalesce_to_empty("group0", "group1", "group2")

SIGHTINGS = f"sightings AS (SELECT DISTINCT * REPLACE ({KEY_TEXT}) FROM enriched_ads)"

CATALOG = f"""
catalog AS (SELECT * REPLACE ({KEY_TEXT}) FROM target_catalog),
wanted AS (SELECT {KEY}, count(*) AS frequency FROM catalog GROUP BY ALL)"""

COVERAGE = f"""{SIGHTINGS}, {CATALOG},
missing AS (SELECT * FROM wanted ANTI JOIN sightings USING ({KEY}))"""

LATEST_LABELS = """
latest_labels AS (
    SELECT * FROM title_labels
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY answered_at DESC, label_id DESC) = 1
)"""

# Deduplicated calls, with items parsed from HTTP 200 responses that have a valid body.
CALLS = """
documents_returned AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM (SELECT DISTINCT * FROM lookup_calls)
),
calls AS (
    SELECT *, CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN NULL
        WHEN NOT list_contains(json_keys(document), 'processed_data') THEN []::JSON[]
        WHEN json_type(document, '$.processed_data') = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(document, '$.processed_data[*]'))
            THEN json_extract(document, '$.processed_data[*]')
    END AS items
    FROM documents_returned
),
returned AS (
    SELECT *, coalesce(item ->> 'raw_item', item ->> 'title') AS echo
    FROM (
        SELECT run_id, batch_no, attempt, sent_at,
            unnest(range(len(items)))::INT AS item_pos, unnest(items) AS item
        FROM calls
    )
),
first_answers AS (
    SELECT * FROM calls WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY run_id, batch_no ORDER BY attempt) = 1
)"""

BATCHED = """
batched AS (
    SELECT *, place // 200 AS batch_no, (place % 200)::INT AS listing_pos
    FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY row_id) - 1 AS place FROM raw_ads
    )
)"""

# Listings joined to response items by position, excluding runs that received an HTTP 401.
MATCHED = f"""{CALLS}, {BATCHED},
matched AS (
    SELECT batched.*, item
    FROM batched
    JOIN first_answers USING (run_id, batch_no)
    JOIN returned USING (run_id, batch_no, attempt)
    WHERE item_pos = listing_pos AND run_id NOT IN (SELECT run_id FROM calls WHERE status = 401)
)"""

AMOUNT = """nullif(try_cast(regexp_extract(
    replace(replace(price, ' ', ''), chr(160), ''), '^([0-9]{1,12})₽$', 1) AS BIGINT), 0)"""
