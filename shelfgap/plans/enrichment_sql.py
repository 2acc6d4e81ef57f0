"""DuckDB reference SQL for the enrichment queries."""

from shelfgap.columns import CATEGORY_KEY as KEY_LEVELS
from shelfgap.columns import LABEL_COLUMNS, LISTING_FIELDS, MACHINE_KEY, RESPONSE_FIELDS
from shelfgap.plans.shared_sql import (
    BATCHED,
    CALLS,
    CATALOG,
    KEY,
    KEY_TEXT,
    LATEST_LABELS,
    MATCHED,
    item_fields,
)

_LISTING_COLUMNS = ", ".join(LISTING_FIELDS)
_MERGED_LISTING_COLUMNS = ", ".join(
    f"CASE WHEN list_contains(json_keys(item), '{name}') THEN item ->> '{name}' ELSE {name} END"
    f" AS {name}"
    for name in LISTING_FIELDS
)

BATCH_LISTINGS = (
    f"WITH {BATCHED} SELECT row_id, run_id, batch_no, listing_pos FROM batched"
)

BUILD_REQUESTS = f"""
WITH {BATCHED}
SELECT run_id, batch_no, min(row_id) AS first_row_id, list(title ORDER BY row_id) AS titles,
    to_json({{source: '1c', data: list({{title: title, day: '2025-04-28'}} ORDER BY row_id)}})::TEXT
        AS body
FROM batched GROUP BY ALL
"""

ENRICH_LISTINGS = f"""
WITH {MATCHED}
SELECT row_id, run_id, {_MERGED_LISTING_COLUMNS}, {item_fields(*RESPONSE_FIELDS)} FROM matched
"""

ENRICH_THROUGH_SERVICE = f"""
WITH {LATEST_LABELS}
SELECT row_id, {_LISTING_COLUMNS}, title AS raw_item, '2025-04-28' AS day, {", ".join(LABEL_COLUMNS)}, clear_item
FROM raw_ads LEFT JOIN latest_labels USING (title)
"""

RESUME_STOPPED_RUNS = f"""
WITH {CALLS}, {BATCHED}, {LATEST_LABELS},
done AS (
    SELECT run_id, batch_no, arg_min(items, attempt) AS items
    FROM calls WHERE items IS NOT NULL GROUP BY ALL
),
answered AS (
    SELECT *, items[listing_pos + 1] AS item FROM batched JOIN done USING (run_id, batch_no)
)
SELECT row_id, run_id, batch_no, if(item IS NULL, 'unanswered', 'recorded') AS origin,
    {item_fields(*MACHINE_KEY, *KEY_LEVELS)}
FROM answered
UNION ALL
SELECT row_id, run_id, batch_no, 'resent', marka, model, {KEY}
FROM batched ANTI JOIN done USING (run_id, batch_no) LEFT JOIN latest_labels USING (title)
"""

UNANSWERED_LISTINGS = f"""
WITH {CALLS}, {BATCHED},
causes AS (
    SELECT row_id, run_id, batch_no, title, CASE
        WHEN run_id IN (SELECT run_id FROM calls WHERE status = 401) THEN 'aborted'
        WHEN called IS NULL THEN 'not_sent'
        WHEN attempt IS NULL THEN 'call_failed'
        WHEN items IS NULL THEN 'bad_body'
        WHEN listing_pos >= len(items) THEN 'short_reply'
    END AS cause
    FROM batched
    LEFT JOIN (SELECT DISTINCT run_id, batch_no, true AS called FROM calls) USING (run_id, batch_no)
    LEFT JOIN first_answers USING (run_id, batch_no)
)
SELECT * FROM causes WHERE cause IS NOT NULL
"""

REALIGN_BY_ECHO = f"""
WITH {CALLS}, {BATCHED},
sent AS (
    SELECT *, title AS echo,
        row_number() OVER (PARTITION BY run_id, batch_no, title ORDER BY row_id) AS nth
    FROM batched
),
echoed AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, batch_no, echo ORDER BY item_pos) AS nth
    FROM returned SEMI JOIN first_answers USING (run_id, batch_no, attempt)
)
SELECT row_id, run_id, batch_no, listing_pos, item_pos, listing_pos <> item_pos AS moved,
    {item_fields(*MACHINE_KEY, *KEY_LEVELS)}
FROM sent JOIN echoed USING (run_id, batch_no, echo, nth)
"""

RUN_FUNNEL = f"""
WITH {MATCHED}, {CATALOG},
keyed AS (SELECT run_id, {KEY_TEXT} FROM (SELECT run_id, {item_fields(*KEY_LEVELS)} FROM matched)),
counts AS (
    SELECT run_id, count(*) AS n_listings,
        (SELECT count(*) FROM keyed WHERE keyed.run_id = raw_ads.run_id) AS n_enriched,
        (SELECT count(*) FROM wanted) AS total_combinations,
        (SELECT count(DISTINCT ({KEY})) FROM keyed JOIN wanted USING ({KEY})
         WHERE keyed.run_id = raw_ads.run_id) AS covered_combinations
    FROM raw_ads GROUP BY run_id
)
SELECT *, total_combinations - covered_combinations AS missing_combinations,
    coalesce(covered_combinations / nullif(total_combinations, 0) * 100, 0) AS coverage_percentage
FROM counts
"""

EXPORT_ENRICHED_WIDE = f"""
WITH {MATCHED},
cells AS (
    SELECT unnest({LISTING_FIELDS}) AS column_name, unnest([{_LISTING_COLUMNS}]) AS cell
    FROM (SELECT {_MERGED_LISTING_COLUMNS} FROM matched)
    UNION ALL
    SELECT field.key, field.value ->> '$' FROM matched, json_each(item) AS field
    WHERE field.key NOT IN {LISTING_FIELDS}
    UNION ALL
    SELECT unnest({LISTING_FIELDS}), NULL
)
SELECT column_name, (SELECT count(*) FROM matched) AS n_rows, count(nullif(cell, '')) AS n_filled
FROM cells GROUP BY column_name
"""

EXPORT_ENRICHED_JSON = f"""
SELECT sighting_id, {_LISTING_COLUMNS}, {", ".join(RESPONSE_FIELDS)} FROM enriched_ads
"""
