"""DuckDB reference SQL for the output of the streaming queries once all input is processed."""

from shelfgap.columns import CATEGORY_KEY as KEY_LEVELS
from shelfgap.columns import LABEL_COLUMNS
from shelfgap.plans.shared_sql import (
    CALLS,
    COVERAGE,
    KEY,
    KEY_TEXT,
    LATEST_LABELS,
    SIGHTINGS,
    item_fields,
)

STREAM_ENRICH_FROM_CACHE = f"""
WITH {LATEST_LABELS}
SELECT row_id, ad_id, title, label_id IS NOT NULL AS cache_hit, {", ".join(LABEL_COLUMNS)}
FROM raw_ads LEFT JOIN latest_labels USING (title)
"""

STREAM_MATCH_REPLIES = f"""
WITH {CALLS},
matches AS (
    SELECT row_id, batch_no, attempt, run_id, item_pos, {item_fields(*KEY_LEVELS)}
    FROM raw_ads JOIN returned USING (run_id)
    WHERE echo = title AND sent_at BETWEEN seen_at AND seen_at + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY row_id, batch_no, attempt ORDER BY item_pos) = 1
)
SELECT * REPLACE ({KEY_TEXT}) FROM matches
"""

STREAM_LOOKUP_HEALTH = """
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS n_calls,
    sum(n_titles)::BIGINT AS titles_sent,
    count(*) FILTER (attempt > 0) AS n_retries,
    count(*) FILTER (status = 200) AS n_answered,
    count(*) FILTER (status = 429) AS n_rate_limited,
    count(*) FILTER (status >= 500) AS n_server_errors,
    count(*) FILTER (status IS NULL AND failure = 'timeout') AS n_timeouts,
    count(*) FILTER (status < 500 AND status NOT IN (200, 429)
                     OR status IS NULL AND failure IS DISTINCT FROM 'timeout') AS n_other,
    avg(elapsed_ms) AS mean_elapsed_ms
FROM (SELECT DISTINCT * FROM lookup_calls) GROUP BY ALL
"""

STREAM_COVERED_KEYS = f"""
WITH {COVERAGE}
SELECT {KEY}, seen_at AS first_seen_at, sighting_id, site, ad_id, frequency
FROM sightings JOIN wanted USING ({KEY})
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY seen_at, sighting_id) = 1
"""

STREAM_CURRENT_LISTINGS = f"""
SELECT site, ad_id, sighting_id, min(seen_at) OVER (PARTITION BY site, ad_id) AS first_seen_at,
    seen_at AS last_seen_at, title, url, region, price, marka, model, {KEY}
FROM enriched_ads
QUALIFY row_number() OVER (PARTITION BY site, ad_id ORDER BY seen_at DESC, sighting_id DESC) = 1
"""

STREAM_DAILY_CATEGORY_COUNTS = f"""
WITH {SIGHTINGS},
timed AS (SELECT *, loaded_at > seen_at + INTERVAL 48 HOUR AS late FROM sightings)
SELECT seen_at::DATE AS seen_date, group0, count(*) FILTER (NOT late) AS n_sightings,
    count(DISTINCT (site, ad_id)) FILTER (NOT late) AS n_ads, count(*) FILTER (late) AS n_late
FROM timed GROUP BY ALL
"""

STREAM_LISTING_SPELLS = f"""
WITH {SIGHTINGS},
marked AS (
    SELECT *, seen_at > lag(seen_at) OVER (PARTITION BY site, ad_id ORDER BY seen_at)
        + INTERVAL 168 HOUR AS after_pause
    FROM sightings
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY site, ad_id ORDER BY seen_at) AS spell
    FROM marked
)
SELECT site, ad_id, min(seen_at) AS started_at, max(seen_at) AS ended_at, count(*) AS n_sightings
FROM numbered GROUP BY site, ad_id, spell
"""
