"""DuckDB reference SQL for the title label queries."""

from shelfgap.columns import LABEL_COLUMNS
from shelfgap.plans.shared_sql import (
    CALLS,
    KEY,
    KEY_TEXT,
    LATEST_LABELS,
    SIGHTINGS,
    item_fields,
)

_LABELS = ", ".join(LABEL_COLUMNS)

LABEL_CACHE_UPSERT = f"""
WITH {CALLS}, {LATEST_LABELS},
answers AS (
    SELECT title, answered_at, 'cache' AS origin, {_LABELS} FROM latest_labels
    UNION ALL BY NAME
    SELECT echo AS title, sent_at AS answered_at, 'reply' AS origin, {item_fields(*LABEL_COLUMNS)},
        run_id, batch_no, attempt, item_pos
    FROM returned WHERE echo IS NOT NULL
)
SELECT title, answered_at, origin, {_LABELS} FROM answers
QUALIFY row_number() OVER (
    PARTITION BY title
    ORDER BY answered_at DESC, origin = 'reply' DESC,
        run_id DESC, batch_no DESC, attempt DESC, item_pos DESC
) = 1
"""

TITLES_TO_LOOK_UP = f"""
WITH {LATEST_LABELS}
SELECT title, if(answered_at IS NULL, 'new', 'stale') AS need, answered_at AS last_answered_at,
    count(*) AS n_listings, count(DISTINCT run_id) AS n_runs
FROM raw_ads LEFT JOIN latest_labels USING (title)
WHERE answered_at IS NULL OR answered_at < TIMESTAMP '2025-02-01'
GROUP BY ALL
"""

ENRICH_WITH_CACHE = f"""
WITH {LATEST_LABELS}
SELECT row_id, title, if(answered_at >= TIMESTAMP '2025-02-01', 'cache', 'reply') AS origin,
    {_LABELS}
FROM raw_ads LEFT JOIN latest_labels USING (title)
"""

ENRICH_FROM_CACHE_AS_OF = f"""
SELECT row_id, label_id, answered_at, {_LABELS}
FROM raw_ads LEFT JOIN title_labels ON raw_ads.title = title_labels.title AND answered_at <= seen_at
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY answered_at DESC, label_id DESC) = 1
"""

LABEL_DRIFT = f"""
WITH answers AS (SELECT * REPLACE ({KEY_TEXT}) FROM title_labels),
steps AS (
    SELECT title, answered_at, [{KEY}] AS later,
        lag([{KEY}]) OVER (PARTITION BY title ORDER BY answered_at, label_id) AS earlier
    FROM answers
)
SELECT earlier[1] AS old_group0, earlier[2] AS old_group1, earlier[3] AS old_group2,
    later[1] AS new_group0, later[2] AS new_group1, later[3] AS new_group2,
    count(*) AS n_moves, count(DISTINCT title) AS n_titles,
    min(answered_at) AS first_moved_at, max(answered_at) AS last_moved_at
FROM steps WHERE earlier <> later GROUP BY ALL
"""

LABEL_CONFLICTS = f"""
WITH {SIGHTINGS},
votes AS (
    SELECT title, {KEY}, count(*) AS n FROM sightings
    WHERE title <> '' AND [{KEY}] <> ['', '', ''] GROUP BY ALL
)
SELECT title, count(*) OVER same_title AS n_keys, (sum(n) OVER same_title)::BIGINT AS n_sightings,
    {KEY}, n / sum(n) OVER same_title AS majority_share
FROM votes WINDOW same_title AS (PARTITION BY title)
QUALIFY n_keys > 1 AND row_number() OVER (PARTITION BY title ORDER BY n DESC, {KEY}) = 1
"""
