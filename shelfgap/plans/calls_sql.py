"""DuckDB reference SQL for the call log queries."""

from shelfgap.columns import RESPONSE_FIELDS
from shelfgap.plans.shared_sql import CALLS

_FLAGGED = f"""{CALLS},
flagged AS (
    SELECT *, coalesce(status IS NULL AND failure = 'timeout', false) AS timed_out,
        coalesce(status = 429 OR status >= 500, false) AS overloaded
    FROM calls
)"""

_STATISTICS = """
    coalesce(sum(n_titles), 0)::BIGINT AS total_sent,
    coalesce(sum(len(items)), 0)::BIGINT AS total_success,
    coalesce(sum(n_titles) FILTER (attempt >= 2 AND (timed_out OR overloaded)), 0)::BIGINT
        AS total_failed,
    count(*) FILTER (status = 429) AS rate_limit_hits,
    coalesce(sum(n_titles) FILTER (timed_out), 0)::BIGINT AS timeout_errors,
    coalesce(sum(CASE WHEN status = 200 THEN (items IS NULL)::INT
                      WHEN NOT (timed_out OR overloaded) THEN n_titles END), 0)::BIGINT
        AS other_errors,
    count(*) FILTER (overloaded OR timed_out AND attempt < 2) AS retry_count,
    coalesce(total_success / nullif(total_sent, 0) * 100, 0) AS success_rate"""

LOOKUP_STATS = (
    f"WITH {_FLAGGED} SELECT run_id, {_STATISTICS} FROM flagged GROUP BY run_id"
)

LOOKUP_SUCCESS_RATE = f"WITH {_FLAGGED} SELECT {_STATISTICS} FROM flagged"

LOOKUP_OUTCOMES = f"""
WITH {CALLS},
outcomes AS (
    SELECT run_id, batch_no, attempt, CASE
        WHEN status = 200 THEN if(items IS NULL, 'bad_body', 'ok')
        WHEN status = 401 THEN 'auth_error'
        WHEN status = 429 THEN 'rate_limited'
        WHEN status >= 500 THEN 'server_error'
        WHEN status IS NOT NULL THEN 'other_status'
        WHEN failure = 'timeout' THEN 'timeout'
        ELSE 'exception'
    END AS outcome, coalesce(len(items), 0)::INT AS n_returned
    FROM calls
)
SELECT *,
    CASE WHEN outcome = 'rate_limited' THEN if(attempt >= 2, 8, if(attempt = 1, 4, 2))
         WHEN outcome = 'server_error' OR outcome = 'timeout' AND attempt < 2 THEN 1
         ELSE 0 END AS wait_seconds,
    CASE WHEN outcome = 'ok' THEN 'accept'
         WHEN outcome = 'auth_error' THEN 'abort'
         WHEN outcome IN ('rate_limited', 'server_error', 'timeout')
             THEN if(attempt >= 2, 'give_up', 'retry')
         ELSE 'drop' END AS next_step
FROM outcomes
"""

PARSE_RESPONSES = f"""
WITH {CALLS}
SELECT run_id, batch_no, attempt, item_pos, entry.key AS field,
    last(entry.value ->> '$' ORDER BY entry.id) AS field_value
FROM returned, json_each(item) AS entry GROUP BY ALL
"""

REPLY_FIELD_PROFILE = f"""
SELECT field, count(*) AS n_items, count(nullif(field_value, '')) AS n_filled,
    min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
    field IN {["title", *RESPONSE_FIELDS]} AS declared
FROM ({PARSE_RESPONSES})
JOIN (SELECT DISTINCT * FROM lookup_calls) USING (run_id, batch_no, attempt)
GROUP BY field
"""

LOOKUP_RATE_AUDIT = """
WITH calls AS (SELECT DISTINCT run_id, batch_no, attempt, sent_at, status FROM lookup_calls)
SELECT this.*, count(*) AS calls_in_second,
    count(*) FILTER (other.run_id = this.run_id) AS own_calls
FROM calls AS this
JOIN calls AS other
    ON other.sent_at > this.sent_at - INTERVAL 1 SECOND AND other.sent_at <= this.sent_at
GROUP BY ALL HAVING count(*) > 5
"""
