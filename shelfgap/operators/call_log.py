"""Reports on the classification service's call log.

The log may contain exact duplicate rows; every report counts each call once. When only counts
are needed, response bodies are parsed map-side and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.columns import CALL_KEY, RESPONSE_FIELDS
from shelfgap.functions.messages import MINIMAL_FIELDS, parse_response_items
from shelfgap.functions.numbers import percentage
from shelfgap.operators.skew import salted_join
from shelfgap.service.policy import (
    FIRST_SERVER_ERROR,
    MAX_REQUESTS_PER_SECOND,
    NAMED_STATUSES,
    NEXT_STEPS,
    CallPolicy,
)

# Per-call increment for each metric. Every attempt counts as sent, so a failed attempt followed by
# a fully successful retry gives a success rate of 50%.
_COUNTERS = {
    "total_sent": "n_titles",
    "total_success": "n_returned",
    "total_failed": "if(next_step = 'give_up', n_titles, 0)",
    "rate_limit_hits": "int(outcome = 'rate_limited')",
    "timeout_errors": "if(outcome = 'timeout', n_titles, 0)",
    "other_errors": (
        "CASE WHEN outcome = 'bad_body' THEN 1 "
        "WHEN next_step IN ('abort', 'drop') THEN n_titles END"
    ),
    "retry_count": "int(next_step = 'retry' OR outcome IN ('rate_limited', 'server_error'))",
}


def find_aborted_runs(calls: DataFrame) -> DataFrame:
    """Return the runs whose API key was rejected, with the time of the first rejection."""
    return (
        calls.filter("status = 401")
        .groupBy("run_id")
        .agg(F.min("sent_at").alias("refused_at"))
    )


def classify_call_outcomes(
    calls: DataFrame, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Add ``outcome``, ``n_returned``, ``wait_seconds`` and ``next_step``, and drop ``body``."""
    status_cases = " ".join(
        f"WHEN status = {code} THEN '{name}'" for code, name in NAMED_STATUSES.items()
    )
    n_items = F.when(
        F.col("status") == 200,
        F.array_size(parse_response_items("body", MINIMAL_FIELDS)),
    )
    outcomes = (
        calls.withColumn("n_items", n_items)
        .drop("body")
        .distinct()
        .selectExpr(
            "* EXCEPT (n_items)",
            f"""CASE WHEN status IS NULL THEN if(failure = 'timeout', 'timeout', 'exception')
                     WHEN status = 200 AND n_items IS NULL THEN 'bad_body'
                     WHEN status >= {FIRST_SERVER_ERROR} THEN 'server_error'
                     {status_cases}
                     ELSE 'other_status' END AS outcome""",
            "coalesce(n_items, 0) AS n_returned",
        )
    )
    return outcomes.withColumn("rule", _lookup_policy_decision(policy)).select(
        *outcomes.columns, "rule.*"
    )


def _lookup_policy_decision(policy: CallPolicy) -> Column:
    """Look up the policy decision for a row's outcome and attempt in a literal map."""
    by_outcome = []
    for outcome in NEXT_STEPS:
        by_attempt = ", ".join(
            f"struct({policy.wait_seconds(outcome, attempt)} AS wait_seconds,"
            f" '{policy.next_step(outcome, attempt)}' AS next_step)"
            for attempt in range(policy.max_attempts)
        )
        by_outcome.append(f"'{outcome}', array({by_attempt})")
    attempt = f"int(greatest(0, least(attempt, {policy.max_attempts - 1})))"
    return F.expr(f"map({', '.join(by_outcome)})[outcome][{attempt}]")


def compute_lookup_stats(
    calls: DataFrame, by: Sequence[str] = ("run_id",), policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Aggregate title counts, errors, retries and success rate; use ``by=()`` for grand totals."""
    sums = [
        F.expr(f"coalesce(sum({increment}), 0) AS {name}")
        for name, increment in _COUNTERS.items()
    ]
    stats = classify_call_outcomes(calls, policy).groupBy(*by).agg(*sums)
    return stats.withColumn("success_rate", percentage("total_success", "total_sent"))


def explode_response_items(
    calls: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Explode valid responses to one row per ``item``, with ``item_pos``. Duplicates are kept."""
    items = F.posexplode(parse_response_items("body", fields)).alias("item_pos", "item")
    return calls.filter("status = 200").select(*CALL_KEY, "sent_at", items)


def explode_response_fields(calls: DataFrame) -> DataFrame:
    """Explode each returned item to one row per field, including undeclared fields."""
    distinct_calls = calls.select(*CALL_KEY, "sent_at", "status", "body").distinct()
    return explode_response_items(distinct_calls).selectExpr(
        *CALL_KEY, "sent_at", "item_pos", "explode(item) AS (field, field_value)"
    )


def profile_response_fields(calls: DataFrame) -> DataFrame:
    """Profile each response field: item count, non-empty count, and first and last occurrence.

    The response schema can drift without notice. A field that is not ``declared`` is new, and a
    declared one with an old ``last_sent_at`` has been dropped or renamed.
    """
    profile = (
        explode_response_fields(calls)
        .groupBy("field")
        .agg(
            F.expr("count(*) AS n_items"),
            F.expr("count_if(field_value <> '') AS n_filled"),
            F.expr("min(sent_at) AS first_sent_at"),
            F.expr("max(sent_at) AS last_sent_at"),
        )
    )
    return profile.withColumn(
        "declared", F.col("field").isin(["title", *RESPONSE_FIELDS])
    )


def count_calls_per_second(calls: DataFrame) -> DataFrame:
    """Count the calls in each call's trailing one-second window, overall and within its run."""
    result = distinct_calls = calls.select(*CALL_KEY, "sent_at", "status").distinct()
    for name, group_keys in (("calls_in_second", []), ("own_calls", ["run_id"])):
        counts = _count_trailing_calls(distinct_calls, group_keys).withColumnRenamed(
            "count", name
        )
        join_keys = [*group_keys, "sent_at"]
        result = salted_join(
            result, counts, join_keys, salt_by=CALL_KEY, sampled_from=calls
        )
    return result.select(*distinct_calls.columns, "calls_in_second", "own_calls")


def find_rate_limit_violations(
    calls: DataFrame, limit: int = MAX_REQUESTS_PER_SECOND
) -> DataFrame:
    """Return the calls at which the rate across all runs exceeded ``limit`` requests per second."""
    return count_calls_per_second(calls).filter(F.col("calls_in_second") > limit)


def build_throttling_report(calls: DataFrame, policy: CallPolicy) -> DataFrame:
    """Report the ``sender``, outcome and rate limit compliance of each call in a throttled job.

    ``calls_in_second`` is computed from the logged timestamps across all senders.
    """
    rates = count_calls_per_second(calls).select(
        *CALL_KEY, "sent_at", "calls_in_second"
    )
    return (
        classify_call_outcomes(calls, policy)
        .join(rates, [*CALL_KEY, "sent_at"])
        .select(
            *CALL_KEY, "sender", "n_titles", "outcome", "n_returned", "calls_in_second"
        )
        .withColumn("rate_limit", F.lit(policy.requests_per_second).cast("int"))
        .withColumn("within_rate", F.expr("calls_in_second <= rate_limit"))
    )


def _count_trailing_calls(calls: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return the ``count`` of calls in the one-second window ending at each call timestamp.

    A call enters the window when it is sent and leaves one second later. The count at the start of
    a clock second therefore equals the number of calls leaving during it, so each second is an
    independent partition. A partition has at most a million timestamps, regardless of call volume.
    """
    events = calls.selectExpr(
        *group_keys,
        "stack(2, sent_at, 1, 0, sent_at + INTERVAL 1 SECOND, 0, 1) AS (sent_at, enters, leaves)",
    )
    event_counts = events.groupBy(*group_keys, "sent_at").agg(
        F.sum("enters").alias("enters"), F.sum("leaves").alias("leaves")
    )
    clock_second = [
        F.expr(f"{part}(sent_at)") for part in ("date", "hour", "minute", "second")
    ]
    window = Window.partitionBy(*group_keys, *clock_second)
    initial_count = F.sum("leaves").over(window)
    running_delta = F.expr("sum(enters - leaves)").over(window.orderBy("sent_at"))
    counts = event_counts.withColumn("count", initial_count + running_delta)
    return counts.filter("enters > 0").select(*group_keys, "sent_at", "count")
