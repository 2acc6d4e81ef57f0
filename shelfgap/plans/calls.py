"""Queries on the classification service's call log."""

from pyspark.sql import DataFrame, SparkSession

from shelfgap.columns import CALL_KEY
from shelfgap.operators import call_log
from shelfgap.sources.tables import read_table


def lookup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sent, successful and failed title counts, errors, retries and success rate per run."""
    return call_log.compute_lookup_stats(read_table(spark, data_dir, "lookup_calls"))


def lookup_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``lookup_stats`` metrics aggregated across all runs."""
    return call_log.compute_lookup_stats(
        read_table(spark, data_dir, "lookup_calls"), by=()
    )


def lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's outcome, with the backoff and next step required by the retry policy."""
    outcomes = call_log.classify_call_outcomes(
        read_table(spark, data_dir, "lookup_calls")
    )
    return outcomes.select(
        *CALL_KEY, "outcome", "n_returned", "wait_seconds", "next_step"
    )


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the service responses into one row per item and field."""
    return call_log.explode_response_fields(
        read_table(spark, data_dir, "lookup_calls")
    ).drop("sent_at")


def reply_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how often each response field is populated and when it was first and last seen."""
    return call_log.profile_response_fields(read_table(spark, data_dir, "lookup_calls"))


def lookup_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls where the combined traffic of concurrent runs exceeded the service's rate limit."""
    return call_log.find_rate_limit_violations(
        read_table(spark, data_dir, "lookup_calls")
    )
