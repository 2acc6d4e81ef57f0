"""Stage 3: compare enriched listings with a catalog and export the coverage gaps."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfgap.columns import CATEGORY_KEY
from shelfgap.operators.coverage import (
    COVERAGE_COUNTS,
    expand_gap_details,
    compute_key_coverage,
    priority_order,
    with_coverage_percentage,
)
from shelfgap.sources.csv_files import resolve_table_or_csv
from shelfgap.sources.exports import write_csv
from shelfgap.sources.tables import create_small_table
from shelfgap.sources.workspace import materialise


@dataclass(frozen=True)
class AnalysisResult:
    """Coverage gaps, including each key's ``frequency``, and the single-row coverage report."""

    gaps: DataFrame
    report: DataFrame


def run_analysis(
    spark: SparkSession,
    listings: DataFrame | str,
    catalog: DataFrame | str,
    out_dir: str,
    keys: Sequence[str] = CATEGORY_KEY,
) -> AnalysisResult:
    """Write the gaps to ``<out_dir>/gaps`` as CSV, highest priority first.

    Each input can be a DataFrame or the path to a CSV with a header. A single scan of the listings
    produces both the gaps and the report.
    """
    catalog = resolve_table_or_csv(spark, catalog)
    coverage = compute_key_coverage(
        resolve_table_or_csv(spark, listings), catalog, keys
    )
    observation = Observation()
    coverage = materialise(
        coverage.observe(observation, *map(F.expr, COVERAGE_COUNTS)), "coverage"
    )
    counts = create_small_table(
        spark,
        [observation.get.values()],
        ", ".join(f"{n} bigint" for n in observation.get),
    )
    gaps = expand_gap_details(
        coverage.filter("NOT covered").drop("covered"), catalog, keys
    )
    write_csv(gaps.orderBy(priority_order(gaps)).drop("frequency"), f"{out_dir}/gaps")
    return AnalysisResult(gaps, with_coverage_percentage(counts))
