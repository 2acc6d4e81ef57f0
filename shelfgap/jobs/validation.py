"""Validate sightings and quarantine the invalid ones."""

from pyspark.sql import DataFrame

from shelfgap.operators.validation import split_sightings
from shelfgap.sources.exports import write_table


def run_validation(sightings: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write each sighting once, to ``<out_dir>/valid`` or ``<out_dir>/quarantine``; return both.

    Quarantined sightings keep all their columns and list their violations in ``broken_rules``.
    """
    valid, invalid = split_sightings(sightings)
    return write_table(valid, f"{out_dir}/valid"), write_table(
        invalid, f"{out_dir}/quarantine"
    )
