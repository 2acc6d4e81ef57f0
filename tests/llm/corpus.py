"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from shelfgap.sources.tables import create_small_table

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "kept",
    "node",
    "doc_key",
    "matches",
    "leaks",
    "n_removed",
    "a.b",
]

_SYLLABLES = "ka lo mi ne su ta ri po ve du sha gre".split()


def words(rng: Random, n: int, syllables: list[str] = _SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]


def random_text(rng: Random, n: int, syllables: list[str] = _SYLLABLES) -> str:
    return " ".join(words(rng, n, syllables))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``(doc_id, text)`` rows plus ``CONFLICTING_COLUMNS``."""
    df = create_small_table(spark, rows, "doc_id long, text string").coalesce(3)
    return df.selectExpr("*", *[f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS])


def component_min_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component; ``edges`` are row index pairs."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
