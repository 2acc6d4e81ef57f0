"""Data skew detection and skew-tolerant joins.

One run, title, ad or category can account for a third of a table. Aggregations tolerate this
because Spark partially aggregates before the shuffle. Joins and windows do not, and adaptive query
execution cannot split a join whose other side comes directly from an aggregation. Skewed groups
are therefore detected in a bounded sample, and only those groups are split. The sample affects
load balancing but never the result.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfgap.columns import quoted

SLICE_ROWS_SETTING = "spark.shelfgap.sliceRows"
BROADCAST_BYTES_SETTING = "spark.shelfgap.broadcastBytes"

# A table with at most this many slices is not worth splitting.
_MIN_SLICES = 4
# Larger tables get larger slices, which keeps the sample and the boundary array small.
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 16

# Slice boundaries are serialised as JSON, which truncates timestamps to milliseconds by default.
_EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

Expansion = Callable[[DataFrame], DataFrame]


def slice_rows(spark: SparkSession) -> int:
    """Return the target number of rows per slice of a skewed group."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, "25000"))


@dataclass(frozen=True)
class SkewedGroups:
    """The groups in a table that span multiple slices, identified by the hash of their key.

    ``cuts`` is a constant sorted array of ``sort_key`` boundaries that divide the table into slices
    of roughly equal size. ``slices`` maps each skewed group's hash to its boundary count, largest
    first.
    """

    cuts: Column
    slices: dict[int, int]
    n_cuts: int

    def contain(self, group: Sequence[str]) -> Column:
        """Return a predicate that is true for rows in a skewed group."""
        hashes = ", ".join(f"{group_hash}L" for group_hash in self.slices)
        return F.expr(f"{_group_hash_sql(group)} IN ({hashes})")

    def slices_of(self, group: Sequence[str]) -> Column:
        """Return the number of slices in a row's group, or 1 if the group is not skewed."""
        entries = ", ".join(
            f"{group_hash}L, {n}" for group_hash, n in self.slices.items()
        )
        return F.when(
            self.contain(group), F.expr(f"map({entries})[{_group_hash_sql(group)}]")
        ).otherwise(1)


def sort_key(group: Sequence[str], order: Sequence[str]) -> Column:
    """Build a struct that sorts rows by group hash, then by the ``order`` columns."""
    return F.struct(
        F.expr(_group_hash_sql(group)).alias("group_hash"), *map(quoted, order)
    )


def _group_hash_sql(group: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, group))})"


def _count_rows(rows: DataFrame) -> int:
    """Count rows without the ``count()`` shuffle, which costs as much as scanning a small table."""
    observation = Observation()
    observed = rows.selectExpr("1").observe(observation, F.expr("count(*) AS n"))
    observed.write.save(format="noop", mode="append")
    return observation.get["n"]


def find_skewed_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str] = (),
    expanded_by: Expansion | None = None,
    fan_out: int = 1,
) -> SkewedGroups | None:
    """Sample ``rows`` to find groups too large for one task; return ``None`` if there are none.

    This counts the rows and, for a large input, scans the given columns once, so pass a stored
    table or a cheap projection of one. If the groups only exist after an expensive transformation,
    such as tokenising titles, pass it as ``expanded_by`` to apply it to the sample only. If each
    row of a skewed group produces about ``fan_out`` rows, slices are smaller by that factor.
    """
    n_rows = _count_rows(rows)
    n_slices = min(
        n_rows * fan_out // slice_rows(rows.sparkSession), n_rows, _MAX_SLICES
    )
    if n_slices <= _MIN_SLICES:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, n_rows // n_slices)
    sample = rows.sample(n_slices * samples_per_slice / n_rows, seed=1)
    if expanded_by:
        # Downsample uniformly to the size limit so the sample stays representative of the table.
        sample = expanded_by(sample)
        max_samples = _MAX_SLICES * samples_per_slice
        sample = sample.sample(
            max_samples / max(_count_rows(sample), max_samples), seed=2
        )
    boundaries = (
        sample.select(sort_key(group, order).alias("position"))
        .selectExpr("sort_array(collect_list(position)) AS sample")
        .selectExpr(f"filter(sample, (cut, i) -> i % {samples_per_slice} = 0) AS cuts")
    )
    boundaries_json = boundaries.select(F.to_json("cuts", _EXACT_TIMES)).first()[0]
    boundary_counts = Counter(
        boundary["group_hash"] for boundary in json.loads(boundaries_json)
    )
    slice_counts = {
        group_hash: n for group_hash, n in boundary_counts.most_common() if n > 1
    }
    if not slice_counts:
        return None
    boundaries_col = F.from_json(
        F.lit(boundaries_json), boundaries.schema["cuts"].dataType, _EXACT_TIMES
    )
    return SkewedGroups(boundaries_col, slice_counts, boundary_counts.total())


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
    sampled_from: DataFrame | None = None,
    expanded_by: Expansion | None = None,
    fan_out: int = 1,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with fewer rows per key, salting any skewed join keys.

    The salt is a hash of ``salt_by``, so it is deterministic across task retries. Lookup rows for a
    skewed key are replicated for each salt value. ``sampled_from`` is an optional table with the
    same skewed keys that is cheaper to scan than ``rows``; see :func:`find_skewed_groups`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copied lookup rows more than once"
        )
    source = rows if sampled_from is None else sampled_from
    skewed_groups = find_skewed_groups(
        source, on, expanded_by=expanded_by, fan_out=fan_out
    )
    if skewed_groups is None:
        return rows.join(lookup, list(on), how)
    n_salts = skewed_groups.slices_of(on)
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.hash(*map(quoted, salt_by)), n_salts)
    )
    # Cast the join keys, because equal values only hash the same if their types match.
    cast_lookup = lookup.withColumns(
        {n: F.col(quoted(n)).cast(rows.schema[n].dataType) for n in on}
    )
    salted_lookup = cast_lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def small_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
    sampled_from: DataFrame | None = None,
) -> DataFrame:
    """Broadcast-join a ``lookup`` that is expected to be small, to avoid shuffling ``rows``.

    The lookup's size is first measured as uncompressed JSON. If it exceeds the broadcast threshold,
    this falls back to :func:`salted_join`.
    """
    (size_bytes,) = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    if size_bytes <= int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(32 * 2**20))
    ):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(
        rows, lookup, on, how, salt_by=salt_by, sampled_from=sampled_from
    )
