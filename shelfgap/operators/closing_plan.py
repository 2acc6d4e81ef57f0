"""Select the machines whose spare parts close the most gaps, using greedy maximum coverage.

Every pick changes the marginal gain of the other machines. To avoid scanning the gaps once per
pick, a single pass collects the key overlaps of the top candidates. That small table gives exact
greedy picks as long as the best shortlisted machine outranks every machine outside the shortlist.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.columns import CATEGORY_KEY, MACHINE_KEY
from shelfgap.operators.coverage import coverage_gaps
from shelfgap.operators.skew import salted_join
from shelfgap.sources.tables import create_small_table
from shelfgap.sources.workspace import materialise

# The shortlist must fit in a 64-bit mask. It is truncated until it can produce at most
# _MAX_OVERLAPS distinct masks, regardless of catalog size.
_MAX_SHORTLIST = 63
_MAX_OVERLAPS = 2**14

_SCHEMA = (
    "pick_no int, marka string, model string, keys_closed bigint, keys_left bigint"
)


class _MachineCandidate(NamedTuple):
    """A candidate machine, ordered by keys closed (descending), then by name."""

    minus_keys: int
    marka: str
    model: str


def build_gap_closing_plan(
    sightings: DataFrame, catalog: DataFrame, n_picks: int = 20
) -> DataFrame:
    """Select up to ``n_picks`` machines in order, each covering the most remaining missing keys."""
    gaps = materialise(
        coverage_gaps(sightings, catalog).select(*CATEGORY_KEY, *MACHINE_KEY),
        "open-keys",
    )
    keys_left = gaps.select(CATEGORY_KEY).distinct().count()
    candidates = gaps.filter("marka <> '' AND model <> ''")
    plan, selected = [], []
    while len(plan) < n_picks:
        if selected:
            closed_keys = (
                candidates.filter(_get_machine_position(selected) > 0)
                .select(CATEGORY_KEY)
                .distinct()
            )
            remaining = salted_join(
                candidates, closed_keys, CATEGORY_KEY, "left_anti", salt_by=MACHINE_KEY
            )
            candidates = materialise(remaining, "open-keys")
        selected = list(islice(_iter_greedy_picks(candidates), n_picks - len(plan)))
        if not selected:
            break
        for minus_keys, marka, model in selected:
            keys_left += minus_keys
            plan.append((len(plan) + 1, marka, model, -minus_keys, keys_left))
    return create_small_table(catalog.sparkSession, plan, _SCHEMA)


def _iter_greedy_picks(candidates: DataFrame) -> Iterator[_MachineCandidate]:
    """Yield the greedy picks that one shortlist determines: at least one if candidates remain."""
    ranking = candidates.groupBy(MACHINE_KEY).agg(F.expr("-count(*) AS minus_keys"))
    rows = (
        ranking.select(*_MachineCandidate._fields)
        .orderBy(*_MachineCandidate._fields)
        .take(_MAX_SHORTLIST + 1)
    )
    top_candidates = [_MachineCandidate(*row) for row in rows]
    if not top_candidates:
        return
    shortlist = top_candidates[:_MAX_SHORTLIST]
    while (
        min(2 ** len(shortlist), -sum(m.minus_keys for m in shortlist)) > _MAX_OVERLAPS
    ):
        shortlist.pop()
    excluded = top_candidates[len(shortlist) :]

    # Map each shortlist subset (a bit mask) to the number of keys closed by exactly those machines.
    overlaps = dict(
        candidates.withColumn("place", _get_machine_position(shortlist))
        .filter("place > 0")
        .groupBy(CATEGORY_KEY)
        .agg(F.expr("bit_or(shiftleft(1L, int(place) - 1)) AS mask"))
        .groupBy("mask")
        .count()
        .collect()
    )
    while overlaps:
        best, bit = min(
            (
                machine._replace(
                    minus_keys=-sum(n for m, n in overlaps.items() if m >> bit & 1)
                ),
                bit,
            )
            for bit, machine in enumerate(shortlist)
        )
        if excluded and excluded[0] < best:
            return
        yield best
        overlaps = {mask: n for mask, n in overlaps.items() if not mask >> bit & 1}


def _get_machine_position(machines: list[_MachineCandidate]) -> Column:
    """Return the 1-based position of a row's machine in ``machines``, or 0 if absent."""
    return F.array_position(
        F.lit([[m.marka, m.model] for m in machines]), F.array(MACHINE_KEY)
    )
