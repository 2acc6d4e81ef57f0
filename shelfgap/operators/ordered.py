"""Skew-tolerant window functions.

A standard window sorts each group in one task. Here a skewed group is range-partitioned into
slices, the window runs on each slice, and one summary row per slice propagates values across slice
boundaries. Groups that are not skewed have a single slice and incur no extra cost.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfgap.columns import quoted
from shelfgap.operators.skew import find_skewed_groups, sort_key


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    ``over`` applies it to a window of either rows or slice summaries. ``summary`` aggregates a
    slice from each row's value and sort position. ``combine`` merges the within-slice result with
    the cross-slice result, which is null for a group that is not skewed.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_preceding(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` over the preceding rows in the group, giving 0 for the first row."""
    return SlicedWindowFunction(
        value,
        over=lambda value, window: F.zeroifnull(
            F.sum(value).over(_preceding_frame(window))
        ),
        summary=lambda value, position: F.sum(value),
        combine=lambda within_slice, cross_slice: within_slice
        + F.zeroifnull(cross_slice),
    )


def count_preceding() -> SlicedWindowFunction:
    """Count the preceding rows in the group, giving a zero-based row number."""
    return sum_preceding(F.lit(1))


def group_sum(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` over the whole group."""
    return SlicedWindowFunction(
        value,
        over=lambda value, window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        summary=lambda value, position: F.sum(value),
        combine=lambda within_slice, cross_slice: F.coalesce(cross_slice, within_slice),
    )


def last_preceding(value: Column) -> SlicedWindowFunction:
    """Get the last non-null ``value`` among the preceding rows in the group."""
    return SlicedWindowFunction(
        value,
        over=lambda value, window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda value, position: F.max_by(
            value, F.when(value.isNotNull(), position)
        ),
        combine=F.coalesce,
    )


def next_value(value: Column) -> SlicedWindowFunction:
    """Get ``value`` from the group's next row, or null for its last. ``value`` must be non-null."""
    return SlicedWindowFunction(
        value,
        over=lambda value, window: F.lead(value).over(window),
        summary=F.min_by,
        combine=F.coalesce,
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class OrderedGroups:
    """A skew-tolerant window partitioned by ``group`` and sorted ascending by ``order``.

    The group columns must be non-null, and ``order`` must be unique within each group.
    ``sampled_from`` is scanned eagerly to choose slice boundaries. It only needs a similar
    distribution to the input of :meth:`with_columns`, e.g. the same table before deduplication.
    """

    def __init__(
        self, group: Sequence[str], order: Sequence[str], sampled_from: DataFrame
    ):
        self._group = list(group)
        self._order = [quoted(name) for name in order]
        self._position = sort_key(group, order)
        self._hot = find_skewed_groups(sampled_from, group, order)

    def with_columns(
        self, df: DataFrame, **functions: SlicedWindowFunction
    ) -> DataFrame:
        """Add one window function column to ``df`` per keyword argument."""
        if self._hot is None:
            window = Window.partitionBy(*self._group).orderBy(*self._order)
            return df.withColumns(
                {n: f.over(f.value, window) for n, f in functions.items()}
            )
        slice_key = [*self._group, "_slice"]
        window = Window.partitionBy(*slice_key).orderBy(*self._order)
        sliced = df.withColumn("_slice", self._slice_number())
        within_slice = sliced.withColumns(
            {n: f.over(f.value, window) for n, f in functions.items()}
        )
        # Safe to broadcast: one row per slice of a skewed group, and the slice count is capped.
        cross_slice = F.broadcast(self._across_slices(sliced, functions))
        return within_slice.join(cross_slice, slice_key, "left").select(
            *map(quoted, df.columns),
            *[
                f.combine(F.col(n), F.col(f"_across_{n}")).alias(n)
                for n, f in functions.items()
            ],
        )

    def _slice_number(self) -> Column:
        """Count the boundaries at or before a row by binary search; 0 outside skewed groups."""
        steps = [1 << bit for bit in reversed(range(self._hot.n_cuts.bit_length()))]

        def advance(offset: Column, step: Column) -> Column:
            reaches_boundary = (
                F.get(self._hot.cuts, offset + step - 1) <= self._position
            )
            return F.when(reaches_boundary, offset + step).otherwise(offset)

        slice_index = F.aggregate(F.lit(steps), F.lit(0), advance)
        return F.when(self._hot.contain(self._group), slice_index).otherwise(0)

    def _across_slices(
        self, sliced: DataFrame, functions: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        position = F.struct(*self._order)
        summaries = (
            sliced.filter(self._hot.contain(self._group))
            .groupBy(*self._group, "_slice")
            .agg(*[f.summary(f.value, position).alias(n) for n, f in functions.items()])
        )
        window = Window.partitionBy(*self._group).orderBy("_slice")
        return summaries.select(
            *self._group,
            "_slice",
            *[
                f.over(F.col(n), window).alias(f"_across_{n}")
                for n, f in functions.items()
            ],
        )
