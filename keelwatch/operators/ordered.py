"""Window functions for skewed groups that are too large for one task.

A standard window sorts a whole group in one task, and a single logger or vessel can account for a
third of a table. Here each group is split into *slices*, contiguous ranges of its sort order. The
window runs within each slice, and only the boundary rows are brought together to propagate values
across slices. The results are identical to those of a standard window.

No operator uses a self-join, so each reads its input once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_MICROS_PER_SLICE = 15 * 60 * 1_000_000


@dataclass(frozen=True)
class Ordering:
    """A window's partition keys and sort order, and how to split each group into slices.

    Attributes:
        keys: The partition columns. If empty, the whole DataFrame is one group.
        by: The sort order within a group, which should have no ties.
        slice: An expression that is constant over one contiguous range of the sort order. If
            omitted, slices come from range partitioning, which handles any value distribution at
            the cost of a sampling pass and a shuffle.
        whole: Disables slicing when every group is known to fit in one task. Consecutive
            operations on the same groups then share one shuffle.
    """

    keys: Sequence[str]
    by: Sequence[str | Column]
    slice: Column | None = None
    whole: bool = False


@dataclass(frozen=True)
class Aggregator:
    """An aggregate that can be computed per slice, with a function to merge two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: F.coalesce(left + right, left, right))
MAX = Aggregator(F.max, F.greatest)
MIN = Aggregator(F.min, F.least)


def time_slice(timestamp_col: str) -> Column:
    """Return 15-minute slice ids, for ordering by a timestamp that rarely repeats in a group.

    A year of one logger's data yields 35,000 slices and at most twice as many boundary rows.
    """
    return F.floor(F.unix_micros(timestamp_col) / _MICROS_PER_SLICE)


def number_slice(number_col: str, width: int = 2**14) -> Column:
    """Return fixed-width slice ids, for ordering by a dense number that rarely repeats in a group."""
    return F.floor(F.col(number_col) / width)


def add_previous_row(
    df: DataFrame,
    ordering: Ordering,
    columns: Sequence[str],
    *,
    following: bool = False,
    first_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row, null for a group's first row.

    With `following`, also add a `following` struct with the same columns from the next row. With
    `first_by`, rows may tie within a slice and are deduplicated, keeping the first in that order.
    """
    df = _assign_slices(df, ordering)
    if first_by:
        sort_key = F.struct(*ordering.by)
        previous_key = F.lag(sort_key).over(
            _within_slice_window(ordering).orderBy(*ordering.by, *first_by)
        )
        df = (
            df.withColumn("_ties", previous_key.eqNullSafe(sort_key))
            .where("NOT _ties")
            .drop("_ties")
        )
    row_struct = F.struct(*columns)
    offset_fns = (
        {"previous": F.lag, "following": F.lead} if following else {"previous": F.lag}
    )
    slice_window = _within_slice_window(ordering)
    cross_window = _cross_slice_window(ordering)
    within_slice_cols = {
        name: fn(row_struct).over(slice_window) for name, fn in offset_fns.items()
    }
    if ordering.whole:
        return df.withColumns(within_slice_cols)
    cross_slice_cols = {
        name: F.coalesce(name, fn(row_struct).over(cross_window))
        for name, fn in offset_fns.items()
    }
    return (
        df.withColumns(
            {**within_slice_cols, "_at_end": _is_slice_boundary(slice_window)}
        )
        .withColumns(cross_slice_cols)
        .drop("_slice", "_at_end")
    )


def add_previous_row_skewed(
    df: DataFrame, ordering: Ordering, columns: Sequence[str], is_skewed: Column | None
) -> DataFrame:
    """Like `add_previous_row`, for when the groups too large for one task (if any) are known.

    Slicing a small group would put nearly all of its rows on a slice boundary. Here only the skewed
    groups are sliced, and only their boundary rows are shuffled a second time.
    """
    lagged = F.lag(F.struct(*columns))
    group_window = Window.partitionBy(*ordering.keys).orderBy(*ordering.by)
    if is_skewed is None:
        return df.withColumn("previous", lagged.over(group_window))
    slice_window = _within_slice_window(ordering)
    flagged_df = df.withColumn("_slice", F.when(is_skewed, ordering.slice)).withColumns(
        {
            "previous": lagged.over(slice_window),
            "_end_of": F.when(_is_slice_boundary(slice_window), F.col("_slice")),
        }
    )
    cross_slice_previous = F.coalesce("previous", lagged.over(group_window))
    boundary_df = flagged_df.where("_end_of IS NOT NULL").withColumn(
        "previous", cross_slice_previous
    )
    return (
        flagged_df.where("_end_of IS NULL")
        .unionByName(boundary_df)
        .drop("_slice", "_end_of")
    )


def add_running_aggregates(
    df: DataFrame,
    ordering: Ordering,
    aggregates: Mapping[str, tuple[Aggregator, Column]],
    *,
    keep: Column | None = None,
) -> DataFrame:
    """Add running aggregates over each row and all preceding rows in its group.

    `aggregates` maps each output column to its aggregator and input. Null inputs are ignored. Rows
    that fail `keep` contribute to the aggregates but are filtered out as early as possible.
    """
    slice_window = _within_slice_window(ordering)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if ordering.whole:
        running_cols = {
            name: agg.aggregate(value).over(running_window)
            for name, (agg, value) in aggregates.items()
        }
        return df.withColumns(running_cols).where(F.lit(True) if keep is None else keep)
    prior_slices_window = _cross_slice_window(ordering).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_slice_window = Window.partitionBy(*ordering.keys, "_slice")
    is_slice_end = F.col("_at_end")
    is_kept = F.col("_kept")

    partial_cols = {}
    prefix_cols = {}
    result_cols = {}
    for name, (agg, value) in aggregates.items():
        partial_name = f"_own_{name}"
        prefix_name = f"_before_{name}"
        partial_cols[partial_name] = agg.aggregate(value).over(running_window)
        prefix_cols[prefix_name] = F.when(
            is_slice_end, agg.aggregate(F.col(partial_name)).over(prior_slices_window)
        )
        result_cols[name] = agg.combine(
            F.max(prefix_name).over(full_slice_window), F.col(partial_name)
        )
    flag_cols = {
        "_at_end": F.lead(F.lit(0)).over(slice_window).isNull(),
        "_slice_needed": F.max(is_kept).over(running_window),
    }
    return (
        _assign_slices(df, ordering)
        .withColumn("_kept", F.lit(True) if keep is None else keep)
        .withColumns({**partial_cols, **flag_cols})
        .where(is_kept | is_slice_end)
        .withColumns(prefix_cols)
        .where("_slice_needed")
        .withColumns(result_cols)
        .where(is_kept)
        .drop("_slice", "_kept", *flag_cols, *partial_cols, *prefix_cols)
    )


def add_row_number(df: DataFrame, ordering: Ordering, output_col: str) -> DataFrame:
    """Number the rows of each group from 1, without gaps, in a BIGINT column."""
    return add_running_aggregates(df, ordering, {output_col: (SUM, F.lit(1))})


def _assign_slices(df: DataFrame, ordering: Ordering) -> DataFrame:
    if ordering.whole:
        return df
    if ordering.slice is not None:
        return df.withColumn("_slice", ordering.slice)
    # Range partition bounds are computed once, so a retried task assigns each row the same slice.
    partitioned_df = df.repartitionByRange(*ordering.keys, *ordering.by)
    return partitioned_df.withColumn("_slice", F.spark_partition_id())


def _within_slice_window(ordering: Ordering) -> WindowSpec:
    slice_cols = [] if ordering.whole else ["_slice"]
    return Window.partitionBy(*ordering.keys, *slice_cols).orderBy(*ordering.by)


def _is_slice_boundary(slice_window: WindowSpec) -> Column:
    return (
        F.lag(F.lit(0)).over(slice_window).isNull()
        | F.lead(F.lit(0)).over(slice_window).isNull()
    )


def _cross_slice_window(ordering: Ordering) -> WindowSpec:
    """Return a window over a group's slice boundary rows. Other rows stay partitioned by slice."""
    interior_slice = F.when(~F.col("_at_end"), F.col("_slice"))
    return Window.partitionBy(*ordering.keys, "_at_end", interior_slice).orderBy(
        *ordering.by
    )
