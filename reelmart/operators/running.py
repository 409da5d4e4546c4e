"""Skew-resistant running aggregates and lag/lead for groups of any size.

A window function sorts each group in a single task, which fails when one account or inventory item
dominates the table. This module detects hot groups by sampling and range-partitions them by sort
key. Each range evaluates its own window and passes a one-row summary to the group's other ranges.
The data is still shuffled only once, and a regular window is used if there are no hot groups.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from reelmart.operators.joins import join_null_safe
from reelmart.operators.skew import shuffle_partitions

RANGES_PER_PARTITION = 4
MAX_RANGES = 16_384
MIN_RANGE_ROWS = 2_000
SAMPLES_PER_RANGE = 16

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RunningFunction:
    """A window function and the operations needed to merge its results across ranges."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]

    def own(self, window: WindowSpec) -> Column:
        return self.over(self.value, window)


def sum_before(value: Column) -> RunningFunction:
    """Sum `value` over the preceding rows in the group, returning 0 if there are none."""
    return RunningFunction(
        value,
        over=lambda column, window: F.sum(column).over(_preceding_rows(window)),
        summarize=lambda column, _: F.sum(column),
        combine=lambda local_sum, carryover: coalesce(local_sum, lit(0))
        + coalesce(carryover, lit(0)),
    )


def count_before() -> RunningFunction:
    """Count the preceding rows in the group."""
    return sum_before(lit(1))


def max_before(value: Column) -> RunningFunction:
    """Compute the maximum non-null value over the preceding rows in the group."""
    return RunningFunction(
        value,
        over=lambda column, window: F.max(column).over(_preceding_rows(window)),
        summarize=lambda column, _: F.max(column),
        combine=greatest,
    )


def previous_row(*columns: str) -> RunningFunction:
    """Get `columns` from the previous row as a struct, or null for a group's first row."""
    return RunningFunction(
        struct(*columns),
        over=lambda column, window: lag(column).over(window),
        summarize=max_by,
        combine=coalesce,
    )


def next_row(*columns: str) -> RunningFunction:
    """Get `columns` from the next row as a struct, or null for a group's last row."""
    return RunningFunction(
        struct(*columns),
        over=lambda column, window: lead(column).over(window),
        summarize=min_by,
        combine=coalesce,
    )


def with_running_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    columns: dict[str, RunningFunction],
    range_rows: int | None = None,
) -> DataFrame:
    """Add running columns, computed per group in ascending order with nulls first.

    `order_by` should be unique within a group, since ties cannot be split across ranges.
    `df` is counted and sampled eagerly and may be scanned twice more, so materialize it if it is
    expensive to compute. `range_rows` overrides the range size derived from the session's shuffle
    partition count.
    """
    sort_key = _sort_key([*group_by, *order_by])
    group_hash = xxhash64(lit(0), *group_by)
    boundaries = _find_range_boundaries(
        df.select(sort_key.alias("key"), group_hash.alias("group")), range_rows
    )
    if boundaries is None:
        window = Window.partitionBy(group_hash, *group_by).orderBy(*order_by)
        no_carryover = lit(None)
        return df.withColumns(
            {
                name: func.combine(func.own(window), no_carryover)
                for name, func in columns.items()
            }
        )

    is_hot = group_hash.isin(boundaries.groups)
    ranged_df = df.withColumn("_range", when(is_hot, boundaries.count_up_to(sort_key)))
    window = Window.partitionBy("_range", *group_by).orderBy(*order_by)
    partial_df = ranged_df.withColumns(
        {name: func.own(window) for name, func in columns.items()}
    )

    range_summaries = (
        ranged_df.where(is_hot)
        .groupBy("_range", *group_by)
        .agg(
            *(
                func.summarize(func.value, sort_key).alias(name)
                for name, func in columns.items()
            )
        )
    )
    cross_range_window = Window.partitionBy(group_hash, *group_by).orderBy("_range")
    carryover_df = range_summaries.select(
        "_range",
        *group_by,
        *(
            func.over(col(name), cross_range_window).alias(f"_carried_{name}")
            for name, func in columns.items()
        ),
    )

    # Safe to broadcast: one row per boundary plus one per hot group, at most 2 * MAX_RANGES rows.
    joined = join_null_safe(
        partial_df, broadcast(carryover_df), ["_range", *group_by], "left"
    )
    return joined.select(
        *df.columns,
        *(
            func.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, func in columns.items()
        ),
    )


@dataclass(frozen=True)
class _RangeBoundaries:
    """A sorted constant array of boundary keys, and the hashes of the groups they split."""

    keys: Column
    count: int
    groups: list[int]

    def count_up_to(self, key: Column) -> Column:
        """Count the boundaries less than or equal to `key` using binary search."""

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(self.keys, index + step - 1) <= key, index + step
            ).otherwise(index)

        steps = [2**power for power in reversed(range(self.count.bit_length()))]
        return aggregate(lit(steps), lit(0), advance)


def _find_range_boundaries(
    keys: DataFrame, range_rows: int | None
) -> _RangeBoundaries | None:
    """Find boundaries about `range_rows` rows apart in each group that exceeds that size.

    Returns None if no group needs splitting. Sampling only affects how balanced the ranges are;
    any boundaries produce the same result.
    """
    row_count = keys.count()
    if range_rows is None:
        num_ranges = shuffle_partitions(keys) * RANGES_PER_PARTITION
        range_rows = max(MIN_RANGE_ROWS, row_count // num_ranges)
    range_rows = max(range_rows, math.ceil(row_count / MAX_RANGES))
    if row_count <= range_rows:
        return None

    # The sample is capped at about SAMPLES_PER_RANGE * MAX_RANGES rows, regardless of table size.
    step = min(SAMPLES_PER_RANGE, range_rows)
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("key"))
    boundaries_df = (
        keys.sample(fraction=step / range_rows, seed=0)
        .withColumn("place", row_number)
        .where((col("place") > step) & ((col("place") - 1) % step == 0))
        .limit(MAX_RANGES)
    )
    keys_json, count, group_hashes = boundaries_df.agg(
        to_json(collect_list("key"), _JSON_OPTIONS), F.count("*"), collect_set("group")
    ).first()
    # Pass the boundaries as JSON so Spark constant-folds any number of them into a single literal.
    boundary_keys = from_json(
        lit(keys_json), ArrayType(keys.schema["key"].dataType), _JSON_OPTIONS
    )
    return (
        _RangeBoundaries(sort_array(boundary_keys), count, group_hashes)
        if count
        else None
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sort_key(sort_cols: Sequence[str | Column]) -> Column:
    columns = (
        col(column) if isinstance(column, str) else column for column in sort_cols
    )
    return struct(*(column.alias(f"k{i}") for i, column in enumerate(columns)))
