"""Column helpers for the operators that run without Python workers."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once no matter how often `func` references it."""
    return transform(F.array(value), lambda x: func(x))[0]


def constant_array(values: Iterable[float]) -> Column:
    """Build a large array of doubles from one string literal, which Catalyst constant-folds."""
    return split(lit(",".join(map(repr, values))), ",").cast("array<double>")


def indices(count: Column) -> Column:
    """Return 0 to count - 1, or an empty array if count < 1, where `sequence` would count down."""
    empty_array = F.array().cast("array<int>")
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(empty_array)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan in log n passes. `combine` must be associative."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def step_indices(array: Column) -> Column:
        return indices(ceil(log2(size(array) + 1)).cast("int"))

    return bind_once(
        values, lambda array: aggregate(step_indices(array), array, scan_step)
    )
