"""Find where two states of a table differ, without shuffling either.

Rows are hashed, and the hashes are added up per range of a key. A sum depends neither on the order
of the rows nor on their files, counts equal rows, and is made by each task before the shuffle. So
at most MAX_RANGES short rows leave a task, whatever the table's size and however hot a key.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    getbit,
    lit,
    percentile_approx,
    shiftleft,
    shiftright,
    split,
    to_json,
    try_sum,
    when,
    xxhash64,
)

from reelmart.operators.columns import union_by_name

MAX_RANGES = 1 << 16
NULL_RANGE = MAX_RANGES
# Ranges are cut to this many rows, but a table gets no fewer ranges and no more than these.
ROWS_PER_RANGE = 64
TARGET_RANGE_COUNT_BOUNDS = (1 << 10, 1 << 14)
QUANTILES = 16

DIGEST_COLUMNS = ("rows", "high", "low")


@dataclass(frozen=True)
class KeyRanges:
    """Runs of 2 ** `shift` values of a whole-number key. Their numbers wrap around, so that far
    outliers add no ranges, and null keys have a range of their own.
    """

    key: Column
    shift: int

    @property
    def number(self) -> Column:
        run = shiftright(self.key.cast("long"), self.shift)
        return coalesce(run.bitwiseAND(MAX_RANGES - 1).cast("int"), lit(NULL_RANGE))

    def among(self, numbers: Collection[int]) -> Column:
        """Whether a row lies in one of these ranges, looked up in a constant bitmap of 8 KB."""
        if not numbers:
            return lit(False)
        words = [0] * (NULL_RANGE // 64 + 1)
        for number in numbers:
            words[number // 64] |= 1 << number % 64
        signed = [word - (word >> 63 << 64) for word in words]
        bitmap = split(lit(",".join(map(str, signed))), ",").cast("array<long>")
        return (
            getbit(bitmap[shiftright(self.number, 6)], self.number.bitwiseAND(63)) == 1
        )


def compute_table_digests(
    tables: Mapping[str, tuple[DataFrame, KeyRanges]], **split_by: Column
) -> DataFrame:
    """Per `name` of a table and `range` that has rows, the `DIGEST` of all their columns.

    With `split_by`, a range gets a row for each value of these columns; see `added_up`.
    """
    more = [value.alias(name) for name, value in split_by.items()]
    hashed = union_by_name(
        rows.select(
            lit(name).alias("name"),
            ranges.number.alias("range"),
            _row_hash(rows),
            *more,
        )
        for name, (rows, ranges) in tables.items()
    )
    return hashed.groupBy("name", "range", *split_by).agg(*_hash_sums(col("hash")))


def merge_digests(parts: DataFrame) -> DataFrame:
    """The digests of whole ranges, from those that `named_digests` has split."""
    return parts.groupBy("name", "range").agg(
        *(try_sum(name).alias(name) for name in DIGEST_COLUMNS)
    )


def digest_aggregates(rows: DataFrame) -> list[Column]:
    """Aggregates that are equal for equal bags of rows, and else differ but for 1 in 2 ** 64."""
    return _hash_sums(_row_hash(rows))


def fit_shifts(keys: Mapping[str, DataFrame]) -> dict[str, int]:
    """For each one-column frame of keys, a `shift` that suits them, all found in one job.

    It goes by the median distance between quantiles, which gaps, outliers and hot keys do not move.
    """
    shares = [i / QUANTILES for i in range(QUANTILES + 1)]
    named = (
        rows.toDF("key").withColumn("name", lit(name)) for name, rows in keys.items()
    )
    spreads = union_by_name(named).groupBy("name")
    spreads = spreads.agg(
        F.count("key"), percentile_approx("key", shares, 10 * QUANTILES)
    )
    shifts = dict.fromkeys(keys, 0)
    for name, count, cuts in spreads.collect():
        if steps := [high - low for low, high in pairwise(cuts or []) if high > low]:
            ranges = _target_range_count(count)
            shifts[name] = max(
                0, math.ceil(math.log2(median(steps) * QUANTILES / ranges))
            )
    return shifts


def is_shift_valid(shift: int, rows: int, ranges: int) -> bool:
    """Whether a `shift` that spreads so many `rows` over so many `ranges` needs no new fit.

    A fit gives from half of the ranges it aims at to all of them, and this allows a factor of two.
    """
    aim = _target_range_count(rows)
    return ranges <= 2 * aim and (shift == 0 or ranges >= aim / 4)


def compare_digests(
    before: DataFrame, after: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Per value of `by`: the `differing` ranges, and the `share` of all rows that lies in them.

    `ranges` and `rows` count all that was compared, taking each range from its fuller side.
    """
    agree = [
        (F.count(name) == 2) & (F.min(name) == F.max(name)) for name in DIGEST_COLUMNS
    ]
    ranges = before.unionByName(after).groupBy(*by, "range")
    ranges = ranges.agg(
        (agree[0] & agree[1] & agree[2]).alias("same"), F.max("rows").alias("rows")
    )
    return ranges.groupBy(*by).agg(
        collect_list(when(~col("same"), col("range"))).alias("differing"),
        (F.sum((~col("same")).cast("int") * col("rows")) / F.sum("rows")).alias(
            "share"
        ),
        F.count("*").alias("ranges"),
        F.sum("rows").alias("rows"),
    )


def filter_differing_ranges(
    old: DataFrame, new: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Both frames without the ranges of `key` in which they agree in all columns of `new`."""
    ranges = KeyRanges(key, fit_shifts({"new": new.select(key)})["new"])
    sides = (
        compute_table_digests({"": (rows.select(new.columns), ranges)})
        for rows in (old, new)
    )
    compared = compare_digests(*sides)
    differs = ranges.among(compared.first().differing)
    return old.where(differs), new.where(differs)


def _target_range_count(rows: int) -> int:
    return min(
        max(rows // ROWS_PER_RANGE, TARGET_RANGE_COUNT_BOUNDS[0]),
        TARGET_RANGE_COUNT_BOUNDS[1],
    )


def _row_hash(rows: DataFrame) -> Column:
    values = [
        to_json(f"`{name}`") if "map<" in kind else col(f"`{name}`")
        for name, kind in rows.dtypes
    ]
    # The hash passes over nulls, so without their flags a value could move to the next column.
    return xxhash64(*values, *(value.isNull() for value in values)).alias("hash")


def _hash_sums(hashed: Column) -> list[Column]:
    """Billions of equal rows can overflow a sum. It is null then, and never counts as unchanged."""
    halves = shiftright(hashed, 32), shiftright(shiftleft(hashed, 32), 32)
    sums = F.count("*"), *map(try_sum, halves)
    return [total.alias(name) for total, name in zip(sums, DIGEST_COLUMNS)]
