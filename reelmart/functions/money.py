"""Decimal money expressions whose totals are deterministic regardless of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from reelmart.functions._column import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"

# Input amounts of this magnitude or greater are treated as invalid.
AMOUNT_LIMIT = 1_000_000_000


def to_money(value: ColumnOrName) -> Column:
    """Cast to a two-place decimal, rounding half away from zero. Null becomes 0."""
    return coalesce(as_column(value), lit(0)).cast(MONEY_TYPE)


def money_sum(value: ColumnOrName) -> Column:
    """Sum amounts exactly, rounding each to cents first. Empty or all-null input gives 0."""
    return to_money(F.sum(as_column(value).cast(MONEY_TYPE)))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinity, and true otherwise."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def valid_amount_or_null(value: ColumnOrName) -> Column:
    """Return the amount if its absolute value is below `AMOUNT_LIMIT`, otherwise null."""
    # Spark orders NaN above every number, so the comparison also excludes NaN.
    return when(F.abs(value) < AMOUNT_LIMIT, as_column(value))
