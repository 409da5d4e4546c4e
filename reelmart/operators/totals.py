"""Control totals for reconciling a load with its source."""

import time
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import try_sum
from pyspark.sql.types import DecimalType

from reelmart.functions.money import money_sum, valid_amount_or_null

OBSERVATION_WAIT_SECONDS = 30


class ObservedTotals:
    """Collects the row count and decimal column sums as observed metrics during a write.

    Write the `rows` attribute without further transformations. In the final stage, Spark counts
    each task's metrics exactly once, even if the task is retried.
    """

    def __init__(self, df: DataFrame):
        self._names = [f.name for f in df.schema if isinstance(f.dataType, DecimalType)]
        sums = (
            try_sum(f"`{name}`").alias(f"sum{i}") for i, name in enumerate(self._names)
        )
        self._totals = [F.count("*").alias("rows"), *sums]
        self._observation = Observation()
        self.rows = df.observe(self._observation, *self._totals)

    def result(
        self, read_back: Callable[[], DataFrame]
    ) -> tuple[int, dict[str, Decimal]]:
        """Return the row count and non-null column sums. Call after the write completes.

        Spark reports metrics in a listener event, which an overloaded driver may drop. To avoid
        blocking forever, this times out and recomputes the totals from `read_back()`.
        """
        if self._has_arrived():
            count, *sums = self._observation.get.values()
        else:
            count, *sums = read_back().agg(*self._totals).first()
        return count, {
            name: total for name, total in zip(self._names, sums) if total is not None
        }

    def _has_arrived(self) -> bool:
        deadline = time.monotonic() + OBSERVATION_WAIT_SECONDS
        while time.monotonic() < deadline:
            if self._observation._jo.future().isCompleted():
                return True
            time.sleep(0.002)
        return False


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame containing `row_count`."""
    return df.agg(F.count("*").alias("row_count"))


def total_amount(df: DataFrame, column: str = "amount") -> DataFrame:
    """Return one row with `row_count`, and `amount_count` and exact `total_amount` of valid amounts.

    Amounts are rounded to cents before summing, because a sum of doubles would depend on
    row order.
    """
    amount = valid_amount_or_null(column)
    return df.agg(
        F.count("*").alias("row_count"),
        F.count(amount).alias("amount_count"),
        money_sum(amount).alias("total_amount"),
    )
