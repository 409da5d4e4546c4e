"""Forecast each store's daily rentals as a store level times a chain-wide calendar baseline.

Per-store daily counts are too noisy to estimate weekday, seasonal and holiday effects, so these
are fitted once, by Poisson regression on chain-wide daily totals. One model uses the full history,
whatever its length: old days and outliers are downweighted, and a prior shrinks poorly supported
effects toward zero. Days with no rentals are treated as closures and excluded from training.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    datediff,
    dayofmonth,
    dayofyear,
    least,
    lit,
    month,
    sin,
    tanh,
    try_divide,
)

from reelmart.functions.dates import day_of
from reelmart.functions.holidays import is_holiday
from reelmart.models.linear import fit_poisson_regression
from reelmart.plans.calendar import cross_join_dates
from reelmart.scratch import materialize

SEASON_HARMONICS = 3

# Sample weight half-lives in days: slow decay for the calendar pattern, faster for store levels.
PATTERN_HALF_LIFE = 730
LEVEL_HALF_LIFE = 180

# Days above this multiple of the median are downweighted as likely bulk entries or stuck clocks.
MAX_PLAUSIBLE_FACTOR = 5

# The trend saturates at about this many days, which bounds extrapolation in both directions.
TREND_HORIZON_DAYS = 1095

# Strength of the zero-effect prior, in equivalent days of observations.
PRIOR_DAYS = 2


def forecast_demand(
    store_rentals: DataFrame, store: DataFrame, start: date, end: date
) -> DataFrame:
    """Return actual and predicted rentals for every store and day from `start` to `end`.

    `store_rentals` must include `store_id`. Only rentals before `start` are used for training.
    """
    daily_rentals = materialize(
        store_rentals.groupBy("store_id", day_of("rental_date").alias("date")).agg(
            count("*").alias("rentals")
        )
    )
    history = daily_rentals.where(col("date") < start)
    baseline, store_levels = _fit_demand_model(history, start)

    store_dates = cross_join_dates(store.select("store_id"), start, end, "date")
    predicted = F.round(coalesce("level", lit(0.0)) * baseline, 6)
    return (
        store_dates.join(store_levels, "store_id", "left")
        .join(daily_rentals, ["store_id", "date"], "left")
        .select(
            "store_id",
            col("date").alias("forecast_day"),
            coalesce("rentals", lit(0)).alias("actual_rentals"),
            predicted.alias("predicted_rentals"),
        )
    )


def _fit_demand_model(history: DataFrame, start: date) -> tuple[Column, DataFrame]:
    """Fit the chain-wide baseline, an expression of `date`, and each store's share (`level`)."""
    daily_totals = history.groupBy("date").agg(F.sum("rentals").alias("total"))
    median = daily_totals.agg(F.median("total")).first()[0]
    if median is None:
        return lit(0.0), history.select("store_id", lit(0.0).alias("level"))

    # Measure age from the last day with rentals, so the weights cannot all decay to zero.
    age_days = datediff(daily_totals.agg(F.max("date")).scalar(), "date")
    outlier_weight = least(
        lit(1.0), (MAX_PLAUSIBLE_FACTOR * median / col("total")) ** 4
    )
    weights = {
        "weight": outlier_weight * 0.5 ** (age_days / PATTERN_HALF_LIFE),
        "level_weight": outlier_weight * 0.5 ** (age_days / LEVEL_HALF_LIFE),
    }
    # There is only one row per day, so use one partition to reduce task overhead per iteration.
    train_df = materialize(daily_totals.withColumns(weights).repartition(1))
    baseline = fit_poisson_regression(
        train_df, _build_features(start), col("total"), col("weight"), PRIOR_DAYS
    )

    expected_total = train_df.agg(F.sum(baseline * col("level_weight"))).first()[0]
    level = try_divide(F.sum(col("rentals") * col("level_weight")), lit(expected_total))
    return baseline, history.join(train_df, "date").groupBy("store_id").agg(
        level.alias("level")
    )


def _build_features(start: date) -> list[Column]:
    day = col("date")
    angle = dayofyear(day) * (2 * math.pi / 365.25)
    return [
        *(F.weekday(day) == weekday for weekday in range(1, 7)),
        coalesce(is_holiday(day), lit(False)),
        *(
            trig_func(angle * harmonic)
            for harmonic in range(1, SEASON_HARMONICS + 1)
            for trig_func in (sin, cos)
        ),
        (month(day) == 12) & (dayofmonth(day) >= 24),
        tanh(datediff(day, lit(start)) / TREND_HORIZON_DAYS),
    ]
