"""Reports on unpaid rentals, payment delays, late returns and idle inventory."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    when,
)

from reelmart.functions.dates import day_of, month_key, seconds_between
from reelmart.functions.money import money_sum
from reelmart.operators.joins import join_lookup
from reelmart.operators.quantiles import exact_percentiles
from reelmart.scratch import materialize

# Inclusive upper bound of each age band, in days. Older rentals fall into 'over 365'.
AGE_BANDS = {"0-30": 30, "31-90": 90, "91-365": 365}

DELAY_PERCENTILES = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}


def compute_unpaid_aging(unpaid_rentals: DataFrame, as_of: date) -> DataFrame:
    """Summarize unpaid rentals by store and age band, valued at each film's `rental_rate`."""
    age_days = datediff(lit(as_of), day_of("rental_date"))
    age_band = coalesce(
        when(age_days.isNull(), "undated"),
        *(when(age_days <= max_days, name) for name, max_days in AGE_BANDS.items()),
        lit("over 365"),
    )
    return unpaid_rentals.groupBy("store_id", age_band.alias("age_band")).agg(
        count("*").alias("rentals"),
        count_distinct("customer_id").alias("customers"),
        money_sum("rental_rate").alias("list_value"),
    )


def compute_payment_delay_percentiles(rental_payments: DataFrame) -> DataFrame:
    """Compute exact percentiles per store of the delay in seconds from rental to each payment.

    Use these to size an incremental load's lookback window for late-arriving payments.
    """
    delay_counts = materialize(
        rental_payments.dropna(subset=["rental_date", "payment_date"])
        .groupBy(
            "store_id", seconds_between("rental_date", "payment_date").alias("seconds")
        )
        .agg(
            count("*").alias("rows"),
            count_if(day_of("payment_date") > day_of("rental_date")).alias("later_day"),
        )
    )
    totals = delay_counts.groupBy("store_id").agg(
        F.sum("rows").alias("payments"), F.sum("later_day").alias("later_day_payments")
    )
    percentiles = exact_percentiles(
        delay_counts, ["store_id"], "seconds", DELAY_PERCENTILES
    )
    return totals.join(percentiles, "store_id").select(
        "store_id", "payments", *DELAY_PERCENTILES, "later_day_payments"
    )


def summarize_late_returns(rentals: DataFrame) -> DataFrame:
    """Summarize rentals returned after the film's `rental_duration`, by store and month."""
    days_late = datediff(day_of("return_date"), day_of("rental_date")) - col(
        "rental_duration"
    ).cast("long")
    return (
        rentals.dropna(subset=["rental_date", "rental_duration"])
        .groupBy("store_id", month_key("rental_date").alias("month_id"))
        .agg(
            count("*").alias("rentals"),
            count_if(col("return_date").isNull()).alias("open_rentals"),
            count_if(days_late > 0).alias("late_rentals"),
            F.sum(greatest(days_late, lit(0))).alias("late_days"),
        )
    )


def idle_inventory(
    inventory: DataFrame, rental: DataFrame, film: DataFrame, since: date
) -> DataFrame:
    """Return inventory items with no rental on or after `since`, including those never rented."""
    rental_stats = (
        rental.where(col("rental_date").isNotNull())
        .groupBy("inventory_id")
        .agg(count("*").alias("rentals"), F.max("rental_date").alias("last_rental"))
    )
    last_rental = col("last_rental")
    idle_inventory = inventory.join(rental_stats, "inventory_id", "left").where(
        last_rental.isNull() | (last_rental < since)
    )
    titles = film.select("film_id", "title")
    idle_with_titles = join_lookup(
        idle_inventory,
        titles,
        "film_id",
        "left",
        spread_by="inventory_id",
        keys_from=inventory,
    )
    return idle_with_titles.select(
        "inventory_id",
        "film_id",
        "store_id",
        "title",
        coalesce("rentals", lit(0)).alias("rentals"),
        last_rental,
    )
