"""Snapshot facts: a daily periodic snapshot per store and an accumulating snapshot per rental."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    greatest,
    inline,
    lit,
    struct,
)

from reelmart.functions.dates import date_key, day_of
from reelmart.functions.money import to_money, money_sum
from reelmart.plans.calendar import cross_join_dates
from reelmart.plans.rentals import join_rental_dimensions, join_staff_store


def build_daily_open_rentals_snapshot(
    rental: DataFrame, staff: DataFrame, store: DataFrame, start: date, end: date
) -> DataFrame:
    """Count end-of-day open rentals for every store and day from `start` to `end`.

    Each rental contributes +1 on its rental date and -1 on its return date, and the snapshot is
    the running sum of these deltas. This avoids exploding a rental into one row per open day.
    """
    rental_day = day_of("rental_date")
    return_day = day_of("return_date")
    overnight_rentals = rental.where(
        rental_day.isNotNull() & (return_day.isNull() | (return_day > rental_day))
    )
    events = array(
        struct(rental_day.alias("day"), lit(1).alias("change")),
        struct(return_day.alias("day"), lit(-1).alias("change")),
    )
    daily_deltas = (
        join_staff_store(overnight_rentals, staff, store)
        .select("store_id", inline(events))
        .where(col("day") <= end)
        .groupBy("store_id", greatest("day", lit(start)).alias("snapshot_day"))
        .agg(F.sum("change").alias("change"))
    )
    date_spine = cross_join_dates(store.select("store_id"), start, end, "snapshot_day")
    running_window = Window.partitionBy("store_id").orderBy("snapshot_day")
    copies_out = coalesce(F.sum("change").over(running_window), lit(0))
    return date_spine.join(daily_deltas, ["store_id", "snapshot_day"], "left").select(
        "store_id", "snapshot_day", copies_out.alias("copies_out")
    )


def build_rental_lifecycle_snapshot(
    rental: DataFrame,
    payment: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    customer: DataFrame,
    staff: DataFrame,
    store: DataFrame,
) -> DataFrame:
    """Build an accumulating snapshot with one row per complete rental and a date key per milestone.

    Milestones not yet reached are null. `balance` is the rental rate minus the amount paid.
    """
    complete_rentals = join_rental_dimensions(
        rental,
        inventory,
        film,
        customer,
        staff,
        store,
        ["rental_duration", "rental_rate"],
    )
    payment_summary = payment.groupBy("rental_id").agg(
        count("*").alias("payments"),
        money_sum("amount").alias("paid_amount"),
        F.min("payment_date").alias("first_paid"),
        F.max("payment_date").alias("last_paid"),
    )
    rental_day = day_of("rental_date")
    return_day = day_of("return_date")
    return complete_rentals.join(payment_summary, "rental_id", "left").select(
        "rental_id",
        "customer_id",
        "film_id",
        "store_id",
        date_key(rental_day).alias("rented_date_id"),
        date_key(date_add(rental_day, "rental_duration")).alias("due_date_id"),
        date_key(return_day).alias("returned_date_id"),
        date_key("first_paid").alias("first_paid_date_id"),
        date_key("last_paid").alias("last_paid_date_id"),
        datediff(return_day, rental_day).alias("days_out"),
        coalesce("payments", lit(0)).alias("payments"),
        to_money("paid_amount").alias("paid_amount"),
        to_money(to_money("rental_rate") - to_money("paid_amount")).alias("balance"),
    )
