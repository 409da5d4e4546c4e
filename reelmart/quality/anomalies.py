"""Anomaly detection for records that are valid individually but suspicious in sequence."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    floor,
    get,
    lead,
    size,
    sort_array,
    sqrt,
    unix_date,
    weekday,
)

from reelmart.functions.dates import day_of
from reelmart.operators.running import max_before, previous_row, with_running_columns

DUPLICATE_PAYMENT_WINDOW = timedelta(seconds=120)

# Daily volume is compared with the same weekday over this many preceding weeks.
BASELINE_WEEKS = 8


def find_duplicate_payments(
    payment: DataFrame, max_gap: timedelta = DUPLICATE_PAYMENT_WINDOW
) -> DataFrame:
    """Return charges made within `max_gap` of the previous one for the same rental and amount."""
    charges = payment.select(
        "payment_id", "rental_id", "amount", "payment_date"
    ).dropna()
    order_cols = ["payment_date", "payment_id"]
    with_previous = with_running_columns(
        charges.where(col("amount") > 0),
        ["rental_id", "amount"],
        order_cols,
        {"before": previous_row(*order_cols)},
    )
    return with_previous.where(
        col("payment_date") - col("before.payment_date") <= max_gap
    ).select(
        "payment_id",
        col("before.payment_id").alias("previous_payment_id"),
        "rental_id",
        "amount",
        "payment_date",
    )


def find_overlapping_rentals(rental: DataFrame) -> DataFrame:
    """Return rentals that start before an earlier rental of the same inventory item was returned.

    `out_until` is the latest return date among the item's earlier rentals.
    """
    rental_periods = rental.select(
        "rental_id", "inventory_id", "rental_date", "return_date"
    ).dropna(subset=["inventory_id", "rental_date"])
    timeline = with_running_columns(
        rental_periods,
        ["inventory_id"],
        ["rental_date", "rental_id"],
        {"out_until": max_before(col("return_date"))},
    )
    return timeline.where(col("out_until") > col("rental_date")).drop("return_date")


def find_calendar_gaps(store_rentals: DataFrame) -> DataFrame:
    """Return date ranges with no rentals between each store's first and last rental dates."""
    store_days = (
        store_rentals.select("store_id", day_of("rental_date").alias("day"))
        .dropna()
        .distinct()
    )
    # Deduplication bounds each store's window partition to one row per calendar day.
    next_rental_day = lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    gaps = store_days.select(
        "store_id",
        date_add("day", 1).alias("gap_start"),
        date_sub(next_rental_day, 1).alias("gap_end"),
    )
    gap_days = datediff("gap_end", "gap_start") + 1
    return gaps.withColumn("gap_days", gap_days).where(col("gap_days") > 0)


def find_volume_anomalies(
    store_rentals: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return outliers in daily store rental counts, which may indicate duplicate or partial loads.

    `usual_rentals` is the median for the same weekday over the preceding `BASELINE_WEEKS` weeks;
    at least half of those days must have had rentals. `score` is twice the difference between the
    square roots of the actual and baseline counts. For Poisson counts, its standard deviation is
    about 1 regardless of store size. Days with no rentals are reported by `find_calendar_gaps`.
    """
    daily_counts = (
        store_rentals.where(col("rental_date").isNotNull())
        .groupBy("store_id", day_of("rental_date").alias("rental_day"))
        .agg(count("*").alias("rentals"))
    )
    baseline_window = (
        Window.partitionBy("store_id", weekday("rental_day"))
        .orderBy(unix_date("rental_day"))
        .rangeBetween(-7 * BASELINE_WEEKS, -7)
    )
    baseline_counts = sort_array(collect_list("rentals").over(baseline_window))
    with_baseline = daily_counts.withColumn("earlier", baseline_counts).where(
        size("earlier") * 2 >= BASELINE_WEEKS
    )
    median = get("earlier", floor((size("earlier") - 1) / 2).cast("int"))
    score = 2 * (sqrt("rentals") - sqrt(median))
    return with_baseline.where(F.abs(score) > threshold).select(
        "store_id",
        "rental_day",
        "rentals",
        median.alias("usual_rentals"),
        score.alias("score"),
    )
