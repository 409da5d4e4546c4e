"""Customer value and retention reports. The walk-in account is treated as a regular customer."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    struct,
    trunc,
    when,
    year,
)

from reelmart.functions.dates import day_of
from reelmart.functions.money import to_money, money_sum
from reelmart.operators.columns import PARTITION_COLUMN
from reelmart.operators.joins import join_lookup
from reelmart.operators.quantiles import with_rank_bands
from reelmart.operators.running import count_before, sum_before, with_running_columns
from reelmart.scratch import materialize

SCORE_BANDS = 5


def summarize_customer_value(rentals: DataFrame, customer: DataFrame) -> DataFrame:
    """Return one row per customer with rental counts, revenue and the most rented category.

    `rentals` must include the film's `category` and payment totals. Unknown customers need not
    be filtered out first, since the left join from `customer` excludes them.
    """
    per_category = rentals.groupBy("customer_id", "category").agg(
        count("*").alias("rentals"),
        count_if(col("payments") == 0).alias("unpaid_rentals"),
        money_sum("revenue").alias("revenue"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    sort_key = when(col("category").isNotNull(), struct(-col("rentals"), "category"))
    totals = per_category.groupBy("customer_id").agg(
        F.sum("rentals").alias("rentals"),
        F.sum("unpaid_rentals").alias("unpaid_rentals"),
        money_sum("revenue").alias("revenue"),
        F.min("first_rental").alias("first_rental"),
        F.max("last_rental").alias("last_rental"),
        F.min(sort_key)["category"].alias("top_category"),
    )
    customer_totals = customer.select("customer_id").join(totals, "customer_id", "left")
    return (
        customer_totals.fillna(0, ["rentals", "unpaid_rentals"])
        .withColumn("revenue", to_money("revenue"))
        .withColumnRenamed("customer_id", "customer_key")
    )


def compute_rfm_metrics(rentals: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency in days, frequency and spend from rentals before `as_of`."""
    return (
        rentals.where(col("customer_id").isNotNull() & (col("rental_date") < as_of))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), day_of(F.max("rental_date"))).alias("recency_days"),
            count("*").alias("frequency"),
            money_sum("revenue").alias("spend"),
        )
    )


def compute_rfm_scores(paid_rentals: DataFrame, as_of: date) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the fraction of customers who rank strictly worse."""
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "spend_score": col("spend"),
    }
    return with_rank_bands(
        materialize(compute_rfm_metrics(paid_rentals, as_of)), metrics, SCORE_BANDS
    )


def compute_cohort_retention(rental: DataFrame) -> DataFrame:
    """Compute monthly retention rates for customer cohorts defined by first rental month."""
    month = trunc(day_of("rental_date"), "month")
    active_months = (
        rental.select("customer_id", month.alias("month")).dropna().distinct()
    )
    # Deduplication bounds each customer's window partition to one row per month.
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    elapsed_months = (year("month") - year("cohort_month")) * 12 + (
        F.month("month") - F.month("cohort_month")
    )
    counts = (
        active_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", elapsed_months.alias("months_since"))
        .agg(count("*").alias("active_customers"))
    )
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    cohorts = counts.withColumn("cohort_size", cohort_size)
    return cohorts.withColumn("retention", col("active_customers") / col("cohort_size"))


def compute_running_spend(payment: DataFrame) -> DataFrame:
    """Return each customer's dated payments with a sequence number and running total."""
    valid_payments = payment.select(
        "payment_id", "customer_id", "payment_date", "amount"
    ).dropna(subset=["customer_id", "payment_date"])
    running_totals = with_running_columns(
        valid_payments,
        ["customer_id"],
        ["payment_date", "payment_id"],
        {"earlier": count_before(), "before": sum_before(to_money("amount"))},
    )
    return running_totals.select(
        *valid_payments.columns,
        (col("earlier") + 1).alias("payment_no"),
        to_money(col("before") + to_money("amount")).alias("running_amount"),
    )


def get_history_for_month_customers(fact: DataFrame, month: str) -> DataFrame:
    """Summarize the full history of each customer active in `month` (yyyy-MM).

    `fact` must be partitioned by month. The active customers are broadcast if that month's
    partition is small, regardless of the total table size.
    """
    in_month = col(PARTITION_COLUMN) == month
    active_customers = fact.where(in_month).select("customer_id").dropna().distinct()
    history = join_lookup(
        fact, active_customers, "customer_id", "left_semi", null_safe=True
    )
    return history.groupBy("customer_id").agg(
        F.min("rental_date").alias("first_rental"),
        count("*").alias("fact_rows"),
        money_sum("amount").alias("revenue"),
        money_sum(when(in_month, col("amount"))).alias("revenue_in_month"),
    )
