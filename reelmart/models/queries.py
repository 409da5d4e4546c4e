"""Entry points that train and apply each model on the data source at `address`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.models import demand, recommendations, risk, segments
from reelmart.plans.rentals import (
    join_staff_store,
    join_film_attributes,
    with_payment_totals,
)
from reelmart.reports.customers import compute_rfm_metrics
from reelmart.sources import open_source

# Data on or after this date is held out for evaluation.
CUTOFF = date(2024, 7, 1)


def customer_segments(
    spark: SparkSession, address: str, as_of: date = date(2025, 2, 1)
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    rentals = with_payment_totals(
        *open_source(spark, address).tables("rental", "payment")
    )
    return segments.segment_customers(compute_rfm_metrics(rentals, as_of))


def store_demand_forecast(
    spark: SparkSession,
    address: str,
    start: date = date(2024, 11, 1),
    end: date = date(2025, 1, 31),
) -> DataFrame:
    """Return predicted and actual daily rentals for each store."""
    rental, staff, store = open_source(spark, address).tables(
        "rental", "staff", "store"
    )
    return demand.forecast_demand(
        join_staff_store(rental, staff, store), store, start, end
    )


def unpaid_rental_risk(
    spark: SparkSession, address: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Score the non-payment risk of rentals on or after `cutoff`."""
    return risk.score_unpaid_risk(
        *open_source(spark, address).tables("rental", "payment"), cutoff
    )


def customer_churn_risk(
    spark: SparkSession, address: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Score the churn risk of recently active customers."""
    return risk.score_churn_risk(open_source(spark, address).table("rental"), cutoff)


def film_recommendations(
    spark: SparkSession, address: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten films to each customer that they have not rented yet."""
    tables = open_source(spark, address).tables("rental", "inventory", "film")
    return recommendations.recommend(
        join_film_attributes(*tables, ["category"]), cutoff
    )
