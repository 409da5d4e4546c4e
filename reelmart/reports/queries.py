"""Report entry points that load their input tables from a source address."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators import sql
from reelmart.plans import facts
from reelmart.plans.lookups import join_inventory, join_payment_inner, unpaid
from reelmart.plans.rentals import (
    DIMENSION_JOIN_TABLES,
    STORE_INVENTORY_JOIN_TABLES,
    join_rental_dimensions,
    join_staff_store,
    get_paid_rentals,
    aggregate_payments_by_rental,
    join_rental_store_and_inventory,
    join_film_attributes,
    with_payment_totals,
)
from reelmart.reports import customers, estimates, films, operations, revenue
from reelmart.scratch import materialize
from reelmart.sources import open_source

# Default reporting date.
AS_OF = date(2025, 2, 1)


def store_revenue_trend(spark: SparkSession, address: str) -> DataFrame:
    """Compute daily revenue per store with trailing and year-to-date totals."""
    return revenue.compute_store_revenue_trend(
        get_paid_rentals(open_source(spark, address))
    )


def revenue_rollup(spark: SparkSession, address: str) -> DataFrame:
    """Roll up revenue by store, year, quarter and month, with all subtotals."""
    return revenue.rollup(get_paid_rentals(open_source(spark, address)))


def iso_week_revenue(spark: SparkSession, address: str) -> DataFrame:
    """Compare weekly revenue per store with the previous week and the same week a year earlier."""
    return revenue.compute_iso_week_revenue(
        get_paid_rentals(open_source(spark, address))
    )


def holiday_weekend_demand(spark: SparkSession, address: str) -> DataFrame:
    """Compute rental counts and revenue per day for holidays, weekends and weekdays."""
    return revenue.compute_demand_by_day_type(
        get_paid_rentals(open_source(spark, address))
    )


def store_attribution_matrix(spark: SparkSession, address: str) -> DataFrame:
    """Aggregate revenue by the credited store and the store that owns the inventory item."""
    source = open_source(spark, address)
    rental, payment, inventory, staff, store = source.tables(*facts.PAID_FACT_TABLES)
    inventory_owners = inventory.withColumnRenamed("store_id", "owner_store_id")
    enriched_rentals = join_inventory(
        join_staff_store(rental, staff, store), inventory_owners, ["owner_store_id"]
    )
    return revenue.build_attribution_matrix(
        enriched_rentals.join(aggregate_payments_by_rental(payment), "rental_id")
    )


def sql_over_frames(
    spark: SparkSession,
    address: str,
    statement: str = revenue.CITY_RATING_REVENUE,
    tables: str = "rental payment inventory film staff store",
) -> DataFrame:
    """Run a SQL query on the named source tables. Defaults to revenue by city and rating."""
    source = open_source(spark, address)
    frames = {name: source.table(name) for name in tables.split()}
    return sql.sql_over_frames(spark, statement, frames)


def top_films_by_category(spark: SparkSession, address: str) -> DataFrame:
    """Return the top ten films by revenue for each category and year."""
    source = open_source(spark, address)
    return films.get_top_films_by_category(
        get_paid_rentals(source), source.table("film")
    )


def film_revenue_pareto(spark: SparkSession, address: str) -> DataFrame:
    """Classify all films as A, B or C by their share of revenue."""
    return films.classify_films_by_revenue(
        get_paid_rentals(open_source(spark, address))
    )


def category_rating_cube(spark: SparkSession, address: str) -> DataFrame:
    """Aggregate the all-rental fact by film category and rating, with all subtotals."""
    source = open_source(spark, address)
    enriched_rentals = join_rental_dimensions(
        *source.tables(*DIMENSION_JOIN_TABLES), ["category", "rating"]
    )
    return films.build_category_rating_cube(
        with_payment_totals(enriched_rentals, source.table("payment"))
    )


def films_rented_together(spark: SparkSession, address: str) -> DataFrame:
    """Find pairs of films that are rented together."""
    return films.find_co_rented_films(
        *open_source(spark, address).tables("rental", "inventory")
    )


def customer_value_summary(spark: SparkSession, address: str) -> DataFrame:
    """Summarize each customer's rentals, revenue and favourite category."""
    source = open_source(spark, address)
    rental, payment, inventory, film, customer, staff, store = source.tables(
        *facts.ALL_FACT_TABLES
    )
    enriched_rentals = join_film_attributes(
        join_staff_store(rental, staff, store), inventory, film, ["category"]
    )
    return customers.summarize_customer_value(
        with_payment_totals(enriched_rentals, payment), customer
    )


def customer_rfm_scores(
    spark: SparkSession, address: str, as_of: date = AS_OF
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(
        get_paid_rentals(open_source(spark, address)), as_of
    )


def customer_cohort_retention(spark: SparkSession, address: str) -> DataFrame:
    """Compute retention for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(
        open_source(spark, address).table("rental")
    )


def customer_running_spend(spark: SparkSession, address: str) -> DataFrame:
    """Return each customer's payment history with a running total."""
    return customers.compute_running_spend(open_source(spark, address).table("payment"))


def unpaid_rental_aging(
    spark: SparkSession, address: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate the unpaid rentals in the all-rental fact by store and age."""
    source = open_source(spark, address)
    rental, *lookups = source.tables(*DIMENSION_JOIN_TABLES)
    # Few rentals are unpaid, so filtering first keeps the remaining joins small.
    unpaid_rentals = materialize(
        unpaid(rental.drop("return_date"), source.table("payment"))
    )
    return operations.compute_unpaid_aging(
        join_rental_dimensions(unpaid_rentals, *lookups, ["rental_rate"]), as_of
    )


def payment_delay_percentiles(spark: SparkSession, address: str) -> DataFrame:
    """Compute percentiles of the delay between rental and payment for each store."""
    source = open_source(spark, address)
    enriched_rentals = join_rental_store_and_inventory(
        *source.tables(*STORE_INVENTORY_JOIN_TABLES)
    )
    return operations.compute_payment_delay_percentiles(
        join_payment_inner(enriched_rentals, source.table("payment"))
    )


def late_returns_by_store(spark: SparkSession, address: str) -> DataFrame:
    """Summarize late returns by store and month."""
    source = open_source(spark, address)
    rentals_with_store = join_staff_store(*source.tables("rental", "staff", "store"))
    enriched_rentals = join_film_attributes(
        rentals_with_store, *source.tables("inventory", "film"), ["rental_duration"]
    )
    return operations.summarize_late_returns(enriched_rentals)


def idle_inventory(
    spark: SparkSession, address: str, since: date = date(2024, 2, 1)
) -> DataFrame:
    """Find inventory items not rented since a date, by default twelve months before `AS_OF`."""
    tables = open_source(spark, address).tables("inventory", "rental", "film")
    return operations.idle_inventory(*tables, since)


def approx_rental_time_quantiles(spark: SparkSession, address: str) -> DataFrame:
    """Estimate the median and tail quantiles of rental duration per category."""
    tables = open_source(spark, address).tables("rental", "inventory", "film")
    return estimates.estimate_rental_duration_quantiles(
        join_film_attributes(*tables, ["category"])
    )


def approx_heavy_keys(spark: SparkSession, address: str) -> DataFrame:
    """Find customers, films and stores that account for at least 1% of the paid fact rows."""
    paid_facts = facts.fact_rental(
        *open_source(spark, address).tables(*facts.PAID_FACT_TABLES)
    )
    return estimates.find_heavy_hitters(
        paid_facts, ["customer_id", "film_id", "store_id"]
    )
