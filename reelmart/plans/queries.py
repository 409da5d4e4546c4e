"""Queries that run directly against the source at `address` without persisting their results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelmart.functions.dates import date_key
from reelmart.operators import changes, columns, totals
from reelmart.plans import calendar, dimensions, facts, history, kiosk
from reelmart.sources import open_source

# Dimension -> (source table, ID column, label column).
MEMBERS = {
    "customer": ("rental_customer", "customer_id", "email"),
    "film": ("film", "film_id", "title"),
    "store": ("store", "store_id", "address"),
}

# Dimension -> (filter column, filter value).
SELECTIONS = {
    "customer": ("active", True),
    "film": ("category", "Sci-Fi"),
    "store": ("city", "Quillmarrow"),
}


def paid_facts(spark: SparkSession, address: str) -> DataFrame:
    """Build the paid-rental fact table with its date, customer, film and store keys."""
    return facts.fact_rental(
        *open_source(spark, address).tables(*facts.PAID_FACT_TABLES)
    )


def dim_date_range(spark: SparkSession, address: str) -> DataFrame:
    """Build a continuous calendar from the first rental to the last; empty if none has a date."""
    return calendar.spanning_calendar(open_source(spark, address).table("rental"))


def dim_date_local_holidays(spark: SparkSession, address: str) -> DataFrame:
    """Build a calendar per district, including its local holidays."""
    source = open_source(spark, address)
    return calendar.district_calendar(
        *source.tables("rental", "store", "local_holiday")
    )


def fact_customer_point_in_time(spark: SparkSession, address: str) -> DataFrame:
    """Return every rental with its customer's home store and active flag as of `rental_date`."""
    tables = open_source(spark, address).tables(
        "rental", "rental_customer", "customer_update"
    )
    return history.rentals_with_customer_state(*tables)


def dim_customer_inferred(spark: SparkSession, address: str) -> DataFrame:
    """Build the customer dimension with inferred members for unmatched paid-rental fact keys."""
    dimension = dimensions.dim_customer(
        open_source(spark, address).table("rental_customer")
    )
    fact_keys = paid_facts(spark, address).select("customer_id")
    return dimensions.with_inferred_members(dimension, "customer_key", fact_keys)


def customer_change_capture(spark: SparkSession, address: str) -> DataFrame:
    """Compare the two customer snapshots and return the changed customers and columns."""
    snapshots = open_source(spark, address).tables(
        "rental_customer", "customer_snapshot"
    )
    return changes.diff_snapshots(*snapshots, "customer_id")


def rental_transform(spark: SparkSession, address: str) -> DataFrame:
    """Transform kiosk rentals into fact rows."""
    return kiosk.rental_transform(open_source(spark, address).table("rental_export"))


def union_by_name(spark: SparkSession, address: str) -> DataFrame:
    """Union the shops' paid-rental facts and kiosk rentals into one revenue table."""
    kiosk_rentals = open_source(spark, address).table("rental_export")
    return kiosk.combine_revenue(paid_facts(spark, address), kiosk_rentals)


def total_amount(spark: SparkSession, address: str) -> DataFrame:
    """Compute control totals for the kiosk exports."""
    return totals.total_amount(open_source(spark, address).table("rental_export"))


def first_by_key(spark: SparkSession, address: str) -> DataFrame:
    """Return the earliest rental, which marks the start of the rental history."""
    rental = open_source(spark, address).table("rental")
    earliest_rental = columns.first_by_key(rental, "rental_date", "rental_id")
    return earliest_rental.withColumn("date_id", date_key("rental_date"))


def filter_equals(
    spark: SparkSession,
    address: str,
    selections: Mapping[str, tuple[str, object]] = SELECTIONS,
) -> DataFrame:
    """Return the members of each dimension that match its equality filter in `selections`."""
    source = open_source(spark, address)

    def select_members(dimension: str) -> DataFrame:
        table, id_col, label_col = MEMBERS[dimension]
        return columns.filter_equals(
            source.table(table), *selections[dimension]
        ).select(
            lit(dimension).alias("dimension"),
            col(id_col).alias("member_key"),
            col(label_col).alias("label"),
        )

    return columns.union_by_name(map(select_members, selections))
