"""Queries that run each star schema build step in isolation against the source at `address`.

Use them to inspect the effect of a single join or expression when debugging unexpected results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, month, quarter, year

from reelmart.functions import dates, holidays, text
from reelmart.operators import columns, totals
from reelmart.plans import calendar, facts, lookups
from reelmart.sources import open_source


def rename_columns(spark: SparkSession, address: str) -> DataFrame:
    """Rename `staff_id` and `store_id` in the staff table to `staff_key` and `store_key`."""
    staff = open_source(spark, address).table("staff")
    return columns.rename_columns(
        staff, {"staff_id": "staff_key", "store_id": "store_key"}
    )


def project_columns(spark: SparkSession, address: str) -> DataFrame:
    """Project payments to a set of reordered, aliased and derived columns."""
    payment = open_source(spark, address).table("payment")
    date_id = dates.date_key("payment_date").alias("date_id")
    return payment.select(
        "amount", date_id, col("customer_id").alias("payer_id"), "payment_id"
    )


def tag_partition(spark: SparkSession, address: str) -> DataFrame:
    """Add the default fact partition value to rentals."""
    return columns.tag_partition(open_source(spark, address).table("rental"))


def join_payment_inner(spark: SparkSession, address: str) -> DataFrame:
    """Return paid rentals, with one row per payment."""
    return lookups.join_payment_inner(
        *open_source(spark, address).tables("rental", "payment")
    )


def join_payment_left(spark: SparkSession, address: str) -> DataFrame:
    """Return all rentals, with one row per payment or a single row if unpaid."""
    return lookups.join_payment_left(
        *open_source(spark, address).tables("rental", "payment")
    )


def join_inventory(spark: SparkSession, address: str) -> DataFrame:
    """Return rentals with a matching inventory row, adding its `film_id`."""
    return lookups.join_inventory(
        *open_source(spark, address).tables("rental", "inventory")
    )


def join_film(spark: SparkSession, address: str) -> DataFrame:
    """Return inventory rows with a matching film."""
    return lookups.join_film(*open_source(spark, address).tables("inventory", "film"))


def join_customer(spark: SparkSession, address: str) -> DataFrame:
    """Return rentals with a matching customer."""
    return lookups.join_customer(
        *open_source(spark, address).tables("rental", "rental_customer")
    )


def join_staff(spark: SparkSession, address: str) -> DataFrame:
    """Return rentals with a matching staff member, adding that member's `store_id`."""
    return lookups.join_staff(*open_source(spark, address).tables("rental", "staff"))


def join_store(spark: SparkSession, address: str) -> DataFrame:
    """Return staff with a matching store."""
    return lookups.join_store(*open_source(spark, address).tables("staff", "store"))


def row_count(spark: SparkSession, address: str) -> DataFrame:
    """Count the rows that a full load of the all-rental fact would write."""
    tables = open_source(spark, address).tables(*facts.ALL_FACT_TABLES)
    return totals.row_count(facts.fact_rental_sql(*tables))


def distinct_dates(spark: SparkSession, address: str) -> DataFrame:
    """Return the distinct rental dates."""
    return calendar.distinct_dates(open_source(spark, address).table("rental"))


def sort_dates(spark: SparkSession, address: str) -> DataFrame:
    """Return the distinct rental dates in ascending order."""
    return distinct_dates(spark, address).orderBy("rental_date")


def date_range(spark: SparkSession, address: str) -> DataFrame:
    """Return every date from the first rental to the last."""
    return calendar.spanning_calendar(
        open_source(spark, address).table("rental")
    ).select("date")


def date_key(spark: SparkSession, address: str) -> DataFrame:
    """Return each rental's date key as a yyyyMMdd integer."""
    return _derive_rental_columns(spark, address, date_id=dates.date_key("rental_date"))


def to_calendar_date(spark: SparkSession, address: str) -> DataFrame:
    """Return each rental's calendar date."""
    return _derive_rental_columns(
        spark, address, rental_day=dates.to_calendar_date("rental_date")
    )


def date_day(spark: SparkSession, address: str) -> DataFrame:
    """Return each rental's day of the month."""
    return _derive_rental_columns(spark, address, day=dayofmonth("rental_date"))


def date_month(spark: SparkSession, address: str) -> DataFrame:
    """Return each rental's month."""
    return _derive_rental_columns(spark, address, month=month("rental_date"))


def date_year(spark: SparkSession, address: str) -> DataFrame:
    """Return each rental's calendar year."""
    return _derive_rental_columns(spark, address, year=year("rental_date"))


def date_quarter(spark: SparkSession, address: str) -> DataFrame:
    """Return each rental's quarter."""
    return _derive_rental_columns(spark, address, quarter=quarter("rental_date"))


def day_name(spark: SparkSession, address: str) -> DataFrame:
    """Return each rental's weekday name."""
    return _derive_rental_columns(
        spark, address, day_of_week=dates.day_name("rental_date")
    )


def iso_week(spark: SparkSession, address: str) -> DataFrame:
    """Return each rental's ISO week number."""
    return _derive_rental_columns(
        spark, address, week_of_year=dates.iso_week("rental_date")
    )


def is_weekend(spark: SparkSession, address: str) -> DataFrame:
    """Flag whether each rental date falls on a weekend."""
    return _derive_rental_columns(
        spark, address, is_weekend=dates.is_weekend("rental_date")
    )


def is_holiday(spark: SparkSession, address: str) -> DataFrame:
    """Flag whether each rental date falls on a US federal holiday."""
    return _derive_rental_columns(
        spark, address, is_holiday=holidays.is_holiday("rental_date")
    )


def full_name(spark: SparkSession, address: str) -> DataFrame:
    """Concatenate each customer's first and last names."""
    customer = open_source(spark, address).table("rental_customer")
    name = text.full_name("first_name", "last_name")
    return customer.select("customer_id", name.alias("full_name"))


def _derive_rental_columns(
    spark: SparkSession, address: str, **derived_cols: Column
) -> DataFrame:
    rental = open_source(spark, address).table("rental")
    return rental.select("rental_id", "rental_date").withColumns(derived_cols)
