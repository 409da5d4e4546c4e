"""Transformations for kiosk rental exports: pre-joined files with string dates and no store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from reelmart.functions.dates import date_key, parse_date_text
from reelmart.functions.money import is_finite
from reelmart.operators.columns import tag_partition, union_by_name
from reelmart.operators.joins import flag_known_keys


def rental_transform(kiosk_rentals: DataFrame) -> DataFrame:
    """Add `date_id` and the partition column, preserving all rows, columns and amounts.

    `rental_date` may be a string, date or timestamp. Invalid strings produce a null `date_id`.
    """
    is_string = dict(kiosk_rentals.dtypes)["rental_date"] == "string"
    rental_date = parse_date_text("rental_date") if is_string else col("rental_date")
    with_date_id = kiosk_rentals.withColumn("date_id", rental_date).withColumn(
        "date_id", date_key("date_id")
    )
    return tag_partition(with_date_id)


def validate_deliveries(
    kiosk_rentals: DataFrame, customer: DataFrame, film: DataFrame
) -> DataFrame:
    """Add the parsed `rental_day` and the first applicable `reject_reason` (null if valid)."""
    flagged = flag_known_keys(kiosk_rentals, customer, "customer_id", "has_customer")
    flagged = flag_known_keys(
        flagged, film, "film_id", "has_film", keys_from=kiosk_rentals
    )
    reject_reason = (
        when(col("rental_id").isNull(), "missing_id")
        .when(col("rental_day").isNull(), "bad_date")
        .when(~is_finite("amount"), "bad_amount")
        .when(~col("has_customer"), "unknown_customer")
        .when(~col("has_film"), "unknown_film")
    )
    parsed = flagged.withColumn("rental_day", parse_date_text("rental_date"))
    return parsed.select(
        *kiosk_rentals.columns, "rental_day", reject_reason.alias("reject_reason")
    )


def combine_revenue(paid_facts: DataFrame, kiosk_rentals: DataFrame) -> DataFrame:
    """Union shop facts and kiosk rentals, recording each row's source in `origin`."""
    common_cols = ["date_id", "customer_id", "film_id"]
    shop_revenue = paid_facts.select(
        lit("shop").alias("origin"),
        *common_cols,
        "store_id",
        col("amount").cast("double")
    )
    kiosk_revenue = rental_transform(kiosk_rentals).select(
        lit("kiosk").alias("origin"), *common_cols, "amount", "batch_no"
    )
    return union_by_name([shop_revenue, kiosk_revenue])
